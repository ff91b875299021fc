"""Merging small files, and totals that a table extends from itself."""

from pyspark.sql import functions as F

from martforge.operators.compact import compact, file_report
from martforge.operators.tables import Layout
from martforge.operators.versioned import VersionedTable
from martforge.plans.account_totals import extended_totals


def test_each_part_gets_the_fewest_files(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 3).alias("part"), F.lit(None).cast("double").alias("v"))
    rows = rows.unionByName(rows.where("id < 40"))
    scattered = VersionedTable(spark, "t_ver.small", "part", Layout(repartition=20))
    scattered.replace(rows)
    table = VersionedTable(spark, "t_ver.small", "part")
    assert len(compact(table, 300)) == 4
    report = {r["part"]: (r["n_rows"], r["n_files"]) for r in file_report(table, "part").collect()}
    assert report == {r["part"]: (r["n"], -(-r["n"] // 300)) for r in rows.groupBy("part").agg(F.count("*").alias("n")).collect()}
    assert table.rows().exceptAll(rows).isEmpty() and rows.exceptAll(table.rows()).isEmpty()
    assert compact(table, 300) == []


def test_totals_extend_themselves(spark):
    schema = "account_id long, amount decimal(18,2), load_date date, source_file string, line_no int"
    rows = spark.sql("SELECT id % 4 AS account_id, CAST(id AS decimal(18,2)) AS amount, DATE '2026-09-01' + CAST(id AS int) AS load_date, "
                     "'f' AS source_file, CAST(id AS int) AS line_no FROM range(30)")
    rows = rows.unionByName(rows.where("line_no < 5")).unionByName(spark.createDataFrame([(None, None, None, "g", 1)], schema))
    first = extended_totals(None, rows.where("line_no < 9"))
    assert sorted(map(tuple, extended_totals(first, rows.where("line_no >= 9")).collect()), key=str) == sorted(
        map(tuple, extended_totals(None, rows).collect()), key=str)

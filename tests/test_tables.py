"""Table writers and maintenance."""

import os

import pytest
from pyspark.sql import functions as F

from martforge.operators import tables
from martforge.operators.tables import Layout, parse_repartition


def _rows(spark, n=40):
    return spark.createDataFrame(
        [(i, f"2026-10-0{1 + i % 3}", i % 5) for i in range(n)], "id bigint, d string, k int"
    ).withColumn("d", F.col("d").cast("date"))


def test_parse_repartition():
    assert parse_repartition("40") == (40, ())
    assert parse_repartition("8,a,b") == (8, ("a", "b"))
    assert parse_repartition("a, b") == (None, ("a", "b"))
    assert parse_repartition("0") == (None, ())
    assert parse_repartition("_") == (None, ())
    assert Layout.from_options(partition_by="none", bucket_by="_").partition_by == ()


def test_overwrite_replaces_schema(spark):
    df = _rows(spark)
    tables.write_table(df, "t_stg.overwrite")
    tables.write_table(df.select("id"), "t_stg.overwrite")
    assert spark.table("t_stg.overwrite").columns == ["id"]
    assert spark.table("t_stg.overwrite").count() == 40


def test_partitioned_write_prunes(spark):
    tables.write_table(_rows(spark), "t_stg.parted", Layout(partition_by=("d",)))
    loc = tables.table_location(spark, "t_stg.parted").replace("file:", "")
    assert sorted(p for p in os.listdir(loc) if p.startswith("d=")) == ["d=2026-10-01", "d=2026-10-02", "d=2026-10-03"]
    q = spark.table("t_stg.parted").where(F.col("d") == F.lit("2026-10-02").cast("date"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan
    assert q.inputFiles() and all("d=2026-10-02" in f for f in q.inputFiles())


def test_bucketed_join_needs_no_exchange(spark):
    layout = Layout(bucket_by=("k",), num_buckets=4)
    tables.write_table(_rows(spark), "t_stg.b1", layout)
    tables.write_table(_rows(spark).select("k", (F.col("id") * 2).alias("x")), "t_stg.b2", layout)
    j = spark.table("t_stg.b1").join(spark.table("t_stg.b2").hint("merge"), "k")
    plan = j._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    loc = tables.table_location(spark, "t_stg.b1").replace("file:", "")
    assert len([f for f in os.listdir(loc) if f.endswith(".parquet")]) <= 4


def test_repartitioned_write_groups_keys(spark):
    tables.write_table(_rows(spark), "t_stg.rep", Layout(repartition=3, repartition_by=("k",)))
    files = spark.table("t_stg.rep").select("k", F.input_file_name().alias("f")).distinct().collect()
    per_key = {}
    for r in files:
        per_key.setdefault(r["k"], set()).add(r["f"])
    assert all(len(v) == 1 for v in per_key.values())
    assert len({f for v in per_key.values() for f in v}) <= 3


def test_external_table_survives_drop(spark, scratch):
    loc = os.path.join(scratch, "ext")
    tables.write_table(_rows(spark), "t_ext.things", Layout(location=loc))
    assert tables.table_location(spark, "t_ext.things").replace("file:", "").rstrip("/") == loc
    tables.drop_table(spark, "t_ext.things")
    assert any(f.endswith(".parquet") for f in os.listdir(loc))
    tables.register_external(spark, "t_ext.things", loc)
    assert spark.table("t_ext.things").count() == 40


def test_truncate_managed_external_and_missing(spark, scratch):
    assert tables.truncate_table(spark, "t_stg.no_such") is False
    assert not spark.catalog.tableExists("t_stg.no_such")
    tables.write_table(_rows(spark), "t_stg.trunc", Layout(partition_by=("d",)))
    tables.truncate_table(spark, "t_stg.trunc")
    assert spark.table("t_stg.trunc").count() == 0
    assert spark.table("t_stg.trunc").columns == ["id", "k", "d"]
    tables.write_table(_rows(spark).where("k = 1"), "t_stg.trunc", Layout(partition_by=("d",)), mode="append")
    assert spark.table("t_stg.trunc").count() == 8
    loc = os.path.join(scratch, "ext_trunc")
    tables.write_table(_rows(spark), "t_ext.trunc", Layout(partition_by=("d",), location=loc))
    tables.truncate_table(spark, "t_ext.trunc")
    assert spark.table("t_ext.trunc").count() == 0


def test_recover_partitions(spark):
    tables.write_table(_rows(spark).where("d < date'2026-10-03'"), "t_stg.rec", Layout(partition_by=("d",)))
    loc = tables.table_location(spark, "t_stg.rec")
    _rows(spark).where("d = date'2026-10-03'").drop("d").write.parquet(f"{loc}/d=2026-10-03")
    assert spark.table("t_stg.rec").where("d = date'2026-10-03'").count() == 0
    assert tables.recover_partitions(spark, "t_stg.rec") is True
    assert spark.table("t_stg.rec").where("d = date'2026-10-03'").count() == 13
    tables.write_table(_rows(spark), "t_stg.flat")
    assert tables.recover_partitions(spark, "t_stg.flat") is False


def test_replace_partitions_keeps_others(spark):
    tables.write_table(_rows(spark), "t_stg.rp", Layout(partition_by=("d",)))
    day = F.col("d") == F.lit("2026-10-01").cast("date")
    tables.replace_partitions(_rows(spark).where(day).limit(2), "t_stg.rp")
    counts = {r["d"].isoformat(): r["count"] for r in spark.table("t_stg.rp").groupBy("d").count().collect()}
    assert counts == {"2026-10-01": 2, "2026-10-02": 13, "2026-10-03": 13}
    tables.replace_partitions(_rows(spark).where("false"), "t_stg.rp")
    assert spark.table("t_stg.rp").count() == 28


def test_publish_reads_its_own_target_and_survives_failures(spark):
    tables.write_table(_rows(spark), "t_dm.pub")
    grown = spark.table("t_dm.pub").withColumn("id", F.col("id") + 100).unionByName(spark.table("t_dm.pub"))
    tables.publish(grown, "t_dm.pub")
    assert spark.table("t_dm.pub").count() == 80
    assert not spark.catalog.tableExists("t_dm.pub__work")
    failing = spark.table("t_dm.pub").withColumn("id", F.expr("assert_true(id < 0)").cast("bigint"))
    with pytest.raises(Exception):
        tables.publish(failing, "t_dm.pub")
    assert spark.table("t_dm.pub").count() == 80


def test_finish_publish_completes_a_stopped_copy(spark):
    tables.write_table(_rows(spark), "t_dm.pub2__work")
    spark.sql("ALTER TABLE t_dm.pub2__work SET TBLPROPERTIES ('martforge.tag' = 'x')")
    assert tables.pending_publish(spark, "t_dm.pub2", "x")
    assert not tables.pending_publish(spark, "t_dm.pub2", "y")
    tables.finish_publish(spark, "t_dm.pub2")
    assert spark.table("t_dm.pub2").count() == 40


def test_publish_version_repoints_once_written(spark):
    layout = Layout(bucket_by=("k",), num_buckets=4)
    tables.publish_version(_rows(spark), "t_dm.ver", layout)
    first = tables.table_location(spark, "t_dm.ver")
    grown = spark.table("t_dm.ver").withColumn("id", F.col("id") + 100).unionByName(spark.table("t_dm.ver"))
    tables.publish_version(grown, "t_dm.ver", layout)
    assert spark.table("t_dm.ver").count() == 80
    assert tables.table_location(spark, "t_dm.ver") != first
    assert not spark.catalog.tableExists("t_dm.ver__work")
    j = spark.table("t_dm.ver").join(spark.table("t_dm.ver").hint("merge"), "k")
    assert "Exchange" not in j._jdf.queryExecution().executedPlan().toString()
    failing = spark.table("t_dm.ver").withColumn("id", F.expr("assert_true(id < 0)").cast("bigint"))
    with pytest.raises(Exception):
        tables.publish_version(failing, "t_dm.ver", layout)
    assert spark.table("t_dm.ver").count() == 80


def test_sql_to_table_keeps_old_table_when_the_query_fails(spark):
    from martforge.plans.stages import LoadOptions, sql_to_table
    from martforge.sources.templates import InvalidQuery

    spark.range(5).createOrReplaceTempView("src5")
    opts = LoadOptions(query="SELECT id FROM ${s}", query_mapping="s:src5", table_schema="t_stg", table_name="s2t")
    assert sql_to_table(spark, opts).count() == 5
    with pytest.raises(InvalidQuery):
        sql_to_table(spark, LoadOptions(query="SELECT nope FROM src5", table_schema="t_stg", table_name="s2t"))
    failing = LoadOptions(query="SELECT assert_true(id < 0) AS id FROM src5", table_schema="t_stg", table_name="s2t")
    with pytest.raises(Exception):
        sql_to_table(spark, failing)
    assert spark.table("t_stg.s2t").count() == 5
    grow = LoadOptions(query="SELECT id + 10 AS id FROM t_stg.s2t UNION ALL SELECT id FROM t_stg.s2t",
                       table_schema="t_stg", table_name="s2t")
    assert sql_to_table(spark, grow).count() == 10


def test_tables_are_packed_with_zstandard_unless_told_otherwise(spark):
    from martforge.operators.versioned import VersionedTable

    df = spark.range(100).selectExpr("id", "id % 2 AS p")
    tables.write_table(df, "tt.packed")
    VersionedTable(spark, "tt.packed_versions").replace(df)
    tables.write_table(df, "tt.plain", tables.Layout(options={"compression": "none"}))

    def names(table):
        return [f.rsplit("/", 1)[1] for f in spark.table(table).inputFiles()]

    assert all(".zstd." in n for n in names("tt.packed") + names("tt.packed_versions"))
    assert not any(".zstd." in n for n in names("tt.plain"))

"""Merging the small files of a versioned table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.tables import session_conf
from martforge.operators.versioned import VersionedTable


def file_report(table: VersionedTable, part: str) -> DataFrame:
    """(part, n_rows, n_files) of each part that has rows."""
    by_file = table.rows().select(part, F.input_file_name().alias("file")).groupBy(part, "file").count()
    return by_file.groupBy(part).agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))


def compact(table: VersionedTable, rows_per_file: int = 1_000_000) -> list:
    """Give each part of ``table`` as few files as ``rows_per_file`` allows; returns the parts rewritten.

    Rows are numbered within a part from the counts of the tasks that read
    them, so a large part is written by as many tasks as it gets files.  Parts
    that have no file too many are left alone.
    """
    fewest = F.ceil(F.col("n_rows") / rows_per_file)
    parts = [r[0] for r in file_report(table, table.part).where(F.col("n_files") > fewest).select(table.part).collect()]
    if not parts:
        return []
    columns = table.rows().columns
    rows = table.rows_of(parts).select(F.struct(*columns).alias("row"), F.col(table.part).alias("part"), F.spark_partition_id().alias("task"),
                                       F.monotonically_increasing_id().alias("id"))
    before = Window.partitionBy("part").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("part", "task").count().select(
        F.col("part").alias("of"), F.col("task").alias("by"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("part", "task").orderBy("id")) - 1
    placed = rows.withColumn("own", own).join(counts, F.col("part").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by")))
    placed = placed.repartition("part", F.floor((F.col("own") + F.col("before")) / rows_per_file)).select("row.*")
    # All groups but a part's last are full, so tasks that hold several still write the fewest files.
    with session_conf(table.spark, "spark.sql.files.maxRecordsPerFile", str(rows_per_file)):
        written = VersionedTable(table.spark, table.name, table.part, replace(table.layout, prepartitioned=True)).write(placed, parts)
    table.show(written)
    table.clean()
    return parts

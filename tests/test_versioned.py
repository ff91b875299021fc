"""Replacement of versioned tables by a process that dies at any step."""

import os

import pytest
from pyspark.sql import functions as F

from martforge.operators.tables import Layout, table_location
from martforge.operators.versioned import VERSION, VersionedTable


class Died(Exception):
    """Stands for the end of the process."""


def days(spark, start, n, value):
    return spark.createDataFrame([(i, f"2026-10-0{1 + i % 3}", value) for i in range(start, start + n)], "id long, d string, v string").withColumn(
        "d", F.col("d").cast("date"))


def content(table):
    return sorted((r.id, r.v) for r in table.rows().collect())


def stored_files(spark, table):
    files, _ = table._pointer()
    folder = table_location(spark, files).replace("file:", "")
    return {d for d, _, names in os.walk(folder) if any(n.endswith(".parquet") for n in names)}


@pytest.mark.parametrize("layout", [Layout(), Layout(bucket_by=("id",), num_buckets=3), Layout(partition_by=("d",))])
def test_parts_are_replaced_alone(spark, layout):
    table = VersionedTable(spark, f"t_ver.parts{len(layout.bucket_by)}{len(layout.partition_by)}", "d", layout)
    table.replace(days(spark, 0, 9, "old"))
    table.replace(days(spark, 0, 1, "new"), ["2026-10-01", "2026-10-02"])
    assert table.rows().columns == ["id", "d", "v"]
    assert content(table) == [(0, "new"), (2, "old"), (5, "old"), (8, "old")]
    with pytest.raises(ValueError, match="other columns"):
        table.replace(days(spark, 0, 1, "new").drop("v"), ["2026-10-01"])
    table.replace(table.rows().select("id", "d"))
    assert table.rows().columns == ["id", "d"] and table.rows().count() == 4


@pytest.mark.parametrize("step", ["_create", "_mark", "distribute", "files", "_versions", "show"])
@pytest.mark.parametrize("parts", [None, ["2026-10-01", "2026-10-02", "2026-10-03"]])
def test_a_death_at_any_step_loses_nothing(spark, monkeypatch, step, parts):
    table = VersionedTable(spark, f"t_ver.crash_{step}_{parts is None}", "d")
    table.replace(days(spark, 0, 6, "1"))

    def die(*_, **__):
        raise Died

    def grow():
        table.replace(table.rows().unionByName(days(spark, 10, 3, "2")), parts)

    with monkeypatch.context() as m:
        if step == "files":  # some files are there, but the catalog doesn't know them yet
            files, _ = table._pointer()
            days(spark, 90, 2, "lost").write.parquet(f"{table_location(spark, files)}/{VERSION}=2026-10-01@dead")
            table._mark(files, "dead")
        else:
            m.setattr(*(("martforge.operators.versioned.distribute",) if step == "distribute" else (VersionedTable, step)), die)
            if step != "_create" or parts is None:
                with pytest.raises(Died):
                    grow()
    assert content(table) == [(i, "1") for i in range(6)]
    grow()
    assert content(table) == [(i, "1") for i in range(6)] + [(i, "2") for i in range(10, 13)]
    table.clean()
    assert len(table._all_files()) == 1 and len(stored_files(spark, table)) == 3


def test_unseen_rows_can_be_checked_first(spark):
    table = VersionedTable(spark, "t_ver.gate")
    table.replace(days(spark, 0, 3, "good"))
    written = table.write(days(spark, 0, 5, "bad"))
    assert table.stored(written).count() == 5 and content(table)[0] == (0, "good")
    table.clean()
    assert content(table) == [(i, "good") for i in range(3)]
    table.drop()
    assert not table.exists() and not table._all_files()


def test_a_plain_table_is_taken_over(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_ver")
    days(spark, 0, 3, "plain").write.mode("overwrite").saveAsTable("t_ver.plain")
    table = VersionedTable(spark, "t_ver.plain")
    table.replace(table.rows().unionByName(days(spark, 5, 1, "more")))
    assert table.rows().count() == 4

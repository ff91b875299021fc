"""What a load must never lose: earlier sources, stopped dates, second files, and replaced tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.operators.tables import drop_table, table_location, write_table
from martforge.operators.versioned import VersionedTable
from martforge.plans.mart_jobs import load_all
from martforge.plans.stages import LoadOptions, sql_to_table
from martforge.plans.transactions import TransactionsMart
from martforge.sources import templates
from tests.test_marts import FEED_SCHEMA, day, line


def mart(spark, rows, prefix, source="a", **kw):
    return TransactionsMart(spark, spark.createDataFrame(rows, FEED_SCHEMA), None, prefix=prefix, source_id=source, buckets=2, **kw)


def amounts(m):
    return {r["transaction_id"]: r["amount"] for r in m.target().collect()}


def test_second_source_adds_to_the_target(spark):
    for source, rows in (("a", [line(1, day(1), "1.00")]), ("b", [line(2, day(2), "2.00")])):
        m = mart(spark, rows, "ls1", source)
        m.run(m.load_dates())
    assert amounts(m) == {1: Decimal("1.00"), 2: Decimal("2.00")}


def test_stopped_date_waits_for_a_reload_on_purpose(spark):
    rows = [line(1, day(1), "1.00"), line(2, day(2), "999.00"), line(3, day(3), "3.00")]
    gate = {"stg.transactions": [quality.Rule("numeric_conditions", ("amount",), max_value=100.0, critical=True)]}
    m = mart(spark, rows, "ls2", extra_rules=gate)
    first, second = m.run(m.load_dates()), m.run(m.load_dates())
    assert [o.failed_gate for o in first] == [o.failed_gate for o in second] == [None, "stage_check_stg", None]
    assert set(amounts(m)) == {1, 3}
    corrected = mart(spark, [*rows[:1], line(2, day(2), "9.00"), rows[2]], "ls2", extra_rules=gate)
    assert corrected.run_day(day(2)).ok
    assert amounts(corrected) == {1: Decimal("1.00"), 2: Decimal("9.00"), 3: Decimal("3.00")}


def test_older_date_does_not_undo_a_later_change(spark):
    m = mart(spark, [line(1, day(1), "10.00"), line(1, day(2), "20.00")], "ls3")
    m.run(m.load_dates())
    m.run_day(day(1), force=True)
    assert amounts(m) == {1: Decimal("20.00")}


@pytest.mark.parametrize("step", ["_create", "_mark", "stored", "show"])
def test_target_survives_the_end_of_the_process(spark, monkeypatch, step):
    rows = [line(1, day(1), "1.00"), line(2, day(1), "2.00"), line(1, day(2), "3.00"), line(3, day(3), "4.00")]
    m = mart(spark, rows, f"ls5{step.strip('_')}")
    m.reset()

    def die_in(work):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, step, lambda *_: exec("raise KeyboardInterrupt"))
            try:
                work()
            except KeyboardInterrupt:
                pass

    die_in(lambda: m.run([day(1)]))
    m.run([day(1)])
    assert amounts(m) == {1: Decimal("1.00"), 2: Decimal("2.00")}
    die_in(lambda: m.run([day(2)]))
    assert set(amounts(m)) == {1, 2}
    m.run([day(2)])
    assert amounts(m) == {1: Decimal("3.00"), 2: Decimal("2.00")}
    die_in(lambda: m.backfill(day(3)))
    assert {1: Decimal("3.00"), 2: Decimal("2.00")}.items() <= amounts(m).items()
    load_all(m)
    assert amounts(m) == {1: Decimal("3.00"), 2: Decimal("2.00"), 3: Decimal("4.00")}


def test_files_of_a_killed_first_write_do_not_block_the_next(spark):
    m = mart(spark, [line(1, day(1), "1.00")], "ls6")
    m.reset()
    for table in (m.preload_table, m.stg_table, m.inc_table):
        write_table(spark.range(1), table)
        folder = table_location(spark, table).removeprefix("file:")
        drop_table(spark, table)
        os.makedirs(folder)
        open(f"{folder}/part-0.parquet", "w").close()
    assert all(o.ok for o in m.run(m.load_dates()))
    assert amounts(m) == {1: Decimal("1.00")}


def test_whole_load_keeps_the_tables_of_every_date(spark):
    rows = [line(1, day(1), "1.00"), line(1, day(2), "1.00"), line(2, day(2), "2.00"), line(None, day(2), "9.00"), line(1, day(3), "3.00")]
    m = mart(spark, rows, "ls7")
    m.reset()
    load_all(m)

    def held(table):
        return sorted((r["load_date"].day, r["transaction_id"] or 0) for r in spark.table(table).collect())

    assert held(m.preload_table) == [(1, 1), (2, 0), (2, 1), (2, 2), (3, 1)]
    assert held(m.stg_table) == [(1, 1), (2, 1), (2, 2), (3, 1)]
    assert held(m.inc_table) == [(1, 1), (2, 2), (3, 1)]
    m.run_stage("stage_MTP", day(3))  # a single stage still finds its date
    assert amounts(m) == {1: Decimal("3.00"), 2: Decimal("2.00")}


@pytest.mark.parametrize("flag", ["do_truncate_table", "do_drop_table"])
def test_replaced_table_survives_its_own_query(spark, flag):
    drop_table(spark, "kept_rows")
    spark.range(5).write.mode("overwrite").saveAsTable("kept_rows")
    read_itself = LoadOptions(query="SELECT id FROM kept_rows", table_name="kept_rows", **{flag: True})
    assert sql_to_table(spark, read_itself).count() == 5
    failing = LoadOptions(query="SELECT raise_error('stop') AS id FROM kept_rows", table_name="kept_rows", **{flag: True})
    with pytest.raises(Exception, match="stop"):
        sql_to_table(spark, failing)
    assert spark.table("kept_rows").count() == 5


@pytest.mark.parametrize("flag", ["do_truncate_table", "do_drop_table", "cache_df"])
@pytest.mark.parametrize("step", ["_create", "_mark", "show"])
def test_replaced_table_survives_the_end_of_the_process(spark, monkeypatch, flag, step):
    grow = LoadOptions(query="SELECT id FROM grown UNION ALL SELECT max(id) + 1 FROM grown", table_name="grown", **{flag: True})
    drop_table(spark, "grown")
    sql_to_table(spark, LoadOptions(query="SELECT id FROM range(5)", table_name="grown"))
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, step, lambda *_: exec("raise KeyboardInterrupt"))
        with pytest.raises(KeyboardInterrupt):
            sql_to_table(spark, grow)
    assert spark.table("grown").count() == 5
    assert sql_to_table(spark, grow).count() == 6


def test_inserted_text_is_not_substituted_again(spark):
    got = templates.run_template(spark, "SELECT '${a}' AS x, '$' || '{system:user.home}' AS y", {"a": "${b}"}).first()
    assert got["x"] == "${b}"
    assert templates.run_query(spark, "SELECT '${system:user.home}' AS x").first()[0] == "${system:user.home}"

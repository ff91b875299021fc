"""Quality rules: every case of the rule semantics, on rows built here."""

import math
from decimal import Decimal

import pytest

from martforge.operators import quality


def _by_key(report):
    return {(r["rule_id"], r["check"], r["subject"]): r for r in report.collect()}


@pytest.fixture
def suite_table(spark):
    # 20 rows: col1 NULL for id 1, col2 NULL for ids 1-2, age 18 / 99 at the ends, price 50.00.
    rows = []
    for i in range(1, 21):
        age = 18 if i == 1 else 99 if i == 20 else 30
        rows.append((i, None if i == 1 else "a", None if i <= 2 else "b", age, Decimal("50.00")))
    schema = "id bigint, col1 string, col2 string, age int, price decimal(18,2)"
    return spark.createDataFrame(rows, schema)


def test_suite_from_spec_boundaries(suite_table):
    checks = {
        "null_percentage": {"columns": ["col1", "col2"], "threshold": 5.0},
        "null_keys": {"columns": ["id"]},
        "numeric_conditions": {"age": {"min": 18, "max": 99}, "price": {"sum": 1000}},
    }
    rules = quality.rules_from_spec(checks, ["null_keys"])
    rep = quality.evaluate(suite_table, rules)
    rows = {(r["check"], r["subject"]): r for r in rep.collect()}
    assert rows[("null_percentage", "col1")]["observed"] == pytest.approx(5.0)
    assert rows[("null_percentage", "col1")]["passed"] is True  # equal to the threshold passes
    assert rows[("null_percentage", "col2")]["passed"] is False
    assert rows[("null_keys", "id")]["passed"] is True
    assert rows[("range", "age")]["observed"] == 0 and rows[("range", "age")]["passed"]
    assert rows[("min", "age")]["observed"] == 18 and rows[("min", "age")]["passed"]
    assert rows[("max", "age")]["observed"] == 99 and rows[("max", "age")]["passed"]
    assert rows[("sum", "price")]["observed"] == 1000.0 and rows[("sum", "price")]["passed"]
    assert all(r["row_count"] == 20 for r in rows.values())
    assert quality.verdict(rep) is True
    critical_share = quality.rules_from_spec(checks, ["null_percentage"])
    assert quality.verdict(quality.evaluate(suite_table, critical_share)) is False


def test_numeric_conditions_f3(spark):
    rows = [(100, -10), (100, 50), (100, 0), (100, None), (100, 51), (0, -11)]
    df = spark.createDataFrame(rows, "column1 int, column2 int")
    rules = [quality.numeric("column1", 0, 100, 500), quality.numeric("column2", -10, 50)]
    rep = {(r["check"], r["subject"]): r for r in quality.evaluate(df, rules).collect()}
    for check in ("range", "min", "max", "sum"):
        assert rep[(check, "column1")]["passed"], check
    assert rep[("sum", "column1")]["observed"] == 500
    assert rep[("range", "column2")]["observed"] == 2  # NULL is not a violation
    assert not rep[("range", "column2")]["passed"]
    assert rep[("min", "column2")]["observed"] == -11 and not rep[("min", "column2")]["passed"]
    assert rep[("max", "column2")]["observed"] == 51 and not rep[("max", "column2")]["passed"]


def test_empty_and_all_null_inputs(spark):
    schema = "k int, v int"
    rules = [quality.null_percentage(["v"], 5.0), quality.null_keys(["k"]), quality.numeric("v", 0, 10, 0)]
    empty = {r["check"]: r for r in quality.evaluate(spark.createDataFrame([], schema), rules).collect()}
    assert empty["null_percentage"]["observed"] == 0 and empty["null_percentage"]["passed"]
    assert empty["null_keys"]["passed"]
    assert empty["range"]["passed"] and empty["min"]["passed"] and empty["max"]["passed"]
    assert empty["min"]["observed"] is None
    assert empty["sum"]["passed"] is False  # a NULL sum fails, even against 0
    nulls = spark.createDataFrame([(None, None), (None, None)], schema)
    r = {x["check"]: x for x in quality.evaluate(nulls, rules).collect()}
    assert not r["null_percentage"]["passed"] and not r["null_keys"]["passed"]
    assert r["range"]["passed"] and r["min"]["passed"] and r["max"]["passed"]
    assert not r["sum"]["passed"]


def test_nan_violates_only_upper_bounds(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),)], "x double")
    rep = {r["check"]: r for r in quality.evaluate(df, [quality.numeric("x", 0, 10, 3.0)]).collect()}
    assert rep["range"]["observed"] == 1 and not rep["range"]["passed"]
    assert rep["min"]["passed"] and rep["min"]["observed"] == 1.0
    assert math.isnan(rep["max"]["observed"]) and not rep["max"]["passed"]
    assert not rep["sum"]["passed"]
    assert quality.evaluate(df, [quality.null_percentage(["x"])]).first()["passed"]


def test_share_compared_exactly(spark):
    # 7 NULLs in 100 rows against a 7% threshold: equal, so it passes.
    df = spark.createDataFrame([(None if i < 7 else i,) for i in range(100)], "v int")
    row = quality.evaluate(df, [quality.null_percentage(["v"], 7.0)]).first()
    assert row["passed"] is True


def test_row_with_several_null_keys_counts_once(spark):
    df = spark.createDataFrame([(None, None), (1, None), (1, 2)], "a int, b int")
    row = quality.evaluate(df, [quality.null_keys(["a", "b"])]).first()
    assert row["observed"] == 2 and row["subject"] == "a,b"


def test_decimal_control_total_is_exact(spark):
    vals = [(Decimal("0.10"),)] * 10 + [(Decimal("-1.00"),)]
    df = spark.createDataFrame(vals, "m decimal(18,2)").repartition(7)
    row = quality.evaluate(df, [quality.numeric("m", sum=0)]).first()
    assert row["passed"] is True and row["observed"] == 0.0


def test_empty_key_list_is_rejected():
    with pytest.raises(ValueError):
        quality.null_keys([])
    with pytest.raises(ValueError):
        quality.Rule("unique", ("a",))


def test_suite_is_one_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, 2.0), (None, 3.0)], "a int, b double").write.parquet(path)
    df = spark.read.parquet(path)
    rules = [quality.null_percentage(["a", "b"]), quality.null_keys(["a"]), quality.numeric("b", 0, 5, 5)]
    plan = quality.evaluate(df, rules)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_rules_from_table_and_grouped_measure(spark):
    rules_df = spark.createDataFrame(
        [(1, "m", "stg.t", "null_keys", ["k"], None, None, None, None, True),
         (2, "m", "stg.t", "numeric_conditions", ["v"], float("nan"), None, 10.0, None, False),
         (3, "m", "stg.other", "null_keys", ["k"], None, None, None, None, True)],
        "rule_id bigint, mart string, table_name string, check_name string, columns array<string>, "
        "threshold double, min_value double, max_value double, sum_value double, critical boolean",
    )
    rules = quality.rules_from_table(rules_df, "stg.t")
    assert [r.rule_id for r in rules] == [1, 2]
    data = spark.createDataFrame([("d1", 1, 5), ("d1", None, 20), ("d2", 2, 1)], "d string, k int, v int")
    rep = quality.evaluate(data, rules, by=["d"]).collect()
    by_day = {(r["d"], r["check"]): r for r in rep}
    assert by_day[("d1", "null_keys")]["passed"] is False
    assert by_day[("d2", "null_keys")]["passed"] is True
    assert by_day[("d1", "max")]["observed"] == 20 and by_day[("d1", "max")]["row_count"] == 2


def test_metrics_of_parts_combine_into_the_whole(spark, suite_table):
    from pyspark.sql import functions as F

    rules = [
        quality.null_percentage(["col1", "col2"], 5.0, rule_id=1),
        quality.null_keys(["id", "col2"], critical=True, rule_id=2),
        quality.numeric("age", min=18, max=98, rule_id=3),
        quality.numeric("price", sum=1000, min=10, rule_id=4),
    ]
    parts = suite_table.withColumn("part", F.col("id") % 3)
    kept = quality.measure(parts, rules, by=["part"])
    whole = quality.report_of_parts(kept, suite_table.schema, rules)
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in quality.evaluate(suite_table, rules).collect())
    # No parts at all is an empty table: NULL shares pass, counts are 0, the sum is NULL.
    empty = suite_table.where("false")
    none = quality.report_of_parts(kept.where("false"), suite_table.schema, rules)
    assert sorted(tuple(r) for r in none.collect()) == sorted(tuple(r) for r in quality.evaluate(empty, rules).collect())
    assert quality.metrics_fingerprint(suite_table.schema, rules) == quality.metrics_fingerprint(suite_table.schema, list(rules))
    assert quality.metrics_fingerprint(suite_table.schema, rules[:2]) != quality.metrics_fingerprint(suite_table.schema, rules)


def test_quarantine_split_matches_brute_force(spark):
    import datetime as dt

    from martforge.plans.audits import split_quarantine

    schema = (
        "transaction_id bigint, account_id bigint, customer_id bigint, merchant_id bigint, "
        "counterparty_account_id bigint, txn_ts timestamp_ntz, txn_type string, amount decimal(18,2), "
        "currency string, fee double, status string, channel string, description string, load_date date, "
        "source_file string, line_no int, ingested_at timestamp_ntz"
    )
    d, t = dt.date(2026, 9, 1), dt.datetime(2026, 9, 1, 10)

    def line(n, tid=1, acct=2, ttype="purchase ", amount=Decimal("1.00"), cur=" eur", fee=None):
        return (tid, acct, 3, 4, None, t, ttype, amount, cur, fee, "SETTLED", "POS", "x", d, "f.csv", n, t)

    # Made-up delivery lines: clean ones, an exact repeat, and lines breaking one or several rules.
    rows = [
        line(1), line(1), line(2, fee=0.0),
        line(3, tid=None, acct=None), line(4, ttype="LOAN", cur="EURO"), line(5, fee=float("nan")),
        line(6, fee=-1.0, amount=None), line(7, cur=None, ttype=None),
    ]
    feed = spark.createDataFrame(rows, schema)
    clean, bad = split_quarantine(feed)
    codes = {"PURCHASE", "REFUND", "TRANSFER", "WITHDRAWAL", "FEE"}
    want = set()
    distinct = {r[15]: r for r in rows}
    for n, r in distinct.items():
        broken = []
        if r[0] is None:
            broken.append("null_transaction_id")
        if r[1] is None:
            broken.append("null_account_id")
        if r[7] is None:
            broken.append("null_amount")
        if r[6] is None or r[6].strip().upper() not in codes:
            broken.append("bad_txn_type")
        if r[8] is None or not (len(r[8].strip()) == 3 and r[8].strip().upper().isalpha()):
            broken.append("bad_currency")
        if r[9] is not None and (math.isnan(r[9]) or r[9] < 0):
            broken.append("bad_fee")
        want |= {("f.csv", n, rule) for rule in broken}
    got = {(r["source_file"], r["line_no"], r["rule"]) for r in bad.collect()}
    assert got == want and bad.count() == len(want)
    assert sorted(r["line_no"] for r in clean.collect()) == [1, 2]


def test_partition_match_is_null_safe(spark):
    from martforge.plans.stages import in_partitions

    df = spark.createDataFrame([(None,), (1,), (2,), (3,)], "p int")

    def picked(values):
        return sorted((r["p"] for r in df.where(in_partitions("p", values)).collect()), key=lambda v: (v is not None, v))

    assert picked([None, 2]) == [None, 2]
    assert picked([2, 3]) == [2, 3]
    assert picked([None]) == [None]
    assert picked([]) == []
    # The complement keeps the NULL partition unless it is named.
    assert df.where(~in_partitions("p", [2])).count() == 3

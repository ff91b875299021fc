"""Increment, upsert and type 2 history on two small batches."""

import datetime as dt

from martforge.operators import changes

D1, D2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
SCHEMA = "k int, v int"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_two_batches(spark):
    day1 = _df(spark, [(1, 10), (2, 20), (3, None), (5, 50)])
    day2 = _df(spark, [(1, 10), (2, 25), (3, None), (4, 40)])
    inc1 = changes.increment(day1, None, ["k"], ["v"])
    assert {r["k"]: r["op"] for r in inc1.collect()} == {1: "I", 2: "I", 3: "I", 5: "I"}
    target1 = changes.upsert(None, inc1, ["k"])
    inc2 = changes.increment(day2, target1, ["k"], ["v"])
    assert {r["k"]: r["op"] for r in inc2.collect()} == {2: "U", 4: "I"}
    target2 = changes.upsert(target1, inc2, ["k"])
    assert sorted(tuple(r) for r in target2.collect()) == [(1, 10), (2, 25), (3, None), (4, 40), (5, 50)]
    # Applying the same increment again changes nothing.
    again = changes.upsert(target2, inc2, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in target2.collect())
    assert changes.increment(day2, target2, ["k"], ["v"]).count() == 0

    h1 = changes.extend_history(None, target1, ["k"], ["v"], D1)
    h2 = changes.extend_history(h1, target2, ["k"], ["v"], D2)
    got = sorted((r["k"], r["v"], r["valid_from"], r["valid_to"]) for r in h2.collect())
    assert got == [
        (1, 10, D1, None),
        (2, 20, D1, D2),
        (2, 25, D2, None),
        (3, None, D1, None),
        (4, 40, D2, None),
        (5, 50, D1, None),
    ]
    rerun = changes.extend_history(h2, target2, ["k"], ["v"], D2)
    assert sorted(tuple(r) for r in rerun.collect()) == sorted(tuple(r) for r in h2.collect())


def test_rebuild_equals_daily_and_audit_is_clean(spark):
    daily = spark.createDataFrame(
        [(1, "a", D1), (1, "a", D2), (1, "b", dt.date(2026, 9, 3)), (1, "a", dt.date(2026, 9, 4)),
         (2, None, D1), (2, None, D2)],
        "k int, v string, d date",
    )
    hist = changes.rebuild_history(daily, ["k"], ["v"], "d")
    got = sorted((r["k"], r["v"], r["valid_from"], r["valid_to"]) for r in hist.collect())
    assert got == [
        (1, "a", D1, dt.date(2026, 9, 3)),
        (1, "a", dt.date(2026, 9, 4), None),
        (1, "b", dt.date(2026, 9, 3), dt.date(2026, 9, 4)),
        (2, None, D1, None),
    ]
    audit = {r["rule"]: (r["violations"], r["customers"]) for r in changes.audit_history(hist, ["k"]).collect()}
    assert audit == {"overlap": (0, 0), "gap": (0, 0), "reversed": (0, 0), "current_count": (0, 0)}


def test_audit_finds_every_defect(spark):
    # Made-up broken history: overlapping, gapped, reversed and doubly-open versions.
    rows = [
        (1, D1, dt.date(2026, 9, 5)), (1, dt.date(2026, 9, 3), None),
        (2, D1, D2), (2, dt.date(2026, 9, 4), None),
        (3, dt.date(2026, 9, 5), dt.date(2026, 9, 5)),
        (4, D1, None), (4, D2, None),
    ]
    hist = spark.createDataFrame(rows, "k int, valid_from date, valid_to date")
    audit = {r["rule"]: (r["violations"], r["customers"]) for r in changes.audit_history(hist, ["k"]).collect()}
    assert audit["overlap"] == (2, 2)
    assert audit["gap"][0] >= 2
    assert audit["reversed"] == (1, 1)
    assert audit["current_count"] == (2, 2)


def test_snapshot_and_as_of_attach(spark):
    hist = spark.createDataFrame(
        [(1, "x", D1, D2), (1, "y", D2, None), (2, "z", dt.date(2026, 9, 10), None)],
        "k int, v string, valid_from date, valid_to date",
    )
    snap = {r["k"]: r["v"] for r in changes.snapshot_as_of(hist, D1).collect()}
    assert snap == {1: "x"}
    facts = spark.createDataFrame([(10, 1, D1), (11, 1, D2), (12, 2, D1), (13, None, D1)], "id int, k int, d date")
    out = {r["id"]: r["v"] for r in changes.attach_as_of(facts, hist, ["k"], "d", ["v"]).collect()}
    assert out == {10: "x", 11: "y", 12: None, 13: None}


def test_increment_carries_target_columns(spark):
    target = spark.createDataFrame([(1, 10, D1), (2, 20, D1)], "k int, v int, d date")
    staged = spark.createDataFrame([(1, 10, D2), (2, 21, D2), (3, 30, D2)], "k int, v int, d date")
    inc = changes.increment(staged, target, ["k"], ["v"], carry={"d": "target_d"})
    assert inc.columns == ["k", "v", "d", "op", "target_d"]
    assert sorted(tuple(r) for r in inc.collect()) == [(2, 21, D2, "U", D1), (3, 30, D2, "I", None)]
    first = changes.increment(staged, None, ["k"], ["v"], carry={"d": "target_d"})
    assert dict(first.dtypes)["target_d"] == "date"
    assert {r["target_d"] for r in first.collect()} == {None}


def test_open_versions_extension_equals_full_extension(spark):
    d1, d2, d3 = dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 3)
    # Made-up history: key 1 closed once and open, key 2 open with a NULL attribute,
    # key 3 open but absent from the current rows; key 4 is new.
    hist = spark.createDataFrame(
        [(1, "a", d1, d2), (1, "b", d2, None), (2, None, d1, None), (3, "c", d1, None)],
        "k int, v string, valid_from date, valid_to date",
    )
    cur = spark.createDataFrame([(1, "b2"), (2, None), (4, "d")], "k int, v string")
    full = sorted(tuple(r) for r in changes.extend_history(hist, cur, ["k"], ["v"], d3).collect())
    open_v = hist.where("valid_to IS NULL")
    part = changes.extend_open_versions(open_v, cur, ["k"], ["v"], d3).select("k", "v", "valid_from", "valid_to")
    closed = hist.where("valid_to IS NOT NULL")
    assert sorted(tuple(r) for r in part.unionByName(closed).collect()) == full
    assert (1, "b", d2, d3) in full and (1, "b2", d3, None) in full and (4, "d", d3, None) in full

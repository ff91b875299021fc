"""Operators checked against brute-force Python on rows built here."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.operators import asof, graph
from martforge.operators.versions import latest_per_key, latest_per_key_in_place, latest_unique_per_key


def test_latest_per_key_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 2, 3, None]), rnd.randint(0, 5), rnd.randint(0, 3), rnd.random()) for _ in range(300)]
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "k int, a int, b int, v double")
    got = {r["k"]: (r["a"], r["b"], r["v"]) for r in latest_per_key(df, ["k"], ["a", "b", "v"], ["a", "b", "v"]).collect()}
    want = {}
    for k, a, b, v in rows:
        if k is not None and (k not in want or (a, b, v) > want[k]):
            want[k] = (a, b, v)
    assert got == want


def test_latest_unique_sets_conflicts_aside(spark):
    t = dt.datetime(2026, 9, 1)
    rows = [(1, t, "a"), (1, t, "a"), (2, t, "a"), (2, t, "b"), (3, t, "x"), (3, t + dt.timedelta(hours=1), "y")]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v string")
    good, bad = latest_unique_per_key(df, ["k"], "ts", ["v"])
    assert {r["k"]: r["v"] for r in good.collect()} == {1: "a", 3: "y"}
    assert [r["k"] for r in bad.collect()] == [2]


def test_running_total_splits_hot_account(spark):
    from martforge.plans.reports import account_running_total

    rnd = random.Random(3)
    feed_rows = []
    for i in range(400):
        acct = 1 if i % 3 else rnd.randint(2, 6)  # account 1 is hot
        ts = dt.datetime(2026, 9, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        feed_rows.append((i, acct, ts, Decimal(rnd.randint(-500, 500)) / 10, "SETTLED", dt.date(2026, 9, 6), "f", i,
                          dt.datetime(2026, 9, 6)))
    schema = ("transaction_id bigint, account_id bigint, txn_ts timestamp_ntz, amount decimal(18,2), status string, "
              "load_date date, source_file string, line_no int, ingested_at timestamp_ntz")
    feed = spark.createDataFrame(feed_rows, schema)
    got = {r["transaction_id"]: (r["seq"], r["running_amount"]) for r in account_running_total(feed).collect()}
    want = {}
    for acct in {r[1] for r in feed_rows}:
        mine = sorted((r for r in feed_rows if r[1] == acct), key=lambda r: (r[2], r[0]))
        total = Decimal(0)
        for n, r in enumerate(mine, 1):
            total += r[3]
            want[r[0]] = (n, total)
    assert got == want


def test_asof_lookup_brute_force(spark):
    rates = [("EUR", dt.date(2026, 9, d), Decimal(d)) for d in (1, 2, 5, 9)] + [("USD", dt.date(2026, 9, 3), Decimal(7))]
    ref = spark.createDataFrame(rates, "cur string, rate_date date, rate decimal(18,6)")
    facts_rows = [(i, c, dt.date(2026, 8, 30) + dt.timedelta(days=i % 14)) for i, c in
                  enumerate(["EUR", "USD", None, "GBP"] * 10)]
    facts = spark.createDataFrame(facts_rows, "id int, cur string, d date")
    out = {r["id"]: (r["rate_date"], r["rate"]) for r in asof.asof_lookup(facts, "cur", "d", ref, "cur", "rate_date", ["rate"]).collect()}
    for i, c, d in facts_rows:
        cands = [(rd, r) for cc, rd, r in rates if cc == c and rd <= d]
        assert out[i] == (max(cands) if cands else (None, None)), (i, c, d)


def test_components_cross_a_long_path_in_few_rounds(spark):
    import random

    # A path of 300 nodes with shuffled ids plus a separate pair: label
    # propagation would need about 300 rounds, the star steps far fewer.
    ids = list(range(1, 301))
    random.Random(7).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(1000, 1001)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: (r["component_id"], r["component_size"])
           for r in graph.connected_components(df, max_rounds=30).collect()}
    want = {n: (1, 300) for n in ids} | {1000: (1000, 2), 1001: (1000, 2)}
    assert got == want


def test_components_random_graphs_match_union_find(spark):
    import random

    rng = random.Random(11)
    for n_nodes, n_edges in ((40, 30), (120, 100), (200, 260)):
        edges = [(rng.randint(1, n_nodes), rng.randint(1, n_nodes)) for _ in range(n_edges)]
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for a, b in edges:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        members = {}
        for n in {x for e in edges for x in e}:
            members.setdefault(find(n), []).append(n)
        want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
        df = spark.createDataFrame(edges, "src bigint, dst bigint")
        got = {r["node"]: (r["component_id"], r["component_size"]) for r in graph.connected_components(df).collect()}
        assert got == want


def test_components_brute_force(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (3, 10), (None, 11)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: (r["component_id"], r["component_size"]) for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            parent[find(a)] = find(b)
    comps = {}
    for n in [x for e in edges for x in e if x is not None]:
        comps.setdefault(find(n), set()).add(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    assert got == want


def test_pagerank_power_iteration(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 1, 2), (4, 1, 1), (1, 5, 1)]  # 5 has no out-edges
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df, tol=1e-12).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - 0.85) / n + 0.85 * (contrib + dangling / n)
    assert sum(got.values()) == pytest.approx(1.0)
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], abs=1e-9)


def test_csv_deliveries_round_trip(spark, scratch):
    from martforge.sources.delivered_files import CSV_OPTIONS, read_delivered_csv

    # Made-up delivery lines for the test: commas, quotes, new lines, empty vs NULL text, NaN.
    rows = [
        (1, 'a, "quoted" text', 1.5, dt.datetime(2026, 9, 1, 1, 2, 3, 456789)),
        (2, "", float("nan"), None),
        (3, None, None, dt.datetime(2026, 9, 2)),
        (4, "line one\nline two", -0.0, dt.datetime(2026, 9, 3)),
        (5, "  padded  ", 1e-7, dt.datetime(2026, 9, 4)),
        (6, "Ünïcödé ✓", 2.0, dt.datetime(2026, 9, 5)),
    ]
    schema = "id bigint, text string, x double, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    out = f"{scratch}/csv"
    df.write.options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(out)
    with open(f"{out}/bad.csv", "w") as f:
        f.write("id,text,x,ts\nnot-a-number,x,1.0,2026-09-01T00:00:00\n")
    good, bad = read_delivered_csv(spark, out, df.schema)
    got = sorted(good.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in got] == [1, 2, 3, 4, 5, 6]
    assert got[0]["text"] == 'a, "quoted" text' and got[0]["ts"] == rows[0][3]
    assert got[1]["text"] == "" and got[1]["x"] != got[1]["x"]
    assert got[2]["text"] is None
    assert got[3]["text"] == "line one\nline two"
    assert got[4]["text"] == "  padded  " and got[4]["x"] == 1e-7
    assert got[5]["text"] == "Ünïcödé ✓"
    assert len(bad.collect()) == 1


def test_spec_runs_in_fixed_order_and_stops_at_a_failed_gate(spark):
    from martforge.plans import spec

    spark.createDataFrame([(1, "a"), (None, "b")], "id int, v string").createOrReplaceTempView("spec_src")
    text = """
pipeline:
  stages:
    stage_check_stg:
      params: {table_schema: spec_t, table_name: stg, checks: {null_keys: {columns: [id]}}, critical_checks: [null_keys]}
    stage_preload:
      params: {query: "SELECT * FROM ${src}", query_mapping: "src:spec_src", table_schema: spec_t, table_name: pre}
    stage_calc_stg:
      params: {query: "SELECT * FROM spec_t.pre", table_schema: spec_t, table_name: stg, partition_by: none}
    stage_MTP:
      params: {query: "SELECT * FROM spec_t.stg", table_schema: spec_t, table_name: target}
    some_other_stage:
      params: {}
"""
    out = [tuple(r) for r in spec.run_spec(spark, text).select("stage", "status").collect()]
    assert out == [("stage_preload", "SUCCESS"), ("stage_calc_stg", "SUCCESS"),
                   ("stage_check_stg", "FAILED"), ("stage_MTP", "SKIPPED")]
    assert not spark.catalog.tableExists("spec_t.target")
    bad = {"pipeline": {"stages": {"stage_preload": {"params": {"query": "DROP TABLE spec_t.pre",
                                                                "table_schema": "spec_t", "table_name": "x"}}}}}
    row = spec.run_spec(spark, bad).first()
    assert row["status"] == "FAILED" and spark.catalog.tableExists("spec_t.pre")
    dup = {"pipeline": {"stages": {
        "stage_preload": {"params": {"query": "SELECT 1", "table_schema": "s", "table_name": "t"}},
        "stage_calc_stg": {"params": {"query": "SELECT 1", "table_schema": "s", "table_name": "t"}}}}}
    with pytest.raises(ValueError):
        spec.run_spec(spark, dup)


def test_latest_in_place_equals_the_aggregate(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice([1, 2, 3, None]), rnd.choice([0, 1, None]), rnd.choice([None, 0.0, float("nan"), 2.0])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k int, a int, v double")
    want = latest_per_key(df, ["k"], ["a"], ["a", "v"]).collect()
    got = latest_per_key_in_place(df.repartition("k"), ["k"], ["a"], ["a", "v"]).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) == 3


def test_transactions_are_staged_with_one_shuffle(spark):
    from martforge.plans.transactions import stage_rows

    lines = spark.createDataFrame(
        [], "transaction_id bigint, account_id bigint, customer_id bigint, merchant_id bigint, counterparty_account_id bigint, "
        "txn_ts timestamp_ntz, txn_type string, amount decimal(18,2), currency string, fee double, status string, channel string, "
        "description string, load_date date, source_file string, line_no int, ingested_at timestamp_ntz")
    lines = lines.unionByName(lines.sparkSession.range(5).selectExpr(
        *[f"CAST({'id' if f.name == 'transaction_id' else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in lines.schema])
        .withColumn("load_date", F.current_date()))
    plan = stage_rows(lines, 4)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan


def test_column_profile_counts_values_not_rows(spark):
    from martforge.plans.audits import column_profile

    rows = [(1, "a", 0.0), (1, "A", -0.0), (None, "NaN", float("nan")), (2, None, float("nan")), (3, "a", None)]
    df = spark.createDataFrame(rows, "i int, s string, d double")
    profile = column_profile(df)
    assert {tuple(r) for r in profile.collect()} == {("i", 1, 4, 3, 0), ("s", 1, 4, 3, 0), ("d", 1, 4, 2, 2)}
    assert {tuple(r) for r in column_profile(df.limit(0)).collect()} == {(c, 0, 0, 0, 0) for c in "isd"}
    # One row for each column's distinct count would hold every column.
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()

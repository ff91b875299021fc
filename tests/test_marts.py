"""The daily marts on a small made-up feed: chain, backfill, rerun, gates, restart."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.operators.versions import TXN_COLUMNS
from martforge.plans.customers import CustomersMart, rebuild_history, HISTORY_COLUMNS
from martforge.plans.transactions import TransactionsMart

FEED_SCHEMA = (
    "transaction_id bigint, account_id bigint, customer_id bigint, merchant_id bigint, "
    "counterparty_account_id bigint, txn_ts timestamp_ntz, txn_type string, amount decimal(18,2), "
    "currency string, fee double, status string, channel string, description string, load_date date, "
    "source_file string, line_no int, ingested_at timestamp_ntz"
)
RULES_SCHEMA = (
    "rule_id bigint, mart string, table_name string, check_name string, columns array<string>, "
    "threshold double, min_value double, max_value double, sum_value double, critical boolean"
)


def day(n):
    return dt.date(2026, 9, n)


def ts(n, h=10):
    return dt.datetime(2026, 9, n, h, 0, 0)


def line(tid, d, amount, status="AUTHORIZED", n=1, fee=None, ttype="PURCHASE", cur="eur ", acct=7, cust=70):
    f = f"f{d.day:02d}.csv"
    return (tid, acct, cust, 5, None, ts(1), ttype, None if amount is None else Decimal(amount), cur, fee,
            status, "POS", "shop", d, f, n, dt.datetime(2026, 9, d.day, 23))


@pytest.fixture
def feed(spark):
    # Made-up deliveries over four days with repeats, NULL keys, NaN fees and changes back and forth.
    rows = [
        line(1, day(1), "10.00", n=1), line(1, day(1), "10.00", n=1),  # exact repeat
        line(2, day(1), "20.00", n=2, fee=float("nan")),
        line(None, day(1), "5.00", n=3),
        line(1, day(2), "10.00", "SETTLED", n=1), line(3, day(2), "30.00", n=2, ttype=" refund"),
        line(2, day(2), "20.00", n=3, fee=float("nan")),  # unchanged (NaN equals NaN)
        line(1, day(3), "10.00", "SETTLED", n=1), line(1, day(3), "12.00", "SETTLED", n=2),  # later line wins
        line(4, day(3), None, n=3, cur=None),
        line(1, day(4), "10.00", "SETTLED", n=1),  # changes back
        line(None, day(4), "1.00", n=2),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture
def rules(spark):
    rows = [
        (1, "transactions", "stg.transactions", "null_keys", ["transaction_id"], None, None, None, None, True),
        (2, "transactions", "stg.transactions", "null_percentage", ["channel"], 1.0, None, None, None, False),
        (3, "transactions", "inc.transactions", "null_keys", ["transaction_id"], None, None, None, None, True),
        (4, "transactions", "dm.transactions", "null_keys", ["transaction_id"], None, None, None, None, True),
    ]
    return spark.createDataFrame(rows, RULES_SCHEMA)


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.select(*TXN_COLUMNS).collect()), key=repr)


def test_daily_chain_matches_backfill(spark, feed, rules):
    m = TransactionsMart(spark, feed, rules, prefix="tm1", source_id="t1", buckets=4)
    outcomes = m.run(m.load_dates())
    assert all(o.ok for o in outcomes)
    target = {r["transaction_id"]: r for r in spark.table(m.target_table).collect()}
    assert sorted(target) == [1, 2, 3, 4]
    assert target[1]["amount"] == Decimal("10.00") and target[1]["load_date"] == day(4)
    assert target[2]["load_date"] == day(1)
    assert target[3]["txn_type"] == "REFUND"
    assert target[1]["currency"] == "EUR"
    b = TransactionsMart(spark, feed, rules, prefix="tm2", source_id="t1", buckets=4)
    b.backfill(day(4))
    assert _rows(spark.table(b.target_table)) == _rows(spark.table(m.target_table))
    # Every stage of every date is recorded; a second run does nothing.
    done = m.finished_by_date()
    assert all(set(m.stages) <= done[d] for d in m.load_dates())
    again = m.run(m.load_dates())
    assert all(not o.ran for o in again)
    # The quarantine keeps the NULL-key lines of each date.
    assert spark.table(m.quarantine_table).count() == 2


def test_one_pass_load_leaves_what_the_daily_chain_leaves(spark, feed, rules):
    extra = {
        "stg.transactions": [quality.numeric("amount", max=29, critical=True, rule_id=98)],  # stops the second date
        "inc.transactions": [quality.numeric("amount", min=11, rule_id=97)],
        "dm.transactions": [quality.numeric("amount", min=11, max=15, rule_id=96)],  # extremes come and go
    }
    chain = TransactionsMart(spark, feed, rules, prefix="op1", source_id="o", buckets=4, extra_rules=extra)
    chain.run(chain.load_dates())
    once = TransactionsMart(spark, feed, rules, prefix="op2", source_id="o", buckets=4, extra_rules=extra)
    once.backfill(day(3), keep_reports=True)
    once.run(once.load_dates())

    def left(m):
        reports = spark.table(m.reports).select("load_date", "gate", *quality.REPORT_COLUMNS).collect()
        log = spark.table(m.log.table).where("stage != 'backfill'").select("load_date", "stage", "status", "rows_written", "counts")
        bad = spark.table(m.quarantine_table).select("load_date", "source_file", "line_no").collect()
        return [sorted(map(repr, map(tuple, rows))) for rows in (reports, log.collect(), bad)] + [_rows(spark.table(m.target_table))]

    assert chain.stopped_by_date() == {day(2): "stage_check_stg"}
    for a, b in zip(left(chain), left(once)):
        assert a == b


def test_missed_dates_load_together_as_one_by_one(spark, feed, rules, monkeypatch):
    extra = {
        "stg.transactions": [quality.numeric("amount", max=29, critical=True, rule_id=98)],  # stops the second date
        "dm.transactions": [quality.numeric("amount", min=11, max=15, rule_id=96)],  # extremes come and go
    }
    chain = TransactionsMart(spark, feed, rules, prefix="cu1", source_id="c", buckets=4, extra_rules=extra)
    chain.run(chain.load_dates())
    late = TransactionsMart(spark, feed, rules, prefix="cu2", source_id="c", buckets=4, extra_rules=extra)
    late.run([day(1)])
    with monkeypatch.context() as patch:
        patch.setattr(TransactionsMart, "run_day", None)  # no date runs through the chain alone
        late.catch_up([day(2), day(3), day(4)])

    def left(m):
        reports = spark.table(m.reports).select("load_date", "gate", *quality.REPORT_COLUMNS).collect()
        log = spark.table(m.log.table).where("status <> 'STARTED'").select("load_date", "stage", "status", "rows_written", "counts")
        bad = spark.table(m.quarantine_table).select("load_date", "source_file", "line_no").collect()
        return [sorted(map(repr, map(tuple, rows))) for rows in (reports, log.collect(), bad)] + [_rows(spark.table(m.target_table))]

    assert late.stopped_by_date() == {day(2): "stage_check_stg"}
    for a, b in zip(left(chain), left(late)):
        assert a == b
    late.catch_up([day(2), day(3), day(4)])
    assert _rows(spark.table(late.target_table)) == _rows(spark.table(chain.target_table))


def test_rerun_of_a_finished_day_changes_nothing(spark, feed, rules):
    m = TransactionsMart(spark, feed, rules, prefix="tm3", source_id="t3", buckets=4)
    m.run(m.load_dates())
    before = _rows(spark.table(m.target_table))
    m.run_day(day(4), force=True)
    assert _rows(spark.table(m.target_table)) == before
    for stage in m.stages:
        m.run_stage(stage, day(4))
        assert _rows(spark.table(m.target_table)) == before, stage


def test_critical_gate_failure_keeps_target(spark, feed, rules):
    base = TransactionsMart(spark, feed, rules, prefix="tm4", source_id="t4", buckets=4)
    base.backfill(day(2))
    before = _rows(spark.table(base.target_table))
    extra = {"stg.transactions": [quality.numeric("amount", max=11, critical=True, rule_id=99)]}
    m = TransactionsMart(spark, feed, rules, prefix="tm4", source_id="t4", buckets=4, extra_rules=extra)
    out = m.run_day(day(3))
    assert out.failed_gate == "stage_check_stg"
    assert _rows(spark.table(m.target_table)) == before
    report = m.gate_report(day(3), "stage_check_stg").collect()
    assert {r["rule_id"] for r in report} == {1, 2, 99}  # every rule is reported


def test_restart_makes_a_stopped_move_again(spark, feed, rules):
    full = TransactionsMart(spark, feed, rules, prefix="tm5", source_id="t5", buckets=4)
    full.run(full.load_dates())
    m = TransactionsMart(spark, feed, rules, prefix="tm6", source_id="t6", buckets=4)
    m.run([day(1), day(2)])
    m.run_day(day(3), stop_before="stage_MTP")
    before = _rows(spark.table(m.target_table))
    m.write_move(day(3))  # stops before the new content is shown
    assert _rows(spark.table(m.target_table)) == before
    m.run(m.load_dates())
    assert _rows(spark.table(m.target_table)) == _rows(spark.table(full.target_table))


def test_unknown_stage_is_rejected(spark, feed, rules):
    from martforge.plans.stages import UnknownStage, canonical_stage

    assert canonical_stage("stage_mtp") == "stage_MTP"
    assert canonical_stage("stage_final_check") == "final_check"
    with pytest.raises(UnknownStage):
        canonical_stage("stage_nope")


EXTRACT_SCHEMA = (
    "customer_id bigint, extract_date date, full_name string, age int, email string, city string, "
    "segment string, status string, credit_limit decimal(18,2), updated_at timestamp_ntz"
)


def test_customer_chain_matches_rebuild(spark):
    def row(cid, d, name, upd, age=30):
        return (cid, day(d), name, age, None, "Köln", "RETAIL", "ACTIVE", Decimal("1.00"), ts(d, upd))

    # Made-up extracts: a re-sent unchanged customer, a change and back, and a tie that is set aside.
    rows = [
        row(1, 1, "Ann", 1), row(2, 1, "Bob", 1),
        row(1, 2, "Ann", 5), row(2, 2, "Bob  ", 2),
        row(2, 3, "Bob", 3), row(3, 3, "Cy", 1), row(3, 3, "Cy", 1),
        row(1, 4, "Anna", 4), row(1, 4, "Ann", 4), row(3, 4, "Cyd", 2),
    ]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    m = CustomersMart(spark, extract, None, prefix="cm1", source_id="c1", buckets=4)
    m.run(m.load_dates())
    daily = sorted(tuple(r) for r in spark.table(m.hist_table).select(*HISTORY_COLUMNS).collect())
    rebuilt = sorted(tuple(r) for r in rebuild_history(extract).collect())
    assert daily == rebuilt
    names = [(r[0], r[1], r[8]) for r in rebuilt]
    assert (1, "Ann", day(1)) in names and not any(n[1] == "Anna" for n in names)
    assert (2, "Bob  ", day(2)) in names and (2, "Bob", day(3)) in names
    b = CustomersMart(spark, extract, None, prefix="cm2", source_id="c1", buckets=4)
    b.backfill(day(4))
    assert sorted(tuple(r) for r in spark.table(b.hist_table).select(*HISTORY_COLUMNS).collect()) == daily
    cols = ["customer_id", "full_name", "updated_at", "extract_date"]
    assert sorted(tuple(r) for r in spark.table(b.target_table).select(*cols).collect()) == sorted(
        tuple(r) for r in spark.table(m.target_table).select(*cols).collect()
    )
    with pytest.raises(ValueError):
        m.stage_hist(day(2))


def test_one_pass_customers_load_leaves_the_daily_reports(spark):
    def row(cid, d, name, age, upd=1):
        return (cid, day(d), name, age, None, "Ulm", "RETAIL", "ACTIVE", Decimal("1.00"), ts(d, upd))

    # Made-up extracts: versions open and close, one date changes nothing, one customer ties and is set aside.
    rows = [row(1, 1, "A", 20), row(2, 1, "B", None), row(1, 2, "A", 20), row(2, 2, "B", None),
            row(1, 3, "A", 22), row(2, 3, "B", 40), row(2, 3, "Bo", 40), row(1, 4, "A", 20), row(2, 4, "B", 41)]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    extra = {"stg.customers": [quality.null_keys(["customer_id"], critical=True, rule_id=1)],
             "inc.customers": [quality.numeric("age", min=21, rule_id=2)],
             "hist.customers": [quality.null_percentage(["valid_to", "age"], threshold=50.0, rule_id=3),
                                quality.numeric("age", max=40, rule_id=4)]}
    left = []
    for prefix, first in (("oc1", 0), ("oc2", 3)):
        m = CustomersMart(spark, extract, None, prefix=prefix, source_id="o", buckets=4, extra_rules=extra)
        if first:
            m.backfill(day(first), keep_reports=True)
        m.run(m.load_dates())
        log = spark.table(m.log.table).where("stage != 'backfill'").select("load_date", "stage", "status", "counts")
        frames = [spark.table(m.reports).select("load_date", "gate", *quality.REPORT_COLUMNS), log,
                  spark.table(m.quarantine_table).select("customer_id", "extract_date"),
                  spark.table(m.hist_table).select(*HISTORY_COLUMNS)]
        left.append([sorted(map(repr, map(tuple, f.collect()))) for f in frames])
    for a, b in zip(*left):
        assert a == b


def test_history_gate_from_kept_metrics_equals_a_full_scan(spark):
    def row(cid, d, name, age):
        return (cid, day(d), name, age, None, "Ulm", "RETAIL", "ACTIVE", Decimal("1.00"), ts(d))

    # Made-up extracts: ages change over the days, one is NULL, so several partitions carry metrics.
    rows = [
        row(1, 1, "A", 20), row(2, 1, "B", None), row(3, 1, "C", 70),
        row(1, 2, "A", 21), row(2, 2, "B", 40), row(3, 2, "C", 70),
        row(1, 3, "A", 22), row(2, 3, "B", 40), row(3, 3, "C", 71),
    ]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    extra = {"hist.customers": [quality.null_keys(["customer_id", "valid_from"], critical=True, rule_id=1),
                                quality.null_percentage(["age"], threshold=5.0, rule_id=2),
                                quality.numeric("age", min=21, max=70, sum=300, rule_id=3)]}
    m = CustomersMart(spark, extract, None, prefix="cm5", source_id="c5", buckets=4, extra_rules=extra)
    outcomes = m.run(m.load_dates())
    assert all(o.ok for o in outcomes)
    hist = spark.table(m.hist_table).select(*HISTORY_COLUMNS)
    rules_ = m.rules_for("hist.customers")
    full = sorted(tuple(r) for r in quality.evaluate(hist, rules_).collect())
    kept = m.history_metrics().metrics()
    # One metrics row for the open versions and one for each closing day.
    assert kept.count() == len({r["valid_to"] for r in hist.collect()})
    assert sorted(tuple(r) for r in m.gate_report(day(3), "final_check").collect()) == full
    # Day 2's gate, from metrics of what that day rewrote, equals a scan of that day's history.
    hist2 = rebuild_history(extract.where(f"extract_date <= DATE'{day(2)}'"))
    assert sorted(tuple(r) for r in m.gate_report(day(2), "final_check").collect()) == sorted(
        tuple(r) for r in quality.evaluate(hist2, rules_).collect()
    )
    # A whole rewrite of the history is measured anew.
    m.versions.replace(hist.where("customer_id <> 3"))
    rest = spark.table(m.hist_table).select(*HISTORY_COLUMNS)
    assert sorted(map(tuple, m.history_metrics().report().collect())) == sorted(map(tuple, quality.evaluate(rest, rules_).collect()))


def test_history_day_rewrites_only_open_and_closing_versions(spark):
    def row(cid, d, name):
        return (cid, day(d), name, 30, None, "Ulm", "RETAIL", "ACTIVE", Decimal("1.00"), ts(d))

    # Made-up extracts: customer 1 changes on days 2 and 4, customer 2 on day 3, customer 3 never.
    rows = [
        row(1, 1, "A"), row(2, 1, "B"), row(3, 1, "C"),
        row(1, 2, "A2"), row(2, 2, "B"), row(3, 2, "C"),
        row(1, 3, "A2"), row(2, 3, "B3"), row(3, 3, "C"),
        row(1, 4, "A4"), row(2, 4, "B3"), row(3, 4, "C"),
    ]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    m = CustomersMart(spark, extract, None, prefix="cm3", source_id="c3", buckets=4)
    m.run([day(1), day(2), day(3)])

    def files():
        found = {}
        for valid_to, path in m.versions.rows().select("valid_to", F.input_file_name()).distinct().collect():
            found.setdefault(valid_to, set()).add(path)
        return found

    before = files()
    m.run_day(day(4))
    after = files()
    # Versions closed on earlier days keep their files; day 4 closes customer 1's version.
    assert after[day(2)] == before[day(2)] and after[day(3)] == before[day(3)]
    assert day(4) in after and day(4) not in before
    expected = sorted(tuple(r) for r in rebuild_history(extract).collect())
    hist = lambda: sorted(tuple(r) for r in spark.table(m.hist_table).select(*HISTORY_COLUMNS).collect())
    assert hist() == expected

    # A rerun of the last day changes nothing, and keeps that day's closed versions.
    m.stage_hist(day(4))
    assert hist() == expected

    # A stop before the new content is shown: the next run makes it again.
    n = CustomersMart(spark, extract, None, prefix="cm4", source_id="c4", buckets=4)
    n.run([day(1), day(2), day(3)])
    n.run_day(day(4), stop_before="stage_hist")
    n.versions.write(n.history().limit(1), [None, day(4)])
    n.run_day(day(4))
    assert sorted(tuple(r) for r in spark.table(n.hist_table).select(*HISTORY_COLUMNS).collect()) == expected


def test_corrected_rerun_replaces_the_versions_of_its_date(spark):
    def row(cid, d, name):
        return (cid, day(d), name, 30, None, "Ulm", "RETAIL", "ACTIVE", Decimal("1.00"), ts(d))

    # Made-up extracts; day 2 is delivered again with other names.
    def load(second):
        extract = spark.createDataFrame([row(1, 1, "A"), row(2, 1, "B"), *second], EXTRACT_SCHEMA)
        return CustomersMart(spark, extract, None, prefix="cm7", source_id="c7", buckets=4), extract

    m, _ = load([row(1, 2, "A2"), row(2, 2, "B2"), row(3, 2, "C")])
    m.run(m.load_dates())
    corrected, extract = load([row(1, 2, "A3"), row(2, 2, "B"), row(3, 2, "C3")])
    assert corrected.run_day(day(2), force=True).ok
    got = sorted(map(tuple, corrected.history().collect()))
    assert got == sorted(map(tuple, rebuild_history(extract).collect()))


def test_move_rewrites_only_touched_dates(spark, feed, rules):
    m = TransactionsMart(spark, feed, rules, prefix="tm7", source_id="t7", buckets=4)
    m.run([day(1), day(2)])

    def files():
        found = {}
        for load_date, path in m.versions.rows().select("load_date", F.input_file_name()).distinct().collect():
            found.setdefault(load_date, set()).add(path)
        return found

    before = files()
    # Day 3 changes transaction 1 (its row is in day 2's files) and adds transaction 4.
    m.run_day(day(3))
    after = files()
    assert after[day(1)] == before[day(1)] and not after[day(2)] & before[day(2)]
    assert day(3) in after
    moved = {r["transaction_id"]: r["load_date"] for r in spark.table(m.target_table).collect()}
    assert moved == {1: day(3), 2: day(1), 3: day(2), 4: day(3)}


def test_final_gate_from_kept_metrics_equals_a_full_scan(spark, feed, rules):
    from martforge.operators import quality

    m = TransactionsMart(spark, feed, rules, prefix="tm8", source_id="t8", buckets=4,
                         extra_rules={"dm.transactions": [quality.numeric("amount", min=0, max=11, sum=100, rule_id=98)]})
    outcomes = m.run(m.load_dates())
    assert all(o.ok for o in outcomes)
    target = spark.table(m.target_table).select(*TXN_COLUMNS)
    rules_ = m.rules_for("dm.transactions")
    full = sorted(tuple(r) for r in quality.evaluate(target, rules_).collect())
    kept = m.metrics().metrics()
    assert kept.count() == len({r["load_date"] for r in target.collect()})
    assert sorted(tuple(r) for r in quality.report_of_parts(kept, target.schema, rules_).collect()) == full
    gated = m.gate_report(day(4), "final_check").collect()
    assert sorted(tuple(r) for r in gated) == full


def test_history_in_another_layout_is_converted_once(spark):
    from martforge.operators import tables

    def row(cid, d, name):
        return (cid, day(d), name, 30, None, "Ulm", "RETAIL", "ACTIVE", Decimal("1.00"), ts(d))

    # Made-up extracts: customer 1 changes on day 2, customer 2 appears on day 2.
    rows = [row(1, 1, "A"), row(1, 2, "A2"), row(2, 2, "B")]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    m = CustomersMart(spark, extract, None, prefix="cm6", source_id="c6", buckets=4)
    m.run([day(1)])
    # Store day 1's history unpartitioned, as an older layout would have.
    hist = spark.table(m.hist_table).select(*HISTORY_COLUMNS)
    tables.write_table(hist, m.hist_table + "_old")
    tables.write_table(spark.table(m.hist_table + "_old"), m.hist_table,
                       tables.Layout(bucket_by=("customer_id",), num_buckets=4))
    assert tables.table_type(spark, m.hist_table) == "MANAGED"
    m.run_day(day(2))
    assert m.versions.parts() == {"", "2026-09-02"}
    got = sorted(tuple(r) for r in spark.table(m.hist_table).select(*HISTORY_COLUMNS).collect())
    assert got == sorted(tuple(r) for r in rebuild_history(extract).collect())


def test_specifications_load_every_mart(spark, data_dir):
    from martforge.operators.versions import current_versions
    from martforge.plans import customers, jobs
    from martforge.sources.tables import read_table

    folder = f"{data_dir}/sf0.001"
    rows = jobs.mart_load(spark, folder).collect()
    assert {r.mart for r in rows} == {"accounts", "customers", "transactions"}
    assert [r for r in rows if r.status != "SUCCESS" and r.mart != "accounts"] == []
    columns = ["transaction_id", "amount", "status", "load_date"]
    want = current_versions(read_table(spark, folder, "txn_feed"), columns[1:]).select(columns)
    got = spark.table("spec_dm.transactions").select(columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    columns = ["customer_id", "full_name", "city", "segment", "status"]
    want = customers.rebuild_history(read_table(spark, folder, "customer_extract")).where("valid_to IS NULL").select(columns)
    got = spark.table("spec_dm.customers").select(columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_landing_every_date_does_not_shuffle_the_lines(spark, feed, rules, monkeypatch):
    from martforge.operators import tables

    landed, deal = [], tables.distribute

    def watch(df, layout):
        out = deal(df, layout)
        if layout.partition_by == ("load_date",):
            landed.append(out is df)
        return out

    monkeypatch.setattr(tables, "distribute", watch)
    m = TransactionsMart(spark, feed, rules, prefix="landed")
    m.backfill(m.load_dates()[-1])
    assert landed == [True]
    assert spark.table(m.preload_table).count() == feed.count()


def test_buckets_grow_with_the_lines_of_a_bulk_load(spark, feed, rules, monkeypatch):
    monkeypatch.setattr("martforge.plans.transactions.LINES_PER_BUCKET", 1)
    m = TransactionsMart(spark, feed, rules, prefix="grow", source_id="g")
    m.backfill(day(3))
    lines = feed.where(F.col("load_date") <= F.lit(day(3))).count()
    assert lines > 8 and m.versions.buckets() == lines
    # Later dates are loaded into the same buckets, whatever mart object loads them.
    later = TransactionsMart(spark, feed, rules, prefix="grow", source_id="g")
    assert later.buckets == lines
    assert later.run_day(day(4)).ok and later.versions.buckets() == lines
    fixed = TransactionsMart(spark, feed, rules, prefix="grow2", source_id="g", buckets=4)
    fixed.backfill(day(4))
    assert fixed.versions.buckets() == 4
    assert _rows(later.target()) == _rows(fixed.target())

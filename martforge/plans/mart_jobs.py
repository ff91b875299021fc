"""Jobs that load the transactions and customers marts.

* Whole loads bring a new mart's dates in by one pass and run later ones
  through the daily chain, in order.  They resume from the stage log, so
  running a finished load again is cheap and a stopped load picks up where it
  stopped.
* A single date's stage runs after the mart has been brought to the state
  the daily chain leaves after the previous date.  That state is built in one
  pass by the mart's ``backfill`` (equal to loading every earlier date, as
  the tests check), then the date's stages run for real.
* Reports about a load (gate report history, change summary) read the load's
  own stage log and gate report tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.operators.tables import table_exists
from martforge.operators.versions import TXN_COLUMNS
from martforge.plans import customers as cust_mod
from martforge.plans.daily import DailyMart
from martforge.plans.stages import GateFailed, _as_date, canonical_stage
from martforge.plans.transactions import TransactionsMart
from martforge.sources import templates
from martforge.sources.tables import read_table

TXN_DAY = "2026-10-01"
CUST_DAY = "2026-09-15"


def transactions_mart(spark: SparkSession, folder: str, prefix: str = "", **kw) -> TransactionsMart:
    return TransactionsMart(
        spark,
        read_table(spark, folder, "txn_feed"),
        read_table(spark, folder, "check_rules"),
        prefix=prefix,
        source_id=folder,
        **kw,
    )


def customers_mart(spark: SparkSession, folder: str, prefix: str = "", **kw) -> cust_mod.CustomersMart:
    return cust_mod.CustomersMart(
        spark,
        read_table(spark, folder, "customer_extract"),
        read_table(spark, folder, "check_rules"),
        prefix=prefix,
        source_id=folder,
        **kw,
    )


def _target(m: TransactionsMart) -> DataFrame:
    return m.spark.table(m.target_table).select(*TXN_COLUMNS)


def prepare_day(m: DailyMart, day, until: str | None = None):
    """Bring a mart to the end of the day before ``day``, then run ``day``'s stages."""
    d = _as_date(day)
    before = d - dt.timedelta(days=1)
    done = m.finished_by_date()
    if "backfill" not in done.get(before, set()):
        m.backfill(before)
        done = {}
    return m.run_day(d, done=done.get(d, set()), until=until)


# ------------------------------------------------------------- transactions


def load_all(m: DailyMart) -> DailyMart:
    """Bring every date of a mart's source into it.

    A mart without records takes all dates in one pass, which applies every
    stage to all of them at once and keeps their tables, reports and records;
    dates that come later run through the daily chain.  Should a gate stop that
    pass, all dates are loaded one by one.
    """
    dates = m.load_dates()
    if dates and not table_exists(m.spark, m.log.table):
        try:
            m.backfill(dates[-1], keep_reports=True)
        except GateFailed:
            m.reset()
    m.run(dates)
    return m


def txn_mart_load(spark, folder):
    """Load every load date of the feed; return the target."""
    return _target(load_all(transactions_mart(spark, folder)))


def _txn_day(spark, folder, until, day=TXN_DAY, **kw):
    m = transactions_mart(spark, folder, prefix="day", **kw)
    prepare_day(m, day, until)
    return m


def txn_preload(spark, folder, day=TXN_DAY):
    m = _txn_day(spark, folder, "stage_preload", day)
    from martforge.plans.transactions import FEED_COLUMNS

    return spark.table(m.preload_table).select(*FEED_COLUMNS)


def txn_calc_stg(spark, folder, day=TXN_DAY):
    m = _txn_day(spark, folder, "stage_calc_stg", day)
    return spark.table(m.stg_table).select(*TXN_COLUMNS)


def txn_check_stg(spark, folder, day=TXN_DAY):
    m = _txn_day(spark, folder, "stage_check_stg", day)
    return m.gate_report(day, "stage_check_stg")


def txn_calc_inc(spark, folder, day=TXN_DAY):
    m = _txn_day(spark, folder, "stage_calc_inc", day)
    return spark.table(m.inc_table).select(*TXN_COLUMNS, "op")


def txn_check_inc(spark, folder, day=TXN_DAY):
    m = _txn_day(spark, folder, "stage_check_inc", day)
    return m.gate_report(day, "stage_check_inc")


def txn_move_to_target(spark, folder, day=TXN_DAY):
    m = _txn_day(spark, folder, "stage_MTP", day)
    return _target(m)


def txn_final_check(spark, folder, day=TXN_DAY):
    m = _txn_day(spark, folder, "final_check", day)
    return m.gate_report(day, "final_check")


def txn_rerun_day(spark, folder, day="2026-11-30"):
    """Run a finished date's whole chain again, as a retry would; the target must not change."""
    m = load_all(transactions_mart(spark, folder))
    m.run_day(day, force=True)
    return _target(m)


def txn_gate_failure_keeps_target(spark, folder, day=TXN_DAY, max_amount=1000.0):
    """Load a date with an extra critical staging rule; a failure must leave the target as it was."""
    extra = {"stg.transactions": [quality.numeric("amount", max=max_amount, critical=True, rule_id=9001)]}
    base = transactions_mart(spark, folder, prefix="gatefail")
    d = _as_date(day)
    done = base.finished_by_date()
    if "backfill" not in done.get(d - dt.timedelta(days=1), set()):
        base.backfill(d - dt.timedelta(days=1))
        done = {}
    m = transactions_mart(spark, folder, prefix="gatefail", extra_rules=extra)
    m.run_day(d, done=done.get(d, set()))
    return _target(m)


def run_stage(m: DailyMart, stage: str, day) -> dict:
    """Run one named stage of a mart for one date on its own, as a scheduled task does.

    Unknown stage names fail before anything runs.  The outcome is reported
    truthfully: ``SUCCESS`` only when the stage finished, ``FAILED`` with the
    error otherwise.
    """
    name = canonical_stage(stage)
    try:
        m.run_stage(name, day)
    except Exception as exc:
        return {"stage": name, "status": "FAILED", "error": str(exc).split("\n")[0]}
    return {"stage": name, "status": "SUCCESS", "error": None}


def stage_entry(spark, folder, stage="stage_MTP", day=TXN_DAY):
    """Run the stages before ``stage`` for ``day``, then ``stage`` on its own; return the target."""
    name = canonical_stage(stage)
    m = transactions_mart(spark, folder, prefix="entry")
    prepare_day(m, day, until=None if name == m.stages[0] else m.stages[m.stages.index(name) - 1])
    outcome = run_stage(m, name, day)
    if outcome["status"] != "SUCCESS":
        raise RuntimeError(f"{name} failed: {outcome['error']}")
    return _target(m)


def gate_report_history(spark, folder):
    """Every gate report of the whole transactions load (each gate's first run per date)."""
    from pyspark.sql import Window

    m = load_all(transactions_mart(spark, folder))
    rep = spark.table(m.reports).where(F.col("mart") == m.log_key)
    first = F.min("recorded_at").over(Window.partitionBy("load_date", "gate"))
    return (
        rep.withColumn("__first", first)
        .where(F.col("recorded_at") == F.col("__first"))
        .select("load_date", "gate", *quality.REPORT_COLUMNS)
    )


def load_change_summary(spark, folder):
    """Per load date: staged, inserted, updated, unchanged, quarantined and target rows."""
    from pyspark.sql import Window

    m = load_all(transactions_mart(spark, folder))
    log = spark.table(m.log.table).where((F.col("mart") == m.log_key) & (F.col("status") == "SUCCESS"))
    first = F.min("finished_at").over(Window.partitionBy("load_date", "stage"))
    log = log.withColumn("__first", first).where(F.col("finished_at") == F.col("__first"))

    def metric(stage, key):
        return F.max(F.when(F.col("stage") == stage, F.col("counts")[key]))

    per_day = log.groupBy("load_date").agg(
        metric("stage_calc_stg", "staged").alias("staged"),
        metric("stage_calc_inc", "inserted").alias("inserted"),
        metric("stage_calc_inc", "updated").alias("updated"),
        metric("stage_calc_stg", "quarantined").alias("quarantined"),
    )
    # The final gate measured the target after each date; its row count is the target's size.
    reports = spark.table(m.reports).where((F.col("mart") == m.log_key) & (F.col("gate") == "final_check"))
    sizes = reports.groupBy("load_date").agg(F.min_by("row_count", "recorded_at").alias("target_rows"))
    per_day = per_day.join(sizes, "load_date", "left")
    return per_day.select(
        "load_date",
        "staged",
        "inserted",
        "updated",
        (F.col("staged") - F.col("inserted") - F.col("updated")).alias("unchanged"),
        "quarantined",
        "target_rows",
    )


def sql_template_run(spark, folder, path="sql/transactions/report.sql"):
    """Render a stored report with its own bindings, check it is a query, run it on the target."""
    m = load_all(transactions_mart(spark, folder))
    row = read_table(spark, folder, "query_files").where(F.col("path") == path).first()
    return templates.run_template(spark, row["body"], row["mapping"])


# ---------------------------------------------------------------- customers

CUST_COLS = cust_mod.STAGED_COLUMNS


def cust_mart_load(spark, folder):
    """Load every extract date into the customers' mart; return the history."""
    m = load_all(customers_mart(spark, folder))
    return spark.table(m.hist_table).select(*cust_mod.HISTORY_COLUMNS)


def _cust_day(spark, folder, until, day=CUST_DAY):
    m = customers_mart(spark, folder, prefix="cday")
    prepare_day(m, day, until)
    return m


def cust_preload(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "stage_preload", day)
    return spark.table(m.preload_table).select(*cust_mod.EXTRACT_COLUMNS)


def cust_calc_stg(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "stage_calc_stg", day)
    return spark.table(m.stg_table).select(*CUST_COLS)


def cust_check_stg(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "stage_check_stg", day)
    return m.gate_report(day, "stage_check_stg")


def cust_calc_inc(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "stage_calc_inc", day)
    return spark.table(m.inc_table).select(*CUST_COLS, "op")


def cust_check_inc(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "stage_check_inc", day)
    return m.gate_report(day, "stage_check_inc")


def cust_move_to_target(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "stage_MTP", day)
    return spark.table(m.target_table).select(*CUST_COLS)


def cust_calc_hist(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "stage_hist", day)
    return spark.table(m.hist_table).select(*cust_mod.HISTORY_COLUMNS)


def cust_final_check(spark, folder, day=CUST_DAY):
    m = _cust_day(spark, folder, "final_check", day)
    return m.gate_report(day, "final_check")


def txn_backfill(spark, folder):
    """Rebuild the transactions target for every load date in one pass (a bulk reload)."""
    m = transactions_mart(spark, folder, prefix="bulk")
    dates = m.load_dates()
    m.backfill(dates[-1])
    return _target(m)


def cust_backfill(spark, folder):
    """Rebuild the customers' target and history for every extract date in one pass."""
    m = customers_mart(spark, folder, prefix="cbulk")
    dates = m.load_dates()
    m.backfill(dates[-1])
    return spark.table(m.hist_table).select(*cust_mod.HISTORY_COLUMNS)

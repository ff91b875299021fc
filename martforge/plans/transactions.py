"""The transactions mart: delivered feed lines to a current-transactions target.

Daily chain for load date D (tables shown by logical name):

1. ``stage_preload``   -- D's delivered lines, unchanged, into
   ``stg.transactions_preload`` (emptied first, partitioned by ``load_date``).
2. ``stage_calc_stg``  -- lines without ``transaction_id`` go to
   ``stg.transactions_quarantine`` (D's partition replaced); of the rest, one
   latest line per transaction by ``(ingested_at, source_file, line_no)``,
   ``txn_type`` and ``currency`` trimmed and upper-cased, into ``stg.transactions``.
3. ``stage_check_stg`` -- gate with the stored rules for ``stg.transactions``.
4. ``stage_calc_inc``  -- staged transactions new to ``dm.transactions`` (``I``)
   or differing in any column but ``load_date`` (``U``), into ``inc.transactions``;
   each update also carries ``target_load_date``, the load date of the row it replaces.
5. ``stage_check_inc`` -- gate for ``inc.transactions``.
6. ``stage_MTP``       -- ``dm.transactions`` := target rows not in the increment
   plus the increment; only the load dates it touches are rewritten, and one
   catalog update shows them.
7. ``final_check``     -- gate for ``dm.transactions``.

Staging, increment and target are bucketed on ``transaction_id`` with the
same bucket count, so the increment join and the upsert read both sides
without an exchange, however large the target grows.  The target's files are also
split by ``load_date`` (the date of each transaction's last change), so a
date's move rewrites only the dates that held a changed transaction and the
new date, not the whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.functions import code
from martforge.operators import changes, quality
from martforge.operators.tables import (
    BUCKETS_CONF,
    Layout,
    default_buckets,
    replace_partitions,
    table_exists,
    truncate_table,
    write_table,
)
from martforge.operators.versioned import VersionedTable, Written
from martforge.operators.versions import DELIVERY_COLUMNS, TXN_COLUMNS, latest_per_key_in_place
from martforge.plans.daily import DailyMart, report_after_each_date
from martforge.plans.stages import GateFailed, VersionMetrics, _as_date

KEY = "transaction_id"
VALUE_COLUMNS = [c for c in TXN_COLUMNS if c != KEY]
# Columns whose change makes an update (everything but the key and load date).
COMPARED = [c for c in TXN_COLUMNS if c not in (KEY, "load_date")]
FEED_COLUMNS = list(TXN_COLUMNS) + list(DELIVERY_COLUMNS)
# Partial metrics of the final gate's rules, one row per stored version of a load date.
TARGET_METRICS = "ops.transactions_target_metrics"
# Increment column of the one-pass backfill: date of the transaction's next change (NULL for its last).
UNTIL = "changed_again"
# Increment column: load date of the target row an update replaces (NULL for inserts).
PREVIOUS = "target_load_date"
# A task sorts the lines of one bucket in memory; with more of them it would spill.
LINES_PER_BUCKET = 1_000_000


def stage_rows(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """One cleaned, latest row per transaction and load date from delivered lines.

    Latest by ``(ingested_at, source_file, line_no)``; exact repeats are one
    line.  ``txn_type`` and ``currency`` are trimmed and upper-cased; every
    other column is copied unchanged.  The lines are shuffled once, to the
    bucket of their key, and stay there.
    """
    keyed = lines.where(F.col(KEY).isNotNull())
    latest = latest_per_key_in_place(
        keyed.repartition(buckets, KEY) if buckets else keyed.repartition(KEY),
        [KEY, "load_date"],
        ["ingested_at", "source_file", "line_no"],
        [c for c in VALUE_COLUMNS if c != "load_date"],
    )
    return latest.select(
        *[
            code(c).alias(c) if c in ("txn_type", "currency") else F.col(c)
            for c in TXN_COLUMNS
        ]
    )


def observed(obs: Observation, key: str, fallback) -> int:
    """A metric observed during a write; Spark records none when the plan was empty."""
    try:
        value = obs.get.get(key)
    except Exception:
        value = None
    return int(value) if value is not None else int(fallback())


class TransactionsMart(DailyMart):
    mart = "transactions"
    stages = (
        "stage_preload",
        "stage_calc_stg",
        "stage_check_stg",
        "stage_calc_inc",
        "stage_check_inc",
        "stage_MTP",
        "final_check",
    )
    owned_tables = (
        "stg.transactions_preload",
        "stg.transactions_quarantine",
        "stg.transactions",
        "inc.transactions",
        "dm.transactions",
        TARGET_METRICS,
    )

    def __init__(
        self,
        spark: SparkSession,
        feed: DataFrame,
        rules: DataFrame | None,
        buckets: int | None = None,
        **kw,
    ):
        super().__init__(spark, rules, **kw)
        self.feed = feed.select(*FEED_COLUMNS)
        self.fixed_buckets = bool(buckets or spark.conf.get(BUCKETS_CONF, None))
        stored = None if self.fixed_buckets else VersionedTable(spark, self.target_table).buckets()
        self._deal_into(buckets or stored or default_buckets(spark))

    def _deal_into(self, buckets: int) -> None:
        """Let staging, increment and target tables written from now on have so many buckets."""
        self.buckets = buckets
        self.keyed = Layout(bucket_by=(KEY,), num_buckets=buckets)
        self.versions = VersionedTable(self.spark, self.target_table, "load_date", self.keyed)
        # The same table, for rows that are read bucket by bucket and stay in their bucket.
        self.in_place = VersionedTable(self.spark, self.target_table, "load_date", replace(self.keyed, prepartitioned=True))

    # ---------------------------------------------------------------- tables
    @property
    def preload_table(self) -> str:
        return self.name("stg.transactions_preload")

    @property
    def quarantine_table(self) -> str:
        return self.name("stg.transactions_quarantine")

    @property
    def stg_table(self) -> str:
        return self.name("stg.transactions")

    @property
    def inc_table(self) -> str:
        return self.name("inc.transactions")

    @property
    def target_table(self) -> str:
        return self.name("dm.transactions")

    def target(self) -> DataFrame | None:
        return self.versions.rows().select(*TXN_COLUMNS) if self.versions.exists() else None

    def load_dates(self) -> list[dt.date]:
        """The feed's load dates in order (one value per day, so fetching them is cheap)."""
        rows = self.feed.select("load_date").distinct().orderBy("load_date").collect()
        return [r[0] for r in rows if r[0] is not None]

    # ---------------------------------------------------------------- stages
    def stage_preload(self, d: dt.date) -> DataFrame:
        rows = self.feed.where(F.col("load_date") == F.lit(d))
        layout = Layout(partition_by=("load_date",))
        if truncate_table(self.spark, self.preload_table) and self._same_shape(self.preload_table, rows):
            write_table(rows, self.preload_table, layout, mode="append")
        else:
            write_table(rows, self.preload_table, layout)
        return {}

    def stage_calc_stg(self, d: dt.date) -> dict:
        lines = self.spark.table(self.preload_table).where(F.col("load_date") == F.lit(d))
        # Counts are observed while the tables are written: no extra pass.
        q_obs = Observation("quarantined")
        bad = (
            lines.where(F.col(KEY).isNull())
            .select(*FEED_COLUMNS)
            .dropDuplicates(["source_file", "line_no"])
            .observe(q_obs, F.count(F.lit(1)).alias("n"))
        )
        if table_exists(self.spark, self.quarantine_table):
            # A corrected date may have no such lines left, and then writes no partition.
            self.spark.sql(f"ALTER TABLE {self.quarantine_table} DROP IF EXISTS PARTITION (load_date = DATE '{d}')")
            replace_partitions(bad, self.quarantine_table)
        else:
            write_table(bad, self.quarantine_table, Layout(partition_by=("load_date",)))
        s_obs = Observation("staged")
        staged = stage_rows(lines, self.buckets).observe(s_obs, F.count(F.lit(1)).alias("n"))
        write_table(staged, self.stg_table, replace(self.keyed, prepartitioned=True))
        n = observed(s_obs, "n", lambda: self.spark.table(self.stg_table).count())
        q = observed(
            q_obs, "n",
            lambda: self.spark.table(self.quarantine_table).where(F.col("load_date") == F.lit(d)).count(),
        )
        return {"rows": n, "staged": n, "quarantined": q}

    def staged_on(self, d: dt.date) -> DataFrame:
        return self.spark.table(self.stg_table).where(F.col("load_date") == F.lit(d)).select(*TXN_COLUMNS)

    def stage_check_stg(self, d: dt.date) -> list:
        return self.gate("stage_check_stg", self.staged_on(d), "stg.transactions", d)

    def stage_calc_inc(self, d: dt.date) -> DataFrame:
        staged = self.staged_on(d)
        target = self.target()
        if target is not None:
            # Probe the target with its key and partition columns only (a
            # bucket-by-bucket semi join, one row per date fetched); the
            # increment then reads whole rows of just the dates that hold
            # a staged transaction.
            # The date's keys are hashed, so the target is never sorted.
            keys = staged.select(KEY).hint("shuffle_hash")
            probe = target.select(KEY, "load_date").join(keys, KEY, "left_semi")
            touched = [r[0] for r in probe.select("load_date").distinct().collect()]
            target = self.versions.rows_of(touched).join(keys, KEY, "left_semi") if touched else None
        obs = Observation("increment")
        # Each update carries the load date of its target row, so the move
        # finds the dates it rewrites without scanning the target.
        # A date loaded again after later ones must not undo what they changed.
        inc = changes.increment(staged, target, [KEY], COMPARED, carry={"load_date": PREVIOUS})
        inc = inc.where(F.col(PREVIOUS).isNull() | (F.col(PREVIOUS) <= F.lit(d))).observe(
            obs, F.count_if(F.col("op") == "I").alias("i"), F.count_if(F.col("op") == "U").alias("u")
        )
        write_table(inc, self.inc_table, self.keyed)
        i = observed(obs, "i", lambda: self.spark.table(self.inc_table).where(F.col("op") == "I").count())
        u = observed(obs, "u", lambda: self.spark.table(self.inc_table).where(F.col("op") == "U").count())
        return {"rows": i + u, "inserted": i, "updated": u}

    def stage_check_inc(self, d: dt.date) -> list:
        changed = self.spark.table(self.inc_table).where(F.col("load_date") == F.lit(d))
        return self.gate("stage_check_inc", changed, "inc.transactions", d)

    def stage_MTP(self, d: dt.date) -> dict:
        """Upsert the increment into the target, rewriting only the dates it touches.

        The new content of every date that held an updated transaction, and of
        ``d``, is written in full and then shown by one catalog update.  A move
        stopped before that leaves the target as it was, and is made again.
        """
        written = self.write_move(d)
        self.versions.show(written)
        return {}

    def write_move(self, d: dt.date) -> Written:
        """Store the new content of the dates that a move touches, without showing it."""
        inc = self.spark.table(self.inc_table).where(F.col("load_date") == F.lit(d))
        rows = inc.select(*TXN_COLUMNS)
        if not self.versions.exists():
            return self.in_place.write(rows)
        self.versions.adopt()
        # Dates holding the current row of an updated transaction, read off the
        # increment (one row per date is fetched), plus the new date.
        touched = [r[0] for r in inc.where(F.col(PREVIOUS).isNotNull()).select(PREVIOUS).distinct().collect()]
        affected = {*touched, d}
        # Only the affected dates are read; the anti join pairs buckets of two
        # tables bucketed alike, with no exchange.
        kept = self.versions.rows_of(affected).join(inc.select(KEY).hint("shuffle_hash"), KEY, "left_anti")
        return self.in_place.write(kept.select(*TXN_COLUMNS).unionByName(rows), affected)

    # ---------------------------------------------------------------- final gate
    def metrics(self) -> VersionMetrics:
        """The final gate's metrics of the target, kept for each stored version of a load date."""
        return VersionMetrics(self.versions, self.name(TARGET_METRICS), TXN_COLUMNS, self.rules_for("dm.transactions"))

    def final_check(self, d: dt.date) -> list:
        """Gate the whole target from the metrics of its parts.

        Only the dates that moves rewrote since the last check are measured.
        """
        target = self.spark.table(self.target_table).select(*TXN_COLUMNS)
        report = self.metrics().report() if self.rules_for("dm.transactions") else None
        return self.gate("final_check", target, "dm.transactions", d, report=report)

    # ---------------------------------------------------------------- bulk
    def backfill(self, through: dt.date, keep_reports: bool = False) -> DataFrame:
        """Build the target as the daily chain leaves it after ``through``, in one pass.

        Staged rows of every date are computed together; the staging gate is
        measured for all dates in one grouped aggregate and dates failing a
        critical rule are left out, as the daily chain would stop them.  A
        transaction's target row is its last change: the latest staged
        version whose values differ from its previous one.  The increment
        gate is measured per date on those changes; should a critical rule
        fail there, the one-pass result would no longer match, so the
        backfill refuses and the dates must be loaded one by one.

        The preload, staging and increment tables hold every date afterwards.
        With ``keep_reports`` the quarantine table, the reports of all three
        gates and the stage log are written for every date too.
        """
        through = _as_date(through)
        feed = self.feed.where(F.col("load_date") <= F.lit(through))
        # The target stays until its successor is complete.  Its records go
        # first: should the process end before the last step, all dates load again.
        self.reset(keep=["dm.transactions"])
        every, staged = self._stage_together(feed, anew=True)
        # Rows stay in their bucket's partition, so neither write below shuffles.
        write_table(history_of_changes(staged), self.inc_table, replace(self.keyed, prepartitioned=True))
        changed = self.spark.table(self.inc_table)
        stopped = self._failing_dates(changed, "inc.transactions")
        if stopped:
            raise GateFailed("stage_check_inc", min(stopped), [])
        last = changed.where(F.col(UNTIL).isNull()).select(*TXN_COLUMNS)
        self.in_place.replace(last)
        if keep_reports:
            dates = [r[0] for r in feed.select("load_date").distinct().orderBy("load_date").collect()]
            self._record_together(dates, feed, every, changed, through)
        self.log.record(self.log_key, through, "backfill", "SUCCESS")
        return self.target()

    def catch_up(self, dates: Iterable[dt.date]) -> None:
        """Load missed dates together into the filled target, as the daily chain would one by one.

        Each stage runs once for all of them, and the gates, reports and stage
        log cover every date.  A transaction's target row counts as its version
        before these dates, so only rows that differ from it are changes.  The
        dates are loaded one by one where some are not later than all loaded
        ones, or where a critical rule fails on a date's increment.
        """
        dates = sorted(_as_date(d) for d in dates)
        recorded = {*map(str, self.finished_by_date()), *map(str, self.stopped_by_date())}
        self.versions.adopt()
        if not dates or not self.versions.exists() or str(dates[0]) <= max(self.versions.parts() | recorded, default=""):
            self.run(dates)
            return
        # From here on the staging tables no longer hold the date loaded last.
        self.log.record(self.log_key, dates[-1], "stage_preload", "STARTED")
        feed, before = self.feed.where(F.col("load_date").isin(dates)), self.target()
        every, staged = self._stage_together(feed)
        known = before.join(staged.select(KEY).hint("shuffle_hash"), KEY, "left_semi").select(*TXN_COLUMNS)
        changes_since = history_of_changes(staged.unionByName(known).repartition(self.buckets, KEY))
        write_table(changes_since.where(F.col("load_date").isin(dates)), self.inc_table, replace(self.keyed, prepartitioned=True))
        changed = self.spark.table(self.inc_table)
        if self._failing_dates(changed, "inc.transactions"):
            self.run(dates)
            return
        # The first change of each transaction that the target held; the others are among these dates.
        replaced = changed.where(F.col(PREVIOUS) < F.lit(dates[0]))
        touched = {r[0] for r in replaced.select(PREVIOUS).distinct().collect()}
        kept = self.versions.rows_of(touched).join(replaced.select(KEY).hint("shuffle_hash"), KEY, "left_anti")
        last = changed.where(F.col(UNTIL).isNull()).select(*TXN_COLUMNS)
        self.in_place.replace(kept.select(*TXN_COLUMNS).unionByName(last), touched | set(dates))
        ended = before.join(replaced.select(KEY, F.col("load_date").alias(UNTIL)), KEY, "left")
        self._record_together(dates, feed, every, changed, dates[-1], ended.select(*TXN_COLUMNS, UNTIL))

    def _stage_together(self, lines: DataFrame, anew: bool = False) -> tuple[DataFrame, DataFrame]:
        """Land and stage lines of any number of dates; returns the staged rows, and those of dates that pass the gate.

        For a target built ``anew`` the number of lines sets the number of
        buckets, unless one was asked for.
        """
        # Lines are landed by the tasks that read them; only staging deals them out.
        landed = Observation("landed")
        write_table(lines.observe(landed, F.count(F.lit(1)).alias("n")), self.preload_table,
                    Layout(partition_by=("load_date",), prepartitioned=True))
        if anew and not self.fixed_buckets:
            n = observed(landed, "n", lambda: self.spark.table(self.preload_table).count())
            self._deal_into(max(default_buckets(self.spark), -(-n // LINES_PER_BUCKET)))
        # The lines are staged once, into a table bucketed on the key: the gates
        # and the change history read it without a further exchange.
        write_table(stage_rows(lines, self.buckets), self.stg_table, replace(self.keyed, prepartitioned=True))
        every = self.spark.table(self.stg_table).select(*TXN_COLUMNS)
        failing = self._failing_dates(every, "stg.transactions")
        return every, every.where(~F.col("load_date").isin(failing)) if failing else every

    def _set_aside(self, feed: DataFrame, dates: list[dt.date]) -> None:
        """Quarantine the dates' lines without a key, in place of what was kept for these dates."""
        bad = feed.where(F.col(KEY).isNull()).dropDuplicates(["source_file", "line_no", "load_date"])
        if not table_exists(self.spark, self.quarantine_table):
            write_table(bad, self.quarantine_table, Layout(partition_by=("load_date",)))
            return
        held = ", ".join(f"PARTITION (load_date = DATE '{d}')" for d in dates if d is not None)
        self.spark.sql(f"ALTER TABLE {self.quarantine_table} DROP IF EXISTS {held}")
        replace_partitions(bad, self.quarantine_table)

    def _record_together(self, dates: list[dt.date], feed: DataFrame, staged: DataFrame, changed: DataFrame,
                         through: dt.date, before: DataFrame | None = None) -> None:
        """Quarantine, gate reports and stage log of dates that were loaded together.

        ``before`` holds the rows that the target had, each with the date of its change, if any.
        """
        self._set_aside(feed, dates)

        def counts(rows: DataFrame, **what) -> dict:
            found = rows.groupBy("load_date").agg(*[c.alias(n) for n, c in what.items()]).collect()
            by_date = {r["load_date"]: r.asDict() for r in found}
            return {d: {n: by_date.get(d, {}).get(n, 0) for n in what} for d in dates}

        n_staged = counts(self.spark.table(self.stg_table), staged=F.count(F.lit(1)))
        n_bad = counts(self.spark.table(self.quarantine_table), quarantined=F.count(F.lit(1)))
        n_changed = counts(changed, inserted=F.count_if(F.col("op") == "I"), updated=F.count_if(F.col("op") == "U"))
        calc_stg = {d: {"rows": n_staged[d]["staged"], **n_staged[d], **n_bad[d]} for d in dates}
        calc_inc = {d: {"rows": sum(n_changed[d].values()), **n_changed[d]} for d in dates}

        def by_date(table: str, rows: DataFrame) -> tuple:
            return table, rows, quality.evaluate(rows, self.rules_for(table), by=["load_date"])

        rules, target = self.rules_for("dm.transactions"), changed.select(*TXN_COLUMNS, UNTIL)
        target = target if before is None else target.unionByName(before)
        final = by_date("dm.transactions", target)
        if rules:
            final = (*final[:2], report_after_each_date(target, rules, "load_date", UNTIL, through))
        self.record_dates(
            dates,
            {"stage_check_stg": by_date("stg.transactions", staged), "stage_check_inc": by_date("inc.transactions", changed),
             "final_check": final},
            {"stage_calc_stg": calc_stg, "stage_calc_inc": calc_inc})

    def _failing_dates(self, df: DataFrame, logical_table: str) -> list[dt.date]:
        rules = self.rules_for(logical_table)
        crit = [r for r in rules if r.critical]
        if not crit:
            return []
        report = quality.evaluate(df, crit, by=["load_date"])
        rows = report.where(~F.col("passed")).select("load_date").distinct().collect()
        return [r[0] for r in rows]


def history_of_changes(staged: DataFrame) -> DataFrame:
    """Staged rows that change their transaction: the first, and any that differ from the previous.

    ``op`` is ``I`` for a transaction's first staged row and ``U`` afterwards;
    ``target_load_date`` and ``changed_again`` are the dates of the transaction's
    change before and after, if any.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(KEY).orderBy("load_date")
    prev = [(c, F.lag(c).over(w)) for c in COMPARED]
    first = F.row_number().over(w) == 1
    from martforge.functions import null_safe_differs

    marked = staged.withColumn(
        "op",
        F.when(first, F.lit("I")).when(null_safe_differs(prev), F.lit("U")),
    )
    changed = marked.where(F.col("op").isNotNull())
    return changed.withColumn(PREVIOUS, F.lag("load_date").over(w)).withColumn(UNTIL, F.lead("load_date").over(w))


# ---------------------------------------------------------------------------
# DuckDB statements of the mart's tables, over the delivered tables.  With
# passing gates, the target after date X holds each transaction's latest
# staged row up to X, with the load date of its last change.

STAGED_CTE = """staged AS (
  SELECT transaction_id, account_id, customer_id, merchant_id, counterparty_account_id, txn_ts,
         upper(trim(txn_type)) AS txn_type, amount, upper(trim(currency)) AS currency, fee, status, channel,
         description, load_date
  FROM txn_feed WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id, load_date
                             ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1)"""

_DIFFERS = " OR ".join(
    f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in COMPARED
)


def target_cte(name: str, through: str) -> str:
    """A CTE ``name`` with the target as the daily chain leaves it after date ``through``."""
    return f"""{name}_chg AS (
  SELECT *, row_number() OVER w = 1 OR {_DIFFERS} AS changed
  FROM staged WHERE load_date <= DATE '{through}'
  WINDOW w AS (PARTITION BY transaction_id ORDER BY load_date)),
{name} AS (
  SELECT {", ".join(TXN_COLUMNS)} FROM {name}_chg WHERE changed
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC) = 1)"""


TXN_MART_LOAD_SQL = f"WITH {STAGED_CTE},\n{target_cte('target', '9999-12-31')}\nSELECT * FROM target"

TXN_PRELOAD_SQL = "SELECT * FROM txn_feed WHERE load_date = DATE '2026-10-01'"

TXN_CALC_STG_SQL = f"WITH {STAGED_CTE}\nSELECT * FROM staged WHERE load_date = DATE '2026-10-01'"

TXN_MOVE_TO_TARGET_SQL = f"WITH {STAGED_CTE},\n{target_cte('target', '2026-10-01')}\nSELECT * FROM target"

_INC_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in COMPARED)

INCREMENT_CTE = f"""inc AS (
  SELECT s.*, CASE WHEN t.transaction_id IS NULL THEN 'I' WHEN {_INC_DIFFERS} THEN 'U' END AS op
  FROM staged s LEFT JOIN before t ON s.transaction_id = t.transaction_id
  WHERE s.load_date = DATE '2026-10-01')"""

TXN_CALC_INC_SQL = (
    f"WITH {STAGED_CTE},\n{target_cte('before', '2026-09-30')},\n{INCREMENT_CTE}\n"
    "SELECT * FROM inc WHERE op IS NOT NULL"
)

TXN_GATE_FAILURE_KEEPS_TARGET_SQL = f"""WITH {STAGED_CTE},
{target_cte('before', '2026-09-30')},
{target_cte('after', '2026-10-01')},
fails AS (SELECT count(*) > 0 AS f FROM staged WHERE load_date = DATE '2026-10-01' AND amount > 1000)
SELECT * FROM before WHERE (SELECT f FROM fails)
UNION ALL
SELECT * FROM after WHERE NOT (SELECT f FROM fails)"""

TXN_STREAM_LATEST_SQL = """WITH cur AS (
  SELECT * FROM txn_feed WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id
          ORDER BY load_date DESC, ingested_at DESC, source_file DESC, line_no DESC) = 1)
SELECT transaction_id, account_id, customer_id, merchant_id, counterparty_account_id, txn_ts,
       upper(trim(txn_type)) AS txn_type, amount, upper(trim(currency)) AS currency, fee, status, channel,
       description, load_date
FROM cur"""


def _report_rows(rule_id: int, check: str, subject: str, observed: str, lower: str, upper: str,
                 passed: str, critical: bool, source: str) -> str:
    return (
        f"SELECT CAST({rule_id} AS BIGINT) AS rule_id, '{check}' AS \"check\", '{subject}' AS subject, "
        f"CAST({observed} AS DOUBLE) AS observed, CAST({lower} AS DOUBLE) AS lower, CAST({upper} AS DOUBLE) AS upper, "
        f"count(*) AS row_count, coalesce({passed}, false) AS passed, {str(critical).lower()} AS critical FROM {source}"
    )


def _share(c: str) -> str:
    return f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END"


def _share_ok(c: str, thr: float) -> str:
    return f"count(*) = 0 OR count(*) FILTER (WHERE {c} IS NULL) * 100 <= {thr} * count(*)"


def _nulls(cols: str) -> str:
    return "count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in cols.split(",")) + ")"


# The stored rules of the transactions mart, measured on D = 2026-10-01.
STG_GATE_ROWS = [
    (101, "null_keys", "transaction_id", _nulls("transaction_id"), "NULL", "0", f"{_nulls('transaction_id')} = 0", True),
    *[
        (102, "null_percentage", c, _share(c), "NULL", "5.0", _share_ok(c, 5.0), False)
        for c in ("customer_id", "amount", "currency")
    ],
    (103, "null_percentage", "channel", _share("channel"), "NULL", "1.0", _share_ok("channel", 1.0), False),
    (104, "range", "amount", "count(*) FILTER (WHERE amount < -100000 OR amount > 100000)", "NULL", "0",
     "count(*) FILTER (WHERE amount < -100000 OR amount > 100000) = 0", False),
    (104, "min", "amount", "min(amount)", "-100000", "NULL", "min(amount) IS NULL OR min(amount) >= -100000", False),
    (104, "max", "amount", "max(amount)", "NULL", "100000", "max(amount) IS NULL OR max(amount) <= 100000", False),
    (105, "range", "fee", "count(*) FILTER (WHERE fee < 0 OR fee > 500)", "NULL", "0",
     "count(*) FILTER (WHERE fee < 0 OR fee > 500) = 0", False),
    (105, "min", "fee", "min(fee)", "0", "NULL", "min(fee) IS NULL OR min(fee) >= 0", False),
    (105, "max", "fee", "max(fee)", "NULL", "500", "max(fee) IS NULL OR max(fee) <= 500", False),
]
INC_GATE_ROWS = [
    (106, "null_keys", "transaction_id", _nulls("transaction_id"), "NULL", "0", f"{_nulls('transaction_id')} = 0", True),
    (107, "null_keys", "account_id,customer_id", _nulls("account_id,customer_id"), "NULL", "0",
     f"{_nulls('account_id,customer_id')} = 0", False),
    (108, "range", "amount", "count(*) FILTER (WHERE amount > 1000000)", "NULL", "0",
     "count(*) FILTER (WHERE amount > 1000000) = 0", False),
    (108, "max", "amount", "max(amount)", "NULL", "1000000", "max(amount) IS NULL OR max(amount) <= 1000000", False),
]
FINAL_GATE_ROWS = [
    (109, "null_keys", "transaction_id", _nulls("transaction_id"), "NULL", "0", f"{_nulls('transaction_id')} = 0", True),
    (110, "null_percentage", "customer_id", _share("customer_id"), "NULL", "2.0", _share_ok("customer_id", 2.0), False),
]


def _gate_sql(rows, source: str) -> str:
    return "\nUNION ALL\n".join(_report_rows(*r, source) for r in rows)


TXN_CHECK_STG_SQL = (
    f"WITH {STAGED_CTE},\nday AS (SELECT * FROM staged WHERE load_date = DATE '2026-10-01')\n"
    + _gate_sql(STG_GATE_ROWS, "day")
)

TXN_CHECK_INC_SQL = (
    f"WITH {STAGED_CTE},\n{target_cte('before', '2026-09-30')},\n{INCREMENT_CTE},\n"
    "day AS (SELECT * FROM inc WHERE op IS NOT NULL)\n" + _gate_sql(INC_GATE_ROWS, "day")
)

TXN_FINAL_CHECK_SQL = (
    f"WITH {STAGED_CTE},\n{target_cte('after', '2026-10-01')}\n" + _gate_sql(FINAL_GATE_ROWS, "after")
)

LOAD_CHANGE_SUMMARY_SQL = f"""WITH {STAGED_CTE},
chg AS (SELECT transaction_id, load_date,
               row_number() OVER w = 1 AS first, row_number() OVER w > 1 AND ({_DIFFERS}) AS upd
        FROM staged WINDOW w AS (PARTITION BY transaction_id ORDER BY load_date)),
per AS (SELECT load_date, count(*) AS staged, count(*) FILTER (WHERE first) AS inserted,
               count(*) FILTER (WHERE upd) AS updated
        FROM chg GROUP BY load_date),
q AS (SELECT load_date, count(*) AS quarantined
      FROM (SELECT DISTINCT source_file, line_no, load_date FROM txn_feed WHERE transaction_id IS NULL) GROUP BY 1)
SELECT p.load_date, p.staged, p.inserted, p.updated, p.staged - p.inserted - p.updated AS unchanged,
       coalesce(q.quarantined, 0) AS quarantined,
       CAST(sum(p.inserted) OVER (ORDER BY p.load_date) AS BIGINT) AS target_rows
FROM per p LEFT JOIN q ON p.load_date = q.load_date"""

SQL_TEMPLATE_RUN_SQL = f"""WITH {STAGED_CTE},
{target_cte('target', '9999-12-31')}
SELECT date_trunc('day', txn_ts) AS d, count(*) AS n FROM target
WHERE txn_ts >= TIMESTAMP '2026-10-01 00:00:00' GROUP BY 1"""

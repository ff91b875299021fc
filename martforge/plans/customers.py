"""The customers mart: daily extracts to a current table and a type 2 history.

Daily chain for extract date D:

1. ``stage_preload``   -- D's extract rows, unchanged, into
   ``stg.customers_preload`` (emptied first, partitioned by ``extract_date``).
2. ``stage_calc_stg``  -- one latest row per customer by ``updated_at``; when
   different rows share a customer's latest ``updated_at`` the customer is
   quarantined for D (``stg.customers_quarantine``) and left out.
3. ``stage_check_stg`` -- gate with the stored rules for ``stg.customers``.
4. ``stage_calc_inc``  -- customers new to ``dm.customers`` (``I``) or with any
   attribute changed (``U``), NULL-safely and exactly, into ``inc.customers``.
5. ``stage_check_inc`` -- gate for ``inc.customers``.
6. ``stage_MTP``       -- upsert of the increment into ``dm.customers``.
7. ``stage_hist``      -- type 2 versions in ``hist.customers`` from comparing
   the target with the history's open versions (so a rerun changes nothing).
8. ``final_check``     -- gate for ``hist.customers``.

:func:`rebuild_history` computes the same history from all extracts in one
pass; :func:`snapshot_as_of` reads it at a past date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators import changes, quality
from martforge.operators.tables import (
    Layout,
    default_buckets,
    replace_partitions,
    table_exists,
    truncate_table,
    write_table,
)
from martforge.operators.versioned import VersionedTable
from martforge.operators.versions import latest_unique_per_key
from martforge.plans.daily import DailyMart, report_after_each_date
from martforge.plans.stages import GateFailed, VersionMetrics, _as_date

KEY = "customer_id"
ATTRIBUTES = ["full_name", "age", "email", "city", "segment", "status", "credit_limit"]
STAGED_COLUMNS = [KEY, *ATTRIBUTES, "updated_at", "extract_date"]
EXTRACT_COLUMNS = [KEY, "extract_date", *ATTRIBUTES, "updated_at"]
HISTORY_COLUMNS = [KEY, *ATTRIBUTES, "valid_from", "valid_to"]

# The history's files are split by ``valid_to``.  A closed version never
# changes again, so a day's load reads only the open versions and those it closes
# itself, and rewrites only them, however long the history has grown.
# Partial metrics of the final gate's rules, one row per stored version of a closing date.
HISTORY_METRICS = "ops.customers_history_metrics"


def daily_rows(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per customer and extract date, and the (customer, date) pairs set aside.

    The row with the greatest ``updated_at`` wins; exact repeats count once.
    When different rows share that greatest ``updated_at``, the customer is
    set aside for that date.
    """
    return latest_unique_per_key(
        extract, [KEY, "extract_date"], "updated_at", [*ATTRIBUTES, "updated_at"]
    )


def rebuild_history(extract: DataFrame) -> DataFrame:
    """The whole type 2 history from every extract, in one pass."""
    rows, _ = daily_rows(extract)
    return changes.rebuild_history(rows, [KEY], ATTRIBUTES, "extract_date").select(*HISTORY_COLUMNS)


def snapshot_as_of(history: DataFrame, as_of) -> DataFrame:
    """Customers as they stood on ``as_of``."""
    return changes.snapshot_as_of(history, as_of).select(KEY, *ATTRIBUTES)


class CustomersMart(DailyMart):
    mart = "customers"
    stages = (
        "stage_preload",
        "stage_calc_stg",
        "stage_check_stg",
        "stage_calc_inc",
        "stage_check_inc",
        "stage_MTP",
        "stage_hist",
        "final_check",
    )
    owned_tables = (
        "stg.customers_preload",
        "stg.customers_quarantine",
        "stg.customers",
        "inc.customers",
        "dm.customers",
        "hist.customers",
        HISTORY_METRICS,
    )

    def __init__(self, spark: SparkSession, extract: DataFrame, rules: DataFrame | None,
                 buckets: int | None = None, **kw):
        super().__init__(spark, rules, **kw)
        self.extract = extract.select(*EXTRACT_COLUMNS)
        self.buckets = buckets or default_buckets(spark)
        self.keyed = Layout(bucket_by=(KEY,), num_buckets=self.buckets)
        self.current = VersionedTable(spark, self.target_table, layout=self.keyed)
        self.versions = VersionedTable(spark, self.hist_table, "valid_to")

    @property
    def preload_table(self):
        return self.name("stg.customers_preload")

    @property
    def quarantine_table(self):
        return self.name("stg.customers_quarantine")

    @property
    def stg_table(self):
        return self.name("stg.customers")

    @property
    def inc_table(self):
        return self.name("inc.customers")

    @property
    def target_table(self):
        return self.name("dm.customers")

    @property
    def hist_table(self):
        return self.name("hist.customers")

    def load_dates(self) -> list[dt.date]:
        rows = self.extract.select("extract_date").distinct().orderBy("extract_date").collect()
        return [r[0] for r in rows if r[0] is not None]

    def _table(self, name, cols):
        return self.spark.table(name).select(*cols) if table_exists(self.spark, name) else None

    def target(self):
        return self._table(self.target_table, STAGED_COLUMNS)

    def history(self):
        return self._table(self.hist_table, HISTORY_COLUMNS)

    # ---------------------------------------------------------------- stages
    def stage_preload(self, d: dt.date) -> DataFrame:
        rows = self.extract.where(F.col("extract_date") == F.lit(d))
        layout = Layout(partition_by=("extract_date",))
        if truncate_table(self.spark, self.preload_table) and self._same_shape(self.preload_table, rows):
            write_table(rows, self.preload_table, layout, mode="append")
        else:
            write_table(rows, self.preload_table, layout)
        return self.spark.table(self.preload_table).select(*EXTRACT_COLUMNS)

    def stage_calc_stg(self, d: dt.date) -> DataFrame:
        rows = self.spark.table(self.preload_table).where(F.col("extract_date") == F.lit(d))
        staged, conflicts = daily_rows(rows)
        if table_exists(self.spark, self.quarantine_table):
            # A corrected date may have no conflicts left, and then writes no partition.
            self.spark.sql(f"ALTER TABLE {self.quarantine_table} DROP IF EXISTS PARTITION (extract_date = DATE '{d}')")
            replace_partitions(conflicts, self.quarantine_table)
        else:
            write_table(conflicts, self.quarantine_table, Layout(partition_by=("extract_date",)))
        write_table(staged.select(*STAGED_COLUMNS), self.stg_table, self.keyed)
        return self.spark.table(self.stg_table).select(*STAGED_COLUMNS)

    def staged_on(self, d: dt.date) -> DataFrame:
        return self.spark.table(self.stg_table).where(F.col("extract_date") == F.lit(d)).select(*STAGED_COLUMNS)

    def stage_check_stg(self, d):
        return self.gate("stage_check_stg", self.staged_on(d), "stg.customers", d)

    def stage_calc_inc(self, d):
        staged = self.staged_on(d)
        inc = changes.increment(staged, self.target(), [KEY], ATTRIBUTES)
        write_table(inc, self.inc_table, self.keyed)
        return self.spark.table(self.inc_table).select(*STAGED_COLUMNS, "op")

    def stage_check_inc(self, d):
        changed = self.spark.table(self.inc_table).where(F.col("extract_date") == F.lit(d))
        return self.gate("stage_check_inc", changed, "inc.customers", d)

    def stage_MTP(self, d):
        inc = self.spark.table(self.inc_table).where(F.col("extract_date") == F.lit(d)).select(*STAGED_COLUMNS, "op")
        self.current.replace(changes.upsert(self.target(), inc, [KEY]))
        return self.target()

    def stage_hist(self, d):
        """Close changed open versions at ``d`` and open their successors.

        Whatever an earlier run of ``d`` changed is taken back first, so a rerun
        changes nothing and a corrected one replaces the date's versions.  Only
        the open versions and those closed at ``d`` are read and rewritten.
        """
        target = self.target()
        if not self.versions.exists():
            self.versions.replace(changes.extend_history(None, target, [KEY], ATTRIBUTES, d).select(*HISTORY_COLUMNS))
            return self.history()
        self.versions.adopt()
        touched = self.versions.rows_of([None, d])
        # A customer's latest valid_from is that of its open version.
        latest = touched.where(F.col("valid_to").isNull()).agg(F.max("valid_from")).first()[0]
        if latest is not None and d < latest:
            raise ValueError(f"load date {d} is earlier than the history's latest valid_from {latest}")
        before = touched.where(F.col("valid_from") < F.lit(d)).withColumn("valid_to", F.lit(None).cast("date"))
        new = changes.extend_open_versions(before, target, [KEY], ATTRIBUTES, d)
        self.versions.replace(new.select(*HISTORY_COLUMNS), [None, d])
        return self.history()

    def history_metrics(self) -> VersionMetrics:
        """The final gate's metrics of the history, kept for the open versions and each closing date."""
        return VersionMetrics(self.versions, self.name(HISTORY_METRICS), HISTORY_COLUMNS, self.rules_for("hist.customers"))

    def final_check(self, d):
        """Gate the whole history; only what ``stage_hist`` rewrote since the last check is measured."""
        report = self.history_metrics().report() if self.rules_for("hist.customers") else None
        return self.gate("final_check", self.history(), "hist.customers", d, report=report)

    # ---------------------------------------------------------------- bulk
    def backfill(self, through, keep_reports: bool = False) -> None:
        """Target and history as the daily chain leaves them after ``through``, in one pass.

        The stored critical rules of this mart are NULL-key rules on columns
        the chain never leaves NULL, so no date can be stopped; should a
        critical gate fail for some date, the backfill refuses.  The preload,
        staging and increment tables hold every date afterwards.  With
        ``keep_reports`` the quarantine table, the reports of all three gates
        and the stage log are written for every date too.
        """
        through = _as_date(through)
        ext = self.extract.where(F.col("extract_date") <= F.lit(through))
        # Target and history stay until their successors are complete.  Their records
        # go first: should the process end before the last step, all dates load again.
        self.reset(keep=["dm.customers", "hist.customers"])
        write_table(ext, self.preload_table, Layout(partition_by=("extract_date",)))
        rows, conflicts = daily_rows(ext)
        write_table(rows.select(*STAGED_COLUMNS), self.stg_table, self.keyed)
        rows = self.spark.table(self.stg_table).select(*STAGED_COLUMNS)
        crit = [r for r in self.rules_for("stg.customers") if r.critical]
        if crit:
            bad = quality.evaluate(rows, crit, by=["extract_date"]).where(~F.col("passed")).limit(1).collect()
            if bad:
                raise GateFailed("stage_check_stg", bad[0]["extract_date"], bad)
        self.versions.replace(changes.rebuild_history(rows, [KEY], ATTRIBUTES, "extract_date").select(*HISTORY_COLUMNS))
        # A date's increment is the staged rows that begin a version on it.
        first = F.min("valid_from").over(Window.partitionBy(KEY)) == F.col("valid_from")
        began = self.history().select(KEY, F.col("valid_from").alias("extract_date"), "valid_to", F.when(first, "I").otherwise("U").alias("op"))
        write_table(rows.join(began, [KEY, "extract_date"]), self.inc_table, self.keyed)
        # The target row of a customer is its last change.
        self.current.replace(self.spark.table(self.inc_table).where(F.col("valid_to").isNull()).select(*STAGED_COLUMNS))
        if keep_reports:
            write_table(conflicts, self.quarantine_table, Layout(partition_by=("extract_date",)))
            self._record_backfill(rows, through)
        self.log.record(self.log_key, through, "backfill", "SUCCESS")

    def _record_backfill(self, staged: DataFrame, through: dt.date) -> None:
        """Gate reports and stage log of every date of a backfill, once its history is written."""
        hist = self.history()
        changed = self.spark.table(self.inc_table).select(*STAGED_COLUMNS)
        # A version is in the history as an open one first, and as a closed one from valid_to on.
        still_open = hist.select("*", F.col("valid_from").alias("since"), F.col("valid_to").alias("until")).withColumn(
            "valid_to", F.lit(None).cast("date"))
        closed = hist.where(F.col("valid_to").isNotNull()).select(
            "*", F.col("valid_to").alias("since"), F.lit(None).cast("date").alias("until"))

        def by_date(table: str, rows: DataFrame) -> tuple:
            return table, rows, quality.evaluate(rows, self.rules_for(table), by=["extract_date"])

        rules = self.rules_for("hist.customers")
        versions = still_open.unionByName(closed)
        report = (report_after_each_date(versions, rules, "since", "until", through) if rules
                  else quality.evaluate(versions, rules, by=["since"]))
        self.record_dates(
            [d for d in self.load_dates() if d <= through],
            {"stage_check_stg": by_date("stg.customers", staged), "stage_check_inc": by_date("inc.customers", changed),
             "final_check": ("hist.customers", versions, report)})


# ---------------------------------------------------------------------------
# DuckDB statements of the mart's tables, over the delivered tables.

def history_cte(until: str = "9999-12-31") -> str:
    """CTEs ``daily`` (one row per customer and extract date up to ``until``) and ``hist``."""
    differs = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ATTRIBUTES)
    picks = ", ".join(f"any_value({c}) AS {c}" for c in [*ATTRIBUTES, "updated_at"])
    return f"""ce AS (SELECT DISTINCT * FROM customer_extract WHERE extract_date <= DATE '{until}'),
top AS (SELECT * FROM ce QUALIFY updated_at = max(updated_at) OVER (PARTITION BY customer_id, extract_date)),
daily AS (SELECT customer_id, extract_date, {picks}
          FROM top GROUP BY customer_id, extract_date HAVING count(*) = 1),
marked AS (SELECT *, row_number() OVER w = 1 OR {differs} AS starts
           FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
hist AS (SELECT customer_id, {", ".join(ATTRIBUTES)}, extract_date AS valid_from,
                lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS valid_to
         FROM marked WHERE starts)"""


def _target_sql(until: str) -> str:
    return f"""WITH {history_cte(until)}
SELECT d.customer_id, {", ".join("d." + c for c in ATTRIBUTES)}, d.updated_at, d.extract_date
FROM daily d JOIN hist h ON d.customer_id = h.customer_id AND d.extract_date = h.valid_from
WHERE h.valid_to IS NULL"""


CUST_HIST_REBUILD_SQL = f"WITH {history_cte()}\nSELECT * FROM hist"
CUST_MART_LOAD_SQL = CUST_HIST_REBUILD_SQL
CUST_CALC_HIST_SQL = f"WITH {history_cte('2026-09-15')}\nSELECT * FROM hist"
CUST_PRELOAD_SQL = "SELECT * FROM customer_extract WHERE extract_date = DATE '2026-09-15'"
CUST_CALC_STG_SQL = f"""WITH {history_cte('2026-09-15')}
SELECT customer_id, {", ".join(ATTRIBUTES)}, updated_at, extract_date FROM daily
WHERE extract_date = DATE '2026-09-15'"""
CUST_MOVE_TO_TARGET_SQL = _target_sql("2026-09-15")

_INC_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in ATTRIBUTES)
CUST_CALC_INC_SQL = f"""WITH s AS ({CUST_CALC_STG_SQL}), t AS ({_target_sql('2026-09-14')})
SELECT s.*, CASE WHEN t.customer_id IS NULL THEN 'I' ELSE 'U' END AS op
FROM s LEFT JOIN t ON s.customer_id = t.customer_id
WHERE t.customer_id IS NULL OR {_INC_DIFFERS}"""

CUST_SNAPSHOT_AS_OF_SQL = f"""WITH {history_cte()}
SELECT customer_id, {", ".join(ATTRIBUTES)} FROM hist
WHERE valid_from <= DATE '2026-10-31' AND (valid_to IS NULL OR valid_to > DATE '2026-10-31')"""

HIST_INTEGRITY_AUDIT_SQL = f"""WITH {history_cte()},
ov AS (SELECT a.customer_id FROM hist a JOIN hist b ON a.customer_id = b.customer_id AND a.valid_from < b.valid_from
       AND b.valid_from < coalesce(a.valid_to, DATE '9999-12-31')),
nx AS (SELECT customer_id, valid_to, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS nxt FROM hist),
gp AS (SELECT customer_id FROM nx WHERE nxt IS NOT NULL AND valid_to IS DISTINCT FROM nxt),
rv AS (SELECT customer_id FROM hist WHERE valid_to IS NOT NULL AND valid_to <= valid_from),
cc AS (SELECT customer_id FROM hist GROUP BY 1 HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1)
SELECT 'overlap' AS rule, count(*) AS violations, count(DISTINCT customer_id) AS customers FROM ov
UNION ALL SELECT 'gap', count(*), count(DISTINCT customer_id) FROM gp
UNION ALL SELECT 'reversed', count(*), count(DISTINCT customer_id) FROM rv
UNION ALL SELECT 'current_count', count(*), count(DISTINCT customer_id) FROM cc"""


def _gate(rule_id, check, subject, observed, lower, upper, passed, critical, source):
    return (
        f"SELECT CAST({rule_id} AS BIGINT) AS rule_id, '{check}' AS \"check\", '{subject}' AS subject, "
        f"CAST({observed} AS DOUBLE) AS observed, CAST({lower} AS DOUBLE) AS lower, CAST({upper} AS DOUBLE) AS upper, "
        f"count(*) AS row_count, coalesce({passed}, false) AS passed, {str(critical).lower()} AS critical FROM {source}"
    )


def _share(c):
    return f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END"


CUST_CHECK_STG_SQL = f"WITH s AS ({CUST_CALC_STG_SQL})\n" + "\nUNION ALL\n".join([
    _gate(111, "null_keys", "customer_id", "count(*) FILTER (WHERE customer_id IS NULL)", "NULL", "0",
          "count(*) FILTER (WHERE customer_id IS NULL) = 0", True, "s"),
    *[
        _gate(112, "null_percentage", c, _share(c), "NULL", "5.0",
              f"count(*) = 0 OR count(*) FILTER (WHERE {c} IS NULL) * 100 <= 5.0 * count(*)", False, "s")
        for c in ("full_name", "email")
    ],
    _gate(113, "range", "age", "count(*) FILTER (WHERE age < 18 OR age > 99)", "NULL", "0",
          "count(*) FILTER (WHERE age < 18 OR age > 99) = 0", False, "s"),
    _gate(113, "min", "age", "min(age)", "18", "NULL", "min(age) IS NULL OR min(age) >= 18", False, "s"),
    _gate(113, "max", "age", "max(age)", "NULL", "99", "max(age) IS NULL OR max(age) <= 99", False, "s"),
    _gate(114, "range", "credit_limit", "count(*) FILTER (WHERE credit_limit < 0)", "NULL", "0",
          "count(*) FILTER (WHERE credit_limit < 0) = 0", False, "s"),
    _gate(114, "min", "credit_limit", "min(credit_limit)", "0", "NULL",
          "min(credit_limit) IS NULL OR min(credit_limit) >= 0", False, "s"),
])

CUST_CHECK_INC_SQL = (
    "SELECT CAST(NULL AS BIGINT) AS rule_id, '' AS \"check\", '' AS subject, CAST(NULL AS DOUBLE) AS observed, "
    "CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(0 AS BIGINT) AS row_count, "
    "true AS passed, false AS critical WHERE false"
)

CUST_FINAL_CHECK_SQL = f"WITH h AS ({CUST_CALC_HIST_SQL})\n" + _gate(
    115, "null_keys", "customer_id,valid_from",
    "count(*) FILTER (WHERE customer_id IS NULL OR valid_from IS NULL)", "NULL", "0",
    "count(*) FILTER (WHERE customer_id IS NULL OR valid_from IS NULL) = 0", True, "h",
)

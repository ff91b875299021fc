"""Audits of delivered data and of the loads themselves.

Feed audits find repeated deliveries, conflicting versions, late lines,
dangling references and lines to quarantine.  Load audits read the stage-run
log.  Quality reports apply single rules to source tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import code, day_of, name_key
from martforge.operators import quality
from martforge.operators.versions import TXN_COLUMNS
from martforge.plans.stages import STAGE_ORDER

LINE_KEY = ["source_file", "line_no"]


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Delivered lines with exact repeats removed (a line is its file and line number)."""
    return feed.dropDuplicates(LINE_KEY)


# ------------------------------------------------------------------ feed


def feed_duplicate_report(feed: DataFrame) -> DataFrame:
    """Lines landed more than once, with their number of copies."""
    return (
        feed.groupBy(*LINE_KEY)
        .agg(F.first("load_date").alias("load_date"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def feed_version_conflicts(feed: DataFrame) -> DataFrame:
    """Transactions delivered in one load date with two or more different versions."""
    version_cols = [c for c in TXN_COLUMNS if c not in ("transaction_id", "load_date")]
    versions = (
        feed.where(F.col("transaction_id").isNotNull())
        .select("transaction_id", "load_date", *version_cols)
        .distinct()
    )
    return (
        versions.groupBy("transaction_id", "load_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where(F.col("versions") >= 2)
    )


def feed_late_arrivals(feed: DataFrame) -> DataFrame:
    """Per load date: lines, late lines (over a day old), future-dated lines and the largest lag."""
    lag = F.datediff(F.col("load_date"), day_of("txn_ts"))
    return (
        distinct_lines(feed.select(*LINE_KEY, "load_date", "txn_ts"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(lag > 1).alias("late_count"),
            F.count_if(day_of("txn_ts") > F.col("load_date")).alias("future_count"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def orphan_reference_report(
    feed: DataFrame, accounts: DataFrame, extract: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Lines whose account, counterparty, customer or merchant id points at nothing.

    Lines are first counted per referenced id (map-side partial aggregation
    collapses a hot id to one row per task), and only those per-id counts
    are anti-joined with the registers.
    """
    lines = distinct_lines(
        feed.select(*LINE_KEY, "account_id", "counterparty_account_id", "customer_id", "merchant_id")
    )
    refs = [
        ("account", "account_id", accounts.select(F.col("account_id").alias("__id"))),
        ("counterparty", "counterparty_account_id", accounts.select(F.col("account_id").alias("__id"))),
        ("customer", "customer_id", extract.select(F.col("customer_id").alias("__id"))),
        ("merchant", "merchant_id", merchants.select(F.col("merchant_id").alias("__id"))),
    ]
    parts = []
    for name, col, register in refs:
        per_id = (
            lines.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("__id"))
            .agg(F.count(F.lit(1)).alias("__n"))
        )
        orphans = per_id.join(register.where(F.col("__id").isNotNull()).distinct(), "__id", "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_lines"),
                F.count(F.lit(1)).cast("long").alias("orphan_ids"),
            ).select(F.lit(name).alias("reference"), "orphan_lines", "orphan_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Transaction types the mart accepts, after trimming and upper-casing.
TXN_TYPES = ("PURCHASE", "REFUND", "TRANSFER", "WITHDRAWAL", "FEE")


def broken_rules() -> Column:
    """The names of the quarantine rules a line breaks, as an array (empty for a clean line)."""
    rules = [
        ("null_transaction_id", F.col("transaction_id").isNull()),
        ("null_account_id", F.col("account_id").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("bad_txn_type", F.coalesce(~code("txn_type").isin(*TXN_TYPES), F.lit(True))),
        (
            "bad_currency",
            F.col("currency").isNull() | ~code("currency").rlike(r"^[A-Z]{3}\z"),
        ),
        ("bad_fee", F.coalesce(F.isnan("fee") | (F.col("fee") < 0), F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def quarantine_rules(lines: DataFrame) -> DataFrame:
    """One row per line and broken rule: (source_file, line_no, load_date, transaction_id, rule)."""
    return lines.select(*LINE_KEY, "load_date", "transaction_id", F.explode(broken_rules()).alias("rule"))


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantine rows) of the distinct delivered lines.

    The rules are evaluated once per line, in the same pass as the
    de-duplication: clean lines are those whose list of broken rules is
    empty, so no join between the two outputs is needed.
    """
    flagged = distinct_lines(feed).withColumn("__broken", broken_rules())
    clean = flagged.where(F.size("__broken") == 0).drop("__broken")
    bad = flagged.select(*LINE_KEY, "load_date", "transaction_id", F.explode("__broken").alias("rule"))
    return clean, bad


def merchant_name_duplicates(merchants: DataFrame) -> DataFrame:
    """Names (compared without case and extra spaces) registered under two or more ids."""
    return (
        merchants.select(name_key("merchant_name").alias("name_key"), "merchant_id")
        .groupBy("name_key")
        .agg(
            F.array_sort(F.collect_set("merchant_id")).alias("merchant_ids"),
            F.count_distinct("merchant_id").alias("n"),
        )
        .where(F.col("n") >= 2)
    )


# ------------------------------------------------------------------ loads


def _dedup_log(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["run_id"])


def load_resume_points(log: DataFrame) -> DataFrame:
    """Per mart and load date: leading stages done, and the stage a restart begins with."""
    order = F.create_map(*[x for i, s in enumerate(STAGE_ORDER) for x in (F.lit(s), F.lit(i))])
    runs = _dedup_log(log).select("mart", "stage", "load_date", "status", order[F.col("stage")].alias("__i"))
    mart_stages = (
        runs.where(F.col("__i").isNotNull())
        .groupBy("mart")
        .agg(F.array_sort(F.collect_set(F.struct("__i", "stage"))).alias("__stages"))
        .select("mart", F.transform("__stages", lambda x: x["stage"]).alias("__stages"))
    )
    done = runs.groupBy("mart", "load_date").agg(
        F.collect_set(F.when(F.col("status") == "SUCCESS", F.col("stage"))).alias("__ok")
    )
    joined = done.join(mart_stages, "mart", "left").select(
        "mart",
        "load_date",
        F.filter(
            F.coalesce("__stages", F.array().cast("array<string>")),
            lambda s: ~F.array_contains(F.col("__ok"), s),
        ).alias("__missing"),
        F.coalesce("__stages", F.array().cast("array<string>")).alias("__stages"),
    )
    first_missing = F.element_at("__missing", 1)
    return joined.select(
        "mart",
        "load_date",
        F.when(F.size("__missing") == 0, F.size("__stages"))
        .otherwise(F.array_position("__stages", first_missing) - 1)
        .cast("int")
        .alias("done_stages"),
        F.when(F.size("__missing") > 0, first_missing).alias("resume_stage"),
    )


def stage_run_stats(log: DataFrame) -> DataFrame:
    """Per mart and stage: runs, failures, unfinished runs, retried dates, duration, rows."""
    secs = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1_000_000.0)
    return (
        _dedup_log(log)
        .groupBy("mart", "stage")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
            F.count_distinct(F.when(F.col("attempt") > 1, F.col("load_date"))).alias("retried_dates"),
            F.avg(secs).alias("avg_seconds"),
            F.sum("rows_written").alias("rows_written"),
        )
    )


def load_volume_anomaly(feed: DataFrame, window: int = 14, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Load dates whose distinct-line volume departs from the median of the previous ``window`` dates.

    The window runs over the per-date volumes (one row per load date).
    """
    vol = distinct_lines(feed.select(*LINE_KEY, "load_date")).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("volume")
    )
    w = Window.orderBy("load_date").rowsBetween(-window, -1)
    base = vol.select(
        "load_date",
        "volume",
        F.array_sort(F.collect_list("volume").over(w)).alias("__prev"),
    ).where(F.size("__prev") == window)
    mid = window // 2
    if window % 2 == 0:
        expected = (F.element_at("__prev", mid) + F.element_at("__prev", mid + 1)) / F.lit(2.0)
    else:
        expected = F.element_at("__prev", mid + 1).cast("double")
    ratio = F.col("volume") / F.col("expected")
    return (
        base.select("load_date", "volume", expected.cast("double").alias("expected"))
        .withColumn("ratio", ratio)
        .withColumn("flagged", (F.col("ratio") < low) | (F.col("ratio") > high))
    )


# ---------------------------------------------------------------- quality


def check_report(df: DataFrame, rule: quality.Rule, check: str | None = None) -> DataFrame:
    """A single rule's report rows, optionally only those of one measurement."""
    rep = quality.evaluate(df, [rule])
    if check is not None:
        rep = rep.where(F.col("check") == check)
    return rep


def _as_text(column: T.StructField) -> Column:
    """A value as text, different for every two values that differ."""
    c, kind = F.col(f"`{column.name}`"), column.dataType
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0).cast(kind)  # minus zero equals zero
    elif isinstance(kind, T.TimestampType):
        c = F.unix_micros(c)  # local times repeat when clocks go back
    elif isinstance(kind, T.BinaryType):
        c = F.hex(c)
    elif isinstance(kind, (T.ArrayType, T.StructType)):
        c = F.when(c.isNotNull(), F.to_json(F.struct(c), {"ignoreNullFields": "false"}))
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """NULLs, non-NULL values, exact distinct values and NaNs of every column, in one scan.

    Values are counted as pairs of column and text.  Such a row holds one value,
    so a task keeps far less than with a distinct count of each column, whose
    rows hold all columns.
    """
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    pairs = [F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in df.schema.fields]
    counted = df.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A table without rows still has a line for each column.
    none = df.sparkSession.createDataFrame([(f.name, None, 0) for f in df.schema.fields], counted.schema)
    n, missing = F.col("n"), F.col("value").isNull()
    is_nan = F.col("column_name").isin(floats) & F.col("value").eqNullSafe("NaN")
    return counted.unionByName(none).groupBy("column_name").agg(
        F.sum(F.when(missing, n).otherwise(0)).alias("null_count"),
        F.sum(F.when(missing, 0).otherwise(n)).alias("non_null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(is_nan, n).otherwise(0)).alias("nan_count"),
    )


def learned_range_rules(
    staged: dict[str, DataFrame],
    columns: dict[str, list[str]],
    marts: dict[str, str],
    first_rule_id: int = 1000,
    lower_q: float = 0.01,
    upper_q: float = 0.99,
) -> DataFrame:
    """Propose ``numeric_conditions`` rules from past staged data.

    For each staging table and numeric column, the proposed bounds are the
    ``lower_q`` and ``upper_q`` quantiles of all past values (approximate, with
    a rank error of 1/10000), widened outward to whole numbers: the rare
    outliers of history would be flagged while ordinary days pass.  Output
    has the shape of the stored rules table, plus the number of values seen.
    """
    parts = []
    for table, df in staged.items():
        for col in columns[table]:
            q = F.percentile_approx(F.col(col).cast("double"), [lower_q, upper_q], 10000)
            parts.append(
                df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double")))
                .agg(q.alias("__q"), F.count(F.lit(1)).alias("__n"))
                .select(
                    F.lit(marts[table]).alias("mart"),
                    F.lit(table).alias("table_name"),
                    F.lit("numeric_conditions").alias("check_name"),
                    F.array(F.lit(col)).alias("columns"),
                    F.lit(None).cast("double").alias("threshold"),
                    F.floor(F.col("__q")[0]).cast("double").alias("min_value"),
                    F.ceil(F.col("__q")[1]).cast("double").alias("max_value"),
                    F.lit(None).cast("double").alias("sum_value"),
                    F.lit(False).alias("critical"),
                    F.col("__n").alias("sample_rows"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy("table_name", "columns")
    return out.select(
        (F.lit(first_rule_id) + F.row_number().over(w) - 1).cast("long").alias("rule_id"), *out.columns
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the audits return, over the delivered tables.

FEED_DUPLICATE_REPORT_SQL = """SELECT source_file, line_no, any_value(load_date) AS load_date, count(*) AS copies
FROM txn_feed GROUP BY source_file, line_no HAVING count(*) > 1"""

FEED_VERSION_CONFLICTS_SQL = """WITH v AS (
  SELECT DISTINCT transaction_id, load_date, account_id, customer_id, merchant_id, counterparty_account_id,
         txn_ts, txn_type, amount, currency, fee, status, channel, description
  FROM txn_feed WHERE transaction_id IS NOT NULL)
SELECT transaction_id, load_date, count(*) AS versions, min(amount) AS min_amount, max(amount) AS max_amount
FROM v GROUP BY transaction_id, load_date HAVING count(*) >= 2"""

FEED_LATE_ARRIVALS_SQL = """WITH l AS (SELECT DISTINCT * FROM txn_feed)
SELECT load_date, count(*) AS line_count,
       count(*) FILTER (WHERE date_diff('day', CAST(txn_ts AS DATE), load_date) > 1) AS late_count,
       count(*) FILTER (WHERE CAST(txn_ts AS DATE) > load_date) AS future_count,
       CAST(max(date_diff('day', CAST(txn_ts AS DATE), load_date)) AS INTEGER) AS max_lag_days
FROM l GROUP BY load_date"""

ORPHAN_REFERENCE_REPORT_SQL = """WITH l AS (SELECT DISTINCT * FROM txn_feed),
o AS (
  SELECT 'account' AS reference, account_id AS id FROM l
   WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
  UNION ALL
  SELECT 'counterparty', counterparty_account_id FROM l
   WHERE counterparty_account_id IS NOT NULL
     AND counterparty_account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
  UNION ALL
  SELECT 'customer', customer_id FROM l
   WHERE customer_id IS NOT NULL
     AND customer_id NOT IN (SELECT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'merchant', merchant_id FROM l
   WHERE merchant_id IS NOT NULL
     AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL))
SELECT r.reference, CAST(count(o.id) AS BIGINT) AS orphan_lines, CAST(count(DISTINCT o.id) AS BIGINT) AS orphan_ids
FROM (VALUES ('account'), ('counterparty'), ('customer'), ('merchant')) r(reference)
LEFT JOIN o ON o.reference = r.reference GROUP BY r.reference"""

TXN_QUARANTINE_SQL = """WITH l AS (SELECT DISTINCT * FROM txn_feed),
r AS (
  SELECT source_file, line_no, load_date, transaction_id, 'null_transaction_id' AS rule FROM l WHERE transaction_id IS NULL
  UNION ALL SELECT source_file, line_no, load_date, transaction_id, 'null_account_id' FROM l WHERE account_id IS NULL
  UNION ALL SELECT source_file, line_no, load_date, transaction_id, 'null_amount' FROM l WHERE amount IS NULL
  UNION ALL SELECT source_file, line_no, load_date, transaction_id, 'bad_txn_type' FROM l
   WHERE txn_type IS NULL OR upper(trim(txn_type)) NOT IN ('PURCHASE', 'REFUND', 'TRANSFER', 'WITHDRAWAL', 'FEE')
  UNION ALL SELECT source_file, line_no, load_date, transaction_id, 'bad_currency' FROM l
   WHERE currency IS NULL OR NOT regexp_full_match(upper(trim(currency)), '[A-Z]{3}')
  UNION ALL SELECT source_file, line_no, load_date, transaction_id, 'bad_fee' FROM l
   WHERE fee IS NOT NULL AND (isnan(fee) OR fee < 0))
SELECT * FROM r"""

MERCHANT_NAME_DUPLICATES_SQL = """WITH k AS (
  SELECT lower(trim(regexp_replace(merchant_name, '\\s+', ' ', 'g'))) AS name_key, merchant_id FROM merchants)
SELECT name_key, list_sort(list(DISTINCT merchant_id)) AS merchant_ids, count(DISTINCT merchant_id) AS n
FROM k GROUP BY name_key HAVING count(DISTINCT merchant_id) >= 2"""

LOAD_RESUME_POINTS_SQL = """WITH l AS (SELECT DISTINCT * FROM load_log),
ord AS (SELECT * FROM (VALUES ('stage_preload', 0), ('stage_calc_stg', 1), ('stage_check_stg', 2),
        ('stage_calc_inc', 3), ('stage_check_inc', 4), ('stage_MTP', 5), ('stage_hist', 6),
        ('final_check', 7)) t(stage, i)),
ms AS (SELECT DISTINCT l.mart, o.stage, o.i FROM l JOIN ord o ON l.stage = o.stage),
md AS (SELECT DISTINCT mart, load_date FROM l),
grid AS (SELECT md.mart, md.load_date, ms.stage, ms.i,
                EXISTS (SELECT 1 FROM l WHERE l.mart = md.mart AND l.load_date = md.load_date
                        AND l.stage = ms.stage AND l.status = 'SUCCESS') AS ok
         FROM md JOIN ms ON md.mart = ms.mart),
firstmiss AS (SELECT mart, load_date, min(i) FILTER (WHERE NOT ok) AS mi, count(*) AS n FROM grid GROUP BY 1, 2)
SELECT f.mart, f.load_date,
       CAST(CASE WHEN f.mi IS NULL THEN f.n
                 ELSE (SELECT count(*) FROM ms WHERE ms.mart = f.mart AND ms.i < f.mi) END AS INTEGER) AS done_stages,
       (SELECT o.stage FROM ord o WHERE o.i = f.mi) AS resume_stage
FROM firstmiss f"""

STAGE_RUN_STATS_SQL = """WITH l AS (SELECT DISTINCT * FROM load_log)
SELECT mart, stage, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       count(DISTINCT load_date) FILTER (WHERE attempt > 1) AS retried_dates,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       CAST(sum(rows_written) AS BIGINT) AS rows_written
FROM l GROUP BY mart, stage"""

LOAD_VOLUME_ANOMALY_SQL = """WITH v AS (SELECT load_date, count(*) AS volume
                                        FROM (SELECT DISTINCT source_file, line_no, load_date FROM txn_feed) GROUP BY 1),
w AS (SELECT load_date, volume,
             list_sort(list(volume) OVER (ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)) AS prev
      FROM v)
SELECT load_date, volume, (prev[7] + prev[8]) / 2.0 AS expected,
       volume / ((prev[7] + prev[8]) / 2.0) AS ratio,
       volume / ((prev[7] + prev[8]) / 2.0) < 0.5 OR volume / ((prev[7] + prev[8]) / 2.0) > 1.5 AS flagged
FROM w WHERE len(prev) = 14"""

_FEED_COLUMNS_FOR_PROFILE = [
    ("transaction_id", False), ("account_id", False), ("customer_id", False), ("merchant_id", False),
    ("counterparty_account_id", False), ("txn_ts", False), ("txn_type", False), ("amount", False),
    ("currency", False), ("fee", True), ("status", False), ("channel", False), ("description", False),
    ("load_date", False), ("source_file", False), ("line_no", False), ("ingested_at", False),
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count({c}) AS non_null_count, count(DISTINCT {c}) AS distinct_count,
       {"count(*) FILTER (WHERE isnan(" + c + "))" if is_float else "CAST(0 AS BIGINT)"} AS nan_count
FROM txn_feed"""
    for c, is_float in _FEED_COLUMNS_FOR_PROFILE
)

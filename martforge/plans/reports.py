"""Reporting-layer queries over the transaction feed.

Most reports start from the current version of every transaction
(:func:`martforge.operators.versions.current_versions`) and carry only the
columns they need, so the Parquet scan reads just those.  Aggregations are
hash aggregates with map-side partial aggregation, which keeps the very large
corporate customer from concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import code, day_of, month_of
from martforge.operators import asof, joins
from martforge.operators.versions import current_versions, settled
from martforge.plans import customers as cust
from martforge.plans.snapshots import stage_fx_rates

MONEY = "decimal(38,2)"


def daily_turnover_by_merchant(feed: DataFrame) -> DataFrame:
    """Settled card turnover per day, merchant and currency (refunds negative)."""
    cur = current_versions(feed, ["merchant_id", "txn_ts", "txn_type", "amount", "currency", "status"])
    rows = settled(cur, "PURCHASE", "REFUND").where(F.col("merchant_id").isNotNull())
    return rows.groupBy(
        day_of("txn_ts").alias("txn_date"), "merchant_id", code("currency").alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("amount_sum"),
    )


def turnover_cube(feed: DataFrame) -> DataFrame:
    """Settled counts and amounts over every combination of channel and type, with totals."""
    cur = current_versions(feed, ["channel", "txn_type", "amount", "status"])
    rows = settled(cur).select(code("channel").alias("channel"), code("txn_type").alias("txn_type"), "amount")
    return rows.cube("channel", "txn_type").agg(
        (F.grouping("channel") == 1).alias("all_channels"),
        (F.grouping("txn_type") == 1).alias("all_types"),
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("amount_sum"),
    ).select("channel", "txn_type", "all_channels", "all_types", "txn_count", "amount_sum")


def customer_monthly_spend(feed: DataFrame) -> DataFrame:
    """Monthly settled card spend per customer and currency, plus a total over all months."""
    cur = current_versions(feed, ["customer_id", "txn_ts", "txn_type", "amount", "currency", "status"])
    rows = (
        settled(cur, "PURCHASE", "REFUND")
        .where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
        .select("customer_id", month_of("txn_ts").alias("month"), code("currency").alias("currency"), "amount")
    )
    return (
        rows.groupingSets(
            [["customer_id", "month", "currency"], ["customer_id", "currency"]],
            "customer_id", "month", "currency",
        )
        .agg(F.sum("amount").cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("txn_count"))
        .select("customer_id", "month", "currency", "spend", "txn_count")
    )


def account_running_total(feed: DataFrame) -> DataFrame:
    """Running total of settled amounts per account in (txn_ts, transaction_id) order.

    A single window over an account would put all of a hot account's rows in
    one task.  Instead each account's rows are cut into day blocks: running
    sums are computed inside each (account, day) block, the block totals are
    prefix-summed per account (a small table: accounts x days), and each row
    adds the total of the blocks before its own.
    """
    cur = current_versions(feed, ["account_id", "txn_ts", "amount", "status"])
    rows = settled(cur).where(F.col("account_id").isNotNull() & F.col("amount").isNotNull()).select(
        "account_id", "transaction_id", "txn_ts", "amount", day_of("txn_ts").alias("__day")
    )
    inner = Window.partitionBy("account_id", "__day").orderBy("txn_ts", "transaction_id")
    frame = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*",
        F.sum("amount").over(frame).alias("__run"),
        F.row_number().over(inner).alias("__pos"),
    )
    blocks = rows.groupBy("account_id", "__day").agg(
        F.sum("amount").alias("__total"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy("account_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "account_id",
        "__day",
        F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__amt_before"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
    )
    return local.join(offsets, ["account_id", "__day"]).select(
        "account_id",
        "transaction_id",
        "txn_ts",
        "amount",
        (F.col("__n_before") + F.col("__pos")).cast("long").alias("seq"),
        (F.col("__amt_before") + F.col("__run")).cast(MONEY).alias("running_amount"),
    )


def top_merchants_per_day(feed: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest merchants per day by settled purchases (ties: lower merchant id first)."""
    cur = current_versions(feed, ["merchant_id", "txn_ts", "txn_type", "status"])
    counts = (
        settled(cur, "PURCHASE")
        .where(F.col("merchant_id").isNotNull())
        .groupBy(day_of("txn_ts").alias("txn_date"), "merchant_id")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
    w = Window.partitionBy("txn_date").orderBy(F.col("txn_count").desc(), F.col("merchant_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("txn_date", F.col("rank").cast("int").alias("rank"), "merchant_id", "txn_count")
    )


def fx_converted_amounts(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Settled amounts in euro at the latest published rate on or before the transaction date."""
    cur = current_versions(feed, ["txn_ts", "amount", "currency", "status"])
    rows = settled(cur).where(F.col("amount").isNotNull()).select(
        "transaction_id", code("currency").alias("currency"), "amount", day_of("txn_ts").alias("__d")
    )
    ref = stage_fx_rates(rates).select("rate_date", "currency", F.col("rate_to_eur").alias("rate"))
    out = asof.asof_lookup(rows, "currency", "__d", ref, "currency", "rate_date", ["rate"])
    return out.select(
        "transaction_id",
        "currency",
        "amount",
        "rate_date",
        "rate",
        (F.col("amount") * F.col("rate")).cast("double").alias("amount_eur"),
    )


def customer_totals(feed: DataFrame) -> DataFrame:
    """Per-customer activity over the whole feed."""
    cur = current_versions(feed, ["customer_id", "account_id", "txn_ts", "amount", "status"])
    return (
        cur.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.sum(F.when(F.col("status") == "SETTLED", F.col("amount"))).cast(MONEY).alias("settled_amount"),
            F.min("txn_ts").alias("first_ts"),
            F.max("txn_ts").alias("last_ts"),
        )
    )


def transfer_edges(feed: DataFrame) -> DataFrame:
    """Settled transfers between two known accounts: (account_id, counterparty_account_id, txn_ts, amount)."""
    cur = current_versions(feed, ["account_id", "counterparty_account_id", "txn_ts", "txn_type", "amount", "status"])
    return settled(cur, "TRANSFER").where(
        F.col("account_id").isNotNull() & F.col("counterparty_account_id").isNotNull()
    )


def transfer_daily_flows(feed: DataFrame) -> DataFrame:
    """Daily money flows per ordered account pair."""
    return transfer_edges(feed).groupBy(
        day_of("txn_ts").alias("txn_date"), "account_id", "counterparty_account_id"
    ).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").cast(MONEY).alias("amount_sum"),
    )


def approx_distinct_customers_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per load date estimated with HyperLogLog++, and exact line counts."""
    return feed.groupBy("load_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_amount_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of settled amounts per type (rank error 1/accuracy)."""
    cur = current_versions(feed, ["txn_type", "amount", "status"])
    rows = settled(cur).where(F.col("amount").isNotNull()).select(code("txn_type").alias("txn_type"), "amount")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("txn_type").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "txn_type",
        "n",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def heavy_merchants(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants carrying at least ``share`` of settled purchases, with their counts.

    Counts per merchant are exact (a partially aggregated group-by, one row
    per merchant); only the grand total comes back to the driver to set the
    threshold.
    """
    cur = current_versions(feed, ["merchant_id", "txn_type", "status"])
    counts = (
        settled(cur, "PURCHASE")
        .where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    total = counts.agg(F.sum("c")).first()[0] or 0
    return counts.where(F.col("c") >= F.lit(share * total)).select(
        "merchant_id", F.col("c").cast("double").alias("est_count")
    )


def txn_with_customer_as_of(feed: DataFrame, extract: DataFrame) -> DataFrame:
    """Each current transaction with the segment and city valid on its date."""
    cur = current_versions(feed, ["customer_id", "txn_ts"]).where(F.col("customer_id").isNotNull())
    facts = cur.select("transaction_id", "customer_id", "txn_ts", day_of("txn_ts").alias("__d"))
    hist = cust.rebuild_history(extract).select(
        "customer_id", F.col("valid_from").alias("__vf"), F.col("valid_to").alias("__vt"), "segment", "city"
    )
    d = F.col("__d")
    cond = (F.col("__vf") <= d) & (F.col("__vt").isNull() | (d < F.col("__vt")))
    out = joins.dimension_join(facts, hist, ["customer_id"], "left", extra=cond)
    return out.select("transaction_id", "customer_id", "txn_ts", "segment", "city")


def txn_enriched(feed: DataFrame, accounts: DataFrame, extract: DataFrame) -> DataFrame:
    """Current transactions with their account's product and their customer's open version."""
    cur = current_versions(feed, ["account_id", "customer_id", "amount"])
    acct = accounts.select("account_id", code("product_code").alias("product_code"))
    hist = cust.rebuild_history(extract)
    open_v = hist.where(F.col("valid_to").isNull()).select("customer_id", "segment", "city")
    with_acct = joins.dimension_join(cur, acct, ["account_id"], "left")
    out = joins.dimension_join(with_acct, open_v, ["customer_id"], "left")
    return out.select("transaction_id", "account_id", "customer_id", "amount", "product_code", "segment", "city")


def account_monthly_statement(feed: DataFrame) -> DataFrame:
    """Opening amount, money in, money out and closing amount of every account, currency and month.

    Months run from the pair's first entry to the latest month of any account.
    A month without entries repeats the closing amount before it, so gaps are
    filled from the monthly totals and need no join with a calendar.
    """
    cur = current_versions(feed, ["account_id", "counterparty_account_id", "txn_ts", "txn_type", "amount", "currency", "status"])
    own = F.struct(F.col("account_id"), (-F.col("amount")).alias("entry"))
    other = F.struct(F.col("counterparty_account_id").alias("account_id"), F.col("amount").alias("entry"))
    entries = settled(cur).where(F.col("amount").isNotNull()).select(
        code("currency").alias("currency"), month_of("txn_ts").alias("__m"),
        F.inline(F.when(code("txn_type") == "TRANSFER", F.array(own, other)).otherwise(F.array(own))),
    ).where(F.col("account_id").isNotNull())
    months = entries.groupBy("account_id", "currency", "__m").agg(
        F.sum(F.greatest("entry", F.lit(0))).cast(MONEY).alias("__in"),
        F.sum(F.greatest(-F.col("entry"), F.lit(0))).cast(MONEY).alias("__out"),
        F.count(F.lit(1)).alias("__n"),
    )
    w = Window.partitionBy("account_id", "currency").orderBy("__m")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (
        months.crossJoin(F.broadcast(months.agg(F.max("__m").alias("__last"))))
        .withColumn("closing", F.sum(F.col("__in") - F.col("__out")).over(so_far).cast(MONEY))
        .withColumn("__until", F.coalesce(F.add_months(F.lead("__m").over(w), -1), F.col("__last")))
        .withColumn("month", F.explode(F.sequence("__m", "__until", F.expr("interval 1 month"))))
    )
    in_month = lambda c: F.when(F.col("month") == F.col("__m"), F.col(c)).otherwise(F.lit(0))
    return filled.select(
        "account_id", "currency", "month",
        (F.col("closing") - in_month("__in") + in_month("__out")).cast(MONEY).alias("opening"),
        in_month("__in").cast(MONEY).alias("money_in"),
        in_month("__out").cast(MONEY).alias("money_out"),
        "closing",
        in_month("__n").cast("long").alias("entry_count"),
    )


def cust_hist_point_in_time_join(feed: DataFrame, extract: DataFrame) -> DataFrame:
    """Each current transaction with the customer version in force at its exact time.

    A version starts at ``updated_at``.  Where the latest extract holds
    different rows for one start, there is no such version.
    """
    starts = (
        extract.where(F.col("customer_id").isNotNull()).distinct()
        .groupBy("customer_id", "updated_at", "extract_date")
        .agg(F.struct(F.count(F.lit(1)).alias("n"), F.first("segment").alias("segment"), F.first("city").alias("city")).alias("__v"))
        .groupBy("customer_id", F.col("updated_at").alias("valid_from"))
        .agg(F.max_by("__v", "extract_date").alias("__v"))
        .where(F.col("__v.n") == 1)
    )
    until = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    hist = starts.select("customer_id", "valid_from", until.alias("__until"), "__v.segment", "__v.city")
    at = F.col("txn_ts")
    cond = (F.col("valid_from") <= at) & (F.col("__until").isNull() | (at < F.col("__until")))
    cur = current_versions(feed, ["customer_id", "txn_ts"])
    out = joins.dimension_join(cur, hist, ["customer_id"], "left", extra=cond)
    return out.select("transaction_id", "customer_id", "txn_ts", "valid_from", "segment", "city")


def turnover_report_eur(
    feed: DataFrame, rates: DataFrame, extract: DataFrame, merchants: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Monthly card turnover in euro by customer segment, merchant category and account product."""
    cur = current_versions(
        feed, ["account_id", "customer_id", "merchant_id", "txn_ts", "txn_type", "amount", "currency", "status"])
    rows = settled(cur, "PURCHASE", "REFUND").where(F.col("amount").isNotNull()).select(
        "account_id", "customer_id", "merchant_id", "amount", month_of("txn_ts").alias("month"),
        code("currency").alias("currency"), day_of("txn_ts").alias("__d"),
    )
    ref = stage_fx_rates(rates).select("rate_date", "currency", F.col("rate_to_eur").alias("rate"))
    rows = asof.asof_lookup(rows, "currency", "__d", ref, "currency", "rate_date", ["rate"])
    hist = cust.rebuild_history(extract).select(
        "customer_id", F.col("valid_from").alias("__vf"), F.col("valid_to").alias("__vt"), "segment")
    d = F.col("__d")
    cond = (F.col("__vf") <= d) & (F.col("__vt").isNull() | (d < F.col("__vt")))
    rows = joins.dimension_join(rows, hist, ["customer_id"], "left", extra=cond)
    rows = joins.dimension_join(rows, merchants.select("merchant_id", "category"), ["merchant_id"], "left")
    products = accounts.select("account_id", code("product_code").alias("product_code"))
    rows = joins.dimension_join(rows, products, ["account_id"], "left")
    return rows.groupBy("month", "segment", "category", "product_code").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("rate").isNull()).alias("unconverted"),
        F.sum(F.col("amount") * F.col("rate")).cast("decimal(38,8)").alias("turnover_eur"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the reports return, over the delivered tables
# registered as views under their own names.  Tests compare the jobs with them.

CURRENT_VERSIONS_CTE = """cur AS (
  SELECT * FROM txn_feed WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id
          ORDER BY load_date DESC, ingested_at DESC, source_file DESC, line_no DESC) = 1)"""

DAILY_TURNOVER_BY_MERCHANT_SQL = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT CAST(txn_ts AS DATE) AS txn_date, merchant_id, upper(trim(currency)) AS currency,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum
FROM cur
WHERE status = 'SETTLED' AND upper(trim(txn_type)) IN ('PURCHASE', 'REFUND') AND merchant_id IS NOT NULL
GROUP BY 1, 2, 3"""

TURNOVER_CUBE_SQL = f"""WITH {CURRENT_VERSIONS_CTE},
s AS (SELECT upper(trim(channel)) AS channel, upper(trim(txn_type)) AS txn_type, amount
      FROM cur WHERE status = 'SETTLED')
SELECT channel, txn_type, GROUPING(channel) = 1 AS all_channels, GROUPING(txn_type) = 1 AS all_types,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum
FROM s GROUP BY CUBE (channel, txn_type)"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""WITH {CURRENT_VERSIONS_CTE},
s AS (SELECT customer_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month,
             upper(trim(currency)) AS currency, amount
      FROM cur
      WHERE status = 'SETTLED' AND upper(trim(txn_type)) IN ('PURCHASE', 'REFUND')
        AND customer_id IS NOT NULL AND amount IS NOT NULL)
SELECT customer_id, month, currency, CAST(sum(amount) AS DECIMAL(38,2)) AS spend, count(*) AS txn_count
FROM s GROUP BY GROUPING SETS ((customer_id, month, currency), (customer_id, currency))"""

ACCOUNT_RUNNING_TOTAL_SQL = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT account_id, transaction_id, txn_ts, amount,
       row_number() OVER w AS seq,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_amount
FROM cur
WHERE status = 'SETTLED' AND account_id IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, transaction_id)"""

TOP_MERCHANTS_PER_DAY_SQL = f"""WITH {CURRENT_VERSIONS_CTE},
c AS (SELECT CAST(txn_ts AS DATE) AS txn_date, merchant_id, count(*) AS txn_count
      FROM cur
      WHERE status = 'SETTLED' AND upper(trim(txn_type)) = 'PURCHASE' AND merchant_id IS NOT NULL
      GROUP BY 1, 2)
SELECT txn_date, CAST(rank AS INTEGER) AS rank, merchant_id, txn_count FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_date ORDER BY txn_count DESC, merchant_id) AS rank FROM c)
WHERE rank <= 5"""

FX_CONVERTED_AMOUNTS_SQL = f"""WITH {CURRENT_VERSIONS_CTE},
fx AS (SELECT rate_date, upper(trim(currency)) AS currency, arg_max(rate_to_eur, published_at) AS rate
       FROM fx_rates GROUP BY 1, 2),
t AS (SELECT transaction_id, upper(trim(currency)) AS currency, amount, CAST(txn_ts AS DATE) AS d
      FROM cur WHERE status = 'SETTLED' AND amount IS NOT NULL)
SELECT t.transaction_id, t.currency, t.amount, fx.rate_date, fx.rate,
       CAST(t.amount * fx.rate AS DOUBLE) AS amount_eur
FROM t ASOF LEFT JOIN fx ON t.currency = fx.currency AND t.d >= fx.rate_date"""

CUSTOMER_TOTALS_SQL = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT customer_id, count(*) AS txn_count, count(DISTINCT account_id) AS account_count,
       CAST(sum(amount) FILTER (WHERE status = 'SETTLED') AS DECIMAL(38,2)) AS settled_amount,
       min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TRANSFER_DAILY_FLOWS_SQL = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT CAST(txn_ts AS DATE) AS txn_date, account_id, counterparty_account_id,
       count(*) AS transfers, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum
FROM cur
WHERE status = 'SETTLED' AND upper(trim(txn_type)) = 'TRANSFER'
  AND account_id IS NOT NULL AND counterparty_account_id IS NOT NULL
GROUP BY 1, 2, 3"""

# The customer history rebuilt from every extract: per customer and date the
# latest row (dates where different rows tie on it are skipped), a version
# at every change of attributes.
CUSTOMER_HISTORY_CTE = """ce AS (SELECT DISTINCT * FROM customer_extract),
top AS (SELECT * FROM ce
        QUALIFY updated_at = max(updated_at) OVER (PARTITION BY customer_id, extract_date)),
daily AS (SELECT customer_id, extract_date, any_value(full_name) AS full_name, any_value(age) AS age,
                 any_value(email) AS email, any_value(city) AS city, any_value(segment) AS segment,
                 any_value(status) AS status, any_value(credit_limit) AS credit_limit
          FROM top GROUP BY customer_id, extract_date HAVING count(*) = 1),
marked AS (SELECT *, row_number() OVER w = 1
                   OR full_name IS DISTINCT FROM lag(full_name) OVER w
                   OR age IS DISTINCT FROM lag(age) OVER w
                   OR email IS DISTINCT FROM lag(email) OVER w
                   OR city IS DISTINCT FROM lag(city) OVER w
                   OR segment IS DISTINCT FROM lag(segment) OVER w
                   OR status IS DISTINCT FROM lag(status) OVER w
                   OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER w AS starts
           FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
hist AS (SELECT customer_id, full_name, age, email, city, segment, status, credit_limit,
                extract_date AS valid_from,
                lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS valid_to
         FROM marked WHERE starts)"""

TXN_WITH_CUSTOMER_AS_OF_SQL = f"""WITH {CURRENT_VERSIONS_CTE}, {CUSTOMER_HISTORY_CTE}
SELECT c.transaction_id, c.customer_id, c.txn_ts, h.segment, h.city
FROM cur c LEFT JOIN hist h
  ON c.customer_id = h.customer_id AND h.valid_from <= CAST(c.txn_ts AS DATE)
 AND (h.valid_to IS NULL OR CAST(c.txn_ts AS DATE) < h.valid_to)
WHERE c.customer_id IS NOT NULL"""

TXN_ENRICHED_SQL = f"""WITH {CURRENT_VERSIONS_CTE}, {CUSTOMER_HISTORY_CTE}
SELECT c.transaction_id, c.account_id, c.customer_id, c.amount,
       upper(trim(a.product_code)) AS product_code, h.segment, h.city
FROM cur c
LEFT JOIN accounts a ON c.account_id = a.account_id
LEFT JOIN (SELECT * FROM hist WHERE valid_to IS NULL) h ON c.customer_id = h.customer_id"""

ACCOUNT_MONTHLY_STATEMENT_SQL = f"""WITH {CURRENT_VERSIONS_CTE},
s AS (SELECT *, upper(trim(currency)) AS cy, CAST(date_trunc('month', txn_ts) AS DATE) AS m
      FROM cur WHERE status = 'SETTLED' AND amount IS NOT NULL),
e AS (SELECT account_id, cy, m, -amount AS entry FROM s WHERE account_id IS NOT NULL
      UNION ALL
      SELECT counterparty_account_id, cy, m, amount FROM s
      WHERE upper(trim(txn_type)) = 'TRANSFER' AND counterparty_account_id IS NOT NULL),
k AS (SELECT account_id, cy, unnest(generate_series(min(m), (SELECT max(m) FROM e), INTERVAL 1 MONTH))::DATE AS month
      FROM e GROUP BY account_id, cy),
t AS (SELECT k.account_id, k.cy, k.month, coalesce(sum(entry) FILTER (WHERE entry > 0), 0) AS money_in,
             coalesce(-sum(entry) FILTER (WHERE entry < 0), 0) AS money_out, count(entry) AS n
      FROM k LEFT JOIN e ON k.account_id = e.account_id AND k.cy IS NOT DISTINCT FROM e.cy AND k.month = e.m
      GROUP BY 1, 2, 3),
r AS (SELECT *, sum(money_in - money_out) OVER (PARTITION BY account_id, cy ORDER BY month) AS closing FROM t)
SELECT account_id, cy AS currency, month, CAST(closing - money_in + money_out AS DECIMAL(38,2)) AS opening,
       CAST(money_in AS DECIMAL(38,2)) AS money_in, CAST(money_out AS DECIMAL(38,2)) AS money_out,
       CAST(closing AS DECIMAL(38,2)) AS closing, n AS entry_count
FROM r"""

CUST_HIST_POINT_IN_TIME_JOIN_SQL = f"""WITH {CURRENT_VERSIONS_CTE},
l AS (SELECT DISTINCT * FROM customer_extract
      QUALIFY extract_date = max(extract_date) OVER (PARTITION BY customer_id, updated_at)),
v AS (SELECT customer_id, updated_at AS valid_from, any_value(segment) AS segment, any_value(city) AS city
      FROM l GROUP BY 1, 2 HAVING count(*) = 1)
SELECT c.transaction_id, c.customer_id, c.txn_ts, v.valid_from, v.segment, v.city
FROM cur c ASOF LEFT JOIN v ON c.customer_id = v.customer_id AND c.txn_ts >= v.valid_from"""

TURNOVER_REPORT_EUR_SQL = f"""WITH {CURRENT_VERSIONS_CTE}, {CUSTOMER_HISTORY_CTE},
fx AS (SELECT rate_date, upper(trim(currency)) AS currency, arg_max(rate_to_eur, published_at) AS rate
       FROM fx_rates GROUP BY 1, 2),
t AS (SELECT *, upper(trim(currency)) AS cy, CAST(txn_ts AS DATE) AS d FROM cur
      WHERE status = 'SETTLED' AND amount IS NOT NULL AND upper(trim(txn_type)) IN ('PURCHASE', 'REFUND')),
c AS (SELECT t.*, fx.rate FROM t ASOF LEFT JOIN fx ON t.cy = fx.currency AND t.d >= fx.rate_date)
SELECT CAST(date_trunc('month', c.txn_ts) AS DATE) AS month, h.segment, m.category,
       upper(trim(a.product_code)) AS product_code, count(*) AS txn_count,
       count(*) FILTER (WHERE c.rate IS NULL) AS unconverted, CAST(sum(c.amount * c.rate) AS DECIMAL(38,8)) AS turnover_eur
FROM c
LEFT JOIN hist h ON c.customer_id = h.customer_id AND h.valid_from <= c.d AND (h.valid_to IS NULL OR c.d < h.valid_to)
LEFT JOIN merchants m ON c.merchant_id = m.merchant_id
LEFT JOIN accounts a ON c.account_id = a.account_id
GROUP BY 1, 2, 3, 4"""

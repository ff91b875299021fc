"""Jobs over a folder of delivered tables.

Every job takes the session and the folder holding the delivered Parquet
tables (``<folder>/<table>.parquet``), runs one piece of the marts' work on
Spark, and returns its result as a DataFrame.  Jobs that write tables return
the table as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import code
from martforge.operators import graph, quality, tables
from martforge.operators.tables import Layout
from martforge.operators.versioned import VersionedTable
from martforge.operators.versions import FEED_VERSION_ORDER, current_versions, latest_per_key_in_place
from martforge.plans import audits, customers, reports, snapshots
from martforge.sources import templates
from martforge.sources.tables import read_table
from martforge.workspace import files_path

CHECK_COLUMNS = ["subject", "observed", "lower", "upper", "row_count", "passed"]


def _t(spark, folder, name):
    return read_table(spark, folder, name)


# ------------------------------------------------------------------ reports


def daily_turnover_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_turnover_by_merchant(_t(spark, folder, "txn_feed"))


def turnover_cube(spark, folder):
    return reports.turnover_cube(_t(spark, folder, "txn_feed"))


def customer_monthly_spend(spark, folder):
    return reports.customer_monthly_spend(_t(spark, folder, "txn_feed"))


def account_running_total(spark, folder):
    return reports.account_running_total(_t(spark, folder, "txn_feed"))


def top_merchants_per_day(spark, folder):
    return reports.top_merchants_per_day(_t(spark, folder, "txn_feed"))


def fx_converted_amounts(spark, folder):
    return reports.fx_converted_amounts(_t(spark, folder, "txn_feed"), _t(spark, folder, "fx_rates"))


def customer_totals(spark, folder):
    return reports.customer_totals(_t(spark, folder, "txn_feed"))


def transfer_daily_flows(spark, folder):
    return reports.transfer_daily_flows(_t(spark, folder, "txn_feed"))


def approx_distinct_customers_per_day(spark, folder):
    return reports.approx_distinct_customers_per_day(_t(spark, folder, "txn_feed"))


def approx_amount_quantiles(spark, folder):
    return reports.approx_amount_quantiles(_t(spark, folder, "txn_feed"))


def approx_heavy_merchants(spark, folder):
    return reports.heavy_merchants(_t(spark, folder, "txn_feed"))


def txn_with_customer_as_of(spark, folder):
    return reports.txn_with_customer_as_of(_t(spark, folder, "txn_feed"), _t(spark, folder, "customer_extract"))


def txn_enriched(spark, folder):
    return reports.txn_enriched(
        _t(spark, folder, "txn_feed"), _t(spark, folder, "accounts"), _t(spark, folder, "customer_extract")
    )


def account_monthly_statement(spark, folder):
    return reports.account_monthly_statement(_t(spark, folder, "txn_feed"))


def cust_hist_point_in_time_join(spark, folder):
    return reports.cust_hist_point_in_time_join(_t(spark, folder, "txn_feed"), _t(spark, folder, "customer_extract"))


def turnover_report_eur(spark, folder):
    return reports.turnover_report_eur(
        *(_t(spark, folder, name) for name in ("txn_feed", "fx_rates", "customer_extract", "merchants", "accounts")))


def transfer_components(spark, folder):
    edges = reports.transfer_edges(_t(spark, folder, "txn_feed"))
    comp = graph.connected_components(edges, "account_id", "counterparty_account_id")
    return comp.select(F.col("node").alias("account_id"), "component_id", "component_size")


def transfer_pagerank(spark, folder):
    edges = (
        reports.transfer_edges(_t(spark, folder, "txn_feed"))
        .where(F.col("account_id") != F.col("counterparty_account_id"))
        .groupBy("account_id", "counterparty_account_id")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    ranks = graph.pagerank(edges, "account_id", "counterparty_account_id", "weight")
    return ranks.select(F.col("node").alias("account_id"), "rank")


# ------------------------------------------------------------------ audits


def feed_duplicate_report(spark, folder):
    return audits.feed_duplicate_report(_t(spark, folder, "txn_feed"))


def feed_version_conflicts(spark, folder):
    return audits.feed_version_conflicts(_t(spark, folder, "txn_feed"))


def feed_late_arrivals(spark, folder):
    return audits.feed_late_arrivals(_t(spark, folder, "txn_feed"))


def orphan_reference_report(spark, folder):
    return audits.orphan_reference_report(
        _t(spark, folder, "txn_feed"),
        _t(spark, folder, "accounts"),
        _t(spark, folder, "customer_extract"),
        _t(spark, folder, "merchants"),
    )


def merchant_name_duplicates(spark, folder):
    return audits.merchant_name_duplicates(_t(spark, folder, "merchants"))


def txn_quarantine(spark, folder):
    """Split distinct delivered lines into a clean table and a quarantine table."""
    clean, bad = audits.split_quarantine(_t(spark, folder, "txn_feed"))
    tables.write_table(bad, "stg.txn_quarantine")
    tables.write_table(clean, "stg.txn_clean")
    return spark.table("stg.txn_quarantine")


def load_resume_points(spark, folder):
    return audits.load_resume_points(_t(spark, folder, "load_log"))


def stage_run_stats(spark, folder):
    return audits.stage_run_stats(_t(spark, folder, "load_log"))


def load_volume_anomaly(spark, folder):
    return audits.load_volume_anomaly(_t(spark, folder, "txn_feed"))


def learned_range_rules(spark, folder):
    """Bounds for the numeric columns of the staging tables, learned from every past delivery."""
    from martforge.plans.transactions import stage_rows

    feed = _t(spark, folder, "txn_feed")
    staged_txn = stage_rows(feed.where(F.col("transaction_id").isNotNull()))
    staged_cust, _ = customers.daily_rows(_t(spark, folder, "customer_extract"))
    return audits.learned_range_rules(
        {"stg.transactions": staged_txn, "stg.customers": staged_cust.select("age", "credit_limit")},
        {"stg.transactions": ["amount", "fee"], "stg.customers": ["age", "credit_limit"]},
        {"stg.transactions": "transactions", "stg.customers": "customers"},
    )


def cust_hist_rebuild(spark, folder):
    """Rebuild the whole customer history in one pass and overwrite hist.customers with it.

    The table is split by ``valid_to`` like the daily load's, so the next day's
    load continues it.
    """
    hist = customers.rebuild_history(_t(spark, folder, "customer_extract"))
    VersionedTable(spark, "hist.customers", "valid_to").replace(hist)
    return spark.table("hist.customers").select(*customers.HISTORY_COLUMNS)


def cust_snapshot_as_of(spark, folder, as_of: str = "2026-10-31"):
    hist = customers.rebuild_history(_t(spark, folder, "customer_extract"))
    return customers.snapshot_as_of(hist, dt.date.fromisoformat(as_of))


def hist_integrity_audit(spark, folder):
    from martforge.operators.changes import audit_history

    hist = customers.rebuild_history(_t(spark, folder, "customer_extract"))
    return audit_history(hist, ["customer_id"])


# ------------------------------------------------------------------ checks


def check_null_percentage(spark, folder):
    rule = quality.null_percentage(["full_name", "email", "city", "credit_limit"], 5.0)
    return audits.check_report(_t(spark, folder, "customer_extract"), rule).select(*CHECK_COLUMNS)


def check_null_keys(spark, folder):
    rule = quality.null_keys(["transaction_id", "account_id"])
    return audits.check_report(_t(spark, folder, "txn_feed"), rule).select(*CHECK_COLUMNS)


def check_range(spark, folder):
    rule = quality.numeric("age", min=18, max=99)
    return audits.check_report(_t(spark, folder, "customer_extract"), rule, "range").select(*CHECK_COLUMNS)


def check_sum(spark, folder):
    rule = quality.numeric("overdraft_limit", sum=250000.00)
    return audits.check_report(_t(spark, folder, "accounts"), rule, "sum").select(*CHECK_COLUMNS)


def check_min(spark, folder):
    rule = quality.numeric("fee", min=0)
    return audits.check_report(_t(spark, folder, "txn_feed"), rule, "min").select(*CHECK_COLUMNS)


def check_max(spark, folder):
    rule = quality.numeric("fee", max=500)
    return audits.check_report(_t(spark, folder, "txn_feed"), rule, "max").select(*CHECK_COLUMNS)


# The rule set of the feed's quality suite.
FEED_SUITE = [
    quality.null_percentage(["customer_id", "amount", "currency", "channel"], 1.0, rule_id=1),
    quality.null_keys(["transaction_id", "account_id"], critical=True, rule_id=2),
    quality.numeric("amount", min=-100000, max=100000, sum=0, rule_id=3),
    quality.numeric("fee", min=0, max=500, rule_id=4),
]


def check_suite(spark, folder):
    """Every rule of the feed's suite measured in one scan of all delivered lines."""
    return quality.evaluate(_t(spark, folder, "txn_feed"), FEED_SUITE)


def shared_customer_balance_check(spark, folder):
    rule = quality.numeric("c_acctbal", min=0)
    return quality.evaluate(_t(spark, folder, "customer"), [rule]).select("check", *CHECK_COLUMNS)


def column_profile(spark, folder):
    return audits.column_profile(_t(spark, folder, "txn_feed"))


# ------------------------------------------------------------------ tables


def write_overwrite(spark, folder):
    acc = _t(spark, folder, "accounts")
    tables.write_table(acc, "dm.accounts_snapshot")
    tables.write_table(acc.select("account_id", code("status").alias("status")), "dm.accounts_snapshot")
    return spark.table("dm.accounts_snapshot")


def write_repartitioned(spark, folder):
    from martforge.plans.transactions import FEED_COLUMNS

    # Whole lines are dealt by transaction first, so no task sorts all that it reads.
    feed = _t(spark, folder, "txn_feed").where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    values = [c for c in FEED_COLUMNS if c != "transaction_id"]
    cur = latest_per_key_in_place(feed, ["transaction_id"], FEED_VERSION_ORDER, values)
    tables.write_table(cur.select(*FEED_COLUMNS), "stg.txn_by_account", Layout(repartition=16, repartition_by=("account_id",)))
    return spark.table("stg.txn_by_account").select(*FEED_COLUMNS)


def _land_feed(spark, folder, name="stg.txn_landed", where=None):
    feed = _t(spark, folder, "txn_feed")
    if where is not None:
        feed = feed.where(where)
    tables.write_table(feed, name, Layout(partition_by=("load_date",)))
    return feed


def write_partitioned(spark, folder):
    _land_feed(spark, folder)
    return spark.table("stg.txn_landed").groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count"))


def write_bucketed(spark, folder, buckets: int = 8):
    """Bucket current versions and accounts on account_id, then join them without an exchange."""
    cur = current_versions(_t(spark, folder, "txn_feed"), ["account_id"])
    acc = _t(spark, folder, "accounts").select("account_id", "product_code")
    layout = Layout(bucket_by=("account_id",), num_buckets=buckets)
    tables.write_table(cur, "stg.txn_current_by_account", layout)
    tables.write_table(acc, "stg.accounts_by_account", layout)
    left = spark.table("stg.txn_current_by_account")
    right = spark.table("stg.accounts_by_account")
    joined = left.join(right.hint("merge"), "account_id")
    return joined.groupBy(code("product_code").alias("product_code")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_distinct("account_id").alias("account_count")
    )


def write_external(spark, folder, location: str | None = None):
    """Store merchants at a chosen path, drop the catalog entry, and register the files again."""
    loc = location or files_path(spark, "ext_merchants")
    merchants = _t(spark, folder, "merchants")
    tables.write_table(merchants, "ext.merchants", Layout(location=loc))
    tables.drop_table(spark, "ext.merchants")
    tables.register_external(spark, "ext.merchants", loc)
    return spark.table("ext.merchants").select(*merchants.columns)


def table_location_lookup(spark, folder):
    write_external(spark, folder)
    loc = tables.table_location(spark, "ext.merchants")
    return spark.createDataFrame([("ext.merchants", loc)], "table_name string, location string")


def table_truncate(spark, folder, first="2026-10-01", second="2026-10-02"):
    name = "stg.transactions_preload"
    feed = _t(spark, folder, "txn_feed")
    tables.drop_table(spark, name)
    tables.write_table(feed.where(F.col("load_date") == F.lit(first).cast("date")), name, Layout(partition_by=("load_date",)))
    tables.truncate_table(spark, name)
    tables.write_table(
        feed.where(F.col("load_date") == F.lit(second).cast("date")), name,
        Layout(partition_by=("load_date",)), mode="append",
    )
    return spark.table(name).groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count"))


def table_drop(spark, folder):
    acc = _t(spark, folder, "accounts")
    tables.write_table(acc, "stg.accounts_tmp")
    tables.drop_table(spark, "stg.accounts_tmp")
    tables.drop_table(spark, "stg.accounts_tmp")
    tables.write_table(acc.select("account_id", "currency"), "stg.accounts_tmp")
    return spark.table("stg.accounts_tmp")


def partition_overwrite_day(spark, folder, day="2026-10-01"):
    """Replace one load date's partition with its distinct lines, leaving the others untouched."""
    feed = _land_feed(spark, folder)
    d = F.lit(day).cast("date")
    tables.replace_partitions(feed.where(F.col("load_date") == d).distinct(), "stg.txn_landed")
    return spark.table("stg.txn_landed").groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count"))


def events_transactions_preload(spark, folder):
    return snapshots.preload_events(spark, _t(spark, folder, "events"))


def acct_mart_load(spark, folder):
    target, _, _ = snapshots.load_accounts(
        spark, _t(spark, folder, "accounts"), _t(spark, folder, "check_rules"), dt.date.today()
    )
    return target.select(*snapshots.ACCOUNT_COLUMNS)


def fx_rates_load(spark, folder):
    target, _, _ = snapshots.load_fx_rates(
        spark, _t(spark, folder, "fx_rates"), _t(spark, folder, "check_rules"), dt.date.today()
    )
    return target.select(*snapshots.FX_COLUMNS)


def cached_result(spark, folder):
    """Current versions computed once and kept for two consumers, released at the end."""
    cur = current_versions(_t(spark, folder, "txn_feed"), ["status", "channel"]).cache()
    try:
        by_status = cur.groupBy(F.col("status").alias("value")).agg(F.count(F.lit(1)).alias("txn_count"))
        by_channel = cur.groupBy(code("channel").alias("value")).agg(F.count(F.lit(1)).alias("txn_count"))
        out = by_status.select(F.lit("status").alias("dimension"), "value", "txn_count").unionByName(
            by_channel.select(F.lit("channel").alias("dimension"), "value", "txn_count")
        )
        tables.write_table(out, "rpt.txn_counts")
    finally:
        cur.unpersist()
    return spark.table("rpt.txn_counts")


# ------------------------------------------------------------------ SQL


def _stored(spark, folder, path: str):
    """The body and binding string of one stored SQL file."""
    row = _t(spark, folder, "query_files").where(F.col("path") == path).select("body", "mapping").first()
    if row is None:
        raise KeyError(f"no stored SQL file {path}")
    return row["body"], row["mapping"]


def sql_mapping_parse(spark, folder):
    return templates.mapping_bindings(_t(spark, folder, "query_files"))


def sql_placeholder_audit(spark, folder):
    return templates.placeholder_audit(_t(spark, folder, "query_files"))


def sql_template_render(spark, folder):
    return templates.render_all(_t(spark, folder, "query_files"))


def sql_template_validate(spark, folder):
    """Render every stored file and analyse it: (path, valid, error).

    Files are rendered on the executors; each rendered text is then analysed
    by the session (analysis is a driver-side step in Spark).  The delivered
    tables are registered as views under their names first, so references to
    them resolve.
    """
    from martforge.sources.tables import register_views

    register_views(spark, folder, ["txn_feed", "customer_extract", "accounts", "merchants", "fx_rates"])
    rendered = templates.render_all(_t(spark, folder, "query_files")).orderBy("path").collect()
    out = []
    for r in rendered:
        if r["error"] is not None:
            out.append((r["path"], False, r["error"], None))
            continue
        try:
            templates.validate(spark, r["rendered"])
            out.append((r["path"], True, None, None))
        except templates.InvalidQuery as exc:
            out.append((r["path"], False, exc.reason, str(exc)[:500]))
    return spark.createDataFrame(out, "path string, valid boolean, error string, message string")


def sql_query(spark, folder, path="sql/transactions/report.sql",
              binds=(("source", "txn_feed"), ("since", "2026-10-01 00:00:00"))):
    """Run a caller's SQL text: a stored report with the caller's own bindings."""
    from martforge.sources.tables import register_views

    register_views(spark, folder, ["txn_feed"])
    body, _ = _stored(spark, folder, path)
    return templates.run_query(spark, templates.render(body, dict(binds)))


def sql_to_table(spark, folder, path="sql/fx/latest.sql", target="stg.fx_latest"):
    """Render a stored file with its own bindings, validate it, and materialise it."""
    from martforge.plans.stages import LoadOptions, sql_to_table as load
    from martforge.sources.tables import register_views

    register_views(spark, folder, ["fx_rates"])
    body, mapping = _stored(spark, folder, path)
    schema, table = target.split(".")
    return load(spark, LoadOptions(query=body, query_mapping=mapping, table_schema=schema, table_name=table))


def temp_view(spark, folder):
    """Expose the latest rates as a view and run a second query over it; nothing is written."""
    from martforge.plans.stages import LoadOptions, sql_to_table as load
    from martforge.sources.tables import register_views

    register_views(spark, folder, ["fx_rates"])
    body, mapping = _stored(spark, folder, "sql/fx/latest.sql")
    load(spark, LoadOptions(query=body, query_mapping=mapping, temp_view_name="fx_latest"))
    return spark.sql(
        """SELECT currency, count(*) AS rate_days, min(rate_date) AS first_date,
                  max(rate_date) AS last_date, min(rate) AS min_rate, max(rate) AS max_rate
           FROM fx_latest GROUP BY currency"""
    )


# ------------------------------------------------------------- mart spec

# The accounts mart as a specification: stored SQL for the preload, the
# mart's own staging SQL, stored rules for the gates, a bucketed target.
ACCOUNTS_SPEC = """
pipeline:
  stages:
    final_check:
      params:
        table_schema: spec_dm
        table_name: accounts
        checks:
          null_keys: {columns: [account_id]}
        critical_checks: [null_keys]
    stage_preload:
      params:
        query_path: sql/accounts/preload.sql
        query_mapping: "source:accounts;schema:stg;"
        table_schema: spec_stg
        table_name: accounts_preload
        do_truncate_table: "y"
    stage_calc_stg:
      params:
        query: >-
          SELECT account_id, customer_id, account_number,
                 upper(trim(product_code)) AS product_code, upper(trim(currency)) AS currency,
                 branch_code, opened_on, closed_on, upper(trim(status)) AS status, overdraft_limit
          FROM ${source}
        query_mapping: "source:spec_stg.accounts_preload"
        table_schema: spec_stg
        table_name: accounts
        repartition: "8,account_id"
    stage_check_stg:
      params:
        table_schema: spec_stg
        table_name: accounts
        rules_table: stg.accounts
    stage_MTP:
      params:
        query: SELECT * FROM ${source}
        query_mapping: "source:spec_stg.accounts"
        table_schema: spec_dm
        table_name: accounts
        bucket_by: account_id
        num_buckets: "8"
    not_a_stage:
      params: {}
"""


# The transactions mart: every delivered line is staged, the latest one of each transaction is the target.
TRANSACTIONS_SPEC = """
pipeline:
  stages:
    stage_preload:
      params:
        query: SELECT * FROM ${source}
        query_mapping: "source:txn_feed"
        table_schema: spec_stg
        table_name: transactions_preload
    stage_calc_stg:
      params:
        query_path: sql/transactions/calc_stg.sql
        query_mapping: "source:spec_stg.transactions_preload;"
        table_schema: spec_stg
        table_name: transactions
    stage_check_stg:
      params:
        table_schema: spec_stg
        table_name: transactions
        rules_table: stg.transactions
    stage_MTP:
      params:
        query: >-
          SELECT latest.* FROM (
            SELECT max_by(struct(*), struct(load_date, ingested_at, source_file, line_no)) AS latest
            FROM ${source} GROUP BY transaction_id)
        query_mapping: "source:spec_stg.transactions"
        table_schema: spec_dm
        table_name: transactions
    final_check:
      params:
        table_schema: spec_dm
        table_name: transactions
        rules_table: dm.transactions
"""

# The customers mart: the latest row of each customer, without dates whose latest rows differ, and its snapshot.
CUSTOMERS_SPEC = """
pipeline:
  stages:
    stage_preload:
      params:
        query: SELECT * FROM ${source}
        query_mapping: "source:customer_extract"
        table_schema: spec_stg
        table_name: customers_preload
    stage_calc_stg:
      params:
        query: >-
          WITH versions AS (
            SELECT customer_id, extract_date, updated_at, struct(count(*) AS n, first(struct(*)) AS r) AS v
            FROM (SELECT DISTINCT * FROM ${source} WHERE customer_id IS NOT NULL)
            GROUP BY customer_id, extract_date, updated_at),
          daily AS (
            SELECT customer_id, extract_date, max_by(v, updated_at) AS v FROM versions GROUP BY customer_id, extract_date)
          SELECT latest.* FROM (
            SELECT max_by(v.r, extract_date) AS latest FROM daily WHERE v.n = 1 GROUP BY customer_id)
        query_mapping: "source:spec_stg.customers_preload"
        table_schema: spec_stg
        table_name: customers
    stage_check_stg:
      params:
        table_schema: spec_stg
        table_name: customers
        rules_table: stg.customers
    stage_MTP:
      params:
        query: SELECT * FROM ${source}
        query_mapping: "source:spec_stg.customers"
        table_schema: spec_dm
        table_name: customers
    stage_hist:
      params:
        query_path: sql/customers/hist.sql
        query_mapping: "target:spec_dm.customers;hist:spec_hist.customers;asof:2026-11-30"
        table_schema: spec_hist
        table_name: customers
    final_check:
      params:
        table_schema: spec_hist
        table_name: customers
        rules_table: hist.customers
"""

MART_SPECS = {"accounts": ACCOUNTS_SPEC, "customers": CUSTOMERS_SPEC, "transactions": TRANSACTIONS_SPEC}


def mart_load(spark, folder, mart_specs: dict[str, str] = MART_SPECS):
    """Load each mart from its specification; one outcome row per mart and stage.

    Stored SQL files named by ``query_path`` are taken from the delivered
    ``query_files`` table.
    """
    from martforge.plans import spec as specs
    from martforge.sources.tables import register_views

    register_views(spark, folder, ["accounts", "customer_extract", "txn_feed"])
    files, outcomes = _t(spark, folder, "query_files"), []
    for mart, spec in mart_specs.items():
        parsed = specs.parse_spec(spec)
        for body in (parsed.get("pipeline") or {}).get("stages", {}).values():
            params = (body or {}).get("params") or {}
            path = params.pop("query_path", None)
            if path:
                row = files.where(F.col("path") == path).select("body").first()
                if row is None:
                    raise KeyError(f"no stored SQL file {path}")
                params["query"] = row["body"]
        done = specs.run_spec(spark, parsed, rules_table=_t(spark, folder, "check_rules"), report_table="spec_ops.gate_reports")
        outcomes.append(done.select(F.lit(mart).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, outcomes)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over the delivered tables
# registered as views under their own names.  Tests compare the jobs with them.

def _null_share_sql(table: str, column: str, threshold: float) -> str:
    share = f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {column} IS NULL) / count(*) END"
    return (
        f"SELECT '{column}' AS subject, CAST({share} AS DOUBLE) AS observed, CAST(NULL AS DOUBLE) AS lower, "
        f"CAST({threshold} AS DOUBLE) AS upper, count(*) AS row_count, "
        f"count(*) = 0 OR count(*) FILTER (WHERE {column} IS NULL) * 100 <= {threshold} * count(*) AS passed "
        f"FROM {table}"
    )


CHECK_NULL_PERCENTAGE_SQL = "\nUNION ALL\n".join(
    _null_share_sql("customer_extract", c, 5.0) for c in ("full_name", "email", "city", "credit_limit")
)

CHECK_NULL_KEYS_SQL = """SELECT 'transaction_id,account_id' AS subject,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL OR account_id IS NULL) AS DOUBLE) AS observed,
       CAST(NULL AS DOUBLE) AS lower, 0.0 AS upper, count(*) AS row_count,
       count(*) FILTER (WHERE transaction_id IS NULL OR account_id IS NULL) = 0 AS passed
FROM txn_feed"""

CHECK_RANGE_SQL = """SELECT 'age' AS subject, CAST(count(*) FILTER (WHERE age < 18 OR age > 99) AS DOUBLE) AS observed,
       CAST(NULL AS DOUBLE) AS lower, 0.0 AS upper, count(*) AS row_count,
       count(*) FILTER (WHERE age < 18 OR age > 99) = 0 AS passed
FROM customer_extract"""

CHECK_SUM_SQL = """SELECT 'overdraft_limit' AS subject, CAST(sum(overdraft_limit) AS DOUBLE) AS observed,
       250000.0 AS lower, 250000.0 AS upper, count(*) AS row_count,
       coalesce(sum(overdraft_limit) = 250000.00, false) AS passed
FROM accounts"""

# NaN counts as larger than every number; DuckDB's max() skips NaN, so it is added back.
_FEE_MAX = "CASE WHEN count(*) FILTER (WHERE isnan(fee)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE max(fee) END"

CHECK_MIN_SQL = """SELECT 'fee' AS subject, min(fee) AS observed, 0.0 AS lower, CAST(NULL AS DOUBLE) AS upper,
       count(*) AS row_count, coalesce(min(fee) >= 0, true) AS passed
FROM txn_feed"""

CHECK_MAX_SQL = f"""SELECT 'fee' AS subject, {_FEE_MAX} AS observed, CAST(NULL AS DOUBLE) AS lower, 500.0 AS upper,
       count(*) AS row_count, coalesce({_FEE_MAX} <= 500, true) AS passed
FROM txn_feed"""

_SUITE_NULL_SHARES = "\nUNION ALL\n".join(
    f"""SELECT 1 AS rule_id, 'null_percentage' AS "check", '{c}' AS subject,
       CAST(CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS DOUBLE) AS observed,
       CAST(NULL AS DOUBLE) AS lower, 1.0 AS upper, count(*) AS row_count,
       count(*) FILTER (WHERE {c} IS NULL) * 100 <= 1.0 * count(*) AS passed, false AS critical FROM txn_feed"""
    for c in ("customer_id", "amount", "currency", "channel")
)

CHECK_SUITE_SQL = _SUITE_NULL_SHARES + """
UNION ALL
SELECT 2, 'null_keys', 'transaction_id,account_id',
       CAST(count(*) FILTER (WHERE transaction_id IS NULL OR account_id IS NULL) AS DOUBLE), NULL, 0.0, count(*),
       count(*) FILTER (WHERE transaction_id IS NULL OR account_id IS NULL) = 0, true FROM txn_feed
UNION ALL
SELECT 3, 'range', 'amount', CAST(count(*) FILTER (WHERE amount < -100000 OR amount > 100000) AS DOUBLE), NULL, 0.0,
       count(*), count(*) FILTER (WHERE amount < -100000 OR amount > 100000) = 0, false FROM txn_feed
UNION ALL
SELECT 3, 'sum', 'amount', CAST(sum(amount) AS DOUBLE), 0.0, 0.0, count(*), coalesce(sum(amount) = 0, false), false FROM txn_feed
UNION ALL
SELECT 3, 'min', 'amount', CAST(min(amount) AS DOUBLE), -100000.0, NULL, count(*), coalesce(min(amount) >= -100000, true), false FROM txn_feed
UNION ALL
SELECT 3, 'max', 'amount', CAST(max(amount) AS DOUBLE), NULL, 100000.0, count(*), coalesce(max(amount) <= 100000, true), false FROM txn_feed
UNION ALL
SELECT 4, 'range', 'fee', CAST(count(*) FILTER (WHERE fee < 0 OR fee > 500) AS DOUBLE), NULL, 0.0,
       count(*), count(*) FILTER (WHERE fee < 0 OR fee > 500) = 0, false FROM txn_feed
UNION ALL
SELECT 4, 'min', 'fee', min(fee), 0.0, NULL, count(*), coalesce(min(fee) >= 0, true), false FROM txn_feed
UNION ALL
SELECT 4, 'max', 'fee', """ + _FEE_MAX + ", NULL, 500.0, count(*), coalesce(" + _FEE_MAX + " <= 500, true), false FROM txn_feed"

SHARED_CUSTOMER_BALANCE_CHECK_SQL = """SELECT 'range' AS "check", 'c_acctbal' AS subject,
       CAST(count(*) FILTER (WHERE c_acctbal < 0) AS DOUBLE) AS observed, CAST(NULL AS DOUBLE) AS lower, 0.0 AS upper,
       count(*) AS row_count, count(*) FILTER (WHERE c_acctbal < 0) = 0 AS passed FROM customer
UNION ALL
SELECT 'min', 'c_acctbal', min(c_acctbal), 0.0, NULL, count(*), coalesce(min(c_acctbal) >= 0, true) FROM customer"""

COLUMN_PROFILE_SQL = audits.COLUMN_PROFILE_SQL

WRITE_OVERWRITE_SQL = "SELECT account_id, upper(trim(status)) AS status FROM accounts"

WRITE_REPARTITIONED_SQL = reports.CURRENT_VERSIONS_CTE.join(["WITH ", "\nSELECT * FROM cur"])

WRITE_PARTITIONED_SQL = "SELECT load_date, count(*) AS row_count FROM txn_feed GROUP BY load_date"

WRITE_BUCKETED_SQL = reports.CURRENT_VERSIONS_CTE.join(["WITH ", """
SELECT upper(trim(a.product_code)) AS product_code, count(*) AS txn_count, count(DISTINCT c.account_id) AS account_count
FROM cur c JOIN accounts a ON c.account_id = a.account_id GROUP BY 1"""])

WRITE_EXTERNAL_SQL = "SELECT * FROM merchants"

TABLE_TRUNCATE_SQL = "SELECT load_date, count(*) AS row_count FROM txn_feed WHERE load_date = DATE '2026-10-02' GROUP BY 1"

TABLE_DROP_SQL = "SELECT account_id, currency FROM accounts"

PARTITION_OVERWRITE_DAY_SQL = """SELECT load_date, count(*) AS row_count FROM txn_feed WHERE load_date <> DATE '2026-10-01' GROUP BY 1
UNION ALL
SELECT load_date, count(*) FROM (SELECT DISTINCT * FROM txn_feed WHERE load_date = DATE '2026-10-01') GROUP BY 1"""

EVENTS_TRANSACTIONS_PRELOAD_SQL = """SELECT event_id AS transaction_id, user_id AS customer_id, ts AS txn_ts,
       event_type AS txn_type, CAST(round(value, 2) AS DECIMAL(18,2)) AS amount, CAST(ts AS DATE) AS load_date
FROM events"""

ACCT_MART_LOAD_SQL = """SELECT account_id, customer_id, account_number, upper(trim(product_code)) AS product_code,
       upper(trim(currency)) AS currency, branch_code, opened_on, closed_on, upper(trim(status)) AS status,
       overdraft_limit
FROM accounts"""

FX_RATES_LOAD_SQL = """SELECT rate_date, upper(trim(currency)) AS currency, arg_max(rate_to_eur, published_at) AS rate_to_eur,
       max(published_at) AS published_at
FROM fx_rates GROUP BY 1, 2"""

CACHED_RESULT_SQL = reports.CURRENT_VERSIONS_CTE.join(["WITH ", """
SELECT 'status' AS dimension, status AS value, count(*) AS txn_count FROM cur GROUP BY 2
UNION ALL
SELECT 'channel', upper(trim(channel)), count(*) FROM cur GROUP BY 2"""])

SQL_TO_TABLE_SQL = "SELECT rate_date, currency, arg_max(rate_to_eur, published_at) AS rate FROM fx_rates GROUP BY 1, 2"

TEMP_VIEW_SQL = """WITH l AS (SELECT rate_date, currency, arg_max(rate_to_eur, published_at) AS rate FROM fx_rates GROUP BY 1, 2)
SELECT currency, count(*) AS rate_days, min(rate_date) AS first_date, max(rate_date) AS last_date,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM l GROUP BY currency"""

SQL_QUERY_SQL = """SELECT date_trunc('day', txn_ts) AS d, count(*) AS n FROM txn_feed
WHERE txn_ts >= TIMESTAMP '2026-10-01 00:00:00' GROUP BY 1"""

# Binding strings split into items: blank, NULL and '_' bind nothing; an item
# without ':' makes the whole string malformed; a later repeat wins.
_MAPPING_ITEMS_CTE = """items AS (
  SELECT path, pos, item FROM (
    SELECT path, unnest(string_split(mapping, ';')) AS item,
           unnest(generate_series(1, len(string_split(mapping, ';')))) AS pos
    FROM query_files
    WHERE mapping IS NOT NULL AND trim(mapping) <> '' AND mapping <> '_')
  WHERE trim(item) <> ''),
bad AS (SELECT DISTINCT path FROM items WHERE strpos(item, ':') = 0),
binds AS (SELECT path, substr(item, 1, strpos(item, ':') - 1) AS key,
                 arg_max(substr(item, strpos(item, ':') + 1), pos) AS value
          FROM items WHERE path NOT IN (SELECT path FROM bad) GROUP BY 1, 2)"""

SQL_MAPPING_PARSE_SQL = f"WITH {_MAPPING_ITEMS_CTE}\nSELECT path, key, value FROM binds"

SQL_PLACEHOLDER_AUDIT_SQL = f"""WITH {_MAPPING_ITEMS_CTE},
used AS (SELECT path, unnest(regexp_extract_all(body, '\\$\\{{([A-Za-z0-9_]+)\\}}', 1)) AS name FROM query_files)
SELECT u.path, u.name, count(*) AS occurrences,
       any_value(EXISTS (SELECT 1 FROM binds b WHERE b.path = u.path AND b.key = u.name)) AS bound
FROM used u GROUP BY u.path, u.name"""

"""Jobs against their DuckDB statements on the smallest delivered tables."""

import decimal
import math
from collections import Counter

import pytest

from martforge.plans import audits, customers, jobs, mart_jobs, reports, transactions

duckdb = pytest.importorskip("duckdb")

TABLES = ["txn_feed", "customer_extract", "accounts", "merchants", "fx_rates", "check_rules", "load_log",
          "query_files", "customer", "events"]

CASES = [
    ("daily_turnover_by_merchant", jobs.daily_turnover_by_merchant, reports.DAILY_TURNOVER_BY_MERCHANT_SQL),
    ("turnover_cube", jobs.turnover_cube, reports.TURNOVER_CUBE_SQL),
    ("customer_monthly_spend", jobs.customer_monthly_spend, reports.CUSTOMER_MONTHLY_SPEND_SQL),
    ("account_running_total", jobs.account_running_total, reports.ACCOUNT_RUNNING_TOTAL_SQL),
    ("top_merchants_per_day", jobs.top_merchants_per_day, reports.TOP_MERCHANTS_PER_DAY_SQL),
    ("fx_converted_amounts", jobs.fx_converted_amounts, reports.FX_CONVERTED_AMOUNTS_SQL),
    ("txn_with_customer_as_of", jobs.txn_with_customer_as_of, reports.TXN_WITH_CUSTOMER_AS_OF_SQL),
    ("txn_enriched", jobs.txn_enriched, reports.TXN_ENRICHED_SQL),
    ("customer_totals", jobs.customer_totals, reports.CUSTOMER_TOTALS_SQL),
    ("transfer_daily_flows", jobs.transfer_daily_flows, reports.TRANSFER_DAILY_FLOWS_SQL),
    ("account_monthly_statement", jobs.account_monthly_statement, reports.ACCOUNT_MONTHLY_STATEMENT_SQL),
    ("cust_hist_point_in_time_join", jobs.cust_hist_point_in_time_join, reports.CUST_HIST_POINT_IN_TIME_JOIN_SQL),
    ("turnover_report_eur", jobs.turnover_report_eur, reports.TURNOVER_REPORT_EUR_SQL),
    ("feed_version_conflicts", jobs.feed_version_conflicts, audits.FEED_VERSION_CONFLICTS_SQL),
    ("feed_late_arrivals", jobs.feed_late_arrivals, audits.FEED_LATE_ARRIVALS_SQL),
    ("orphan_reference_report", jobs.orphan_reference_report, audits.ORPHAN_REFERENCE_REPORT_SQL),
    ("txn_quarantine", jobs.txn_quarantine, audits.TXN_QUARANTINE_SQL),
    ("merchant_name_duplicates", jobs.merchant_name_duplicates, audits.MERCHANT_NAME_DUPLICATES_SQL),
    ("load_resume_points", jobs.load_resume_points, audits.LOAD_RESUME_POINTS_SQL),
    ("stage_run_stats", jobs.stage_run_stats, audits.STAGE_RUN_STATS_SQL),
    ("load_volume_anomaly", jobs.load_volume_anomaly, audits.LOAD_VOLUME_ANOMALY_SQL),
    ("column_profile", jobs.column_profile, audits.COLUMN_PROFILE_SQL),
    ("check_suite", jobs.check_suite, jobs.CHECK_SUITE_SQL),
    ("check_max", jobs.check_max, jobs.CHECK_MAX_SQL),
    ("check_null_percentage", jobs.check_null_percentage, jobs.CHECK_NULL_PERCENTAGE_SQL),
    ("sql_mapping_parse", jobs.sql_mapping_parse, jobs.SQL_MAPPING_PARSE_SQL),
    ("sql_placeholder_audit", jobs.sql_placeholder_audit, jobs.SQL_PLACEHOLDER_AUDIT_SQL),
    ("cust_hist_rebuild", jobs.cust_hist_rebuild, customers.CUST_HIST_REBUILD_SQL),
    ("hist_integrity_audit", jobs.hist_integrity_audit, customers.HIST_INTEGRITY_AUDIT_SQL),
    ("txn_backfill", mart_jobs.txn_backfill, transactions.TXN_MART_LOAD_SQL),
    ("txn_calc_inc", mart_jobs.txn_calc_inc, transactions.TXN_CALC_INC_SQL),
    ("txn_check_stg", mart_jobs.txn_check_stg, transactions.TXN_CHECK_STG_SQL),
    ("cust_calc_hist", mart_jobs.cust_calc_hist, customers.CUST_CALC_HIST_SQL),
]


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("n", round(f, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, con, name, job, sql):
    df = job(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute(sql)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want

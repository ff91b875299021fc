"""Marts loaded as whole snapshots: stage, gate, replace the target.

* Accounts: the register snapshot with code columns trimmed and upper-cased.
* Exchange rates: one rate per day and currency, the latest publication
  (corrections applied).
* The shared events table landed as transactions, partitioned by load date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import code
from martforge.operators import quality
from martforge.operators.tables import Layout, publish_version, truncate_table, write_table
from martforge.operators.versions import latest_per_key
from martforge.plans.stages import run_gate

ACCOUNT_COLUMNS = [
    "account_id", "customer_id", "account_number", "product_code", "currency",
    "branch_code", "opened_on", "closed_on", "status", "overdraft_limit",
]
FX_COLUMNS = ["rate_date", "currency", "rate_to_eur", "published_at"]


def _gated_replace(
    spark: SparkSession,
    staged: DataFrame,
    stg_table: str,
    target_table: str,
    rules: list[quality.Rule],
    reports: str,
    load_date,
    layout: Layout = Layout(),
) -> tuple[DataFrame, list, bool]:
    write_table(staged, stg_table, layout)
    checked = spark.table(stg_table)
    rows, ok = run_gate(checked, rules, "stage_check_stg", load_date, reports)
    if ok:
        publish_version(spark.table(stg_table), target_table, layout)
    return spark.table(target_table) if spark.catalog.tableExists(target_table) else None, rows, ok


def stage_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        *[code(c).alias(c) if c in ("product_code", "currency", "status") else F.col(c) for c in ACCOUNT_COLUMNS]
    )


def load_accounts(
    spark: SparkSession, accounts: DataFrame, rules_table: DataFrame, load_date, prefix: str = ""
) -> tuple[DataFrame | None, list, bool]:
    """Stage the register, gate it with the stored rules, and replace ``dm.accounts``.

    A failed critical rule leaves ``dm.accounts`` as it was.  Returns the
    target (read back), the gate report rows and the verdict.
    """
    p = f"{prefix}_" if prefix else ""
    rules = quality.rules_from_table(rules_table, "stg.accounts")
    return _gated_replace(
        spark, stage_accounts(accounts), f"{p}stg.accounts", f"{p}dm.accounts", rules,
        f"{p}ops.gate_reports", load_date,
    )


def stage_fx_rates(rates: DataFrame) -> DataFrame:
    """One row per (rate_date, normalised currency): the latest published rate."""
    norm = rates.withColumn("currency", code("currency"))
    return latest_per_key(
        norm, ["rate_date", "currency"], ["published_at"], ["rate_to_eur", "published_at"]
    ).select(*FX_COLUMNS)


def load_fx_rates(
    spark: SparkSession, rates: DataFrame, rules_table: DataFrame, load_date, prefix: str = ""
) -> tuple[DataFrame | None, list, bool]:
    """Stage one rate per day and currency, gate it, and replace ``dm.fx_rates``."""
    p = f"{prefix}_" if prefix else ""
    rules = quality.rules_from_table(rules_table, "stg.fx_rates")
    return _gated_replace(
        spark, stage_fx_rates(rates), f"{p}stg.fx_rates", f"{p}dm.fx_rates", rules,
        f"{p}ops.gate_reports", load_date,
    )


def events_as_transactions(events: DataFrame) -> DataFrame:
    """The shared events table in the transactions' shape, with its load date."""
    return events.select(
        F.col("event_id").alias("transaction_id"),
        F.col("user_id").alias("customer_id"),
        F.col("ts").alias("txn_ts"),
        F.col("event_type").alias("txn_type"),
        # ROUND on a double rounds its shortest decimal form half away from zero.
        F.round(F.col("value"), 2).cast("decimal(18,2)").alias("amount"),
        F.to_date("ts").alias("load_date"),
    )


def preload_events(spark: SparkSession, events: DataFrame, table: str = "stg.transactions_preload") -> DataFrame:
    """Empty the preload table, then land the events partitioned by load date."""
    layout = Layout(partition_by=("load_date",))
    rows = events_as_transactions(events)
    if truncate_table(spark, table) and list(spark.table(table).columns) == rows.columns:
        write_table(rows, table, layout, mode="append")
    else:
        write_table(rows, table, layout)
    return spark.table(table).select(*rows.columns)


__all__ = [
    "load_accounts",
    "load_fx_rates",
    "preload_events",
    "stage_accounts",
    "stage_fx_rates",
]

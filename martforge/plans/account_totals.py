"""Running totals per account, extended delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["account_id", "line_count", "amount_sum", "last_load_date"]


def extended_totals(totals: DataFrame | None, lines: DataFrame) -> DataFrame:
    """``totals`` plus the distinct landed ``lines``, one row for each account (NULL included).

    Lines equal in file and line number are copies and count once.  Sums are exact.
    """
    new = lines.dropDuplicates(["source_file", "line_no"]).select(
        "account_id", F.lit(1).cast("long").alias("line_count"), F.col("amount").cast("decimal(38,2)").alias("amount_sum"),
        F.col("load_date").alias("last_load_date"))
    every = new if totals is None else totals.unionByName(new)
    return every.groupBy("account_id").agg(
        F.sum("line_count").alias("line_count"), F.sum("amount_sum").cast("decimal(38,2)").alias("amount_sum"),
        F.max("last_load_date").alias("last_load_date"))


#: The totals of all lines at once in DuckDB SQL.
ACCOUNT_TOTALS_SQL = """WITH lines AS (SELECT DISTINCT source_file, line_no, account_id, amount, load_date FROM txn_feed)
SELECT account_id, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum, max(load_date) AS last_load_date
FROM lines GROUP BY account_id"""

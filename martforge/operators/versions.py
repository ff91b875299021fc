"""Pick the current version of each key from a stream of deliveries.

A delivered record is sent again whenever it changes, so sources hold several
rows per business key.  These operators reduce them to one row per key.

They are hash aggregates over ``max(struct(order..., values...))``: Spark
combines rows map-side before the shuffle, so a key with many versions (or a
source that holds a third of all rows) is reduced to one struct per task
before anything moves, and no key's rows are ever gathered into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import code

# The order that makes one delivered line of the transaction feed newer than
# another: later load date, later ingestion, then file name and line number.
FEED_VERSION_ORDER = ("load_date", "ingested_at", "source_file", "line_no")

# Columns of the transaction feed that describe the transaction itself.
TXN_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "merchant_id",
    "counterparty_account_id",
    "txn_ts",
    "txn_type",
    "amount",
    "currency",
    "fee",
    "status",
    "channel",
    "description",
    "load_date",
)

# Columns of the feed that describe the delivery of a line.
DELIVERY_COLUMNS = ("source_file", "line_no", "ingested_at")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key (NULL keys dropped): the values of its greatest ``order`` row.

    Rows that tie on the whole order tuple must be identical copies; which of
    them wins does not matter.  ``values`` defaults to every other column.
    """
    keys, order = list(keys), list(order)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    values = list(values)
    packed = F.struct(
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in values],
    )
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.max(packed).alias("__v"))
        .select(*keys, *[F.col("__v")[c].alias(c) for c in values])
    )


def latest_per_key_in_place(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """What :func:`latest_per_key` gives, for rows already dealt by one or more of the keys.

    The rows are sorted once, where they are.  The aggregate sorts them before
    and after a shuffle, which pays off only where keys have many rows each.
    """
    keys, order, values = list(keys), list(order), list(values)
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in [*order, *values]])
    return (
        df.dropna(subset=keys)
        .withColumn("__n", F.row_number().over(newest))
        .where(F.col("__n") == 1)
        .select(*keys, *values)
    )


def current_versions(feed: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """Current version of every transaction in the delivered feed.

    Per non-NULL ``transaction_id``: the line with the greatest
    ``(load_date, ingested_at, source_file, line_no)``; exact repeated lines
    are the same line.  Only the requested ``values`` columns are carried, so
    the Parquet scan reads just those.
    """
    if values is None:
        values = [c for c in feed.columns if c != "transaction_id"]
    values = [c for c in values if c != "transaction_id"]
    return latest_per_key(feed, ["transaction_id"], FEED_VERSION_ORDER, values)


def settled(cur: DataFrame, *types: str) -> DataFrame:
    """Settled versions, optionally of the given (normalised) transaction types."""
    out = cur.where(F.col("status") == "SETTLED")
    if types:
        out = out.where(code("txn_type").isin(*types))
    return out


def latest_unique_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Latest row per key, setting aside keys whose latest rows disagree.

    Returns ``(rows, conflicts)``.  ``rows`` holds one row per key whose rows
    at the greatest ``order`` value are all identical (exact repeats count
    once).  ``conflicts`` lists the keys where two or more different rows share
    that greatest value, with the number of distinct rows.
    """
    keys, values = list(keys), list(values)
    w = Window.partitionBy(*keys)
    top = (
        df.where(F.col(order).isNotNull())
        .withColumn("__m", F.max(order).over(w))
        .where(F.col(order) == F.col("__m"))
    )
    packed = F.struct(*[F.col(c) for c in values])
    grouped = top.groupBy(*keys).agg(
        F.count_distinct(packed).alias("__n"),
        F.max(packed).alias("__v"),
    )
    rows = grouped.where(F.col("__n") == 1).select(
        *keys, *[F.col("__v")[c].alias(c) for c in values]
    )
    conflicts = grouped.where(F.col("__n") > 1).select(
        *keys, F.col("__n").alias("distinct_rows")
    )
    return rows, conflicts

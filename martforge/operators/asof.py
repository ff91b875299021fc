"""As-of lookups: the latest reference value on or before each fact's date.

Spark has no as-of join.  A range join (``rate_date <= txn_date``) would
match every earlier rate and multiply the fact rows.  Instead the lookup
table is expanded once into a daily calendar -- per key, every date from its
first value to the last date needed, carrying the latest value forward --
and the facts are equi-joined with it on ``(key, date)``.  The calendar has
keys x days rows, independent of the number of facts; it is broadcast only
when its row count is within a checked limit, otherwise it is shuffle-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALENDAR_BROADCAST_ROWS = 5_000_000


def daily_calendar(
    ref: DataFrame,
    key: str,
    date: str,
    values: Sequence[str],
    until,
) -> DataFrame:
    """Per key and calendar day up to ``until``: the latest reference row on or before it.

    ``ref`` must hold one row per (key, date).  The result keeps the lookup
    row's own date as ``<date>``, and the calendar day as ``__day``.
    """
    values = list(values)
    bounds = ref.groupBy(key).agg(F.min(date).alias("__first"))
    days = bounds.select(
        key,
        F.explode(F.sequence(F.col("__first"), F.greatest(F.col("__first"), F.lit(until).cast("date")))).alias("__day"),
    )
    packed = ref.select(key, F.col(date).alias("__day"), F.struct(F.col(date), *[F.col(v) for v in values]).alias("__v"))
    w = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (
        days.join(packed, [key, "__day"], "left")
        .withColumn("__v", F.last("__v", ignorenulls=True).over(w))
    )
    return filled.select(key, "__day", *[F.col("__v")[c].alias(c) for c in [date, *values]])


def asof_lookup(
    facts: DataFrame,
    fact_key: str,
    fact_date: str,
    ref: DataFrame,
    ref_key: str,
    ref_date: str,
    values: Sequence[str],
    broadcast_rows: int = CALENDAR_BROADCAST_ROWS,
) -> DataFrame:
    """Each fact with the lookup row of the latest ``ref_date <= fact_date`` for its key.

    Facts without such a row (or with a NULL key or date) keep NULL values
    and are never dropped or repeated.  Output: fact columns, then
    ``ref_date`` and ``values``.
    """
    values = list(values)
    # The calendar runs to the lookup table's last date; later fact dates are
    # clamped to it (the latest value on or before the last date is also the
    # latest on or before any later date), so the facts are read only once.
    last = ref.agg(F.max(ref_date)).first()[0]
    cal = daily_calendar(ref.withColumnRenamed(ref_key, "__k"), "__k", ref_date, values, last)
    rows = cal.count()
    side = F.broadcast(cal) if rows <= broadcast_rows else cal
    day = F.when(F.col(fact_date).isNotNull(), F.least(F.col(fact_date), F.lit(last).cast("date")))  # least() skips NULLs
    out = facts.join(side, (F.col(fact_key) == F.col("__k")) & (day == F.col("__day")), "left")
    return out.select(*facts.columns, ref_date, *values)

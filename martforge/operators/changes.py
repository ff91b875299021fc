"""Change capture between a day's staged rows and a mart's tables.

* :func:`increment` -- staged rows that are new to the target (``I``) or whose
  compared columns differ from it (``U``), NULL-safely.
* :func:`upsert` -- target rows whose key is not in the increment, plus the
  increment.
* :func:`extend_history` / :func:`rebuild_history` -- a type 2 slowly changing
  dimension with versions covering ``[valid_from, valid_to)``.
* :func:`snapshot_as_of`, :func:`attach_as_of` -- read a type 2 history at a
  date, or at each row's own date.
* :func:`audit_history` -- overlaps, gaps, reversed intervals and customers
  without exactly one open version.

All of them are joins, aggregates and windows over DataFrames.  Joins are on
the business key, so a target bucketed on that key joins without shuffling the
target side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import null_safe_differs


def increment(
    staged: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    compare: Sequence[str],
    op_column: str = "op",
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """Staged rows that are new (``I``) or changed (``U``) against the target.

    ``compare`` lists the columns whose difference makes a change; they are
    compared NULL-safely (NULL equals NULL, NaN equals NaN) and text exactly.
    Staged rows equal to the target are left out, and target keys missing
    from the staged rows are not deletes.  With no target, every row is new.
    ``carry`` maps target columns to output names appended after ``op``
    (NULL for new rows): a partitioned target can then tell from the
    increment alone which of its partitions an update touches.
    """
    keys = list(keys)
    carry = dict(carry or {})
    if target is None:
        # No target: every row is new; carried columns take the staged column's type.
        types = dict(staged.dtypes)
        return staged.select(
            *staged.columns,
            F.lit("I").alias(op_column),
            *[F.lit(None).cast(types.get(c, "string")).alias(out) for c, out in carry.items()],
        )
    t = target.select(
        *keys,
        *[F.col(c).alias(f"__t_{c}") for c in compare],
        *[F.col(c).alias(f"__c_{c}") for c in carry],
        F.lit(True).alias("__in_target"),
    )
    joined = staged.join(t, keys, "left")
    op = F.when(F.col("__in_target").isNull(), F.lit("I")).when(
        null_safe_differs([(c, f"__t_{c}") for c in compare]), F.lit("U")
    )
    return (
        joined.withColumn(op_column, op)
        .where(F.col(op_column).isNotNull())
        .select(*staged.columns, op_column, *[F.col(f"__c_{c}").alias(out) for c, out in carry.items()])
    )


def upsert(
    target: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    op_column: str = "op",
) -> DataFrame:
    """Target rows whose key is not in ``changes``, plus ``changes`` without ``op``.

    Applying the same changes twice gives the same result.
    """
    rows = changes.drop(op_column) if op_column in changes.columns else changes
    if target is None:
        return rows
    kept = target.join(rows.select(*keys), list(keys), "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def extend_history(
    history: DataFrame | None,
    current: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    load_date,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Apply a day's current rows to a type 2 history.

    A key whose attributes differ (NULL-safely) from its open version gets
    that version closed at ``load_date`` and a new one opened from it; a key
    without any version gets one from ``load_date``.  Comparing the current
    rows with the history (not with the day's increment) makes a rerun of
    the same day change nothing.
    """
    keys, attributes = list(keys), list(attributes)
    day = F.lit(load_date).cast("date")
    cur = current.select(*keys, *attributes)
    if history is None:
        return cur.select(*keys, *attributes, day.alias(valid_from), F.lit(None).cast("date").alias(valid_to))
    open_v = history.where(F.col(valid_to).isNull()).select(
        *keys, *[F.col(c).alias(f"__h_{c}") for c in attributes], F.lit(True).alias("__open")
    )
    cmp = cur.join(open_v, keys, "left")
    changed = cmp.where(
        F.col("__open").isNull() | null_safe_differs([(c, f"__h_{c}") for c in attributes])
    ).select(*keys, *attributes)
    # Versions opened by this run (rerun-safe: they equal the history's open version).
    new_versions = changed.select(
        *keys, *attributes, day.alias(valid_from), F.lit(None).cast("date").alias(valid_to)
    )
    to_close = changed.select(*keys).withColumn("__close", F.lit(True))
    closed = (
        history.join(to_close, keys, "left")
        .withColumn(
            valid_to,
            F.when(F.col("__close") & F.col(valid_to).isNull(), day).otherwise(F.col(valid_to)),
        )
        .select(*keys, *attributes, valid_from, valid_to)
    )
    return closed.unionByName(new_versions)


def extend_open_versions(
    open_versions: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    load_date,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """The new content of a history's open versions after a day's current rows.

    The same versions :func:`extend_history` gives, restricted to those that
    were open or are opened now: an open version whose key's attributes
    differ (NULL-safely) is closed at ``load_date`` and followed by a new one;
    a key without an open version gets one.  One full outer join of the
    current rows with the open versions yields every outcome, so each side is
    read once.
    """
    keys, attributes = list(keys), list(attributes)
    day = F.lit(load_date).cast("date")
    none = F.lit(None).cast("date")
    cur = current.select(*keys, *attributes, F.lit(True).alias("__cur"))
    old = open_versions.select(
        *keys, *[F.col(a).alias(f"__h_{a}") for a in attributes], F.col(valid_from).alias("__vf"),
        F.lit(True).alias("__open"),
    )
    j = cur.join(old, keys, "full_outer")
    has_cur, has_open = F.col("__cur").isNotNull(), F.col("__open").isNotNull()
    differs = has_cur & has_open & null_safe_differs([(a, f"__h_{a}") for a in attributes])
    kept = F.struct(
        *[F.col(k).alias(k) for k in keys], *[F.col(f"__h_{a}").alias(a) for a in attributes],
        F.col("__vf").alias(valid_from), F.when(differs, day).otherwise(none).alias(valid_to),
    )
    opened = F.struct(
        *[F.col(k).alias(k) for k in keys], *[F.col(a).alias(a) for a in attributes],
        day.alias(valid_from), none.alias(valid_to),
    )
    versions = F.filter(
        F.array(F.when(has_open, kept), F.when(has_cur & (~has_open | differs), opened)),
        lambda v: v.isNotNull(),
    )
    return j.select(F.explode(versions).alias("__v")).select("__v.*")


def rebuild_history(
    daily: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    date_column: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """A type 2 history from one row per key and date, in one pass.

    A version starts at a key's first date and at every date whose attributes
    differ (NULL-safely) from the previous date's; ``valid_to`` is the next
    version's ``valid_from`` and NULL for the open one.  A change back to
    earlier values is a new version.
    """
    keys, attributes = list(keys), list(attributes)
    w = Window.partitionBy(*keys).orderBy(date_column)
    prev = [F.lag(c).over(w) for c in attributes]
    first = F.row_number().over(w) == 1
    marked = daily.select(
        *keys,
        *attributes,
        F.col(date_column),
        (first | null_safe_differs(list(zip(attributes, prev)))).alias("__starts"),
    )
    starts = marked.where("__starts")
    w2 = Window.partitionBy(*keys).orderBy(date_column)
    return starts.select(
        *keys,
        *attributes,
        F.col(date_column).alias(valid_from),
        F.lead(date_column).over(w2).alias(valid_to),
    )


def snapshot_as_of(
    history: DataFrame,
    as_of,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """The versions valid on ``as_of``: ``valid_from <= as_of < valid_to`` (NULL = open)."""
    x = F.lit(as_of).cast("date")
    return history.where(
        (F.col(valid_from) <= x) & (F.col(valid_to).isNull() | (F.col(valid_to) > x))
    ).drop(valid_from, valid_to)


def attach_as_of(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    fact_date: str,
    attributes: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Every fact row with the attributes of the version valid on its own date.

    An equi-join on the key with the interval as a join condition; facts
    without a covering version keep NULL attributes and are never dropped or
    repeated (versions of one key do not overlap).
    """
    keys = list(keys)
    h = history.select(
        *[F.col(k).alias(f"__h_{k}") for k in keys],
        F.col(valid_from).alias("__vf"),
        F.col(valid_to).alias("__vt"),
        *[F.col(a).alias(f"__h_{a}") for a in attributes],
    )
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"__h_{k}")
        cond = c if cond is None else cond & c
    d = F.col(fact_date)
    cond = cond & (F.col("__vf") <= d) & (F.col("__vt").isNull() | (d < F.col("__vt")))
    out = facts.join(h, cond, "left")
    return out.select(
        *facts.columns, *[F.col(f"__h_{a}").alias(a) for a in attributes]
    )


def audit_history(
    history: DataFrame,
    keys: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Integrity of a type 2 history: one row per rule with violations and keys involved.

    * ``overlap``: pairs of versions of one key whose intervals intersect.
      Counted without emitting pairs: for versions sorted by ``valid_from``,
      a version overlaps each later version that starts before it ends, so
      the count is, per version, the number of later versions starting before
      its end, found with a running count over the key's sorted starts.
    * ``gap``: consecutive versions where ``valid_to`` is not the next ``valid_from``.
    * ``reversed``: ``valid_to <= valid_from``.
    * ``current_count``: keys without exactly one open version.
    """
    keys = list(keys)
    far = F.lit("9999-12-31").cast("date")
    end = F.coalesce(F.col(valid_to), far)
    h = history.select(*keys, F.col(valid_from).alias("__vf"), end.alias("__end"), F.col(valid_to).alias("__vt"))
    key_struct = F.struct(*[F.col(k) for k in keys])

    # Overlaps: events sorted per key; for each version, later versions with start < its end.
    # Using a per-key rank of starts: number of versions with start < end, minus those up to itself.
    w = Window.partitionBy(*keys).orderBy("__vf", "__end")
    ranked = h.withColumn("__i", F.row_number().over(w))
    starts = ranked.select(*keys, F.col("__vf").alias("__s"))
    # count of starts strictly before each version's end: a range-count via a sorted union.
    ev = ranked.select(*keys, F.col("__end").alias("__t"), F.lit(1).alias("__kind"), F.col("__i")).unionByName(
        starts.select(*keys, F.col("__s").alias("__t"), F.lit(0).alias("__kind"), F.lit(None).cast("int").alias("__i"))
    )
    # Starts sort before ends at the same instant only when strictly less: ends first on ties.
    we = Window.partitionBy(*keys).orderBy("__t", F.col("__kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ev = ev.withColumn("__starts_before", F.sum(F.when(F.col("__kind") == 0, 1).otherwise(0)).over(we))
    overlap_counts = ev.where(F.col("__kind") == 1).select(
        *keys, (F.col("__starts_before") - F.col("__i")).alias("__n")
    )
    overlap = overlap_counts.where(F.col("__n") > 0).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("violations"),
        F.count_distinct(key_struct).alias("customers"),
    ).select(F.lit("overlap").alias("rule"), "violations", "customers")

    wg = Window.partitionBy(*keys).orderBy("__vf", "__end")
    nxt = h.withColumn("__next", F.lead("__vf").over(wg)).where(F.col("__next").isNotNull())
    gap = nxt.where(~F.col("__vt").eqNullSafe(F.col("__next"))).agg(
        F.count(F.lit(1)).cast("long").alias("violations"),
        F.count_distinct(key_struct).alias("customers"),
    ).select(F.lit("gap").alias("rule"), "violations", "customers")

    rev = h.where(F.col("__vt").isNotNull() & (F.col("__vt") <= F.col("__vf"))).agg(
        F.count(F.lit(1)).cast("long").alias("violations"),
        F.count_distinct(key_struct).alias("customers"),
    ).select(F.lit("reversed").alias("rule"), "violations", "customers")

    cur = (
        h.groupBy(*keys)
        .agg(F.count_if(F.col("__vt").isNull()).alias("__open"))
        .where(F.col("__open") != 1)
        .agg(F.count(F.lit(1)).cast("long").alias("violations"), F.count(F.lit(1)).cast("long").alias("customers"))
        .select(F.lit("current_count").alias("rule"), "violations", "customers")
    )
    return overlap.unionByName(gap).unionByName(rev).unionByName(cur)

"""Column expressions shared by the marts and reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A code value as the marts compare it: spaces trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def name_key(c: str | Column) -> Column:
    """A name as a matching key: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def day_of(c: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_of(c: str | Column) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def null_safe_equal_all(pairs: Iterable[tuple[str | Column, str | Column]]) -> Column:
    """True when every pair is equal, NULL equal to NULL and NaN equal to NaN.

    Spark's ``<=>`` already treats two NaN as equal, so the comparison is
    exact for floating point columns too.
    """
    conds = [_col(a).eqNullSafe(_col(b)) for a, b in pairs]
    if not conds:
        return F.lit(True)
    return reduce(lambda x, y: x & y, conds)


def null_safe_differs(pairs: Iterable[tuple[str | Column, str | Column]]) -> Column:
    return ~null_safe_equal_all(pairs)

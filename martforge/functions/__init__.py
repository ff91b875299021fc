"""Reusable Column expressions; every one stays inside Spark's code generation."""

from martforge.functions.columns import (
    code,
    day_of,
    name_key,
    null_safe_equal_all,
    null_safe_differs,
    month_of,
)

__all__ = [
    "code",
    "day_of",
    "month_of",
    "name_key",
    "null_safe_equal_all",
    "null_safe_differs",
]

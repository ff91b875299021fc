"""Reading a mart's delivered source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivered table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Register delivered tables as temporary views under their own names, for SQL."""
    out = {}
    for n in names:
        df = read_table(spark, folder, n)
        df.createOrReplaceTempView(n)
        out[n] = df
    return out

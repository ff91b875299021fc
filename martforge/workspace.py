"""Where a load keeps its tables, work tables and checkpoints.

Everything a load writes lives under one shared folder so that every
executor, and a restarted driver, sees the same files.  The folder comes from
the session's ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (HDFS, S3, a shared mount)"
        )
    return root.rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """A folder private to this Spark application inside the shared folder.

    Keyed by the application id, so a fresh application never trips over a
    managed-table folder that an earlier one left behind.
    """
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/martforge/{app}"


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create a catalog namespace (database) if it does not exist yet."""
    if not _NAME.match(schema):
        raise ValueError(f"invalid schema name: {schema!r}")
    if not spark.catalog.databaseExists(schema):
        location = f"{workspace_root(spark)}/{schema}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")


def split_name(name: str) -> tuple[str | None, str]:
    """``'stg.t'`` -> ``('stg', 't')``; ``'t'`` -> ``(None, 't')``."""
    parts = name.split(".")
    if len(parts) == 1:
        schema, table = None, parts[0]
    elif len(parts) == 2:
        schema, table = parts
    else:
        raise ValueError(f"table names are 'schema.table' or 'table', got {name!r}")
    for p in (schema, table):
        if p is not None and not _NAME.match(p):
            raise ValueError(f"invalid table name: {name!r}")
    return schema, table


def ensure_schema_of(spark: SparkSession, name: str) -> None:
    schema, _ = split_name(name)
    if schema:
        ensure_schema(spark, schema)


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A folder for a streaming query's checkpoint or a lineage cut."""
    return "/".join([workspace_root(spark), "checkpoints", *parts])


def files_path(spark: SparkSession, *parts: str) -> str:
    """A folder for files a load writes outside the catalog."""
    return "/".join([workspace_root(spark), "files", *parts])

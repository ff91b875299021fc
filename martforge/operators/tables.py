"""Writing catalog tables and keeping them in shape.

``write_table`` creates or replaces a Parquet table with any combination of
pre-write redistribution, directory partitioning, hash bucketing and an
external location.  The maintenance helpers truncate, drop, recover
partitions, look up locations and replace single partitions.

``publish_version`` replaces a table by writing the new content once, as a
new version folder registered as a work table, and then re-pointing the table
at it with ``ALTER TABLE ... SET LOCATION``: the switch is a catalog update, so
the table is never missing or half-written, and the data is written once.  A
load that stops before the switch completes it on restart from the finished
work table (:func:`finish_version`).  ``publish`` is the same idea for tables
that cannot be re-pointed (directory-partitioned ones): write the work table,
then copy it over the target.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.workspace import ensure_schema_of, files_path, split_name

_UNSET = {"", "_", "none", "null"}


def _cols(value) -> tuple[str, ...]:
    """Column lists: a sequence, or comma-separated text where ``_``/``none`` mean unset."""
    if value is None:
        return ()
    if isinstance(value, str):
        if value.strip().lower() in _UNSET:
            return ()
        return tuple(c.strip() for c in value.split(",") if c.strip())
    return tuple(value)


def _flag(value) -> bool:
    if isinstance(value, bool):
        return value
    if value is None:
        return False
    v = str(value).strip().lower()
    if v in ("y", "yes", "true", "1"):
        return True
    if v in ("n", "no", "false", "0", "", "_", "none"):
        return False
    raise ValueError(f"not a yes/no flag: {value!r}")


def parse_repartition(value) -> tuple[int | None, tuple[str, ...]]:
    """``'40'`` -> (40, ()); ``'8,a,b'`` -> (8, ('a','b')); ``'a,b'`` -> (None, ('a','b'))."""
    if value is None:
        return None, ()
    if isinstance(value, int):
        return (value or None), ()
    parts = _cols(value)
    if not parts:
        return None, ()
    if parts[0].isdigit():
        n = int(parts[0])
        return (n or None), (parts[1:] if n else ())
    return None, parts


@dataclass(frozen=True)
class Layout:
    """How a table is laid out on storage."""

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    num_buckets: int | None = None
    sort_by: tuple[str, ...] = ()
    repartition: int | None = None
    repartition_by: tuple[str, ...] = ()
    location: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    # Tasks write the rows they hold, without a shuffle: rows already sit in the
    # partition of their bucket (they come from tables bucketed the same way), or
    # each task may add a file of its own to every directory it has rows for.
    prepartitioned: bool = False

    @property
    def storage_options(self) -> dict:
        """The options files are written with: Parquet is packed with Zstandard unless ``options`` says otherwise."""
        return ({"compression": "zstd"} if self.format == "parquet" else {}) | self.options

    def __post_init__(self) -> None:
        for name in ("partition_by", "bucket_by", "sort_by", "repartition_by"):
            object.__setattr__(self, name, _cols(getattr(self, name)))
        if self.bucket_by and not self.num_buckets:
            raise ValueError("bucket_by needs num_buckets")
        loc = self.location
        if isinstance(loc, str) and loc.strip().lower() in _UNSET:
            object.__setattr__(self, "location", None)

    @classmethod
    def from_options(
        cls,
        repartition=None,
        partition_by=None,
        bucket_by=None,
        num_buckets=None,
        location=None,
    ) -> "Layout":
        """A layout from load options in their text form (``_`` or ``none`` = unset)."""
        n, by = parse_repartition(repartition)
        buckets = _cols(bucket_by)
        nb = None
        if buckets:
            nb = int(num_buckets) if num_buckets not in (None, "", "_") else None
        return cls(
            partition_by=_cols(partition_by),
            bucket_by=buckets,
            num_buckets=nb,
            repartition=n,
            repartition_by=by,
            location=location,
        )


# Session setting naming the bucket count of mart tables keyed on a business key.
BUCKETS_CONF = "spark.martforge.buckets"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for keyed mart tables: ``spark.martforge.buckets``, else the shuffle partitions.

    Staging, increment and target of a mart share this count, so their joins
    read both sides bucket by bucket.  A cluster loading 100 TB sets it (or
    its shuffle partitions) so that one bucket of the target fits a task;
    small test sessions get a few buckets.
    """
    value = spark.conf.get(BUCKETS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions", "200")
    n = int(value)
    if n < 1:
        raise ValueError(f"{BUCKETS_CONF} must be positive, got {value}")
    return n


def distribute(df: DataFrame, layout: Layout) -> DataFrame:
    """Redistribute rows before a write so files line up with the layout.

    Explicit requests win.  Bucketed tables are hashed on the bucket columns
    into exactly ``num_buckets`` partitions, so each task writes one file per
    bucket.  Directory-partitioned tables get a ``rebalance`` on the partition
    columns: adaptive execution splits a hot partition value over several
    tasks and merges small ones, instead of one task per value.
    """
    if layout.repartition and layout.repartition_by:
        return df.repartition(layout.repartition, *layout.repartition_by)
    if layout.repartition_by:
        return df.repartition(*layout.repartition_by)
    if layout.repartition:
        return df.repartition(layout.repartition)
    if layout.bucket_by and not layout.prepartitioned:
        return df.repartition(layout.num_buckets, *layout.bucket_by)
    if layout.partition_by and not layout.bucket_by and not layout.prepartitioned:
        return df.hint("rebalance", *layout.partition_by)
    return df


def write_table(
    df: DataFrame, name: str, layout: Layout = Layout(), mode: str = "overwrite"
) -> None:
    """Create, replace (schema included) or append to a catalog table."""
    spark = df.sparkSession
    ensure_schema_of(spark, name)
    if mode == "overwrite" and table_exists(spark, name) and table_type(spark, name) == "VIEW":
        drop_table(spark, name)
    out = distribute(df, layout)
    writer = out.write.format(layout.format).mode(mode)
    for k, v in layout.storage_options.items():
        writer = writer.option(k, v)
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    if layout.bucket_by:
        writer = writer.bucketBy(layout.num_buckets, *layout.bucket_by)
        if layout.sort_by:
            writer = writer.sortBy(*layout.sort_by)
    if layout.location:
        writer = writer.option("path", layout.location)
    # Keep scans of bucketed inputs bucket by bucket, so each task writes
    # one file per bucket instead of one per bucket it happens to meet.
    by_bucket = bool(layout.bucket_by and layout.prepartitioned)
    with bucket_by_bucket(spark) if by_bucket else nullcontext():
        try:
            writer.saveAsTable(name)
        except SparkRuntimeException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # A process ended while it first wrote this table.  Its files stay; the table gets a folder of its own.
            writer.option("path", files_path(spark, "tables", name, uuid.uuid4().hex)).saveAsTable(name)


@contextmanager
def bucket_by_bucket(spark: SparkSession):
    """Write tasks that each hold one bucket as they are, without sorting their rows by bucket."""
    with session_conf(spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"):
        with session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "1"):
            yield


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_type(spark: SparkSession, name: str) -> str:
    """``'MANAGED'``, ``'EXTERNAL'`` or ``'VIEW'``/``'TEMPORARY'``."""
    return spark.catalog.getTable(name).tableType


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a catalog table, from its recorded definition."""
    rows = spark.sql(f"DESCRIBE TABLE {name}").collect()
    out, in_parts = [], False
    for r in rows:
        col = (r[0] or "").strip()
        if col == "# Partition Information":
            in_parts = True
        elif in_parts and col and not col.startswith("#"):
            out.append(col)
    return out


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def truncate_table(spark: SparkSession, name: str) -> bool:
    """Empty a table and keep its definition.  A missing table is no error.

    Managed tables use ``TRUNCATE TABLE``.  Spark refuses that on external
    tables, so those are overwritten with an empty frame under static
    partition overwrite, which removes their files and partitions too.
    Returns whether a table was truncated.
    """
    if not table_exists(spark, name):
        return False
    if table_type(spark, name) == "VIEW":
        from martforge.operators.versioned import VersionedTable

        VersionedTable(spark, name).replace(spark.table(name).limit(0))
        return True
    if table_type(spark, name) == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {name}")
        parts = partition_columns(spark, name)
        if parts:
            # Forget the emptied partitions too, so later appends start clean.
            for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
                spec = ", ".join(
                    f"{k} = '{v}'" for k, v in (p.split("=", 1) for p in row[0].split("/"))
                )
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")
    else:
        empty = spark.createDataFrame([], spark.table(name).schema)
        with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            empty.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return True


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists.  An external table's files stay where they are."""
    if table_exists(spark, name) and table_type(spark, name) == "VIEW":
        from martforge.operators.versioned import VersionedTable

        VersionedTable(spark, name).drop()
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def recover_partitions(spark: SparkSession, name: str) -> bool:
    """Register partition directories written outside the catalog.

    Skipped (returns False) for unpartitioned tables, where Spark would raise.
    """
    if not partition_columns(spark, name):
        return False
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return True


def table_location(spark: SparkSession, name: str) -> str:
    """Where a table's files are stored, as the catalog records it."""
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .where(F.col("col_name") == "Location")
        .select("data_type")
        .collect()
    )
    if not rows:
        raise RuntimeError(f"{name} has no recorded location")
    return rows[0][0]


def register_external(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Register a table over files that already exist at ``location``."""
    ensure_schema_of(spark, name)
    spark.catalog.createTable(name, path=location, source=fmt)
    if partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)


def replace_partitions(df: DataFrame, name: str) -> None:
    """Overwrite only the partitions that ``df`` holds rows for; keep all others.

    Uses dynamic partition overwrite through ``insertInto`` (columns are put in
    the table's order first).  An empty ``df`` changes nothing.
    """
    spark = df.sparkSession
    order = spark.table(name).columns
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*order).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def work_table_name(name: str) -> str:
    schema, table = split_name(name)
    return f"{schema}.{table}__work" if schema else f"{table}__work"


def publish(df: DataFrame, name: str, layout: Layout = Layout(), tag: str | None = None) -> None:
    """Replace ``name`` with ``df`` so that the target is never left missing.

    1. ``df`` is written in full to a work table (the target is untouched if
       this fails; ``df`` may read the target itself).
    2. The work table is tagged as finished, then copied over the target.
    3. The work table is dropped.
    """
    spark = df.sparkSession
    work = work_table_name(name)
    write_table(df, work, layout)
    if tag is not None:
        spark.sql(f"ALTER TABLE {work} SET TBLPROPERTIES ('martforge.tag' = '{tag}')")
    finish_publish(spark, name, layout)


def pending_publish(spark: SparkSession, name: str, tag: str | None = None) -> bool:
    """Whether a finished work table for ``name`` (with ``tag``) awaits its copy."""
    work = work_table_name(name)
    if not table_exists(spark, work):
        return False
    if tag is None:
        return True
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {work}").collect()}
    return props.get("martforge.tag") == tag


def finish_publish(spark: SparkSession, name: str, layout: Layout = Layout()) -> None:
    """Copy a finished work table over the target, then drop the work table."""
    work = work_table_name(name)
    write_table(spark.table(work), name, layout)
    drop_table(spark, work)


def write_version(df: DataFrame, name: str, layout: Layout = Layout(), tag: str | None = None) -> str:
    """First half of :func:`publish_version`: write ``df`` as a new version folder.

    The folder is registered as the (external) work table of ``name`` and
    tagged; the target is untouched.  Returns the folder.
    """
    spark = df.sparkSession
    work = work_table_name(name)
    drop_table(spark, work)  # an unfinished earlier attempt; external, so its files stay
    schema, table = split_name(name)
    folder = files_path(spark, "versions", schema or "default", table, uuid.uuid4().hex)
    write_table(df, work, replace(layout, location=folder))
    if tag is not None:
        spark.sql(f"ALTER TABLE {work} SET TBLPROPERTIES ('martforge.tag' = '{tag}')")
    return folder


def finish_version(spark: SparkSession, name: str) -> None:
    """Point ``name`` at its finished work table's folder, then forget the work table."""
    work = work_table_name(name)
    folder = table_location(spark, work)
    ensure_schema_of(spark, name)
    if table_exists(spark, name) and table_type(spark, name) == "EXTERNAL":
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        drop_table(spark, name)
        spark.sql(f"CREATE TABLE {name} LIKE {work} LOCATION '{folder}'")
    drop_table(spark, work)


def publish_version(df: DataFrame, name: str, layout: Layout = Layout(), tag: str | None = None) -> None:
    """Replace ``name`` with ``df``: one write of a new version, then an atomic re-point.

    ``df`` may read the current ``name``.  Directory-partitioned layouts are
    not re-pointable (partitions keep their own locations) and go through
    :func:`publish` instead.  Earlier version folders stay where they are for
    readers still holding them; a retention job may remove them.
    """
    if layout.partition_by:
        publish(df, name, layout, tag)
        return
    write_version(df, name, layout, tag)
    finish_version(df.sparkSession, name)

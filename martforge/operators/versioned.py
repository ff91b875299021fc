"""Tables that are replaced whole or in parts by moving one pointer.

A :class:`VersionedTable` is a view over a table of files.  Every write adds
new partitions to the files, and readers see them only once the view names
them: one catalog update, so they find the whole old or the whole new content.
A process may die at any step.  The next write first drops what was written
but never named; what the last switch replaced is kept until then for readers
that still hold it.

With ``part`` the table is split by the values of that column (for example a
load date), and a write replaces only the parts it is about.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.tables import Layout, distribute, session_conf, table_exists, table_type
from martforge.workspace import ensure_schema_of, split_name

#: Partition column naming the write that a row came from, and its part.
VERSION = "martforge_version"
_WRITING = "martforge.writing"
_NOTHING = "none@0"  # what an empty table shows


@dataclass(frozen=True)
class Written:
    """Rows on storage that the table does not show yet."""

    files: str
    number: str
    parts: frozenset[str] | None
    columns: tuple[str, ...]


def _texts(parts: Iterable) -> frozenset[str]:
    return frozenset("" if p is None else str(p) for p in parts)


class VersionedTable:
    def __init__(self, spark: SparkSession, name: str, part: str | None = None, layout: Layout = Layout()):
        self.spark, self.name, self.part, self.layout = spark, name, part, layout

    # ------------------------------------------------------------- reading
    def exists(self) -> bool:
        return table_exists(self.spark, self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def parts(self) -> set[str]:
        """The parts that hold rows, as text; known from the catalog, without a scan."""
        return {v.rsplit("@", 1)[0] for v in self.versions()}

    def versions(self) -> set[str]:
        """The stored version of each part that holds rows.  What a version holds never changes."""
        return self._pointer()[1]

    def rows_by_version(self, versions: Iterable[str]) -> DataFrame:
        """The rows of some shown versions, with the version in column ``VERSION``."""
        return self.spark.table(self._pointer()[0]).where(F.col(VERSION).isin(list(versions)))

    def rows_of(self, parts: Iterable) -> DataFrame:
        """The rows of some parts; only their files are read."""
        files, shown = self._pointer()
        wanted = _texts(parts)
        versions = [v for v in shown if v.rsplit("@", 1)[0] in wanted]
        return self.spark.table(files).where(F.col(VERSION).isin(versions)).select(*self.rows().columns)

    def buckets(self) -> int | None:
        """The number of buckets its files are dealt into, if any."""
        files, _ = self._pointer()
        if files is None:
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {files}").collect()
        return next((int(r["data_type"]) for r in described if r["col_name"] == "Num Buckets"), None)

    def _pointer(self) -> tuple[str | None, set[str]]:
        """The table of files in use and the versions shown."""
        if not self.exists() or table_type(self.spark, self.name) != "VIEW":
            return None, set()
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        text = next(r["data_type"] for r in described if r["col_name"] == "View Text")
        return re.search(r" FROM (\S+) WHERE ", text)[1], set(re.findall(r"'([^']*@\w+)'", text)) - {_NOTHING}

    def _all_files(self) -> list[str]:
        """Tables of files that this table has used, whether still in use or not."""
        schema, table = split_name(self.name)
        ensure_schema_of(self.spark, self.name)
        found = self.spark.sql(f"SHOW TABLES IN {schema or 'default'} LIKE '{table}__files*'").collect()
        named = (f"{schema or 'default'}.{r.tableName}".lower() for r in found)
        return [n for n in named if re.search(rf"\.{table}__files\w{{8}}$", n, re.IGNORECASE)]

    def _versions(self, files: str) -> set[str]:
        return {r[0].rsplit(f"{VERSION}=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {files}").collect()}

    # ------------------------------------------------------------- cleaning
    def clean(self) -> None:
        """Drop replaced versions and those that a dead process never finished."""
        files, shown = self._pointer()
        for other in self._all_files():
            if other != files:
                self.spark.sql(f"DROP TABLE IF EXISTS {other}")
                continue
            properties = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {other}").collect()}
            if properties.get(_WRITING):  # its partitions may not be in the catalog yet
                self.spark.catalog.recoverPartitions(other)
            for version in self._versions(other) - shown:
                self.spark.sql(f"ALTER TABLE {other} DROP IF EXISTS PARTITION ({VERSION} = '{version}')")
            self._mark(other, "")

    def _mark(self, files: str, number: str) -> None:
        self.spark.sql(f"ALTER TABLE {files} SET TBLPROPERTIES ('{_WRITING}' = '{number}')")

    # ------------------------------------------------------------- writing
    def write(self, df: DataFrame, parts: Iterable | None = None) -> Written:
        """Store ``df`` without showing it yet.

        ``parts`` are the parts that ``df`` holds the new content of; one
        without rows becomes empty.  Without it ``df`` is the whole table.
        """
        self.clean()
        files, _ = self._pointer()
        columns = [c for c in df.columns if c not in self.layout.partition_by] + list(self.layout.partition_by)
        stored = df.select(*columns)
        if files is None or parts is None or self.spark.table(files).drop(VERSION).schema.simpleString() != stored.schema.simpleString():
            if files is not None and parts is not None:
                raise ValueError(f"{self.name} has other columns; replace it whole to change them")
            files = self._create(stored)
        number = uuid.uuid4().hex[:12]
        self._mark(files, number)
        part = F.coalesce(F.col(self.part).cast("string"), F.lit("")) if self.part else F.lit("")
        rows = stored.withColumn(VERSION, F.concat(part, F.lit(f"@{number}")))
        if not self.layout.prepartitioned:
            rows = distribute(rows, self._spread())
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            with session_conf(self.spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", str(not self.layout.prepartitioned).lower()):
                rows.write.insertInto(files)
        return Written(files, number, None if parts is None else _texts(parts), tuple(df.columns))

    def _spread(self) -> Layout:
        """The layout, with rows spread by part unless it says otherwise."""
        own = self.layout
        return own if own.bucket_by or own.repartition or own.repartition_by else replace(own, partition_by=(*own.partition_by, VERSION))

    def _create(self, df: DataFrame) -> str:
        schema, table = split_name(self.name)
        files = f"{schema or 'default'}.{table}__files{uuid.uuid4().hex[:8]}".lower()
        ensure_schema_of(self.spark, self.name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        buckets = f"CLUSTERED BY ({', '.join(self.layout.bucket_by)}) INTO {self.layout.num_buckets} BUCKETS" if self.layout.bucket_by else ""
        by = ", ".join([*self.layout.partition_by, VERSION])
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in self.layout.storage_options.items())
        options = f"OPTIONS ({pairs})" if pairs else ""
        self.spark.sql(
            f"CREATE TABLE {files} ({columns}, {VERSION} string) USING {self.layout.format} {options} PARTITIONED BY ({by}) {buckets}")
        return files

    def stored(self, written: Written) -> DataFrame:
        """The rows of a write, for example to check them before they are shown."""
        return self.spark.table(written.files).where(F.col(VERSION).endswith(f"@{written.number}")).select(*written.columns)

    def written_parts(self, written: Written) -> set[str]:
        """The parts that a write has rows for, as text."""
        return {v.rsplit("@", 1)[0] for v in self._versions(written.files) if v.endswith(f"@{written.number}")}

    def show(self, written: Written, parts: Iterable | None = None) -> None:
        """Switch readers to a write, or to some ``parts`` of it; everything else stays."""
        files, shown = self._pointer()
        wanted = written.parts if parts is None else _texts(parts)
        kept = {v for v in shown if v.rsplit("@", 1)[0] not in wanted} if wanted is not None and files == written.files else set()
        new = {f"{p}@{written.number}" for p in self.written_parts(written) if wanted is None or p in wanted}
        versions = ", ".join(f"'{v}'" for v in sorted(kept | new)) or f"'{_NOTHING}'"
        if files is None and self.exists():
            self.spark.sql(f"DROP TABLE {self.name}")  # a plain table of that name; its successor is complete
        columns = ", ".join(f"`{c}`" for c in written.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM {written.files} WHERE {VERSION} IN ({versions})")

    def replace(self, df: DataFrame, parts: Iterable | None = None) -> None:
        """Store ``df`` and show it; ``df`` may read this table."""
        self.show(self.write(df, parts))

    def adopt(self) -> None:
        """Turn a plain table of this name, written by other means, into a versioned one."""
        if self.exists() and self._pointer()[0] is None:
            self.replace(self.rows())

    def replace_found(self, df: DataFrame, parts: Iterable = ()) -> None:
        """Replace every part that ``df`` holds rows of, and ``parts``, which may have none."""
        written = self.write(df, ())
        self.show(written, {*_texts(parts), *self.written_parts(written)})

    def drop(self) -> None:
        """Drop the table with all its versions."""
        if self._pointer()[0]:
            self.spark.sql(f"DROP VIEW {self.name}")
        for files in self._all_files():
            self.spark.sql(f"DROP TABLE IF EXISTS {files}")

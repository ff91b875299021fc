"""Delivered transaction files in CSV, read with a declared schema.

Delivery files have a header line, comma separators, double-quoted fields
with doubled inner quotes, UTF-8 text, ISO dates and timestamps, an empty
field for NULL and ``""`` for an empty text.  They are read with the
declared types of the feed -- never inferred -- and lines that do not parse
are kept aside with their raw text instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unquoted empty fields come back from the parser as this marker and become
# NULL; a quoted "" stays an empty string.
_UNQUOTED_EMPTY = "\u0001"
CORRUPT = "_corrupt_line"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}


def read_delivered_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read every delivery file under ``path``: (typed rows, unparseable lines).

    Lines that fail to parse against ``schema`` are returned separately with
    their raw text in ``_corrupt_line``.  Write them (or select other columns
    with it): Spark refuses a plan that reads the raw-line column alone, such
    as a bare ``count()``.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
        .schema(with_corrupt)
        .csv(path)
    )
    good = raw.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    # Spark refuses plans that read only the raw-line column, so the parsed
    # columns (NULL where they failed) come along with it.
    bad = raw.where(F.col(CORRUPT).isNotNull())
    return good, bad

"""Stored SQL files with ``${key}`` placeholders, their bindings, and running them.

Bindings are written ``key:value;key:value``.  The rules, shared by the
driver-side renderer and the Spark audit of a whole table of SQL files:

* A NULL or blank binding string, or exactly ``_``, binds nothing.
* Otherwise it is split on ``;``; items that are empty or only spaces are
  skipped; each other item splits at its first ``:`` into key and value,
  neither trimmed (values may contain further ``:``).  An item without ``:``
  makes the whole binding string malformed.  A later repeat of a key wins.
* A placeholder is ``${name}`` with a case-sensitive name of ASCII letters,
  digits and ``_``.
* Rendering replaces every placeholder in one pass; inserted text is never
  scanned again and unused keys are ignored.  A placeholder without a key is
  an error, because Spark would otherwise turn it into an empty string.

A rendered text is validated with ``DESCRIBE QUERY`` before it runs: that
analyses the statement (syntax, tables, columns) without executing it and
rejects commands such as ``DROP``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.tables import session_conf

PLACEHOLDER = re.compile(r"\$\{([A-Za-z0-9_]+)\}")
# The same pattern in Java regex syntax, for Spark SQL functions.
PLACEHOLDER_JAVA = r"\$\{([A-Za-z0-9_]+)\}"


class TemplateError(RuntimeError):
    """A binding string or template that cannot be rendered."""

    def __init__(self, kind: str, message: str):
        super().__init__(message)
        self.kind = kind


class InvalidQuery(RuntimeError):
    """SQL that is not a valid query (syntax, unknown names, or a command).

    ``reason`` is one of ``not_a_query``, ``syntax_error``, ``unknown_table``,
    ``unknown_column`` or ``invalid``.
    """

    def __init__(self, message: str, reason: str = "invalid"):
        super().__init__(message)
        self.reason = reason


_QUERY_START = re.compile(r"^\s*(?:--[^\n]*\n\s*|/\*.*?\*/\s*)*\(*\s*(SELECT|WITH|VALUES|FROM|TABLE)\b", re.I | re.S)


def _reason(sql: str, exc: Exception) -> str:
    text = str(exc)
    if not _QUERY_START.match(sql):
        return "not_a_query"
    if "TABLE_OR_VIEW_NOT_FOUND" in text:
        return "unknown_table"
    if "UNRESOLVED_COLUMN" in text or "UNRESOLVED_ROUTINE" in text:
        return "unknown_column"
    if "PARSE_SYNTAX_ERROR" in text or "ParseException" in type(exc).__name__:
        return "syntax_error"
    return "invalid"


# ---------------------------------------------------------------- driver side


def parse_mapping(text: str | Mapping | None) -> dict[str, str]:
    """Parse a ``key:value;key:value`` binding string into a dict."""
    if text is None:
        return {}
    if isinstance(text, Mapping):
        return {str(k): str(v) for k, v in text.items()}
    if text.strip() == "" or text == "_":
        return {}
    out: dict[str, str] = {}
    for item in text.split(";"):
        if item.strip() == "":
            continue
        if ":" not in item:
            raise TemplateError("malformed_mapping", f"binding {item!r} has no ':'")
        key, value = item.split(":", 1)
        out[key] = value
    return out


def placeholders(body: str) -> list[str]:
    """Placeholder names in order of appearance, repeats included."""
    return PLACEHOLDER.findall(body)


def render(body: str, mapping: str | Mapping | None = None) -> str:
    """Replace every ``${name}`` by its binding in one pass."""
    binds = parse_mapping(mapping)
    missing = sorted({n for n in placeholders(body) if n not in binds})
    if missing:
        raise TemplateError("unbound_placeholder", f"unbound placeholders: {missing}")
    return PLACEHOLDER.sub(lambda m: binds[m.group(1)], body)


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The whole text of a SQL file, read through Spark so any Hadoop path works."""
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise InvalidQuery(f"empty SQL file: {path}")
    return row[0]


def validate(spark: SparkSession, sql: str, args: Mapping | None = None) -> None:
    """Analyse ``sql`` without running it; raise :class:`InvalidQuery` if it is not a query."""
    text = sql.strip().rstrip(";")
    if not _QUERY_START.match(text):
        raise InvalidQuery("not a query: only SELECT, WITH, VALUES, FROM or TABLE statements run", "not_a_query")
    try:
        with session_conf(spark, "spark.sql.variable.substitute", "false"):
            spark.sql(f"DESCRIBE QUERY {text}", args=dict(args) if args else None).collect()
    except Exception as exc:  # analysis, parse or unsupported-command errors
        first = next((ln.strip() for ln in str(exc).splitlines() if ln.strip()), type(exc).__name__)
        raise InvalidQuery(f"not a valid query: {first}", _reason(text, exc)) from exc


def run_query(spark: SparkSession, sql: str, args: Mapping | None = None) -> DataFrame:
    """Run a caller's SQL text over catalog tables and views.

    Spark's own ``${name}`` substitution is off, so rendered text stays as it is.
    """
    with session_conf(spark, "spark.sql.variable.substitute", "false"):
        return spark.sql(sql.strip().rstrip(";"), args=dict(args) if args else None)


def run_template(
    spark: SparkSession,
    body: str,
    mapping: str | Mapping | None = None,
    args: Mapping | None = None,
) -> DataFrame:
    """Render, validate and run a stored SQL text; nothing runs if any step fails."""
    sql = render(body, mapping)
    validate(spark, sql, args)
    return run_query(spark, sql, args)


# ------------------------------------------------------------ Spark side (bulk)


def _mapping_items(files: DataFrame) -> DataFrame:
    """One row per binding item of every file, with its position and malformed flag."""
    m = F.col("mapping")
    empty = m.isNull() | (F.trim(m) == "") | (m == "_")
    return (
        files.select("path", F.posexplode_outer(F.when(~empty, F.split(m, ";", -1))).alias("pos", "item"))
        .where(F.col("item").isNotNull() & (F.trim(F.col("item")) != ""))
        .select(
            "path",
            "pos",
            F.substring_index("item", ":", 1).alias("key"),
            F.when(F.instr("item", ":") > 0, F.expr("substr(item, instr(item, ':') + 1)")).alias("value"),
            (F.instr("item", ":") == 0).alias("bad"),
        )
    )


def mapping_bindings(files: DataFrame) -> DataFrame:
    """Effective bindings of every well-formed binding string: (path, key, value)."""
    items = _mapping_items(files)
    malformed = items.groupBy("path").agg(F.bool_or("bad").alias("malformed"))
    good = items.join(malformed.where(~F.col("malformed")), "path", "left_semi")
    return good.groupBy("path", "key").agg(F.max_by("value", "pos").alias("value"))


def mapping_status(files: DataFrame) -> DataFrame:
    """Per file: ``malformed`` flag and the effective bindings as a map."""
    items = _mapping_items(files)
    per_key = items.groupBy("path", "key").agg(
        F.max_by("value", "pos").alias("value"), F.bool_or("bad").alias("bad")
    )
    agg = per_key.groupBy("path").agg(
        F.bool_or("bad").alias("malformed"),
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("binds"),
    )
    return (
        files.select("path", "body")
        .join(agg, "path", "left")
        .select(
            "path",
            "body",
            F.coalesce("malformed", F.lit(False)).alias("malformed"),
            F.coalesce("binds", F.create_map().cast("map<string,string>")).alias("binds"),
        )
    )


def _names(body: Column) -> Column:
    return F.regexp_extract_all(body, F.lit(PLACEHOLDER_JAVA), 1)


def placeholder_audit(files: DataFrame) -> DataFrame:
    """Every placeholder each file uses, how often, and whether its bindings cover it."""
    st = mapping_status(files)
    used = st.select("path", "malformed", "binds", F.explode(_names(F.col("body"))).alias("name"))
    return used.groupBy("path", "name").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.first(~F.col("malformed") & F.map_contains_key("binds", F.col("name"))).alias("bound"),
    )


def render_all(files: DataFrame) -> DataFrame:
    """Render every stored file with its own bindings: (path, rendered, error).

    The body is cut at placeholders with ``split`` and glued back with the
    bound values by ``zip_with``, so every placeholder is replaced in one pass
    on the executors and inserted text is never scanned again.
    """
    st = mapping_status(files)
    names = _names(F.col("body"))
    pieces = F.split(F.col("body"), PLACEHOLDER_JAVA, -1)
    unbound = F.exists(names, lambda n: ~F.map_contains_key(F.col("binds"), n))
    glued = F.array_join(
        F.zip_with(
            pieces,
            names,
            lambda p, n: F.concat(F.coalesce(p, F.lit("")), F.coalesce(F.element_at(F.col("binds"), n), F.lit(""))),
        ),
        "",
    )
    error = (
        F.when(F.col("malformed"), F.lit("malformed_mapping"))
        .when(unbound, F.lit("unbound_placeholder"))
    )
    return st.select(
        "path",
        F.when(error.isNull(), glued).alias("rendered"),
        error.alias("error"),
    )

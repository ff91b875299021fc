"""The building blocks every mart load shares.

* :class:`LoadOptions` and :func:`sql_to_table` -- the generic load stage:
  run a stored SQL text and materialise it as a table, with any layout and
  maintenance options.
* Stage names and their fixed order.
* :class:`StageLog` -- a durable record of finished stages per mart and load
  date, so a stopped load resumes from the first unfinished stage.
* :func:`run_gate` -- measure a table with stored rules, append the report to
  a report table, and return the verdict.
* :class:`VersionMetrics` -- a gate's metrics of a versioned table, so that it
  measures only what changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators import quality
from martforge.operators.tables import (
    Layout,
    _flag,
    recover_partitions,
    table_exists,
    write_table,
)
from martforge.operators.versioned import VERSION, VersionedTable
from martforge.sources import templates
from martforge.workspace import ensure_schema_of

# The fixed order of a mart load's stages.
STAGE_ORDER = (
    "stage_preload",
    "stage_calc_stg",
    "stage_check_stg",
    "stage_calc_inc",
    "stage_check_inc",
    "stage_MTP",
    "stage_hist",
    "final_check",
)

# Other spellings accepted for two of the stages.
STAGE_ALIASES = {"stage_mtp": "stage_MTP", "stage_final_check": "final_check"}

GATES = ("stage_check_stg", "stage_check_inc", "final_check")


class UnknownStage(ValueError):
    pass


class GateFailed(RuntimeError):
    """A critical rule failed; the load of that date stops."""

    def __init__(self, gate: str, load_date, report_rows):
        super().__init__(f"{gate} failed for {load_date}")
        self.gate = gate
        self.load_date = load_date
        self.report_rows = report_rows


def canonical_stage(name: str) -> str:
    """The canonical name of a stage; unknown names raise :class:`UnknownStage`."""
    name = STAGE_ALIASES.get(name, name)
    if name not in STAGE_ORDER:
        raise UnknownStage(f"unknown stage {name!r}; expected one of {STAGE_ORDER}")
    return name


def order_stages(names: Sequence[str]) -> list[str]:
    """Known stages in the fixed order, whatever order they were given in."""
    known = {STAGE_ALIASES.get(n, n) for n in names}
    return [s for s in STAGE_ORDER if s in known]


# ------------------------------------------------------------------ LOAD


@dataclass(frozen=True)
class LoadOptions:
    """Options of the generic load stage."""

    query: str | None = None
    query_path: str | None = None
    query_mapping: str | Mapping | None = None
    table_schema: str | None = None
    table_name: str | None = None
    layout: Layout = field(default_factory=Layout)
    do_truncate_table: bool = False
    do_drop_table: bool = False
    do_msck_repair_table: bool = False
    cache_df: bool = False
    temp_view_name: str | None = None
    args: Mapping | None = None

    @property
    def target(self) -> str | None:
        if not self.table_name:
            return None
        return f"{self.table_schema}.{self.table_name}" if self.table_schema else self.table_name

    @classmethod
    def from_params(cls, params: Mapping) -> "LoadOptions":
        """Options from a stage's parameters in their text form.

        ``_`` and ``none`` mean unset in every text option; flags accept
        ``y``/``n``/``true``/``false``.
        """
        def text(key):
            v = params.get(key)
            if v is None:
                return None
            v = str(v)
            return None if v.strip().lower() in ("", "_", "none") else v

        return cls(
            query=params.get("query"),
            query_path=text("query_path"),
            query_mapping=params.get("query_mapping"),
            table_schema=text("table_schema"),
            table_name=text("table_name"),
            layout=Layout.from_options(
                repartition=params.get("repartition"),
                partition_by=params.get("partition_by"),
                bucket_by=params.get("bucket_by"),
                num_buckets=params.get("num_buckets"),
                location=params.get("location"),
            ),
            do_truncate_table=_flag(params.get("do_truncate_table")),
            do_drop_table=_flag(params.get("do_drop_table")),
            do_msck_repair_table=_flag(params.get("do_msck_repair_table")),
            cache_df=_flag(params.get("cache_df")),
            temp_view_name=text("temp_view_name"),
            args=params.get("args"),
        )


def sql_to_table(spark: SparkSession, opts: LoadOptions, kept: list[DataFrame] | None = None) -> DataFrame:
    """Run a stored SQL text and materialise it; return the result as read back.

    Order: render -> validate -> cache -> register view -> write -> recover
    partitions.  Nothing is written when rendering or validation fails.  The
    table is versioned: readers keep the old content until the new one is
    complete, so a query may read the table it replaces, and neither a failure
    nor the end of the process loses rows.  Only a table at a given location is
    overwritten in place.  With no table name the result is returned after the
    view.

    A cached result is added to ``kept`` for the caller to release; without it
    the result is released at the end.
    """
    if opts.query is not None:
        body = opts.query
    elif opts.query_path:
        body = templates.read_sql_file(spark, opts.query_path)
    else:
        raise ValueError("a load needs query or query_path")
    sql = templates.render(body, opts.query_mapping)
    templates.validate(spark, sql, opts.args)
    df = templates.run_query(spark, sql, opts.args)
    if opts.cache_df:
        df = df.cache()
        if kept is not None:
            kept.append(df)
    if opts.temp_view_name:
        df.createOrReplaceTempView(opts.temp_view_name)
    name = opts.target
    if name is None:
        return df
    if opts.layout.location:
        write_table(df, name, opts.layout)
        if opts.do_msck_repair_table:
            recover_partitions(spark, name)
    else:
        VersionedTable(spark, name, layout=opts.layout).replace(df)
    if opts.cache_df and kept is None:
        df.unpersist()
    return spark.table(name)


# ------------------------------------------------------------- stage log

STAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    ]
)


class StageLog:
    """Finished stages per mart and load date, kept in a small catalog table.

    Each record is one ``INSERT ... VALUES`` with bound parameters, so a
    stage's success is durable before the next stage starts.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table

    def _ensure(self) -> None:
        if not table_exists(self.spark, self.table):
            ensure_schema_of(self.spark, self.table)
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGE_LOG_SCHEMA.fields)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({cols}) USING parquet")

    def record(self, mart: str, load_date, stage: str, status: str = "SUCCESS",
               counts: Mapping[str, int] | None = None):
        """Record a stage's outcome; ``counts`` may carry row counts, ``rows`` is rows written."""
        self._ensure()
        counts = dict(counts or {})
        args = {"mart": mart, "d": _as_date(load_date), "stage": stage, "status": status}
        rows_sql = "CAST(NULL AS BIGINT)"
        if counts.get("rows") is not None:
            rows_sql = "CAST(:rows AS BIGINT)"
            args["rows"] = int(counts["rows"])
        pairs = []
        for i, (k, v) in enumerate(sorted(counts.items())):
            args[f"k{i}"] = str(k)
            args[f"v{i}"] = int(v)
            pairs.append(f":k{i}, CAST(:v{i} AS BIGINT)")
        map_sql = f"map({', '.join(pairs)})" if pairs else "CAST(NULL AS MAP<STRING, BIGINT>)"
        self.spark.sql(
            f"INSERT INTO {self.table} VALUES (:mart, :d, :stage, :status, {rows_sql}, localtimestamp(), {map_sql})",
            args=args,
        )

    def record_dates(self, mart: str, outcomes: Sequence[tuple]) -> None:
        """Record (load_date, stage, status, counts) of many dates in one write, in the order given."""
        self._ensure()
        now = self.spark.sql("SELECT localtimestamp()").first()[0]
        rows = [
            (mart, d, stage, status, counts.get("rows"), now + dt.timedelta(microseconds=i), counts or None)
            for i, (d, stage, status, counts) in enumerate(outcomes)
        ]
        self.spark.createDataFrame(rows, STAGE_LOG_SCHEMA).coalesce(1).write.insertInto(self.table)

    def finished(self, mart: str, load_date) -> set[str]:
        """Stages recorded as successful for a mart and date."""
        if not table_exists(self.spark, self.table):
            return set()
        rows = (
            self.spark.table(self.table)
            .where(
                (F.col("mart") == mart)
                & (F.col("load_date") == F.lit(_as_date(load_date)))
                & (F.col("status") == "SUCCESS")
            )
            .select("stage")
            .distinct()
            .collect()
        )
        return {r[0] for r in rows}

    def frame(self) -> DataFrame:
        return self.spark.table(self.table)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# ------------------------------------------------------------------ gates

GATE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("gate", T.StringType()),
    ]
    + list(quality.REPORT_SCHEMA.fields)
    + [T.StructField("recorded_at", T.TimestampNTZType())]
)


def run_gate(
    checked: DataFrame,
    rules: Sequence[quality.Rule],
    gate: str,
    load_date,
    report_table: str | None = None,
    mart: str = "",
    report: DataFrame | None = None,
) -> tuple[list, bool]:
    """Measure ``checked`` with ``rules`` in one scan and append the report.

    A ``report`` already derived for ``checked`` (from kept partial metrics)
    is used as given.  Returns the report rows (one per rule and measurement
    -- a handful, so they are fetched) and the verdict: every critical row
    passed.
    """
    spark = checked.sparkSession
    if report is None:
        report = quality.evaluate(checked, rules)
    rows = report.collect()
    if report_table is not None:
        append_reports(spark, report_table, mart, [(_as_date(load_date), gate, rows)])
    return rows, quality.verdict_of_rows(rows)


def append_reports(spark: SparkSession, report_table: str, mart: str, reports: Sequence[tuple]) -> None:
    """Append gate reports, given as (load date, gate, report rows), in one write."""
    now = dt.datetime.now()
    data = [(mart, d, gate, *[r[c] for c in quality.REPORT_COLUMNS], now) for d, gate, rows in reports for r in rows]
    if not data:
        return
    frame = spark.createDataFrame(data, GATE_REPORT_SCHEMA).coalesce(1)
    if table_exists(spark, report_table):
        frame.write.insertInto(report_table)
    else:
        write_table(frame, report_table)


def in_partitions(column: str, values: Sequence) -> Column:
    """Whether ``column`` is one of ``values``, NULL-safely (``None`` matches NULL)."""
    present = [v for v in values if v is not None]
    cond = F.coalesce(F.col(column).isin(present), F.lit(False)) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


@dataclass
class VersionMetrics:
    """A gate's rule metrics of a versioned table, one row for each stored version of a part.

    A version never changes, so a gate measures only those that no earlier
    gate did, and combines the metrics of all (:func:`quality.report_of_parts`).
    Metrics taken for other rules or columns are measured again.
    """

    table: VersionedTable
    metrics_table: str
    columns: Sequence[str]
    rules: Sequence[quality.Rule]

    def metrics(self) -> DataFrame:
        """The metrics of every version that the table shows."""
        spark, store = self.table.spark, VersionedTable(self.table.spark, self.metrics_table)
        taken_for = quality.metrics_fingerprint(self.table.rows().select(*self.columns).schema, self.rules)
        shown, known = self.table.versions(), set()
        if store.exists():
            known = {r[0] for r in store.rows().where(F.col("taken_for") == taken_for).select("version").collect()}
        if shown - known or not known:
            rows = self.table.rows_by_version(shown - known).select(F.col(VERSION).alias("version"), *self.columns)
            new = quality.measure(rows, self.rules, by=["version"]).withColumn("taken_for", F.lit(taken_for))
            if shown & known:
                new = new.unionByName(store.rows().where(F.col("version").isin(list(shown))))
            store.replace(new.coalesce(1))
        return spark.table(self.metrics_table).where(F.col("version").isin(list(shown)))

    def report(self) -> DataFrame:
        """The whole table's report."""
        return quality.report_of_parts(self.metrics(), self.table.rows().select(*self.columns).schema, self.rules)

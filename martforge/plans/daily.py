"""A mart loaded one date at a time through the fixed chain of stages.

:class:`DailyMart` runs a date's stages in order, records every finished
stage in the stage log, and on a rerun or restart skips what is recorded and
resumes at the first unfinished stage.  A failed critical gate stops that
date only: later stages of the date do not run, so the target keeps its
previous rows, and the next date goes on.  A stopped date stays stopped until
:meth:`DailyMart.run_day` loads it again on purpose.

Staging tables hold one date at a time.  A date is resumed in the middle only
while they still hold it; otherwise it starts over from its first stage.

Subclasses define the stage bodies (``stage_preload`` ... ``final_check``)
as methods taking the load date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.operators.tables import drop_table, table_exists
from martforge.plans.stages import (
    GateFailed,
    StageLog,
    _as_date,
    append_reports,
    canonical_stage,
    run_gate,
)


@dataclass
class DayOutcome:
    load_date: dt.date
    ran: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    failed_gate: str | None = None
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.failed_gate is None and self.error is None


def report_after_each_date(versions: DataFrame, rules: Sequence[quality.Rule], first: str, until: str, through: dt.date) -> DataFrame:
    """The report on a table as it stood after each date up to ``through``, the date first.

    A row of ``versions`` is in the table from its date ``first`` until the
    day before ``until``, or for good where that is NULL.  Metrics are
    measured once for each pair of these dates, and a date's report
    combines the pairs around it.
    """
    parts = quality.measure(versions, rules, by=[first, until])
    last = F.coalesce(F.date_sub(until, 1), F.lit(through))
    daily = parts.withColumn("load_date", F.explode(F.sequence(first, last)))
    return quality.report_of_parts(daily, versions.schema, rules, by=["load_date"])


class DailyMart:
    """Base class: stage dispatch, stage log, gates and resume."""

    mart = "mart"
    stages: tuple[str, ...] = ()
    owned_tables: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        rules: DataFrame | None,
        prefix: str = "",
        source_id: str = "",
        extra_rules: dict[str, Sequence[quality.Rule]] | None = None,
    ):
        self.spark = spark
        self.rules_table = rules
        self.prefix = prefix
        self.source_id = source_id
        self.extra_rules = extra_rules or {}
        self._rules_cache: dict[str, list[quality.Rule]] = {}
        self.log = StageLog(spark, self.name(f"ops.{self.mart}_stage_log"))
        self.reports = self.name(f"ops.{self.mart}_gate_reports")

    # ---------------------------------------------------------------- names
    def name(self, logical: str) -> str:
        """Physical name of a logical ``layer.table``: the prefix goes on the layer."""
        if not self.prefix:
            return logical
        layer, table = logical.split(".")
        return f"{self.prefix}_{layer}.{table}"

    @property
    def log_key(self) -> str:
        return f"{self.mart}|{self.source_id}"

    # ---------------------------------------------------------------- rules
    def rules_for(self, logical_table: str) -> list[quality.Rule]:
        """Stored rules guarding a logical table, plus any extra rules given."""
        if logical_table not in self._rules_cache:
            stored = (
                quality.rules_from_table(self.rules_table, logical_table)
                if self.rules_table is not None
                else []
            )
            self._rules_cache[logical_table] = stored + list(self.extra_rules.get(logical_table, ()))
        return self._rules_cache[logical_table]

    def gate(self, gate: str, checked: DataFrame, logical_table: str, load_date,
             report: DataFrame | None = None) -> list:
        rows, ok = run_gate(checked, self.rules_for(logical_table), gate, load_date, self.reports, self.log_key,
                            report=report)
        if not ok:
            raise GateFailed(gate, load_date, rows)
        return rows

    def _same_shape(self, table: str, rows: DataFrame) -> bool:
        """Whether an existing table has the columns ``rows`` would append."""
        return sorted(self.spark.table(table).columns) == sorted(rows.columns)

    # ---------------------------------------------------------------- running
    def reset(self, keep: Sequence[str] = ()) -> None:
        """Drop every table this mart owns, but for those named in ``keep``."""
        for t in self.owned_tables:
            if t not in keep:
                drop_table(self.spark, self.name(t))
        drop_table(self.spark, self.log.table)
        drop_table(self.spark, self.reports)

    def finished_by_date(self) -> dict[dt.date, set[str]]:
        """Successful stages per load date that need not run again, from the log.

        A date left before its move is taken as not begun when the staging
        tables have since served another date or source.
        """
        if not table_exists(self.spark, self.log.table):
            return {}
        newest = self.log.frame().agg(F.max_by(F.struct("mart", "load_date"), "finished_at")).first()[0]
        rows = (
            self.log.frame()
            .where((F.col("mart") == self.log_key) & (F.col("status") == "SUCCESS"))
            .groupBy("load_date")
            .agg(F.collect_set("stage").alias("stages"))
            .collect()
        )
        done = {r["load_date"]: set(r["stages"]) for r in rows}
        staged = newest["load_date"] if newest is not None and newest["mart"] == self.log_key else None
        return {d: s if s & {"stage_MTP", "backfill", self.stages[-1]} or d == staged else set() for d, s in done.items()}

    def stopped_by_date(self) -> dict[dt.date, str]:
        """The gate that stopped each date, for dates not loaded since."""
        if not table_exists(self.spark, self.log.table):
            return {}
        last = self.log.frame().where(F.col("mart") == self.log_key).groupBy("load_date").agg(
            F.max_by(F.struct("stage", "status"), "finished_at").alias("last"))
        return {r["load_date"]: r["last"]["stage"] for r in last.where("last.status = 'STOPPED'").collect()}

    def run_stage(self, stage: str, load_date) -> None:
        """Run one stage for one date and record it; any error fails the stage."""
        stage = canonical_stage(stage)
        if stage not in self.stages:
            raise ValueError(f"the {self.mart} mart has no stage {stage}")
        d = _as_date(load_date)
        try:
            result = getattr(self, stage)(d)
        except Exception as exc:
            self.log.record(self.log_key, d, stage, "STOPPED" if isinstance(exc, GateFailed) else "FAILED")
            raise
        counts = result if isinstance(result, dict) else None
        self.log.record(self.log_key, d, stage, "SUCCESS", counts)

    def run_day(self, load_date, force: bool = False, done: set[str] | None = None,
                stop_before: str | None = None, until: str | None = None) -> DayOutcome:
        """Run a date's chain, skipping stages already recorded (unless ``force``).

        ``stop_before`` ends the chain before a stage; ``until`` after one.
        """
        d = _as_date(load_date)
        out = DayOutcome(d)
        if done is None:
            restart = force or d in self.stopped_by_date()
            done = set() if restart else self.finished_by_date().get(d, set())
        stop = canonical_stage(stop_before) if stop_before else None
        last = canonical_stage(until) if until else None
        for stage in self.stages:
            if stop is not None and stage == stop:
                break
            if last is not None and out.ran + out.skipped and (out.ran + out.skipped)[-1] == last:
                break
            if stage in done and not force:
                out.skipped.append(stage)
                continue
            try:
                self.run_stage(stage, d)
            except GateFailed as g:
                out.failed_gate = g.gate
                return out
            out.ran.append(stage)
        return out

    def record_dates(self, dates: Sequence[dt.date], gates: dict[str, tuple], counts: dict[str, dict] | None = None) -> None:
        """Keep the gate reports and stage log of dates that were loaded in one pass.

        ``gates`` gives for each gate the logical table, its rows, and the
        report on them by date (date first); a date without rows gets the
        report of an empty table.  ``counts`` gives row counts by stage and
        date.  Only a few rows for each date reach the driver.
        """
        reports: dict[str, dict] = {}
        for gate, (table, rows, report) in gates.items():
            found: dict = {}
            for r in report.collect():
                found.setdefault(r[0], []).append(r)
            empty = quality.evaluate(rows.limit(0), self.rules_for(table)).collect() if set(dates) - set(found) else []
            reports[gate] = {d: found.get(d, empty) for d in dates}
        kept, log = [], []
        for d in dates:
            for stage in self.stages:
                ok = True
                if stage in reports:
                    kept.append((d, stage, reports[stage][d]))
                    ok = quality.verdict_of_rows(reports[stage][d])
                log.append((d, stage, "SUCCESS" if ok else "STOPPED", (counts or {}).get(stage, {}).get(d, {})))
                if not ok:
                    break
        append_reports(self.spark, self.reports, self.log_key, kept)
        self.log.record_dates(self.log_key, log)

    def gate_report(self, load_date, gate: str) -> DataFrame:
        """The report a gate recorded for a date (its first run, should it have run again)."""
        from pyspark.sql import Window

        if not table_exists(self.spark, self.reports):
            return self.spark.createDataFrame([], quality.REPORT_SCHEMA)
        rep = self.spark.table(self.reports).where(
            (F.col("mart") == self.log_key)
            & (F.col("load_date") == F.lit(_as_date(load_date)))
            & (F.col("gate") == gate)
        )
        first = F.min("recorded_at").over(Window.partitionBy("load_date", "gate"))
        return (
            rep.withColumn("__first", first)
            .where(F.col("recorded_at") == F.col("__first"))
            .select(*quality.REPORT_COLUMNS)
        )

    def run(self, dates: Iterable, force: bool = False) -> list[DayOutcome]:
        """Load dates in ascending order into the mart's tables, whatever source filled them so far.

        Dates that a gate stopped earlier are reported as stopped and not tried again, unless ``force``.
        """
        dates = sorted(_as_date(d) for d in dates)
        done, stopped = self.finished_by_date(), {} if force else self.stopped_by_date()
        # Dates a one-pass backfill already brought in are not loaded again.
        backfilled = [d for d, stages in done.items() if "backfill" in stages]
        if backfilled:
            dates = [d for d in dates if d > max(backfilled)]
        return [
            DayOutcome(d, failed_gate=stopped[d]) if d in stopped else self.run_day(d, force=force, done=done.get(d, set()))
            for d in dates
        ]

"""A mart specified by its key: increment, target and history without SQL.

:class:`KeyedMart` takes staged rows (one for each key and load date) and keeps

* ``stg.<name>``  -- the staged rows of every date,
* ``inc.<name>``  -- what the latest load changed: versions that begin (``I``
  for a key's first, ``U``), change their end or values (``C``) or disappear (``D``),
* ``hist.<name>`` -- every version of every key, from ``valid_from`` until ``valid_to``,
* ``dm.<name>``   -- the open versions, with ``valid_from`` as load date.

One load takes any number of dates and gives what loading them one by one
gives.  Later dates are compared with the open versions only.  A past date
delivered again is replaced: the versions of the keys it held or holds now are
worked out anew from their staged rows, and no others are touched.

History and target are one table of files behind one pointer, split by
``valid_from``, so a load rewrites only the dates whose versions change and
readers see its whole result or none of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators import changes, quality
from martforge.operators.tables import Layout, drop_table
from martforge.operators.versioned import VersionedTable
from martforge.plans.daily import report_after_each_date
from martforge.plans.stages import StageLog, append_reports
from martforge.workspace import ensure_schema_of

STAGES = {"stg": "stage_check_stg", "inc": "stage_check_inc", "dm": "final_check"}


class KeyedMart:
    """``rules`` gives the rules of the gates by layer: ``stg``, ``inc`` and ``dm``."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str], date_column: str = "load_date",
                 rules: Mapping[str, Sequence[quality.Rule]] | None = None, prefix: str = ""):
        self.spark, self.name, self.keys, self.date, self.rules = spark, name, list(keys), date_column, dict(rules or {})
        self.prefix = f"{prefix}_" if prefix else ""
        self.staged = VersionedTable(spark, self.table("stg"), date_column)
        self.increment = VersionedTable(spark, self.table("inc"))
        self.versions = VersionedTable(spark, self.table("hist"), "valid_from", Layout(partition_by=("is_open",)))
        self.reports = self.table("ops", "_gate_reports")
        self.log = StageLog(spark, self.table("ops", "_stage_log"))

    def table(self, layer: str, end: str = "") -> str:
        return f"{self.prefix}{layer}.{self.name}{end}"

    def reset(self) -> None:
        """Drop everything that was loaded."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.table('dm')}")
        for table in (self.staged, self.increment, self.versions):
            table.drop()
        for name in (self.reports, self.log.table):
            drop_table(self.spark, name)

    def history(self) -> DataFrame:
        return self.versions.rows().drop("is_open")

    def target(self) -> DataFrame:
        return self.spark.table(self.table("dm"))

    # -------------------------------------------------------------- loading
    def load(self, staged: DataFrame, dates: Iterable[dt.date] = (), correct: bool = False) -> dict[dt.date, str]:
        """Load the dates that ``staged`` holds; returns the gate that stopped each stopped date.

        ``dates`` names dates that may have no rows.  NULL or repeated keys in
        a date are rejected, as is a date before the history's latest, unless
        ``correct`` says that it replaces what was delivered for it, or the
        load ends at the latest date and so repeats the last one.  A date that
        fails a critical rule adds nothing; the others still count.  Loading
        the same rows again changes nothing.
        """
        written = self.staged.write(staged, ())
        found = {*dates, *map(dt.date.fromisoformat, self.staged.written_parts(written))}
        if not found:
            return {}
        rows, loaded = self.staged.stored(written), self.staged.parts()
        self._reject(rows, found, correct)
        stopped = dict.fromkeys(self._gate("stg", rows, found), STAGES["stg"])
        later = str(min(found)) > max(loaded, default="")
        while True:
            passed = found - set(stopped)
            change = self.increment.write(self._changes(rows.where(F.col(self.date).isin(list(passed))), passed, later))
            begun = self.increment.stored(change).where("op in ('I', 'U')").withColumn(self.date, F.col("valid_from"))
            failing = self._gate("inc", begun.select(*rows.columns, "op").where(F.col(self.date).isin(list(passed))), passed)
            if not failing:
                break
            stopped |= dict.fromkeys(failing, STAGES["inc"])
        # Were the process to end between these steps, the same load would replace its dates and finish the rest.
        self.staged.show(written, passed)
        self._apply(self.increment.stored(change))
        self.increment.show(change)
        self._record(found, stopped, passed)
        return stopped

    def _reject(self, rows: DataFrame, dates: set[dt.date], correct: bool) -> None:
        missing = F.expr(" OR ".join(f"`{k}` IS NULL" for k in self.keys))
        bad = rows.groupBy(*self.keys, self.date).count().where(missing | (F.col("count") > 1)).first()
        if bad is not None:
            raise ValueError(f"staged rows hold a NULL or repeated key: {bad.asDict()}")
        latest = max(self.versions.parts(), default="")
        if not correct and str(min(dates)) < latest != str(max(dates)):
            raise ValueError(f"load date {min(dates)} is before the history's latest, {latest}")

    def _changes(self, rows: DataFrame, dates: set[dt.date], later: bool) -> DataFrame:
        """Versions that ``rows`` begin, end, alter or withdraw."""
        values = [c for c in rows.columns if c not in (*self.keys, self.date)]
        known = self.versions.rows() if self.versions.exists() else None
        touched = rows.select(*self.keys)
        if later:
            known = known.where("is_open").join(touched, self.keys, "left_semi") if known is not None else None
            before = known.select(*self.keys, *values, F.col("valid_from").alias(self.date)) if known is not None else None
        else:
            touched = touched.unionByName(self.staged.rows_of(dates).select(*self.keys)).distinct()
            known = known.join(touched, self.keys, "left_semi") if known is not None else None
            before = self.staged.rows_of(self.staged.parts() - {str(d) for d in dates}).join(touched, self.keys, "left_semi")
        every = rows if before is None else rows.unionByName(before)
        new = changes.rebuild_history(every, self.keys, values, self.date)
        version = F.struct(*values, "valid_to")
        first = F.min("valid_from").over(Window.partitionBy(*self.keys)) == F.col("valid_from")
        new = new.select(*self.keys, "valid_from", version.alias("new"), first.alias("first"))
        old = (known.select(*self.keys, "valid_from", version.alias("old")) if known is not None
               else new.select(*self.keys, "valid_from", F.col("new").alias("old")).limit(0))
        op = (F.when(F.col("old").isNull(), F.when(F.col("first"), "I").otherwise("U"))
              .when(F.col("new").isNull(), "D").when(~F.col("new").eqNullSafe(F.col("old")), "C"))
        both = new.join(old, [*self.keys, "valid_from"], "full_outer").withColumn("op", op).where("op is not null")
        return both.select(*self.keys, "valid_from", F.coalesce("new", "old").alias("version"), "op").select(
            *self.keys, "version.*", "valid_from", "op")

    def _apply(self, change: DataFrame) -> None:
        """Rewrite the dates whose versions change."""
        dates = [r[0] for r in change.select("valid_from").distinct().collect()]
        columns = [c for c in change.columns if c not in ("op", "valid_to", "valid_from")] + ["valid_from", "valid_to"]
        new = change.where("op <> 'D'").select(*columns, F.col("valid_to").isNull().alias("is_open"))
        if self.versions.exists():
            kept = self.versions.rows_of(dates).join(change.select(*self.keys, "valid_from"), [*self.keys, "valid_from"], "left_anti")
            new = new.unionByName(kept)
        if dates or not self.versions.exists():
            self.versions.replace(new, dates)
        target, current = self.table("dm"), ", ".join(f"`{c}`" for c in columns[:-2])
        ensure_schema_of(self.spark, target)
        self.spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT {current}, valid_from AS `{self.date}` FROM {self.versions.name} WHERE is_open")

    # ---------------------------------------------------------------- gates
    def _gate(self, layer: str, rows: DataFrame, dates: Iterable[dt.date]) -> list[dt.date]:
        """Measure each date and keep the reports; returns the dates that fail a critical rule."""
        rules = self.rules.get(layer)
        if not rules:
            return []
        return self._keep(layer, quality.evaluate(rows, rules, by=[self.date]).collect(), dates)

    def _keep(self, layer: str, report: Sequence, dates: Iterable[dt.date]) -> list[dt.date]:
        by_date = {d: [r for r in report if r[0] == d] for d in sorted(dates)}
        append_reports(self.spark, self.reports, self.name, [(d, STAGES[layer], rows) for d, rows in by_date.items()])
        return [d for d, rows in by_date.items() if not quality.verdict_of_rows(rows)]

    def _record(self, dates: set[dt.date], stopped: dict[dt.date, str], passed: set[dt.date]) -> None:
        """Gate the target as it stood after each date, and record every date's stages."""
        failed = set()
        if self.rules.get("dm") and passed:
            versions = self.history().withColumn(self.date, F.col("valid_from"))
            report = report_after_each_date(versions, self.rules["dm"], "valid_from", "valid_to", max(passed))
            failed = set(self._keep("dm", report.where(F.col("load_date").isin(list(passed))).collect(), passed))
        order = ("stage_calc_stg", "stage_check_stg", "stage_calc_inc", "stage_check_inc", "stage_MTP", "stage_hist", "final_check")
        outcomes = []
        for d in sorted(dates):
            last = stopped.get(d) or ("final_check" if d in failed else None)
            for stage in order[: order.index(last) + 1] if last else order:
                outcomes.append((d, stage, "STOPPED" if stage == last else "SUCCESS", {}))
        self.log.record_dates(self.name, outcomes)

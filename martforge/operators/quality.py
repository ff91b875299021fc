"""Data-quality rules measured in a single scan.

A rule set is evaluated with one ``agg`` over the checked DataFrame: every
NULL share, bad-row count, sum, minimum and maximum is an aggregate column of
the same job, so Spark scans the data once and combines partial aggregates
map-side.  The one-row result is turned into a report with one row per rule
and measurement, so failing non-critical rules stay visible:

    rule_id, check, subject, observed, lower, upper, row_count, passed, critical

Semantics:

* ``null_percentage``: observed = 100 * NULLs / rows (0 without rows);
  passes when observed <= threshold, compared exactly (a share equal to the
  threshold passes).
* ``null_keys``: observed = rows with a NULL in any listed column; upper 0.
* ``numeric_conditions`` per column: ``range`` counts rows below ``min`` or
  above ``max`` (NULL never violates; NaN is larger than every number, so it
  violates only ``max``); ``sum`` is an exact decimal control total and a NULL
  sum fails; ``min``/``max`` compare the column minimum or maximum with the
  bound, and a NULL minimum or maximum (no values) passes.

Bounds are compared in the column's own type, before casting for display.
With ``by`` columns, the same rules are measured for every group in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKS = ("null_percentage", "null_keys", "numeric_conditions")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("check", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("critical", T.BooleanType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


@dataclass(frozen=True)
class Rule:
    """One stored data-quality rule over a list of columns."""

    check: str
    columns: tuple[str, ...]
    threshold: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    sum_value: float | Decimal | None = None
    critical: bool = False
    rule_id: int | None = None
    sum_tolerance: Decimal = field(default=Decimal(0))

    def __post_init__(self) -> None:
        if self.check not in CHECKS:
            raise ValueError(f"unknown check {self.check!r}; expected one of {CHECKS}")
        if not self.columns:
            raise ValueError(f"rule {self.rule_id} ({self.check}) lists no columns")
        if self.check == "null_percentage" and self.threshold is None:
            object.__setattr__(self, "threshold", 5.0)


def null_percentage(columns, threshold: float = 5.0, critical: bool = False, rule_id=None) -> Rule:
    return Rule("null_percentage", tuple(columns), threshold=threshold, critical=critical, rule_id=rule_id)


def null_keys(columns, critical: bool = False, rule_id=None) -> Rule:
    return Rule("null_keys", tuple(columns), critical=critical, rule_id=rule_id)


def numeric(column: str, min=None, max=None, sum=None, critical: bool = False, rule_id=None) -> Rule:
    return Rule(
        "numeric_conditions",
        (column,),
        min_value=min,
        max_value=max,
        sum_value=sum,
        critical=critical,
        rule_id=rule_id,
    )


def rules_from_spec(checks: Mapping, critical_checks: Iterable[str] = ()) -> list[Rule]:
    """Rules from the nested-dict form used by mart specifications::

        {"null_keys": {"columns": ["transaction_id"]},
         "null_percentage": {"columns": ["merchant_id"], "threshold": 2.5},
         "numeric_conditions": {"fee": {"min": 0}}}

    ``critical_checks`` names the check families whose failure stops a load.
    """
    critical = set(critical_checks)
    unknown = critical - set(CHECKS)
    if unknown:
        raise ValueError(f"unknown critical checks: {sorted(unknown)}")
    rules: list[Rule] = []
    for name, body in checks.items():
        if name not in CHECKS:
            raise ValueError(f"unknown check {name!r}")
        crit = name in critical
        if name == "null_percentage":
            rules.append(null_percentage(body["columns"], body.get("threshold", 5.0), crit))
        elif name == "null_keys":
            rules.append(null_keys(body["columns"], crit))
        else:
            for col, bounds in body.items():
                rules.append(
                    numeric(col, bounds.get("min"), bounds.get("max"), bounds.get("sum"), crit)
                )
    return rules


def _nan_to_none(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    return v


def rules_from_table(rules: DataFrame, table_name: str) -> list[Rule]:
    """The stored rules that guard ``table_name``.

    The rules table is configuration (a handful of rows per table); only the
    rows for this table are fetched, to build the aggregate expressions.
    """
    rows = (
        rules.where(F.col("table_name") == table_name)
        .select(
            "rule_id", "check_name", "columns", "threshold",
            "min_value", "max_value", "sum_value", "critical",
        )
        .orderBy("rule_id")
        .collect()
    )
    out = []
    for r in rows:
        out.append(
            Rule(
                r["check_name"],
                tuple(r["columns"] or ()),
                threshold=_nan_to_none(r["threshold"]),
                min_value=_nan_to_none(r["min_value"]),
                max_value=_nan_to_none(r["max_value"]),
                sum_value=_nan_to_none(r["sum_value"]),
                critical=bool(r["critical"]),
                rule_id=r["rule_id"],
            )
        )
    return out


def _dec(v) -> Decimal:
    return v if isinstance(v, Decimal) else Decimal(repr(float(v)))


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _dbl(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"


def _declit(v) -> str:
    """A decimal SQL literal in plain notation."""
    return f"{_dec(v):f}BD"


def _bound(value, dtype: T.DataType) -> str:
    """A bound as a SQL literal comparable with the column in the column's own type."""
    if isinstance(dtype, T.DecimalType):
        return _declit(value)
    if isinstance(dtype, _INTEGRAL) and float(value) == int(float(value)):
        return f"{int(float(value))}L"
    return _dbl(value)


class _Plan:
    """Collects aggregate expressions and the report rows built from them, as SQL text.

    Building the plan as text keeps it to one round trip per expression,
    however many rules a table has.
    """

    def __init__(self, schema: T.StructType):
        self.schema = schema
        self.aggs: list[str] = ["count(1) AS __rows"]
        # How partial values of each metric combine: counts add (0 when there
        # are no parts), sums add, minima and maxima take the extreme.
        self.kinds: list[str] = ["count"]
        self.rows: list[str] = []

    def metric(self, expr: str, kind: str = "count") -> str:
        name = f"__m{len(self.aggs)}"
        self.aggs.append(f"{expr} AS {name}")
        self.kinds.append(kind)
        return name

    def names(self) -> list[str]:
        return [a.rsplit(" AS ", 1)[1] for a in self.aggs]

    def merged(self) -> list[str]:
        """Aggregates combining partial metrics of several parts into one."""
        out = []
        for name, kind in zip(self.names(), self.kinds):
            expr = f"coalesce(sum({name}), 0)" if kind == "count" else f"{kind}({name})"
            out.append(f"{expr} AS {name}")
        return out

    def fingerprint(self) -> str:
        """Identifies the metrics: equal rules over an equal schema give equal text."""
        import hashlib

        return hashlib.sha1("|".join(self.aggs).encode()).hexdigest()

    def dtype(self, column: str) -> T.DataType:
        try:
            return self.schema[column].dataType
        except KeyError:
            raise ValueError(f"column {column!r} is not in the checked table") from None

    def row(self, rule: Rule, check: str, subject: str, observed: str, lower, upper, passed: str) -> None:
        rid = "CAST(NULL AS BIGINT)" if rule.rule_id is None else f"CAST({int(rule.rule_id)} AS BIGINT)"
        self.rows.append(
            "named_struct("
            f"'rule_id', {rid}, 'check', {_s(check)}, 'subject', {_s(subject)}, "
            f"'observed', CAST({observed} AS DOUBLE), 'lower', {_dbl(lower)}, 'upper', {_dbl(upper)}, "
            f"'row_count', __rows, 'passed', coalesce({passed}, false), "
            f"'critical', {'true' if rule.critical else 'false'})"
        )


def _add_rule(plan: _Plan, rule: Rule) -> None:
    if rule.check == "null_percentage":
        thr = _dec(rule.threshold)
        for c in rule.columns:
            plan.dtype(c)
            n = plan.metric(f"count_if({_q(c)} IS NULL)")
            observed = (
                f"CASE WHEN __rows = 0 THEN 0.0D "
                f"ELSE try_divide(CAST({n} AS DOUBLE) * 100.0D, CAST(__rows AS DOUBLE)) END"
            )
            passed = f"(__rows = 0 OR CAST({n} AS DECIMAL(38,0)) * 100 <= {_declit(thr)} * CAST(__rows AS DECIMAL(38,0)))"
            plan.row(rule, "null_percentage", c, observed, None, rule.threshold, passed)
    elif rule.check == "null_keys":
        for c in rule.columns:
            plan.dtype(c)
        bad = plan.metric("count_if(" + " OR ".join(f"{_q(c)} IS NULL" for c in rule.columns) + ")")
        plan.row(rule, "null_keys", ",".join(rule.columns), bad, None, 0, f"{bad} = 0")
    else:
        for c in rule.columns:
            dt = plan.dtype(c)
            col = _q(c)
            lo, hi = rule.min_value, rule.max_value
            if lo is not None or hi is not None:
                conds = []
                if lo is not None:
                    conds.append(f"{col} < {_bound(lo, dt)}")
                if hi is not None:
                    conds.append(f"{col} > {_bound(hi, dt)}")
                bad = plan.metric("count_if(" + " OR ".join(conds) + ")")
                plan.row(rule, "range", c, bad, None, 0, f"{bad} = 0")
            if rule.sum_value is not None:
                if isinstance(dt, T.DecimalType):
                    total = plan.metric(f"sum({col})", "sum")
                    passed = f"abs({total} - {_declit(rule.sum_value)}) <= {_declit(rule.sum_tolerance)}"
                elif isinstance(dt, _INTEGRAL):
                    total = plan.metric(f"sum(CAST({col} AS DECIMAL(38,0)))", "sum")
                    passed = f"abs({total} - {_declit(rule.sum_value)}) <= {_declit(rule.sum_tolerance)}"
                else:
                    total = plan.metric(f"sum(CAST({col} AS DOUBLE))", "sum")
                    passed = f"abs({total} - {_dbl(rule.sum_value)}) <= {_dbl(rule.sum_tolerance)}"
                plan.row(rule, "sum", c, total, rule.sum_value, rule.sum_value, passed)
            if lo is not None:
                m = plan.metric(f"min({col})", "min")
                plan.row(rule, "min", c, m, lo, None, f"({m} IS NULL OR {m} >= {_bound(lo, dt)})")
            if hi is not None:
                m = plan.metric(f"max({col})", "max")
                plan.row(rule, "max", c, m, None, hi, f"({m} IS NULL OR {m} <= {_bound(hi, dt)})")


def _plan_of(schema: T.StructType, rules: Sequence[Rule]) -> _Plan:
    plan = _Plan(schema)
    for rule in rules:
        _add_rule(plan, rule)
    return plan


def measure(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """The rules' raw metrics over ``df`` (per group with ``by``), before any verdict.

    Every metric is a count, sum, minimum or maximum, so metrics measured on
    parts of a table combine into the table's own (:func:`report_of_parts`):
    a partitioned table can keep one row of metrics per partition and
    re-measure only the partitions a load rewrites.
    """
    plan = _plan_of(df.schema, rules)
    aggs = [F.expr(a) for a in plan.aggs]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def metrics_fingerprint(schema: T.StructType, rules: Sequence[Rule]) -> str:
    """Identifies what :func:`measure` computes for these rules and schema."""
    return _plan_of(schema, rules).fingerprint()


def report_of_parts(
    parts: DataFrame, schema: T.StructType, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """The report :func:`evaluate` gives for a whole table, from its parts' metrics.

    ``parts`` holds one row of :func:`measure` output per part (extra columns
    are ignored); ``schema`` is the measured table's.  No parts is an empty table.
    With ``by``, each group of parts is a table of its own, as in :func:`evaluate`.
    """
    plan = _plan_of(schema, rules)
    merged = parts.groupBy(*by).agg(*[F.expr(a) for a in plan.merged()])
    return merged.selectExpr(*[_q(b) for b in by], "inline(array(" + ", ".join(plan.rows) + "))")


def evaluate(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Measure every rule over ``df`` in one aggregate; one report row per measurement.

    With ``by``, the rules are measured per group and the group columns lead
    each report row.  An empty rule list gives an empty report.
    """
    by = list(by)
    if not rules:
        spark = df.sparkSession
        fields = [df.schema[c] for c in by] + list(REPORT_SCHEMA.fields)
        return spark.createDataFrame([], T.StructType(fields))
    plan = _plan_of(df.schema, rules)
    aggs = [F.expr(a) for a in plan.aggs]
    metrics = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return metrics.selectExpr(*[_q(b) for b in by], "inline(array(" + ", ".join(plan.rows) + "))")


def verdict(report: DataFrame) -> bool:
    """True when every critical row of the report passed (an empty report passes)."""
    row = report.agg(F.bool_and(F.col("passed") | ~F.col("critical")).alias("ok")).first()
    return True if row is None or row["ok"] is None else bool(row["ok"])


def verdict_of_rows(rows: Iterable) -> bool:
    return all(r["passed"] or not r["critical"] for r in rows)


def report_frame(spark: SparkSession, rows: list) -> DataFrame:
    """A report DataFrame from collected report rows."""
    return spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in rows], REPORT_SCHEMA)

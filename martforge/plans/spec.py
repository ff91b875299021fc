"""Load any mart from one specification.

A specification names, per stage, the SQL to run and its bindings, the table
to write and its layout options, or -- for the three gates -- the table to
check and its rules::

    pipeline:
      stages:
        stage_preload:
          params:
            query_path: sql/preload.sql
            query_mapping: "source:transactions_stg"
            table_schema: stg
            table_name: transactions_preload
            partition_by: load_date
            do_truncate_table: "y"
        stage_check_stg:
          params:
            table_schema: stg
            table_name: transactions_preload
            checks:
              null_keys: {columns: [transaction_id]}
            critical_checks: [null_keys]

Stages run in the fixed order whatever their order in the file; absent
stages are skipped and unknown ones ignored.  A ``common`` section is merged
under every stage's parameters (shallowly; the stage wins).  A gate may also
take its rules from a stored rules table (``rules_table: stg.transactions``).
A failed critical gate or a failing stage stops the load; the outcome of every
stage is reported as it really was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import quality
from martforge.plans.stages import (
    GATES,
    STAGE_ALIASES,
    STAGE_ORDER,
    LoadOptions,
    run_gate,
    sql_to_table,
)

OUTCOME_SCHEMA = "stage string, status string, table_name string, rows_written bigint, error string"


def parse_spec(spec: str | Mapping) -> dict:
    """A specification from YAML text or a mapping."""
    if isinstance(spec, Mapping):
        return dict(spec)
    import yaml

    return yaml.safe_load(spec) or {}


def stage_params(spec: Mapping, common: Mapping | None = None) -> dict[str, dict]:
    """Parameters of each known stage, in the fixed order, with ``common`` merged under them."""
    stages = (spec.get("pipeline") or {}).get("stages") or {}
    base = dict(common or {})
    base.update((spec.get("common") or {}))
    out: dict[str, dict] = {}
    for name, body in stages.items():
        canon = STAGE_ALIASES.get(name, name)
        if canon not in STAGE_ORDER:
            continue
        params = dict(base)
        params.update((body or {}).get("params") or {})
        out[canon] = params
    return {s: out[s] for s in STAGE_ORDER if s in out}


def check_duplicate_targets(params: Mapping[str, Mapping]) -> None:
    """Two writing stages may not share a table or a location."""
    seen: dict[str, str] = {}
    for stage, p in params.items():
        if stage in GATES:
            continue
        opts = LoadOptions.from_params(p)
        for key in (opts.target, opts.layout.location):
            if key:
                if key in seen:
                    raise ValueError(f"{stage} and {seen[key]} both write {key}")
                seen[key] = stage


def run_spec(
    spark: SparkSession,
    spec: str | Mapping,
    common: Mapping | None = None,
    rules_table: DataFrame | None = None,
    load_date=None,
    report_table: str | None = None,
) -> DataFrame:
    """Run a specification's stages in order; return one outcome row per stage."""
    params = stage_params(parse_spec(spec), common)
    check_duplicate_targets(params)
    day = load_date or dt.date.today()
    outcomes = []
    stopped = False
    for stage, p in params.items():
        if stopped:
            outcomes.append((stage, "SKIPPED", None, None, "an earlier stage stopped the load"))
            continue
        target = LoadOptions.from_params(p).target
        try:
            if stage in GATES:
                rules = _gate_rules(p, rules_table)
                rows, ok = run_gate(spark.table(target), rules, stage, day, report_table)
                if not ok:
                    failed = [f"{r['check']}({r['subject']})" for r in rows if r["critical"] and not r["passed"]]
                    outcomes.append((stage, "FAILED", target, None, "critical rules failed: " + ", ".join(failed)))
                    stopped = True
                    continue
                outcomes.append((stage, "SUCCESS", target, None, None))
            else:
                result = sql_to_table(spark, LoadOptions.from_params(p))
                n = result.count() if target else None
                outcomes.append((stage, "SUCCESS", target, n, None))
        except Exception as exc:
            outcomes.append((stage, "FAILED", target, None, str(exc).split("\n")[0][:500]))
            stopped = True
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def _gate_rules(params: Mapping, rules_table: DataFrame | None) -> list[quality.Rule]:
    rules: list[quality.Rule] = []
    if params.get("checks"):
        rules += quality.rules_from_spec(params["checks"], params.get("critical_checks") or ())
    if params.get("rules_table"):
        if rules_table is None:
            raise ValueError("the specification names stored rules but no rules table was given")
        rules += quality.rules_from_table(rules_table, params["rules_table"])
    return rules

"""Run stored workflows: YAML files whose stages name stored SQL files and tables.

A workflow's top-level keys are laid over those of a common file.  Its stages
run in the fixed order.  A stage with ``query_path`` renders that SQL file and
replaces its table by the result; the others measure their table with the
stored rules of its name.  An error or a failed critical rule stops the
workflow, and leaves the tables as they were.

``cache_df`` keeps a stage's result for all later stages of the workflow; it is
released when the workflow ends, as are the temporary views.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.plans.stages import LoadOptions, order_stages, run_gate, sql_to_table
from martforge.plans.transactions import TransactionsMart
from martforge.sources.tables import read_table, register_views
from martforge.workspace import split_name

OUTCOMES = "workflow string, position int, stage string, outcome string, rows_written bigint, amount_total decimal(38,2), error string"


def merged(workflow: str, common: str | None = None) -> dict:
    """A workflow with the top-level keys of ``common`` that it doesn't have itself."""
    return (yaml.safe_load(common or "") or {}) | (yaml.safe_load(workflow) or {})


def _written(table: DataFrame) -> tuple:
    """Rows, and the exact sum of the amounts if there are any."""
    amount = F.sum("amount").cast("decimal(38,2)") if "amount" in table.columns else F.lit(None).cast("decimal(38,2)")
    return tuple(table.agg(F.count(F.lit(1)), amount).first())


def run_workflow(spark: SparkSession, name: str, spec: Mapping, files: Mapping[str, str], rules: DataFrame,
                 report_table: str = "ops.workflow_gate_reports") -> list[tuple]:
    """Run one workflow with the SQL ``files`` by path; returns a row of ``OUTCOMES`` for each known stage.

    Every gate's full report is appended to ``report_table``.
    """
    stages = (spec.get("pipeline") or {}).get("stages") or {}
    outcomes, kept, views, stopped = [], [], [], False
    try:
        for position, stage in enumerate(order_stages(list(stages)), 1):
            if stopped:
                outcomes.append((name, position, stage, "NOT_RUN", None, None, None))
                continue
            try:
                written = _run_stage(spark, name, stage, (stages[stage] or {}).get("params") or {}, files, rules, report_table, kept, views)
                outcomes.append((name, position, stage, "SUCCESS", *written, None))
            except Exception as error:  # whatever went wrong is the stage's outcome
                outcomes.append((name, position, stage, "FAILED", None, None, str(error).split("\n")[0][:500]))
                stopped = True
    finally:
        for view in views:
            spark.catalog.dropTempView(view)
        for result in kept:
            result.unpersist()
    return outcomes


def _run_stage(spark, workflow, stage, params, files, rules, report_table, kept, views) -> tuple:
    options = LoadOptions.from_params(params)
    if options.query_path:
        if options.query_path not in files:
            raise KeyError(f"no stored SQL file {options.query_path}")
        if options.temp_view_name:
            views.append(options.temp_view_name)
        return _written(sql_to_table(spark, LoadOptions.from_params({**params, "query": files[options.query_path]}), kept))
    own = quality.rules_from_table(rules, options.target)
    report, passed = run_gate(spark.table(options.target), own, stage, dt.date.today(), report_table, workflow)
    if not passed:
        raise ValueError("critical rules failed: " + ", ".join(f"{r['check']}({r['subject']})" for r in report if r["critical"] and not r["passed"]))
    return None, None


def run_workflows(spark: SparkSession, workflows: Mapping[str, str], common: str | None, files: Mapping[str, str], rules: DataFrame) -> DataFrame:
    """Run workflows in the order of their paths; a stopped one doesn't keep the next from running."""
    outcomes = [row for path in sorted(workflows) for row in run_workflow(spark, path, merged(workflows[path], common), files, rules)]
    return spark.createDataFrame(outcomes, OUTCOMES)


def mart_spec_transactions(spark: SparkSession, folder: str, keep_tables: bool = False) -> DataFrame:
    """Load the transactions mart from its stored workflows alone; one row for each of their stages.

    The mart starts without tables.  Its tables are dropped at the end unless
    ``keep_tables``, so a daily load in the same catalog starts afresh.
    """
    from martforge.operators.tables import drop_table

    rules = read_table(spark, folder, "check_rules")
    register_views(spark, folder, ["txn_feed"])
    texts = {r["path"]: r["body"] for name in ("query_files", "workflow_files") for r in read_table(spark, folder, name).select("path", "body").collect()}
    common = texts.pop("wf/common.yaml", None)
    workflows = {path: texts[path] for path in texts if path.startswith("wf/") and path.endswith(".yaml")}
    TransactionsMart(spark, read_table(spark, folder, "txn_feed"), rules).reset()
    tables = {LoadOptions.from_params((stage or {}).get("params") or {}).target for text in workflows.values()
              for stage in ((merged(text, common).get("pipeline") or {}).get("stages") or {}).values()} - {None}
    for name in tables:
        split_name(name)
        drop_table(spark, name)
    outcomes = run_workflows(spark, workflows, common, texts, rules)
    for name in () if keep_tables else tables:
        drop_table(spark, name)
    return outcomes.drop("error")

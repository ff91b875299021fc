"""Stored workflows on small made-up tables."""

from decimal import Decimal

from martforge.operators.tables import drop_table
from martforge.plans import workflows

COMMON = """
notify: someone
pipeline: {stages: {final_check: {params: {table_schema: twf, table_name: target}}}}
"""
FIRST = """
pipeline:
  stages:
    stage_MTP: {params: {query_path: all.sql, query_mapping: "from:lines", table_schema: twf, table_name: target, partition_by: k}}
    stage_calc_stg: {params: {query_path: all.sql, query_mapping: "from:wf_source", table_schema: twf, table_name: staged, temp_view_name: lines, cache_df: "y"}}
    stage_check_stg: {params: {table_schema: twf, table_name: staged}}
    stage_other: {params: {}}
"""
BREAKS = """
pipeline:
  stages:
    stage_preload: {params: {query_path: fails.sql, table_schema: twf, table_name: target}}
    final_check: {params: {table_schema: twf, table_name: target}}
"""
FILES = {"all.sql": "SELECT * FROM ${from}", "fails.sql": "SELECT raise_error('no') AS k FROM twf.target"}


def test_workflows_run_in_order_and_stop_alone(spark):
    for name in ("twf.target", "twf.staged"):
        drop_table(spark, name)
    spark.createDataFrame([(1, Decimal("1.50")), (2, None), (None, Decimal("3.00"))], "k int, amount decimal(18,2)").createOrReplaceTempView("wf_source")
    rules = spark.createDataFrame(
        [(1, "m", "twf.target", "null_keys", ["k"], None, None, None, None, True)],
        "rule_id bigint, mart string, table_name string, check_name string, columns array<string>, threshold double, "
        "min_value double, max_value double, sum_value double, critical boolean")
    got = workflows.run_workflows(spark, {"b": BREAKS, "a": FIRST, "c": "version: 1"}, COMMON, FILES, rules).drop("error").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, "stage_calc_stg", "SUCCESS", 3, Decimal("4.50")),
        ("a", 2, "stage_check_stg", "SUCCESS", None, None),
        ("a", 3, "stage_MTP", "SUCCESS", 3, Decimal("4.50")),
        ("b", 1, "stage_preload", "FAILED", None, None),
        ("b", 2, "final_check", "NOT_RUN", None, None),
        ("c", 1, "final_check", "FAILED", None, None),
    ]
    assert spark.table("twf.target").count() == 3
    assert not spark.catalog.tableExists("lines") and spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    reports = spark.table("ops.workflow_gate_reports").where("gate = 'final_check' and subject = 'k'").collect()
    assert [r.passed for r in reports] == [False]


def test_later_stages_read_one_cached_result(spark, monkeypatch):
    reads = []
    real = workflows.sql_to_table

    def watched(spark, options, kept):
        out = real(spark, options, kept)
        reads.append(len(kept) and kept[0].is_cached and "InMemoryTableScan" in spark.table("lines")._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(workflows, "sql_to_table", watched)
    spark.range(4).selectExpr("CAST(id AS int) AS k", "id").createOrReplaceTempView("wf_source")
    workflows.run_workflow(spark, "a", workflows.merged(FIRST), FILES, spark.createDataFrame(
        [], "rule_id bigint, mart string, table_name string, check_name string, columns array<string>, threshold double, "
            "min_value double, max_value double, sum_value double, critical boolean"))
    assert reads == [True, True]

"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from planloom.lineage.export import build_plan_requests
from planloom.plans.captures import read_current_plans
from planloom.registry import get_all_jobs
from planloom.sources.tables import read_table
from planloom.typedefs.documents import extract_type_definitions
from tests.support import write_tables


def explain(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: explain(get_all_jobs()[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "plan_nodes",
        "plan_mask_literals",
        "lineage_processes",
        "lineage_datasets",
        "lineage_flows",
        "payload_processes",
        "payload_relationships",
        "audit_pruning_loss",
        "column_origins",
    ],
)
def test_only_current_plan_selection_shuffles(plan_of, name):
    operators = parse_operators(plan_of(name))
    assert operators.count("Exchange") == 1
    assert operators.count("ArrowEvalPython") <= 1
    assert not any("Join" in operator or "Window" in operator for operator in operators)


def test_full_export_uses_one_scan_and_one_shuffle(spark, data_root):
    plan = explain(
        build_plan_requests(read_current_plans(spark, str(data_root / "sf0.001")))
    )
    assert [
        parse_operators(plan).count(name)
        for name in ("Scan", "Exchange", "ArrowEvalPython")
    ] == [1, 1, 1]
    assert "partial_max_by" in plan
    assert plan.count("lin_spark_flow_type") == 1


@pytest.mark.parametrize(
    "name", ["plan_rejects", "plan_nodes", "lineage_relationships", "source_usage"]
)
def test_structural_jobs_prune_sql_text_columns(plan_of, name):
    schemas = " ".join(re.findall(r"ReadSchema: .*nodes.*", plan_of(name)))
    assert "num_children" in schemas
    assert "condition" not in schemas and "columns" not in schemas


@pytest.mark.parametrize(
    "name",
    ["catalog_request_rejects", "catalog_repeated_sends", "typedef_entity_types"],
)
def test_each_body_is_parsed_once(plan_of, name):
    parsed_columns = re.findall(r"parseJson\(concat\(\[, (\w+)", plan := plan_of(name))
    assert parsed_columns == ["body", "_outline"] and plan.count("parseJson(") == 2
    assert "on_json_text(if (isnull(_pair" in plan


def test_type_definitions_use_one_python_worker_per_task(spark, tmp_path):
    documents = read_table(spark, write_tables(tmp_path, {}), "typedef_docs")
    assert (
        parse_operators(explain(extract_type_definitions(documents))).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_splitting_documents_uses_one_python_worker_per_task(spark, tmp_path):
    bundles = get_all_jobs()["scan_typedefs"](spark, write_tables(tmp_path, {}))
    assert parse_operators(explain(bundles)).count("ArrowEvalPython") == 1


def test_predicates_are_pushed_down_to_file_scans(plan_of):
    assert "GreaterThan(price,3000)" in plan_of("filter_predicate")
    assert "EqualTo(endpoint,relationship)" in plan_of("catalog_parent_conflicts")

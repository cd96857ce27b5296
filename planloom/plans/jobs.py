"""Jobs that process captured plans. ``sf_dir`` is the input table directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.plans import history, nodes, subplans
from planloom.plans.captures import (
    RELATION_KINDS,
    read_current_plans,
    get_rejected_captures,
    get_valid_captures,
)
from planloom.plans.ingest import PlanStore, read_capture_files
from planloom.session import run_concurrently
from planloom.sources.batches import split_by_arrival_time
from planloom.sources.files import write_files
from planloom.sources.tables import read_table
from planloom.storage.folders import get_table_folder, work_folder
from planloom.storage.tables import replace_table

_PLAN_SUMMARY_COLUMNS = (
    "domain",
    "capture_id",
    "captured_at",
    "target",
    "size(nodes) AS node_count",
)


def scan_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current capture and its node count for each domain."""
    return read_current_plans(spark, sf_dir, details=()).selectExpr(
        *_PLAN_SUMMARY_COLUMNS
    )


def ingest_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest captures into the current plans table in two JSON batches, quarantining invalid records."""
    batches = split_by_arrival_time(
        read_table(spark, sf_dir, "plan_captures"), "received_at"
    )
    landing_dirs = [work_folder(spark, "inbox") for _ in batches]
    run_concurrently(
        spark,
        *(
            partial(write_files, batch, path, "json")
            for batch, path in zip(batches, landing_dirs)
        )
    )
    store = PlanStore(spark, get_table_folder(spark, "current-plans"))
    for path in landing_dirs:
        store.load(read_capture_files(spark, path))
    return store.plans.read().selectExpr(*_PLAN_SUMMARY_COLUMNS)


def plan_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rejection reason for each capture that can't be exported."""
    return get_rejected_captures(read_table(spark, sf_dir, "plan_captures"))


def plan_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode all valid captures, current and historical, into nodes with their parent, depth and sibling index."""
    captures = get_valid_captures(
        read_table(spark, sf_dir, "plan_captures"), details=()
    )
    nodes_df = nodes.explode_nodes_with_positions(
        captures.select("capture_id", "domain", "nodes").distinct()
    )
    return nodes_df.select(
        "capture_id", "pos", "domain", "parent_pos", "depth", "sibling_idx", "kind"
    )


def plan_node_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sibling-based and level-based labels for each node in the current plans."""
    nodes_df = nodes.explode_nodes_with_positions(
        read_current_plans(spark, sf_dir, details=())
    )
    return nodes_df.select("domain", "pos", "sibling_label", "unique_label")


def plan_node_kinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count usage by node kind to identify unsupported kinds that need a catalog type."""
    return nodes.summarize_node_kinds(read_current_plans(spark, sf_dir, details=()))


def plan_project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the expressions of every projection, in order."""
    columns_df = nodes.explode_node_columns(
        read_current_plans(spark, sf_dir, ["columns"]), ["Project"]
    )
    return columns_df.selectExpr("domain", "pos", "ordinal", "text AS expression")


def plan_filter_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the full condition of every filter."""
    nodes_df = nodes.explode_nodes(read_current_plans(spark, sf_dir, ["condition"]))
    return nodes_df.filter("kind = 'Filter'").select("domain", "pos", "condition")


def plan_union_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the column resolution flags and branch count of every union."""
    nodes_df = nodes.explode_nodes(
        read_current_plans(spark, sf_dir, ["by_name", "allow_missing"])
    )
    unions = nodes_df.filter("kind = 'Union'")
    return unions.selectExpr(
        "domain", "pos", "by_name", "allow_missing", "num_children AS branches"
    )


def plan_relation_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the columns of every inline table and every scan."""
    columns_df = nodes.explode_node_columns(
        read_current_plans(spark, sf_dir, ["columns", "source"]), RELATION_KINDS
    )
    return columns_df.selectExpr(
        "domain", "pos", "ordinal", "kind", "source", "text AS column_name"
    )


def plan_local_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the columns of inline tables, whose data is embedded in job code."""
    columns_df = nodes.explode_node_columns(
        read_current_plans(spark, sf_dir, ["columns"]), ["LocalRelation"]
    )
    return columns_df.selectExpr("domain", "pos", "ordinal", "text AS column_name")


def plan_source_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the source columns of every scan."""
    return (
        plan_relation_columns(spark, sf_dir)
        .filter("kind = 'LogicalRelation'")
        .drop("kind")
    )


def plan_mask_literals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mask literals in conditions and expressions so their values don't leak into the catalog."""
    return nodes.get_masked_expressions(
        read_current_plans(spark, sf_dir, ["columns", "condition"])
    )


def plan_capture_diffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return node-level diffs between consecutive captures of each domain."""
    return history.diff_captures(read_table(spark, sf_dir, "plan_captures"))


def plan_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return each domain's plan versions with their validity intervals."""
    versions = history.build_plan_versions(read_table(spark, sf_dir, "plan_captures"))
    return replace_table(versions, get_table_folder(spark, "plan-history")).drop(
        "nodes"
    )


def plan_shared_subplans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find subplans duplicated across flows that could be materialized as a shared table."""
    return subplans.find_shared_subplans(read_current_plans(spark, sf_dir))


def approx_frequent_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequently run filter conditions to guide table layout and caching."""
    return history.find_frequent_conditions(read_table(spark, sf_dir, "plan_captures"))

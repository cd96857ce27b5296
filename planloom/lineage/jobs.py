"""Jobs that build and export lineage. ``sf_dir`` is the directory containing the input tables.

Jobs use the classic style unless noted otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from planloom.lineage import audits, graph, payloads
from planloom.lineage.export import (
    build_incremental_requests,
    export_files,
    build_plan_requests,
)
from planloom.lineage.store import ProcessStore, build_graph
from planloom.lineage.style import CLASSIC, LOSSLESS
from planloom.plans.captures import current_plans, read_current_plans
from planloom.sources.batches import split_by_arrival_time
from planloom.sources.tables import read_table
from planloom.storage.folders import get_table_folder


def _read_plan_structures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_current_plans(spark, sf_dir, details=())


def plan_prune_unsupported(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the nodes that remain after pruning unsupported nodes and their subtrees."""
    steps = graph.get_named_steps(_read_plan_structures(spark, sf_dir), CLASSIC)
    return steps.select("domain", "pos", "parent_pos", "kind", "label", "kept_children")


def lineage_qualified_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each node's qualified name in the catalog."""
    return graph.get_named_steps(_read_plan_structures(spark, sf_dir), CLASSIC).select(
        "domain", "pos", "qualified_name"
    )


def lineage_processes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the processes with their types, display names, details and output datasets."""
    return graph.processes(read_current_plans(spark, sf_dir), CLASSIC).selectExpr(
        "domain",
        "qualified_name",
        "pos",
        "type_name",
        "name",
        "condition",
        "by_name",
        "allow_missing",
        "array_size(columns) AS column_count",
        "output_name",
    )


def lineage_process_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the input datasets of each step, in child order."""
    steps = graph.get_named_steps(_read_plan_structures(spark, sf_dir), CLASSIC)
    inputs = steps.selectExpr(
        "*", "posexplode_outer(input_names) AS (ordinal, dataset_name)"
    )
    return inputs.select("domain", "pos", "ordinal", "qualified_name", "dataset_name")


def lineage_process_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the single output dataset of each step."""
    steps = graph.get_named_steps(_read_plan_structures(spark, sf_dir), CLASSIC)
    return steps.selectExpr(
        "domain", "pos", "qualified_name", "output_name AS dataset_name"
    )


def lineage_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all datasets with their roles."""
    return graph.datasets(_read_plan_structures(spark, sf_dir), CLASSIC)


def lineage_boundary_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the input and output datasets of each flow."""
    return graph.get_boundary_datasets(_read_plan_structures(spark, sf_dir), CLASSIC)


def lineage_link_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the intermediate dataset that each child writes and its parent reads."""
    children = graph.get_named_steps(
        _read_plan_structures(spark, sf_dir), CLASSIC
    ).filter("pos > 0")
    return children.selectExpr(
        "domain", "parent_pos", "pos AS child_pos", "output_name AS qualified_name"
    )


def lineage_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the flows, each with the names of its steps in pre-order."""
    return graph.flows(_read_plan_structures(spark, sf_dir), CLASSIC).selectExpr(
        "domain",
        "qualified_name",
        "size(members) AS member_count",
        "array_join(members, ',') AS members",
    )


def lineage_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the relationship between each step and its parent."""
    return graph.relationships(_read_plan_structures(spark, sf_dir), CLASSIC)


def payload_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the JSON payload for every dataset."""
    return payloads.build_dataset_payloads(
        _read_plan_structures(spark, sf_dir), CLASSIC
    )


def payload_processes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the JSON payload for every process, escaping embedded SQL text."""
    return payloads.build_process_payloads(read_current_plans(spark, sf_dir), CLASSIC)


def payload_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the JSON payload for every flow."""
    return payloads.build_flow_payloads(_read_plan_structures(spark, sf_dir), CLASSIC)


def payload_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the JSON payload for every relationship."""
    return payloads.build_relationship_payloads(
        _read_plan_structures(spark, sf_dir), CLASSIC
    )


def payload_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the JSON payloads for all datasets, processes and flows in one pass."""
    entities = build_plan_requests(read_current_plans(spark, sf_dir), CLASSIC).filter(
        "endpoint = 'entity'"
    )
    return entities.selectExpr("domain", "request_key AS qualified_name", "body")


def export_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all requests as JSON files partitioned by phase."""
    return export_files(
        read_table(spark, sf_dir, "plan_captures"),
        get_table_folder(spark, "export"),
        CLASSIC,
    )


def export_requests_lossless(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all requests in the lossless style, which retains every node and gives each a unique name."""
    captures = read_table(spark, sf_dir, "plan_captures")
    return export_files(captures, get_table_folder(spark, "lossless-export"), LOSSLESS)


def export_changed_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the create, update and delete requests needed to sync a catalog after the initial load."""
    initial_load, increment = split_by_arrival_time(
        read_table(spark, sf_dir, "plan_captures"), "received_at"
    )
    return build_incremental_requests(
        current_plans(initial_load), current_plans(increment), CLASSIC
    )


def build_lineage_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the lossless graph as four tables, and list its edges."""
    return build_graph(
        read_table(spark, sf_dir, "plan_captures"), get_table_folder(spark, "graph")
    ).edges()


def merge_lineage_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the initial load's lossless processes, merge later captures, and return the action for each process."""
    initial_load, increment = split_by_arrival_time(
        read_table(spark, sf_dir, "plan_captures"), "received_at"
    )
    store = ProcessStore(spark, get_table_folder(spark, "processes"))
    store.merge(initial_load)
    return store.account_for(store.merge(increment))


def audit_label_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find name collisions that make nodes of the same plan overwrite each other in the catalog."""
    return audits.find_label_collisions(_read_plan_structures(spark, sf_dir))


def audit_pruning_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each plan is omitted from the catalog."""
    return audits.measure_pruning_loss(_read_plan_structures(spark, sf_dir))

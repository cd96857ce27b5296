"""Jobs that analyze dependencies between flows. ``sf_dir`` is the directory containing the input tables."""

from pyspark.sql import DataFrame, SparkSession

from planloom.flows import reach, structure, tables
from planloom.flows.criticality import compute_criticality
from planloom.flows.incidents import find_tainted_runs
from planloom.flows.similarity import find_similar_flows
from planloom.plans.captures import read_current_plans
from planloom.sources.tables import read_table
from planloom.storage.scratch import saved


def _load_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return saved(
        tables.extract_flow_tables(read_current_plans(spark, sf_dir, ["source"])),
        "flows",
    )


def source_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each table's readers and writers to identify unused, unregistered and multi-writer tables."""
    flows = tables.extract_flow_tables(read_current_plans(spark, sf_dir, ["source"]))
    return tables.summarize_table_usage(
        flows, read_table(spark, sf_dir, "source_tables")
    )


def flow_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List producer-consumer flow pairs with their shared table and the teams that must coordinate changes to it."""
    return tables.links(
        read_current_plans(spark, sf_dir, ["source"]),
        read_table(spark, sf_dir, "flow_owners"),
    )


def run_input_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each run's input tables to the earlier runs that wrote them."""
    return tables.resolve_run_inputs(
        tables.extract_runs(read_table(spark, sf_dir, "plan_captures"))
    )


def incident_tainted_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace confirmed incidents to every run that consumed their data, and flag those that need a rerun."""
    return find_tainted_runs(
        read_table(spark, sf_dir, "plan_captures"),
        read_table(spark, sf_dir, "change_reviews"),
    )


def flow_upstream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each flow's direct and transitive upstream flows."""
    return reach.find_upstream_flows(_load_flows(spark, sf_dir))


def source_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the downstream impact of a fault in each registered table."""
    source_tables, owners = (
        read_table(spark, sf_dir, name) for name in ("source_tables", "flow_owners")
    )
    return reach.compute_source_impact(
        _load_flows(spark, sf_dir), source_tables, owners
    )


def restricted_data_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all flows that may contain restricted data, and the route by which it reaches them."""
    return reach.trace_restricted_data(
        _load_flows(spark, sf_dir), read_table(spark, sf_dir, "source_tables")
    )


def flow_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group flows into connected components, each of which must be migrated or frozen as a unit."""
    return structure.find_flow_components(_load_flows(spark, sf_dir))


def flow_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the flows that depend on their own output."""
    return structure.cycles(_load_flows(spark, sf_dir))


def flow_rebuild_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a full rebuild as waves of flows that can run in parallel."""
    return structure.assign_rebuild_waves(_load_flows(spark, sf_dir))


def flow_criticality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each flow by how heavily downstream flows depend on it."""
    return compute_criticality(_load_flows(spark, sf_dir))


def approx_similar_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a near-duplicate for each flow that has one, as a candidate for merging."""
    return find_similar_flows(
        read_current_plans(spark, sf_dir, ["columns", "condition", "source"])
    )

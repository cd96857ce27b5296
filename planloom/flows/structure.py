"""Flow graph analysis: connected components, cycles and topological order.

Each function takes the output of ``tables.extract_flow_tables``. In graphs with both flow and table vertices,
vertex IDs are prefixed with their type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.flows.tables import (
    fed_reads,
    reads,
    build_table_edges,
    summarize_table_access,
)
from planloom.operators.components import (
    connected_components,
    cyclic_components,
    with_endpoint_labels,
)
from planloom.operators.paths import waves
from planloom.operators.rows import skew_join
from planloom.storage.scratch import saved

_FLOW_VERTEX_SQL = "'flow:' || domain"


def _build_dependency_edges(flows: DataFrame) -> DataFrame:
    """Build an edge from each flow to each table it accesses, for tables with both readers and writers."""
    accesses = flows.selectExpr(
        "domain", "explode(array_prepend(sources, target)) AS table_name"
    )
    shared_tables = summarize_table_access(flows).filter("readers > 0 AND writers > 0")
    return skew_join(accesses, shared_tables, ["table_name"]).selectExpr(
        f"{_FLOW_VERTEX_SQL} AS src", "'table:' || table_name AS dst"
    )


def _with_group_stats(labelled: DataFrame) -> DataFrame:
    """Add the minimum domain (``first``) and the domain count (``size``) of each ``label`` group."""
    labelled = saved(labelled, "labelled-flows")
    group_stats = labelled.groupBy("label").agg(
        F.min("domain").alias("first"), F.count("*").alias("size")
    )
    return skew_join(labelled, group_stats, ["label"])


def find_flow_components(flows: DataFrame) -> DataFrame:
    """Assign each flow to its weakly connected component in the dependency graph."""
    labelled = (
        flows.selectExpr("domain", f"{_FLOW_VERTEX_SQL} AS vertex")
        .join(connected_components(_build_dependency_edges(flows)), "vertex", "left")
        .selectExpr("domain", "coalesce(label, vertex) AS label")
    )
    return _with_group_stats(labelled).selectExpr(
        "domain", "first AS component", "size AS component_size"
    )


def cycles(flows: DataFrame) -> DataFrame:
    """Return each flow that depends on its own output, with its group of mutually dependent flows.

    A flow is cyclic if its target and one of its sources are in the same strongly connected component of tables.
    """
    edges = reads(flows).selectExpr("domain", "table_name AS src", "target AS dst")
    labelled = (
        with_endpoint_labels(
            edges, cyclic_components(build_table_edges(fed_reads(flows)))
        )
        .filter("src_label = dst_label")
        .groupBy("domain", F.col("dst_label").alias("label"))
        .agg(F.expr("any(src = dst) AS feeds_itself"))
    )
    return _with_group_stats(labelled).selectExpr(
        "domain", "first AS cycle_group", "size AS group_size", "feeds_itself"
    )


def assign_rebuild_waves(flows: DataFrame) -> DataFrame:
    """Return each flow's upstream flow count (``feeders``) and the earliest wave after all of those flows.

    The wave is null for flows blocked by a cycle. Self-dependencies are ignored: a flow that is the only one to both
    read and write a table depends on a ``draft`` vertex for it, which has edges from the other writers only.
    """
    upstream_reads = saved(fed_reads(flows), "fed-reads")
    input_vertex_sql = "IF(table_name <=> target AND reading_writers = 1, 'draft:', 'table:') || table_name"
    output_prefixes_sql = "IF(array_contains(sources, target), array('table:'), array('table:', 'draft:'))"
    read_edges = upstream_reads.selectExpr(
        f"{input_vertex_sql} AS src", f"{_FLOW_VERTEX_SQL} AS dst", "0 AS length"
    )
    write_edges = flows.selectExpr(
        "*", f"explode({output_prefixes_sql}) AS state"
    ).selectExpr(f"{_FLOW_VERTEX_SQL} AS src", "state || target AS dst", "1 AS length")
    edges = read_edges.unionByName(
        skew_join(write_edges, read_edges.selectExpr("src AS dst").distinct(), ["dst"])
    )
    upstream_counts = upstream_reads.groupBy("domain").agg(
        F.sum("feeders").alias("feeders")
    )
    return (
        flows.join(upstream_counts, "domain", "left")
        .join(waves(edges), F.expr(f"vertex = {_FLOW_VERTEX_SQL}"), "left")
        .selectExpr(
            "domain",
            "coalesce(feeders, 0) AS feeders",
            "IF(vertex IS NULL, 0, wave) AS wave",
        )
    )

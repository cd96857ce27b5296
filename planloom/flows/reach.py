"""Reachability and impact analysis. Each function takes the output of ``tables.extract_flow_tables``.

Paths are computed on a graph of tables, where a flow is an edge from each of its input tables to its target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.flows.tables import fed_reads, reads, build_table_edges
from planloom.operators.paths import closure, distances
from planloom.operators.rows import skew_join


def _find_reachable_tables(
    flows: DataFrame, source_tables: DataFrame, origins: int | None
) -> DataFrame:
    seeds = source_tables.selectExpr("source_name AS vertex", "source_name AS origin")
    return distances(build_table_edges(reads(flows)), seeds, origins).withColumnRenamed(
        "vertex", "table_name"
    )


def find_upstream_flows(flows: DataFrame) -> DataFrame:
    """Pair each flow with every other flow that it depends on, with the minimum number of hops between them."""
    writers = flows.selectExpr("domain AS upstream", "target AS src")
    table_closure = closure(build_table_edges(fed_reads(flows)))
    reachable_tables = writers.selectExpr(
        "upstream", "src AS table_name", "1 AS hops"
    ).unionByName(
        skew_join(writers, table_closure, ["src"]).selectExpr(
            "upstream", "dst AS table_name", "hops + 1 AS hops"
        )
    )
    return (
        skew_join(reachable_tables, reads(flows), ["table_name"])
        .filter("domain <> upstream")
        .groupBy("domain", "upstream")
        .agg(F.min("hops").alias("hops"))
    )


def compute_source_impact(
    flows: DataFrame, source_tables: DataFrame, owners: DataFrame
) -> DataFrame:
    """Count the flows and teams that a fault in each registered table would affect, with the maximum distance."""
    affected = (
        skew_join(
            reads(flows),
            _find_reachable_tables(flows, source_tables, origins=None),
            ["table_name"],
        )
        .groupBy(F.col("origin").alias("source_name"), "domain")
        .agg(F.expr("min(distance) + 1 AS distance"))
    )
    totals = (
        affected.join(owners, "domain", "left")
        .groupBy("source_name")
        .agg(
            F.expr("count_if(distance = 1) AS direct_flows"),
            F.expr("count(*) AS affected_flows"),
            F.expr("count(DISTINCT team) AS affected_teams"),
            F.expr("max(distance) AS max_distance"),
        )
    )
    return (
        source_tables.select("source_name")
        .join(totals, "source_name", "left")
        .fillna(0)
    )


def trace_restricted_data(flows: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Return each flow exposed to restricted data, with the nearest restricted table and the upstream flow, if any."""
    reachable_tables = _find_reachable_tables(
        flows, source_tables.filter("restricted"), origins=1
    )
    exposures = skew_join(reads(flows), reachable_tables, ["table_name"])
    exposed_writers = exposures.groupBy(F.col("target").alias("table_name")).agg(
        F.expr("min(struct(distance, origin, domain)).domain AS carrier")
    )
    route_expr = "struct(distance + 1 AS distance, origin, IF(distance = 0, NULL, carrier) AS via)"
    return (
        skew_join(exposures, exposed_writers, ["table_name"], "left")
        .groupBy("domain")
        .agg(F.expr(f"min({route_expr}) AS route"))
        .select("domain", "route.*")
    )

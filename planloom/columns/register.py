"""Compare current plans with the source table registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.functions.sql_text import mentioned_names
from planloom.operators.rows import skew_join
from planloom.plans.nodes import explode_nodes, explode_nodes_with_positions


def detect_schema_drift(plans: DataFrame, registry: DataFrame) -> DataFrame:
    """For each scan of a registered table, return the columns found only in the scan or only in the registry."""
    scans = (
        explode_nodes(plans)
        .filter("kind = 'LogicalRelation'")
        .selectExpr(
            "domain", "pos", "source AS source_name", "nvl(columns, array()) AS scanned"
        )
    )
    registered_columns = registry.selectExpr(
        "source_name", "nvl(column_names, array()) AS listed"
    )
    drift_expr = "stack(2, 'not_registered', array_except(scanned, listed), 'not_scanned', array_except(listed, scanned))"
    return (
        skew_join(scans, registered_columns, ["source_name"])
        .filter("scanned <> listed")
        .selectExpr("domain", "pos", "source_name", f"{drift_expr} AS (drift, names)")
        .selectExpr(
            "domain", "pos", "explode(names) AS column_name", "source_name", "drift"
        )
        .filter("column_name IS NOT NULL")
    )


def count_column_usage(plans: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the flows that scan each registered column, and that reference it in an ancestor filter or projection.

    A node's subtree spans a contiguous range of positions starting at its own. Over a plan's references to one column
    name, a running maximum of the range ends shows whether a scan has such an ancestor, which avoids a self-join.
    """
    referenced_names = (
        F.when(
            F.expr("kind = 'LogicalRelation' AND source IS NOT NULL"), F.col("columns")
        )
        .when(F.expr("kind = 'Filter'"), mentioned_names("condition"))
        .when(
            F.expr("kind = 'Project'"),
            F.flatten(F.transform(F.array_compact("columns"), mentioned_names)),
        )
    )
    references = explode_nodes_with_positions(plans).select(
        "domain",
        "pos",
        "size",
        "kind",
        "source",
        F.explode(F.array_distinct(referenced_names)).alias("column_name"),
    )

    def has_ancestor_sql(kind: str) -> str:
        window_spec = (
            "PARTITION BY domain, column_name ORDER BY pos ROWS UNBOUNDED PRECEDING"
        )
        return f"max(IF(kind = '{kind}', pos + size, 0)) OVER ({window_spec}) > pos"

    usage = (
        references.selectExpr(
            "*",
            f"{has_ancestor_sql('Filter')} AS filtered",
            f"{has_ancestor_sql('Project')} AS projected",
        )
        .filter("kind = 'LogicalRelation'")
        .groupBy("domain", "column_name", F.col("source").alias("source_name"))
        .agg(F.expr("any(filtered) AS filtered"), F.expr("any(projected) AS projected"))
        .groupBy("source_name", "column_name")
        .agg(
            F.expr("count(*) AS scanned_by"),
            F.expr("count_if(filtered) AS filtered_by"),
            F.expr("count_if(projected) AS projected_by"),
        )
    )
    registered_columns = registry.selectExpr(
        "source_name",
        "explode(array_distinct(array_compact(column_names))) AS column_name",
    )
    return registered_columns.join(
        usage, ["source_name", "column_name"], "left"
    ).fillna(0)

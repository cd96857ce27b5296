"""Explode plans into one row per node, without shuffling node rows.

Each function takes valid plans and preserves their other columns. ``pos`` is a node's index in ``nodes``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.functions.sql_text import count_literals, mask_literals
from planloom.plans.captures import SUPPORTED_KINDS
from planloom.plans.layout import compute_positions


def get_plan_level_columns(plans: DataFrame) -> list[str]:
    """Return all column names except ``nodes``."""
    return [name for name in plans.columns if name != "nodes"]


def label(depth: Column | str, index: Column | str) -> Column:
    """Format a node label as ``<depth>_<index>``."""
    return F.concat(depth, F.lit("_"), index)


def explode_nodes(plans: DataFrame) -> DataFrame:
    """Return one row per node, with its fields flattened into columns."""
    plan_cols = get_plan_level_columns(plans)
    return plans.selectExpr(*plan_cols, "posexplode(nodes) AS (pos, node)").select(
        *plan_cols, "pos", "node.*"
    )


def explode_nodes_with_positions(plans: DataFrame) -> DataFrame:
    """Return one row per node, with its fields, tree position and labels.

    Nodes with different parents can share a ``sibling_label``. A ``unique_label`` is unique within a plan.
    """
    plan_cols = get_plan_level_columns(plans)
    return (
        plans.withColumn("places", compute_positions("nodes.num_children"))
        .selectExpr(*plan_cols, "posexplode(arrays_zip(nodes, places)) AS (pos, pair)")
        .select(*plan_cols, "pos", "pair.nodes.*", "pair.places.*")
        .withColumns(
            {
                "sibling_label": label("depth", "sibling_idx"),
                "unique_label": label("depth", "level_idx"),
            }
        )
    )


def explode_node_columns(plans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Explode ``columns`` into ``ordinal`` and ``text`` for nodes of the given kinds."""
    nodes = explode_nodes(plans).filter(F.col("kind").isin(*kinds))
    return nodes.selectExpr(
        "* EXCEPT (columns)", "posexplode(columns) AS (ordinal, text)"
    )


def summarize_node_kinds(plans: DataFrame) -> DataFrame:
    """Count nodes, plans and roots by node kind, and flag the kinds that have a catalog type."""
    # Appending each plan's deduplicated kinds to its full list avoids a distinct count of plans.
    kinds = plans.selectExpr(
        "size(nodes) AS size", "posexplode(nodes.kind || array_distinct(nodes.kind))"
    )
    return kinds.groupBy(F.col("col").alias("kind")).agg(
        F.col("col").isin(*SUPPORTED_KINDS).alias("supported"),
        F.expr("count_if(pos < size) AS node_count"),
        F.expr("count_if(pos >= size) AS domains"),
        F.expr("count_if(pos = 0) AS roots"),
    )


def get_masked_expressions(plans: DataFrame) -> DataFrame:
    """Return the masked text and literal count of each filter condition and projected expression."""
    expressions_sql = (
        "CASE kind WHEN 'Filter' THEN array(condition) WHEN 'Project' THEN columns END"
    )
    return (
        explode_nodes(plans)
        .selectExpr(
            "domain", "pos", f"posexplode({expressions_sql}) AS (ordinal, text)"
        )
        .filter("text IS NOT NULL")
        .select(
            "domain",
            "pos",
            "ordinal",
            mask_literals("text").alias("masked"),
            count_literals("text").alias("literals"),
        )
    )


def mask_plans(plans: DataFrame) -> DataFrame:
    """Mask all literals so the plans can be published to a widely accessible catalog."""

    def mask_node(node: Column) -> Column:
        masked_columns = F.transform(node["columns"], mask_literals)
        return node.withField("condition", mask_literals(node["condition"])).withField(
            "columns", masked_columns
        )

    return plans.withColumn("nodes", F.transform("nodes", mask_node))

"""Enrich plan nodes with adjacency information.

A *step* is ``struct<node, place>``: the captured node and its adjacency information (see ``plans.layout``). Each
entity can be derived from a single step, so no join or shuffle is needed once the plans have been selected.
"""

from pyspark.sql import DataFrame

from planloom.lineage.style import Style
from planloom.operators.rows import explode_once
from planloom.plans.captures import SUPPORTED_KINDS
from planloom.plans.layout import compute_adjacency
from planloom.plans.nodes import get_plan_level_columns

# SQL for each detail field of a step. Evaluates to null unless the process type declares that field.
TYPED_DETAILS = {
    "columns": "IF(step.node.kind IN ('Project', 'LocalRelation', 'LogicalRelation'), step.node.columns, NULL)",
    "condition": "IF(step.node.kind = 'Filter', step.node.condition, NULL)",
    "by_name": "IF(step.node.kind = 'Union', step.node.by_name, NULL)",
    "allow_missing": "IF(step.node.kind = 'Union', step.node.allow_missing, NULL)",
}


def with_all_steps(plans: DataFrame, style: Style) -> DataFrame:
    """Replace the ``nodes`` column of valid plans with ``steps``, including steps that the style prunes."""
    adjacency = compute_adjacency(
        "nodes.num_children",
        "nodes.kind",
        by_level=style.labels == "unique",
        kept_kinds=SUPPORTED_KINDS if style.unsupported == "prune" else None,
    )
    enriched_plans = plans.withColumn("place", adjacency).withColumnRenamed(
        "nodes", "node"
    )
    return enriched_plans.selectExpr(
        *get_plan_level_columns(plans), "arrays_zip(node, place) AS steps"
    )


def keeps_root_sql(style: Style) -> str:
    """Return a SQL predicate for whether a valid plan's root is retained. Otherwise the plan has no entities."""
    return (
        f"nodes.kind[0] IN {SUPPORTED_KINDS}"
        if style.unsupported == "prune"
        else "true"
    )


def with_steps(plans: DataFrame, style: Style) -> DataFrame:
    """Return the valid plans whose root is not pruned, with their retained ``steps`` in pre-order."""
    enriched_plans = with_all_steps(plans.filter(keeps_root_sql(style)), style)
    return enriched_plans.selectExpr(
        *get_plan_level_columns(plans),
        "filter(steps, step -> step.place.kept) AS steps",
    )


def explode_steps(plans: DataFrame, style: Style) -> DataFrame:
    """Explode valid plans into one row per retained ``step``, with its ``pos``."""
    steps = explode_once(with_all_steps(plans, style), "steps", "pos", "step")
    return steps.filter("step.place.kept")

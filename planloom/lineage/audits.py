"""Audits of information lost by the classic style, to identify flows that would benefit from the lossless style."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.lineage.graph import get_named_steps
from planloom.lineage.steps import with_all_steps
from planloom.lineage.style import CLASSIC, Style


def find_label_collisions(plans: DataFrame, style: Style = CLASSIC) -> DataFrame:
    """Find process and link names shared by multiple nodes of a plan, with the position range of those nodes."""
    branching_plans = plans.filter("array_max(nodes.num_children) > 1")
    entity_names = get_named_steps(branching_plans, style).selectExpr(
        "domain",
        "pos",
        "stack(2, qualified_name, 'process', output_name, 'link') AS (qualified_name, entity)",
    )
    return (
        entity_names.groupBy("domain", "qualified_name", "entity")
        .agg(
            F.expr("int(count(*)) AS node_count"),
            F.expr("min(pos) AS first_pos"),
            F.expr("max(pos) AS last_pos"),
        )
        .filter("node_count > 1")
    )


def measure_pruning_loss(plans: DataFrame, style: Style = CLASSIC) -> DataFrame:
    """Count the nodes and scans that pruning drops from each plan, and report the kind of the first dropped node.

    A false leaf is a node whose children were all pruned, so it appears as a source in the catalog.
    """

    def count_steps_sql(condition: str) -> str:
        return f"size(filter(steps, step -> {condition}))"

    is_dropped_scan = "NOT step.place.kept AND step.node.kind = 'LogicalRelation'"
    is_false_leaf = "step.place.kept AND step.node.num_children > 0 AND size(step.place.child_indexes) = 0"
    return with_all_steps(plans, style).selectExpr(
        "domain",
        f"{count_steps_sql('step.place.kept')} AS kept_nodes",
        f"{count_steps_sql('NOT step.place.kept')} AS dropped_nodes",
        f"{count_steps_sql(is_dropped_scan)} AS dropped_scans",
        f"{count_steps_sql(is_false_leaf)} AS false_leaves",
        "get(filter(steps, step -> NOT step.place.kept), 0).node.kind AS first_blocker",
    )

"""Build the lineage graph as DataFrames. Each function takes current plans, one per domain."""

from pyspark.sql import DataFrame

from planloom.lineage.steps import (
    TYPED_DETAILS,
    keeps_root_sql,
    explode_steps,
    with_steps,
)
from planloom.lineage.style import LABEL, LOSSLESS, Style
from planloom.plans.nodes import get_plan_level_columns


def get_named_steps(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return one row per retained node with its names and datasets, without deduplicating by name."""
    return explode_steps(plans, style).selectExpr(
        "domain",
        "pos",
        "step.place.parent_pos",
        "step.node.kind",
        f"{LABEL} AS label",
        "size(step.place.child_indexes) AS kept_children",
        f"{style.process_name} AS qualified_name",
        f"{style.parent_name} AS parent_name",
        f"{style.input_names} AS input_names",
        f"{style.output_name} AS output_name",
    )


def processes(
    plans: DataFrame, style: Style = LOSSLESS, all_details: bool = False
) -> DataFrame:
    """Return one row per process name, with its type, details, and input and output datasets.

    Set ``all_details`` to include details that the process type doesn't declare, such as a join condition.
    """
    owner_steps = explode_steps(plans, style).filter("step.place.owns_process")
    return owner_steps.selectExpr(
        *get_plan_level_columns(plans),
        f"{style.process_name} AS qualified_name",
        "pos",
        f"{style.process_type} AS type_name",
        f"{style.display_name} AS name",
        *(
            f"step.node.{name}" if all_details else f"{expr} AS {name}"
            for name, expr in TYPED_DETAILS.items()
        ),
        f"{style.input_names} AS input_names",
        f"{style.output_name} AS output_name",
    )


def _dataset_names_sql(style: Style) -> str:
    """Return SQL that lists a plan's dataset names from ``steps``: output, input, then links in pre-order."""
    link_names = f"transform(filter(steps, step -> step.place.owns_link), step -> {style.output_name})"
    return f"concat(array({style.flow_output}, {style.flow_input}), {link_names})"


def datasets(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return one row per dataset name, with its ``role``: output, input or link."""
    names = with_steps(plans, style).selectExpr(
        "domain", f"posexplode({_dataset_names_sql(style)})"
    )
    role = "CASE pos WHEN 0 THEN 'output' WHEN 1 THEN 'input' ELSE 'link' END"
    return names.selectExpr("domain", "col AS qualified_name", f"{role} AS role")


def get_boundary_datasets(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return only the output and input rows of ``datasets``, without expanding plans into steps."""
    boundary_sql = f"stack(2, {style.flow_output}, 'output', {style.flow_input}, 'input') AS (qualified_name, role)"
    return plans.filter(keeps_root_sql(style)).selectExpr("domain", boundary_sql)


def flows(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return one row per flow, with the process names of all its steps in pre-order as ``members``."""
    return with_steps(plans, style).selectExpr(
        "domain",
        f"{style.flow_name} AS qualified_name",
        f"transform(steps, step -> {style.process_name}) AS members",
    )


def relationships(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return one row per retained child node: ``end1`` is the parent process and ``end2`` the child process."""
    children = get_named_steps(plans, style).filter("pos > 0")
    return children.selectExpr(
        "domain",
        "pos AS child_pos",
        f"'{style.relationship_type}' AS type_name",
        "parent_name AS end1",
        "qualified_name AS end2",
    )


def get_entity_names(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return ``domain, qualified_name`` for every dataset, process and flow."""
    process_names = f"transform(filter(steps, step -> step.place.owns_process), step -> {style.process_name})"
    entity_names = f"concat({_dataset_names_sql(style)}, {process_names}, array({style.flow_name}))"
    return with_steps(plans, style).selectExpr(
        "domain", f"explode({entity_names}) AS qualified_name"
    )

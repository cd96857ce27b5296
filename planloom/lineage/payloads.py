"""JSON payloads for catalog requests, as SQL expressions and as DataFrames.

Entities reference each other by type and qualified name, never by catalog-assigned ID, so all payloads can be
rendered before any request is sent. Payloads include the literal values in conditions and expressions; pass plans
through ``plans.nodes.mask_plans`` first if those must not reach the catalog.
"""

from pyspark.sql import DataFrame

from planloom.lineage import graph
from planloom.lineage.steps import TYPED_DETAILS, explode_steps, with_steps
from planloom.lineage.style import LOSSLESS, Style


def _named_struct_sql(**members: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in members.items())
        + ")"
    )


def _json(**members: str) -> str:
    return f"to_json({_named_struct_sql(**members)}, map('ignoreNullFields', 'true'))"


def _entity_sql(type_name: str, **attributes: str) -> str:
    return _json(
        entity=_named_struct_sql(
            typeName=type_name, attributes=_named_struct_sql(**attributes)
        )
    )


def _reference_sql(style: Style, type_stem: str, name_sql: str) -> str:
    return _named_struct_sql(
        typeName=f"'{style.type_name(type_stem)}'",
        uniqueAttributes=_named_struct_sql(qualifiedName=name_sql),
    )


def dataset_body_sql(style: Style, name_sql: str) -> str:
    """Return SQL for a dataset payload, using the expression ``name_sql`` as the dataset name."""
    data_type = f"'{style.type_name('data')}'"
    return _entity_sql(
        data_type,
        domain="domain",
        qualifiedName=name_sql,
        name=name_sql,
        description="'dataset'",
    )


def process_body_sql(style: Style) -> str:
    """Return SQL for the process payload of ``step``. ``allow_missing`` maps to the catalog attribute ``isAll``."""
    return _entity_sql(
        style.process_type,
        qualifiedName=style.process_name,
        name=style.display_name,
        description="'process'",
        columns=TYPED_DETAILS["columns"],
        condition=TYPED_DETAILS["condition"],
        isAll=TYPED_DETAILS["allow_missing"],
        byName=TYPED_DETAILS["by_name"],
        inputs=f"transform({style.input_names}, dataset -> {_reference_sql(style, 'data', 'dataset')})",
        outputs=f"array({_reference_sql(style, 'data', style.output_name)})",
    )


def flow_body(style: Style) -> str:
    """Return SQL that builds a plan's flow payload from its ``steps`` column."""
    return _entity_sql(
        f"'{style.type_name('flow')}'",
        domain="domain",
        qualifiedName=style.flow_name,
        name=style.flow_name,
        description="'flow'",
        relatedEntities=f"transform(steps, step -> {_reference_sql(style, 'process', style.process_name)})",
    )


def relationship_body_sql(style: Style) -> str:
    """Return SQL for the payload of the relationship between ``step`` and its parent."""
    return _json(
        typeName=f"'{style.relationship_type}'",
        end2=_reference_sql(style, "process", style.process_name),
        end1=_reference_sql(style, "process", style.parent_name),
    )


def build_dataset_payloads(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return ``domain, qualified_name, body`` for each dataset."""
    body = dataset_body_sql(style, "qualified_name")
    return graph.datasets(plans, style).selectExpr(
        "domain", "qualified_name", f"{body} AS body"
    )


def build_process_payloads(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return ``domain, qualified_name, body`` for each process."""
    owner_steps = explode_steps(plans, style).filter("step.place.owns_process")
    return owner_steps.selectExpr(
        "domain",
        f"{style.process_name} AS qualified_name",
        f"{process_body_sql(style)} AS body",
    )


def build_flow_payloads(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return ``domain, body`` for each flow."""
    return with_steps(plans, style).selectExpr("domain", f"{flow_body(style)} AS body")


def build_relationship_payloads(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return ``domain, end1, end2, body`` for each distinct pair of parent and child names."""
    owner_steps = explode_steps(plans, style).filter("step.place.owns_relationship")
    return owner_steps.selectExpr(
        "domain",
        f"{style.parent_name} AS end1",
        f"{style.process_name} AS end2",
        f"{relationship_body_sql(style)} AS body",
    )

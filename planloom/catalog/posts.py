"""Parse queued catalog requests.

An *entity post* or *relationship post* is a request whose body is strict JSON and specifies its type and either
its entity or both relationship ends. Bodies are parsed map-side, so only the fields a job selects are
shuffled. Duplicate rows are kept; each job deduplicates after projecting to the columns it needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.functions.strict_json import (
    ROOT,
    get_json_array,
    get_json_string,
    filter_json_strings,
    with_json,
)
from planloom.operators.rows import with_column_once

POST_ORDER = ("queued_at", "request_id")
ATTRIBUTES = f"{ROOT}.entity.attributes"

_QUALIFIED_NAME_PATH = "uniqueAttributes.qualifiedName"
_REFERENCE_SCHEMA = "struct<uniqueAttributes: struct<qualifiedName: variant>>"
_REJECTION_REASON_SQL = """
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN json IS NULL THEN 'malformed'
        WHEN endpoint NOT IN ('entity', 'relationship') THEN NULL
        WHEN _names.type_name IS NULL THEN 'no_type'
        WHEN _names.qualified_name IS NULL AND (_names.end1 IS NULL OR _names.end2 IS NULL) THEN 'no_name'
    END AS reason
"""


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed ``json``, the post's identifier columns, and a rejection ``reason`` (null if valid)."""
    is_entity = F.expr("endpoint = 'entity'")
    is_relationship = F.expr("endpoint = 'relationship'")
    type_name = F.when(
        is_entity, get_json_string("json", f"{ROOT}.entity.typeName")
    ).when(is_relationship, get_json_string("json", f"{ROOT}.typeName"))
    identifiers = F.struct(
        type_name.alias("type_name"),
        F.when(is_entity, get_json_string("json", f"{ATTRIBUTES}.qualifiedName")).alias(
            "qualified_name"
        ),
        F.when(
            is_relationship,
            get_json_string("json", f"{ROOT}.end1.{_QUALIFIED_NAME_PATH}"),
        ).alias("end1"),
        F.when(
            is_relationship,
            get_json_string("json", f"{ROOT}.end2.{_QUALIFIED_NAME_PATH}"),
        ).alias("end2"),
    )
    parsed = with_column_once(with_json(requests, "body"), "_names", identifiers)
    return parsed.selectExpr(
        *requests.columns, "json", "_names.*", _REJECTION_REASON_SQL
    )


def entity_posts(requests: DataFrame) -> DataFrame:
    """Return the entity posts, with ``json``, ``type_name`` and ``qualified_name``."""
    parsed = parse_requests(requests.filter("endpoint = 'entity'"))
    return parsed.filter("reason IS NULL").drop("reason", "end1", "end2")


def get_relationship_posts(requests: DataFrame) -> DataFrame:
    """Return the relationship posts, with ``type_name``, ``end1`` (parent) and ``end2`` (child)."""
    parsed = parse_requests(requests.filter("endpoint = 'relationship'"))
    return parsed.filter("reason IS NULL").drop("reason", "qualified_name")


def extract_referenced_names(attribute: str) -> Column:
    """Extract the qualified names referenced by a parsed entity's array attribute; empty if there is no such array."""
    refs = get_json_array("json", f"{ATTRIBUTES}.{attribute}", _REFERENCE_SCHEMA)
    return filter_json_strings(refs["uniqueAttributes"]["qualifiedName"])


def references() -> Column:
    """Build a map from each reference field of a parsed request to the qualified names it references."""
    is_post = F.expr("endpoint = 'entity' AND reason IS NULL")
    refs = {
        field: F.when(is_post, extract_referenced_names(field))
        for field in ("inputs", "outputs", "relatedEntities")
    }
    refs |= {
        end: F.expr(f"IF({end} IS NULL, NULL, array({end}))")
        for end in ("end1", "end2")
    }
    return F.create_map(
        *(col for field, names in refs.items() for col in (F.lit(field), names))
    )

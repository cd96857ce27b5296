"""Parse and flatten type documents without a shuffle.

A document is a JSON array of *bundles*. A bundle is one request to the catalog and defines any number of
entity types and relationship types.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.functions import json_text
from planloom.functions.strict_json import (
    ROOT,
    get_json_array,
    get_json_boolean,
    get_json_string,
    filter_json_strings,
    with_json,
    with_json_and_fragments,
)
from planloom.lineage.export import Phase
from planloom.operators.rows import explode_once
from planloom.typedefs.builtin import CATALOG_TYPES

BUNDLE_ORDER = ("submitted_at", "doc_id", "ordinal")

_ATTRIBUTE_SCHEMA = "struct<name: variant, typeName: variant, isOptional: variant>"


def get_rejected_documents(documents_df: DataFrame) -> DataFrame:
    """Return documents that are rejected entirely, with a ``reason`` of malformed or not_array."""
    rejected_df = with_json(documents_df, "body").filter(
        get_json_array("json", ROOT).isNull()
    )
    return rejected_df.selectExpr(
        "doc_id", "team", "IF(json IS NULL, 'malformed', 'not_array') AS reason"
    )


def bundles(documents_df: DataFrame, bundle_schema: str = "variant") -> DataFrame:
    """Explode valid documents into one row per ``bundle``, cast to ``bundle_schema``, with its ``ordinal``."""
    elements = F.posexplode(get_json_array("json", ROOT, bundle_schema)).alias(
        "ordinal", "bundle"
    )
    return with_json(documents_df, "body").select("doc_id", "submitted_at", elements)


def _split_bundles(
    documents_df: DataFrame, split_fn: Callable[[str], list], fragment_type: pa.DataType
) -> DataFrame:
    """Like ``bundles``, but add each bundle's raw JSON fragment from ``split_fn`` as the ``piece`` column."""
    zipped_col = F.arrays_zip(
        get_json_array("json", ROOT).alias("bundle"), F.col("pieces").alias("piece")
    )
    parsed_df = with_json_and_fragments(
        documents_df, "body", split_fn, pa.list_(fragment_type)
    )
    zipped_df = parsed_df.select("doc_id", "submitted_at", zipped_col.alias("all"))
    return explode_once(zipped_df, "all", "ordinal", "one").select(
        *BUNDLE_ORDER, "one.*"
    )


def build_bundle_requests(documents_df: DataFrame) -> DataFrame:
    """Build one request per bundle, with its raw JSON and its entity and relationship type counts."""

    def count_entries(field: str) -> Column:
        return F.coalesce(
            F.array_size(get_json_array("bundle", f"$.{field}")), F.lit(0)
        )

    return _split_bundles(documents_df, json_text.elements, pa.string()).select(
        "doc_id",
        "ordinal",
        F.lit(Phase.TYPES.endpoint).alias("endpoint"),
        F.col("piece").alias("body"),
        count_entries("entityDefs").alias("entity_types"),
        count_entries("relationshipDefs").alias("relationship_types"),
    )


def extract_type_definitions(documents_df: DataFrame) -> DataFrame:
    """Extract each named type's raw JSON ``definition``, position, ``category`` and dependencies (``needs``).

    The category is entity or relationship. A type depends on its supertypes or its end types, excluding those
    built into the catalog.
    """

    def zip_definitions(category: str) -> Column:
        entries = get_json_array("bundle", f"$.{category}Defs")
        fragments = F.col(f"piece.{category}Defs")
        return F.arrays_zip(entries.alias("entry"), fragments.alias("definition"))

    defs_by_category = F.create_map(
        *(
            col
            for name in ("entity", "relationship")
            for col in (F.lit(name), zip_definitions(name))
        )
    )
    fields = ("entityDefs", "relationshipDefs")
    fragment_type = pa.struct([(field, pa.list_(pa.string())) for field in fields])
    bundles_df = _split_bundles(
        documents_df, partial(json_text.member_elements, members=fields), fragment_type
    )
    categories_df = bundles_df.select(*BUNDLE_ORDER, defs_by_category.alias("lists"))
    categories_df = categories_df.selectExpr(
        *BUNDLE_ORDER, "explode_outer(lists) AS (category, entries)"
    )
    end_types = F.array(
        *(
            F.try_variant_get("one.entry", f"$.endDef{end_no}.type", "variant")
            for end_no in (1, 2)
        )
    )
    dependencies = F.when(
        F.col("category") == "entity", get_json_array("one.entry", "$.superTypes")
    ).otherwise(end_types)
    definitions_df = explode_once(categories_df, "entries", "type_idx", "one").select(
        *BUNDLE_ORDER,
        "type_idx",
        "category",
        get_json_string("one.entry", "$.name").alias("type_name"),
        F.array_except(
            filter_json_strings(dependencies), F.lit(list(CATALOG_TYPES))
        ).alias("needs"),
        "one.definition",
    )
    return definitions_df.filter("type_name IS NOT NULL")


def _explode_bundle_entries(documents_df: DataFrame, field: str) -> DataFrame:
    bundles_df = bundles(documents_df, f"struct<{field}: array<variant>>")
    return bundles_df.selectExpr(
        *BUNDLE_ORDER, f"posexplode(bundle.{field}) AS (type_idx, entry)"
    )


def extract_entity_definitions(documents_df: DataFrame) -> DataFrame:
    """Extract every entity type definition, with its position, name, ``super_types`` and ``attributes``."""

    def parse_attribute(entry: Column) -> Column:
        return F.struct(
            get_json_string(entry["name"]).alias("attribute_name"),
            get_json_string(entry["typeName"]).alias("attribute_type"),
            get_json_boolean(entry["isOptional"]).alias("is_optional"),
        )

    return _explode_bundle_entries(documents_df, "entityDefs").select(
        *BUNDLE_ORDER,
        "type_idx",
        get_json_string("entry", "$.name").alias("type_name"),
        filter_json_strings(get_json_array("entry", "$.superTypes")).alias(
            "super_types"
        ),
        F.transform(
            get_json_array("entry", "$.attributeDefs", _ATTRIBUTE_SCHEMA),
            parse_attribute,
        ).alias("attributes"),
    )


def extract_entity_attributes(documents_df: DataFrame) -> DataFrame:
    """Return one row per declared attribute. A type with no attributes gets one row with ``attribute_idx`` -1."""
    position_cols = ("doc_id", "ordinal", "type_idx")
    return (
        extract_entity_definitions(documents_df)
        .selectExpr(
            *position_cols,
            "type_name",
            "super_types",
            "posexplode_outer(attributes) AS (at, attribute)",
        )
        .selectExpr(
            *position_cols,
            "coalesce(at, -1) AS attribute_idx",
            "type_name",
            "array_join(super_types, ',') AS super_types",
            "attribute.*",
        )
    )


def extract_relationship_ends(documents_df: DataFrame) -> DataFrame:
    """Return two rows per relationship type definition, one for each end."""
    ends_df = _explode_bundle_entries(documents_df, "relationshipDefs").selectExpr(
        "*",
        "stack(2, 1, variant_get(entry, '$.endDef1'), 2, variant_get(entry, '$.endDef2')) AS (end_no, side)",
    )
    return ends_df.select(
        "doc_id",
        "ordinal",
        "type_idx",
        "end_no",
        get_json_string("entry", "$.name").alias("type_name"),
        get_json_string("entry", "$.relationshipCategory").alias("category"),
        get_json_string("entry", "$.relationshipLabel").alias("label"),
        get_json_string("entry", "$.propagateTags").alias("propagate_tags"),
        get_json_string("side", "$.type").alias("end_type"),
        get_json_string("side", "$.name").alias("end_name"),
        get_json_boolean("side", "$.isContainer").alias("is_container"),
        get_json_string("side", "$.cardinality").alias("cardinality"),
    )

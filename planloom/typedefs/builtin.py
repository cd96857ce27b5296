"""Types that must be registered in the catalog before it accepts this library's entities."""

import json

from pyspark.sql import DataFrame, SparkSession

from planloom.lineage.export import Phase
from planloom.lineage.style import LOSSLESS, Style
from planloom.sources.tables import create_inline_table

# Root types that are predefined in every catalog.
CATALOG_TYPES = ("DataSet", "Process")

# Attributes that every entity inherits from the root types.
CATALOG_ATTRIBUTES = ("qualifiedName", "name", "description")


def build_builtin_bundles(style: Style = LOSSLESS) -> dict[str, dict]:
    """Build one bundle per type, keyed by type name and in dependency order."""
    data_type = style.type_name("data")
    process_type = style.type_name("process")
    # Each entity type's supertype and attributes.
    entity_types = {
        "data": ("DataSet", {"domain": "string"}),
        "process": (
            "Process",
            {"inputs": f"array<{data_type}>", "outputs": f"array<{data_type}>"},
        ),
        "project": (process_type, {"columns": "array<string>"}),
        "filter": (process_type, {"condition": "string"}),
        "union": (process_type, {"isAll": "boolean", "byName": "boolean"}),
        "LocalRelation": (process_type, {"columns": "array<string>"}),
        "LogicalRelation": (process_type, {"columns": "array<string>"}),
        "flow": (
            process_type,
            {"domain": "string", "relatedEntities": f"array<{process_type}>"},
        ),
    }
    bundles = {}
    for base_name, (supertype, attributes) in entity_types.items():
        definition = {
            "name": style.type_name(base_name),
            "description": f"Lineage of Spark queries: {base_name}",
            "superTypes": [supertype],
            "attributeDefs": [
                {"name": name, "typeName": type_name, "isOptional": True}
                for name, type_name in attributes.items()
            ],
        }
        bundles[definition["name"]] = {
            "entityDefs": [definition],
            "relationshipDefs": [],
        }

    def build_end_def(name: str, is_container: bool, cardinality: str) -> dict:
        return {
            "type": process_type,
            "name": name,
            "isContainer": is_container,
            "cardinality": cardinality,
            "isLegacyAttribute": False,
        }

    # A parent process contains a set of children, and a child has a single parent.
    containment_def = {
        "name": style.relationship_type,
        "typeVersion": "1.0",
        "relationshipCategory": "AGGREGATION",
        "relationshipLabel": f"__{style.relationship_type}",
        "endDef1": build_end_def("sourceEntity", True, "SET"),
        "endDef2": build_end_def("targetEntity", False, "SINGLE"),
        "propagateTags": "NONE",
    }
    return bundles | {
        style.relationship_type: {
            "entityDefs": [],
            "relationshipDefs": [containment_def],
        }
    }


def build_builtin_type_requests(
    spark: SparkSession, style: Style = LOSSLESS
) -> DataFrame:
    """Build a request with a null domain for each bundle. Exploding a single row preserves their order."""
    bodies = [
        (name, json.dumps(bundle, separators=(",", ":")))
        for name, bundle in build_builtin_bundles(style).items()
    ]
    bundles_df = create_inline_table(
        spark, [(bodies,)], "bundles array<struct<request_key: string, body: string>>"
    )
    return bundles_df.selectExpr("posexplode(bundles) AS (seq, bundle)").selectExpr(
        "string(NULL) AS domain",
        "seq",
        f"{Phase.TYPES} AS phase",
        f"'{Phase.TYPES.endpoint}' AS endpoint",
        "bundle.*",
    )

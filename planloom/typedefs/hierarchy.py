"""Entity type inheritance, based on each type's latest definition. All functions tolerate cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.operators.paths import closure, distances, waves
from planloom.operators.rows import get_latest_by_key, skew_join
from planloom.storage.scratch import saved
from planloom.typedefs.builtin import CATALOG_TYPES
from planloom.typedefs.documents import BUNDLE_ORDER, extract_entity_definitions


def get_current_types(
    documents_df: DataFrame, details: Sequence[str] = ("attributes",)
) -> DataFrame:
    """Return a scratch table of ``type_name``, ``super_types`` and ``details`` from each type's latest definition."""
    order_cols = [*BUNDLE_ORDER, "type_idx"]
    output_cols = ["type_name", "super_types", *details]
    named_df = (
        extract_entity_definitions(documents_df)
        .filter("type_name IS NOT NULL")
        .select(*order_cols, *output_cols)
    )
    return saved(
        get_latest_by_key(named_df, ["type_name"], order_cols).select(*output_cols),
        "types",
    )


def _compute_ancestor_closure(types_df: DataFrame) -> DataFrame:
    closure_df = closure(
        types_df.selectExpr("type_name AS src", "explode(super_types) AS dst")
    )
    return closure_df.selectExpr(
        "src AS type_name", "dst AS ancestor", "hops AS distance"
    )


def find_ancestors(types_df: DataFrame) -> DataFrame:
    """Return each type's direct and transitive supertypes, with the shortest distance and a ``defined`` flag."""
    defined_df = types_df.selectExpr("type_name AS ancestor", "true AS defined")
    return skew_join(
        _compute_ancestor_closure(types_df), defined_df, ["ancestor"], "left"
    ).selectExpr("type_name", "ancestor", "distance", "defined IS TRUE AS defined")


def resolve_effective_attributes(types_df: DataFrame) -> DataFrame:
    """Resolve each type's own and inherited attributes.

    The nearest declaration of an attribute takes precedence. Ties go to the first type by name, then its last entry.
    """
    self_pairs_df = types_df.selectExpr(
        "type_name", "type_name AS ancestor", "0 AS distance"
    )
    declarations_df = (
        types_df.selectExpr(
            "type_name AS ancestor", "posexplode(attributes) AS (at, attribute)"
        )
        .select(
            "ancestor", "at", "attribute.attribute_name", "attribute.attribute_type"
        )
        .filter("attribute_name IS NOT NULL")
    )
    return (
        skew_join(
            _compute_ancestor_closure(types_df).unionByName(self_pairs_df),
            declarations_df,
            ["ancestor"],
        )
        .groupBy("type_name", "attribute_name")
        .agg(
            F.expr(
                "min(struct(distance, ancestor AS declared_by, -at, attribute_type)) AS winner"
            )
        )
        .select(
            "type_name",
            "attribute_name",
            "winner.attribute_type",
            "winner.declared_by",
            "winner.distance",
        )
    )


def filter_declared_attributes(
    candidates_df: DataFrame, types_df: DataFrame
) -> DataFrame:
    """Keep the ``type_name, attribute_name`` pairs whose type declares or inherits the attribute.

    Traversal starts only from the types in ``candidates_df``, so the rest of the hierarchy is not traversed.
    """
    seeds_df = candidates_df.selectExpr(
        "type_name AS vertex", "type_name AS origin"
    ).distinct()
    ancestors_df = distances(
        types_df.selectExpr("type_name AS src", "explode(super_types) AS dst"),
        seeds_df,
        origins=None,
    )
    declarations_df = types_df.selectExpr(
        "type_name AS vertex", "explode(attributes.attribute_name) AS attribute_name"
    )
    matched_df = skew_join(
        declarations_df,
        candidates_df.select("attribute_name").distinct(),
        ["attribute_name"],
        "left_semi",
    )
    declared_df = skew_join(ancestors_df, matched_df, ["vertex"]).selectExpr(
        "origin AS type_name", "attribute_name"
    )
    return candidates_df.join(
        declared_df.distinct(), ["type_name", "attribute_name"], "left_semi"
    )


def compute_registration_waves(types_df: DataFrame) -> DataFrame:
    """Compute each type's earliest registration wave, or null if it depends on a cycle or an undefined type."""
    edges_df = types_df.selectExpr(
        "explode(super_types) AS src", "type_name AS dst"
    ).filter(~F.col("src").isin(*CATALOG_TYPES))
    # Add a self-loop to each undefined supertype to block all types that depend on it.
    undefined_df = (
        edges_df.select("src")
        .distinct()
        .join(types_df.selectExpr("type_name AS src"), "src", "left_anti")
    )
    waves_df = waves(edges_df.unionByName(undefined_df.selectExpr("src", "src AS dst")))
    return types_df.join(waves_df, F.expr("type_name = vertex"), "left").selectExpr(
        "type_name", "IF(vertex IS NULL, 0, wave) AS wave"
    )

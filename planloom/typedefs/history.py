"""Type definition history. Both functions take the output of ``documents.extract_entity_definitions``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.operators.rows import get_latest_by_key, skew_join
from planloom.operators.timeline import with_previous
from planloom.storage.scratch import saved
from planloom.typedefs.builtin import CATALOG_TYPES
from planloom.typedefs.documents import BUNDLE_ORDER


def find_unresolved_supertypes(definitions_df: DataFrame) -> DataFrame:
    """Find supertypes referenced before any bundle declares them, and report whether they are defined later."""
    named_df = definitions_df.filter("type_name IS NOT NULL").select(
        F.struct(*BUNDLE_ORDER).alias("bundle"), "type_name", "super_types"
    )
    named_df = saved(named_df, "supertypes")
    declared_df = named_df.groupBy(F.col("type_name").alias("super_type")).agg(
        F.min("bundle").alias("declared_in")
    )
    references_df = named_df.selectExpr(
        "bundle", "type_name", "explode(super_types) AS super_type"
    )
    return (
        skew_join(
            references_df.filter(~F.col("super_type").isin(*CATALOG_TYPES)),
            declared_df,
            ["super_type"],
            "left",
        )
        .filter("declared_in IS NULL OR declared_in > bundle")
        .selectExpr(
            "bundle.doc_id",
            "bundle.ordinal",
            "type_name",
            "super_type",
            "IF(declared_in IS NULL, 'unknown', 'defined_later') AS reason",
        )
        .distinct()
    )


def find_attribute_changes(definitions_df: DataFrame) -> DataFrame:
    """Find attributes that were added, removed or retyped since the previous document that defined the type.

    Duplicates resolve to the last definition within a document and the last same-named attribute within a definition.
    """
    named_df = definitions_df.filter("type_name IS NOT NULL").drop("super_types")
    versions_df = get_latest_by_key(
        named_df, ["type_name", "submitted_at", "doc_id"], ["ordinal", "type_idx"]
    )
    changed_df = with_previous(
        versions_df.drop("ordinal", "type_idx"),
        ["type_name"],
        ["submitted_at", "doc_id"],
        ["attributes"],
    ).filter("previous IS NOT NULL AND previous.attributes IS DISTINCT FROM attributes")
    comparison_df = (
        changed_df.selectExpr(
            "type_name",
            "doc_id",
            "stack(2, false, previous.attributes, true, attributes) AS (is_new, listed)",
        )
        .selectExpr(
            "type_name", "doc_id", "is_new", "posexplode(listed) AS (at, attribute)"
        )
        .filter("attribute.attribute_name IS NOT NULL")
        .groupBy("type_name", "doc_id", "attribute.attribute_name")
        .agg(
            F.expr(
                "max(struct(at, attribute.attribute_type)) FILTER (WHERE NOT is_new) AS old"
            ),
            F.expr(
                "max(struct(at, attribute.attribute_type)) FILTER (WHERE is_new) AS new"
            ),
        )
    )
    change_expr = """
        CASE
            WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'removed'
            WHEN old.attribute_type IS DISTINCT FROM new.attribute_type THEN 'retyped'
        END AS change
    """
    return comparison_df.selectExpr(
        "type_name",
        "doc_id",
        "attribute_name",
        change_expr,
        "old.attribute_type AS old_type",
        "new.attribute_type AS new_type",
    ).filter("change IS NOT NULL")

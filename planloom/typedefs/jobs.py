"""Batch jobs for type documents. ``sf_dir`` is the folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from planloom.sources.tables import read_table
from planloom.typedefs import documents, hierarchy, history


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "typedef_docs")


def scan_typedefs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into bundles, preserving their order and raw JSON."""
    return documents.build_bundle_requests(_read_documents(spark, sf_dir)).drop(
        "endpoint"
    )


def typedef_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each team's rejected documents with the rejection reason."""
    return documents.get_rejected_documents(_read_documents(spark, sf_dir))


def typedef_entity_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every entity type definition, with one row per attribute."""
    return documents.extract_entity_attributes(_read_documents(spark, sf_dir))


def typedef_relationship_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every relationship type definition, with one row per end."""
    return documents.extract_relationship_ends(_read_documents(spark, sf_dir))


def typedef_unresolved_supertypes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find types that the catalog would reject because a supertype is not yet registered."""
    return history.find_unresolved_supertypes(
        documents.extract_entity_definitions(_read_documents(spark, sf_dir))
    )


def typedef_attribute_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each type's attribute changes between successive documents."""
    return history.find_attribute_changes(
        documents.extract_entity_definitions(_read_documents(spark, sf_dir))
    )


def typedef_ancestors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each type's direct and transitive supertypes."""
    return hierarchy.find_ancestors(
        hierarchy.get_current_types(_read_documents(spark, sf_dir), details=())
    )


def typedef_effective_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each type's own and inherited attributes, with the type that declares them."""
    return hierarchy.resolve_effective_attributes(
        hierarchy.get_current_types(_read_documents(spark, sf_dir), ["attributes"])
    )


def typedef_registration_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group types into waves in dependency order. Types in the same wave can be registered in parallel."""
    return hierarchy.compute_registration_waves(
        hierarchy.get_current_types(_read_documents(spark, sf_dir), details=())
    )

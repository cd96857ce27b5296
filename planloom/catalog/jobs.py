"""Jobs that process the catalog request queue. ``sf_dir`` is the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from planloom.catalog import checks, contents, recovery, repair
from planloom.plans.captures import read_current_plans
from planloom.sources.batches import split_by_arrival_time
from planloom.sources.tables import read_table
from planloom.storage.folders import get_table_folder
from planloom.typedefs.hierarchy import get_current_types


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "catalog_requests")


def catalog_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the entity posts, in two batches, into a table that mirrors the catalog."""
    mirror = contents.CatalogMirror(spark, get_table_folder(spark, "mirror"))
    for batch in split_by_arrival_time(_read_requests(spark, sf_dir), "queued_at"):
        mirror.merge(batch)
    return mirror.entities.read().drop("queued_at")


def catalog_request_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests that will be rejected because their bodies are invalid."""
    return checks.find_rejected_requests(_read_requests(spark, sf_dir))


def catalog_repair_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair request bodies corrupted by unescaped text so that they can be resent."""
    return repair.repair_requests(_read_requests(spark, sf_dir))


def catalog_dangling_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find references to entities that won't exist in the catalog when the request arrives."""
    return checks.find_dangling_references(_read_requests(spark, sf_dir))


def catalog_type_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every entity post against the current type definitions."""
    types = get_current_types(read_table(spark, sf_dir, "typedef_docs"), ["attributes"])
    return checks.find_type_violations(_read_requests(spark, sf_dir), types)


def catalog_repeated_sends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find entities posted more than once in a run, either as exact duplicates or as overwrites."""
    return checks.find_duplicate_posts(_read_requests(spark, sf_dir))


def catalog_parent_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find processes with multiple parents, which the relationship type forbids."""
    return checks.find_parent_conflicts(_read_requests(spark, sf_dir))


def catalog_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the posted entities with those expected from the current plans."""
    return contents.reconcile(
        read_current_plans(spark, sf_dir, details=()), _read_requests(spark, sf_dir)
    )


def catalog_output_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each posted entity's distance to the nearest output to identify orphaned entities."""
    return contents.compute_output_distances(_read_requests(spark, sf_dir))


def catalog_recover_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct each historical run's plan from its process bodies and flag unrecoverable runs."""
    runs = recovery.recover_plans(
        _read_requests(spark, sf_dir), get_table_folder(spark, "recovered")
    )
    shape_sql = "array_join(transform(nodes, node -> concat(node.kind, ':', node.num_children)), ',') AS shape"
    return runs.selectExpr(
        "run_id", "node_count", "reason IS NULL AS recovered", shape_sql
    )


def approx_catalog_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct entities posted each day and the cumulative catalog size."""
    return contents.estimate_daily_growth(_read_requests(spark, sf_dir))

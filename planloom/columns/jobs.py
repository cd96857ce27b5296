"""Column-level lineage jobs. ``sf_dir`` is the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from planloom.columns import lineage, origins, register
from planloom.plans.captures import current_plans, read_current_plans
from planloom.sources.tables import read_table


def _read_resolved_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_plans(read_table(spark, sf_dir, "resolved_plans"))


def column_origins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each flow's output columns through pass-throughs, renames and unions to their source columns."""
    return origins.find_passthrough_columns(
        read_current_plans(spark, sf_dir, ["columns", "by_name", "source"])
    )


def column_lineage_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each flow's output columns through expressions, joins and upstream flows to their original sources."""
    return lineage.trace_upstream_columns(_read_resolved_plans(spark, sf_dir))


def column_liveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find intermediate table columns that are unused downstream and can be pruned."""
    return lineage.classify_column_usage(_read_resolved_plans(spark, sf_dir))


def column_join_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the table column pairs that flows use as join keys, as candidate keys for the catalog."""
    return lineage.count_join_key_pairs(_read_resolved_plans(spark, sf_dir))


def source_column_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the flows that a change to each registered column would break."""
    plans = read_current_plans(spark, sf_dir, ["columns", "condition", "source"])
    return register.count_column_usage(
        plans, read_table(spark, sf_dir, "source_tables")
    )


def source_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find scans whose columns differ from the registered source schema."""
    plans = read_current_plans(spark, sf_dir, ["columns", "source"])
    return register.detect_schema_drift(
        plans, read_table(spark, sf_dir, "source_tables")
    )

"""Helpers for efficient, reproducible model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.storage.scratch import saved

# A seeded estimator's model depends on the partition count, so it is not derived from the data or cluster size.
PARTITIONS_SETTING = "spark.planloom.trainingPartitions"
DEFAULT_PARTITIONS = "8"


def deduplicate_with_weights(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns`` with their row count as ``weight``.

    Iterative estimators can then scan these instead of all rows. Partitioning and sort order depend only on
    the values, so a seeded estimator produces the same model regardless of the input layout.
    """
    examples = saved(df.groupBy(*columns).agg(F.count("*").alias("weight")), "examples")
    num_partitions = int(
        df.sparkSession.conf.get(PARTITIONS_SETTING, DEFAULT_PARTITIONS)
    )
    return examples.repartition(num_partitions, *columns).sortWithinPartitions(*columns)


def stable(value: Column) -> Column:
    """Round to 9 decimal places to remove floating-point noise that depends on summation order."""
    return F.bround(value, 9)

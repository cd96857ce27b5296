"""Helpers for selecting and joining rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation means each task emits only one row per key, regardless of how many it reads.
    """
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _winner"
    )
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def count_where(df: DataFrame, *conditions: str) -> tuple[int, ...]:
    """Count the rows matching each SQL condition in a single pass."""
    return tuple(
        df.selectExpr(*(f"count_if({condition})" for condition in conditions)).first()
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, ensuring that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That excludes the most common case, a join against an
    aggregate on the same key. Adding a derived join key forces a dedicated shuffle on each side.
    """
    key_hash = F.xxhash64(*keys)
    joined = left.withColumn("_route", key_hash).join(
        right.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    The optimizer inlines a projected expression into every filter that references it, but it can't inline
    through a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def explode_once(
    df: DataFrame, array_col: str, pos_col: str, element_col: str
) -> DataFrame:
    """Replace an expensive array column with one row per element, evaluating the array only once.

    For a plain explode, the optimizer infers a non-empty filter that evaluates the array two more times.
    """
    exploded = df.selectExpr(
        f"* EXCEPT ({array_col})",
        f"posexplode_outer({array_col}) AS ({pos_col}, {element_col})",
    )
    return exploded.filter(f"{pos_col} IS NOT NULL")

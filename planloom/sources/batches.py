"""Split a full-history table into batches to backfill an incremental job."""

from datetime import datetime

from pyspark.sql import DataFrame

from planloom import settings
from planloom.functions.times import to_timestamp_literal


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, cutoff: datetime | None = None
) -> list[DataFrame]:
    """Split into rows before ``cutoff`` (default ``firstLoadEnds``) and the rest. ``arrival_col`` must be non-null."""
    cutoff_sql = to_timestamp_literal(
        cutoff or settings.get_timestamp_setting(df.sparkSession, "firstLoadEnds")
    )
    return [
        df.filter(f"{arrival_col} {operator} {cutoff_sql}") for operator in ("<", ">=")
    ]

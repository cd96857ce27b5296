"""Times that a caller can set in the session, as ``spark.planloom.<name>``."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

DEFAULT_TIMESTAMPS = {
    # Run timestamp for the car report.
    "runAt": datetime(2025, 4, 1),
    # Cutoff between the initial and incremental loads in backfill jobs.
    "firstLoadEnds": datetime(2025, 3, 16),
    # The catalog being migrated contains the types submitted before this cutoff.
    "typesHeldBefore": datetime(2025, 3, 16),
    # Models train only on data available before this cutoff; later data is held out for evaluation.
    "trainBefore": datetime(2025, 3, 22),
}


def get_timestamp_setting(spark: SparkSession, name: str) -> datetime:
    """Return a setting (``now`` or an ISO date or timestamp) as a naive UTC datetime, or its default if unset."""
    raw_value = spark.conf.get(f"spark.planloom.{name}", None)
    if not raw_value:
        return DEFAULT_TIMESTAMPS[name]
    timestamp = (
        datetime.now(UTC) if raw_value == "now" else datetime.fromisoformat(raw_value)
    )
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )

"""Streaming jobs for delivery attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.delivery.sender import ACKNOWLEDGED
from planloom.functions.times import time_bucket_index
from planloom.streaming.upserts import deduplicate_stream

_WINDOW_DURATION = "10 minutes"


def compute_error_rates(
    attempts_df: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Compute each endpoint's rate of unacknowledged attempts over a 1-hour window sliding every 15 minutes."""
    flagged_df = attempts_df.selectExpr(
        "delivery_id", "sent_at", "endpoint", f"NOT {ACKNOWLEDGED} AS is_error"
    )
    return (
        deduplicate_stream(flagged_df, "delivery_id", "sent_at", watermark_delay)
        .groupBy(
            F.window("sent_at", "1 hour", "15 minutes")["start"].alias("window_start"),
            "endpoint",
        )
        .agg(F.expr("count(*) AS attempts"), F.expr("count_if(is_error) AS errors"))
        .selectExpr("*", "errors / attempts AS error_rate")
    )


def count_failures_by_window(
    attempts_df: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Count attempts and failures (server error or no response) per 10-minute tumbling window."""
    flagged_df = attempts_df.selectExpr(
        "delivery_id", "sent_at", "status IS NULL OR status >= 500 AS is_failure"
    )
    return (
        deduplicate_stream(flagged_df, "delivery_id", "sent_at", watermark_delay)
        .groupBy(F.window("sent_at", _WINDOW_DURATION)["start"].alias("slot_start"))
        .agg(F.expr("count(*) AS attempts"), F.expr("count_if(is_failure) AS failures"))
    )


def detect_outages(window_counts_df: DataFrame, min_failures: int = 5) -> DataFrame:
    """Merge consecutive windows with at least ``min_failures`` failures and a failure rate of 50% or more.

    A late attempt can merge two outages or invalidate one, so outages are derived from the stored counts at read
    time. There are only 144 windows per day, regardless of the number of attempts.
    """
    return (
        window_counts_df.filter(
            f"failures >= {min_failures} AND 2 * failures >= attempts"
        )
        .groupBy(F.session_window("slot_start", _WINDOW_DURATION).alias("outage"))
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
        .selectExpr(
            "outage.start AS started_at",
            "outage.end AS ended_at",
            "attempts",
            "failures",
        )
    )


def compute_request_timeliness(
    requests_df: DataFrame, attempts_df: DataFrame, deadline_minutes: int = 10
) -> DataFrame:
    """Flag each request as ``on_time`` if it was acknowledged between its queue time and its deadline.

    A stream-stream join could report a missed deadline only after the watermark passes, and would keep every attempt
    in state. Instead, time is split into buckets as long as the deadline, so a request's interval spans the end of
    its own bucket and the start of the next. The last acknowledgement in its own bucket and the first in the next
    determine the result, regardless of arrival order.
    """
    queued_bucket, sent_bucket = (
        time_bucket_index(name, deadline_minutes) for name in ("queued_at", "sent_at")
    )
    queued_df = requests_df.selectExpr(
        "request_id", f"{queued_bucket} AS slot", "run_id", "domain", "queued_at"
    )
    acknowledged_df = attempts_df.filter(ACKNOWLEDGED).selectExpr(
        "request_id",
        f"stack(2, {sent_bucket}, sent_at, NULL, {sent_bucket} - 1, NULL, sent_at) AS (slot, own, next)",
    )
    on_time_expr = f"max(own) >= max(queued_at) OR min(next) <= max(queued_at) + INTERVAL {deadline_minutes} MINUTES"
    return (
        queued_df.unionByName(acknowledged_df, allowMissingColumns=True)
        .groupBy("request_id", "slot")
        .agg(
            *(F.max(name).alias(name) for name in ("run_id", "domain", "queued_at")),
            F.expr(f"({on_time_expr}) IS TRUE AS on_time"),
        )
        .filter("queued_at IS NOT NULL")
        .drop("slot")
    )

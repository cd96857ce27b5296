"""Streaming jobs, backfilled from the input tables in ``sf_dir``. Each job returns its final table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from planloom.lineage.style import CLASSIC
from planloom.plans.captures import NODE_DETAIL_FIELDS, select_node_details
from planloom.sources.tables import read_table
from planloom.storage.folders import work_folder
from planloom.streaming import captures, deliveries
from planloom.streaming.relationships import RelationshipTracker
from planloom.streaming.replay import StreamReplay
from planloom.streaming.upserts import StreamTable


def _stream_captures(
    replay: StreamReplay, sf_dir: str, details: Sequence[str] = NODE_DETAIL_FIELDS
) -> DataFrame:
    return replay.stream(
        select_node_details(read_table(replay.spark, sf_dir, "plan_captures"), details),
        "received_at",
    )


def _stream_attempts(replay: StreamReplay, sf_dir: str) -> DataFrame:
    attempts_df = read_table(replay.spark, sf_dir, "delivery_log")
    return replay.stream(
        attempts_df.select(
            "delivery_id", "request_id", "endpoint", "sent_at", "status"
        ),
        "sent_at",
    )


def _materialize_aggregate(
    replay: StreamReplay, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    table = StreamTable(aggregate_df, work_folder(replay.spark, "stream"), keys)
    replay.run(table.writer)
    return table.read()


def stream_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep each domain's catalog requests in sync with its latest plan as captures arrive."""
    replay = StreamReplay(spark)
    export = captures.ContinuousExport(
        _stream_captures(replay, sf_dir), work_folder(spark, "stream"), CLASSIC
    )
    replay.run(export.writer)
    return export.read().select("domain", "phase", "request_key", "capture_id")


def stream_new_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each domain's distinct plans, so that only new ones need review."""
    replay = StreamReplay(spark)
    plans_df = captures.aggregate_distinct_plans(_stream_captures(replay, sf_dir))
    return _materialize_aggregate(replay, plans_df, ["domain", "plan"]).drop("plan")


def stream_capture_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the hourly volume, validity and timeliness of the capture feed."""
    replay = StreamReplay(spark)
    return _materialize_aggregate(
        replay,
        captures.aggregate_hourly_health(_stream_captures(replay, sf_dir, details=())),
        ["window_start"],
    )


def stream_catalog_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track which posted relationships have both end entities posted, and when they became linked."""
    replay = StreamReplay(spark)
    requests_df = read_table(spark, sf_dir, "catalog_requests").select(
        "endpoint", "queued_at", "body"
    )
    tracker = RelationshipTracker(
        replay.stream(requests_df, "queued_at"), work_folder(spark, "stream")
    )
    replay.run(tracker.writer)
    return tracker.read()


def stream_delivery_error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each endpoint's error rate over a 1-hour sliding window."""
    replay = StreamReplay(spark)
    return _materialize_aggregate(
        replay,
        deliveries.compute_error_rates(_stream_attempts(replay, sf_dir)),
        ["window_start", "endpoint"],
    )


def stream_delivery_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the periods in which the catalog was down."""
    replay = StreamReplay(spark)
    window_counts_df = deliveries.count_failures_by_window(
        _stream_attempts(replay, sf_dir)
    )
    return deliveries.detect_outages(
        _materialize_aggregate(replay, window_counts_df, ["slot_start"])
    )


def stream_unacknowledged_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report requests that were not acknowledged by the catalog within 10 minutes of being queued."""
    replay = StreamReplay(spark)
    requests_df = read_table(spark, sf_dir, "catalog_requests").select(
        "request_id", "run_id", "domain", "queued_at"
    )
    timeliness_df = deliveries.compute_request_timeliness(
        replay.stream(requests_df, "queued_at"), _stream_attempts(replay, sf_dir)
    )
    return (
        _materialize_aggregate(replay, timeliness_df, ["request_id"])
        .filter("NOT on_time")
        .drop("on_time")
    )

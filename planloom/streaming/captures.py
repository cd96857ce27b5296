"""Streaming jobs for captured plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.lineage.export import build_requests_or_placeholder
from planloom.lineage.style import LOSSLESS, Style
from planloom.plans.captures import filter_newer_plans, with_reject_reason
from planloom.plans.history import compute_plan_fingerprints
from planloom.plans.ingest import Quarantine, get_latest_batch_plans
from planloom.session import run_concurrently
from planloom.storage.scratch import cached
from planloom.storage.tables import KeyedTable
from planloom.streaming.upserts import foreach_batch_writer, deduplicate_stream


def aggregate_hourly_health(
    captures_df: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Count total, invalid and late (by over an hour) captures per hour of capture time."""
    flagged_df = with_reject_reason(captures_df).selectExpr(
        "capture_id",
        "captured_at",
        "reason IS NOT NULL AS is_invalid",
        "received_at > captured_at + INTERVAL 1 HOUR AS is_late",
    )
    return (
        deduplicate_stream(flagged_df, "capture_id", "captured_at", watermark_delay)
        .groupBy(F.window("captured_at", "1 hour")["start"].alias("window_start"))
        .agg(
            F.expr("count(*) AS captures"),
            F.expr("count_if(is_invalid) AS invalid"),
            F.expr("count_if(is_late) AS late"),
        )
    )


def aggregate_distinct_plans(
    captures_df: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Return the first and last capture times and the capture count per domain and ``plan`` fingerprint."""
    return (
        deduplicate_stream(
            compute_plan_fingerprints(captures_df),
            "capture_id",
            "captured_at",
            watermark_delay,
        )
        .groupBy("domain", "plan")
        .agg(
            F.expr(
                "min(struct(captured_at, capture_id)).capture_id AS first_capture_id"
            ),
            F.expr("min(captured_at) AS first_seen_at"),
            F.expr("max(captured_at) AS last_seen_at"),
            F.expr("count(*) AS captures"),
        )
    )


class ContinuousExport:
    """Maintains a table of catalog requests for each domain's latest plan.

    The table is keyed by domain, so a newer plan replaces all of the domain's requests atomically. Micro-batches never
    read it, only a narrow table of each domain's last exported capture. Invalid captures go to ``<path>/quarantine``.
    """

    _CAPTURE = "domain string, captured_at timestamp_ntz, capture_id bigint"
    _SCHEMA = f"{_CAPTURE}, seq int, phase int, endpoint string, request_key string, body string"

    def __init__(self, captures_df: DataFrame, path: str, style: Style = LOSSLESS):
        self._style = style
        self._table = KeyedTable(
            captures_df.sparkSession, f"{path}/requests", self._SCHEMA, ["domain"]
        )
        self._exported = KeyedTable(
            captures_df.sparkSession, f"{path}/exported", self._CAPTURE, ["domain"]
        )
        self.quarantine = Quarantine(captures_df.sparkSession, f"{path}/quarantine")
        self.writer = foreach_batch_writer(captures_df, path, self.merge)

    def merge(self, captures_df: DataFrame) -> None:
        """Merge a micro-batch. Domains are marked as exported last, so a partially failed batch is retried in full."""
        with cached(captures_df) as batch_df:
            newer_plans_df = filter_newer_plans(
                get_latest_batch_plans(batch_df),
                self._exported.read(matching=batch_df.select("domain")),
            )
            _, written_df = run_concurrently(
                batch_df.sparkSession,
                lambda: self.quarantine.take_from(batch_df),
                lambda: self._table.upsert(
                    build_requests_or_placeholder(newer_plans_df, self._style)
                ),
            )
        self._exported.upsert(written_df.filter("seq IS NULL OR seq = 0"))

    def read(self) -> DataFrame:
        """Return one row per request, with its source capture."""
        return self._table.read().filter("seq IS NOT NULL")

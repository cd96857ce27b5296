"""Reports on the delivery log, which has one row per request attempt. Duplicate rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.delivery.sender import ACKNOWLEDGED, RETRYABLE
from planloom.functions.strict_json import ROOT, get_json_string, with_json
from planloom.functions.times import seconds_between
from planloom.lineage.export import Phase
from planloom.operators.rows import skew_join
from planloom.operators.timeline import asof_join


def summarize_statuses(attempts: DataFrame) -> DataFrame:
    """Return counts and the latest response per phase and status. Status 0 means no response."""
    grouped = attempts.groupBy("phase", F.expr("coalesce(status, 0) AS status"))
    counts = grouped.agg(
        F.expr("count(DISTINCT delivery_id) AS attempts"),
        F.expr("count(DISTINCT request_id) AS requests"),
        F.expr("count(DISTINCT domain) AS domains"),
    )
    # Aggregate separately from the distinct counts so that each task shuffles only one response per group.
    latest = grouped.agg(F.expr("max(struct(sent_at, delivery_id, response)) AS last"))
    return counts.join(latest, ["phase", "status"]).selectExpr(
        *counts.columns,
        "last.sent_at AS last_sent_at",
        "last.response AS last_response",
    )


def build_run_report(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count acknowledged, failed and unsent requests per run, and report the phase to resume from."""
    outcomes = (
        requests.select("request_id", "run_id", "phase")
        .unionByName(
            attempts.selectExpr("request_id", "sent_at", f"{ACKNOWLEDGED} AS done"),
            allowMissingColumns=True,
        )
        .groupBy("request_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("run_id", "phase", "sent_at", "done")
            )
        )
        .filter("run_id IS NOT NULL")
    )
    state_expr = """
        CASE
            WHEN count(done) = 0 THEN 'not_started'
            WHEN count(done) < count(*) THEN 'stopped'
            WHEN NOT every(done) THEN 'failed'
            ELSE 'complete'
        END
    """
    return outcomes.groupBy("run_id").agg(
        F.expr("count_if(done) AS acknowledged"),
        F.expr("count_if(NOT done) AS failed"),
        F.expr("count_if(done IS NULL) AS unsent"),
        F.expr(f"{state_expr} AS state"),
        F.expr("min(phase) FILTER (WHERE done IS NOT TRUE) AS resume_phase"),
        F.expr("max(sent_at) AS last_sent_at"),
    )


def find_dead_letters(attempts: DataFrame) -> DataFrame:
    """Return requests that were attempted but never acknowledged, with the result of the latest attempt."""
    acknowledged = attempts.filter(ACKNOWLEDGED).select("request_id").distinct()
    failed_attempts = attempts.filter(f"NOT {ACKNOWLEDGED}")
    dead_letters = (
        skew_join(failed_attempts, acknowledged, ["request_id"], "left_anti")
        .groupBy("request_id")
        .agg(
            F.expr("count(DISTINCT delivery_id) AS attempts"),
            F.expr(
                "max(struct(sent_at, delivery_id, domain, status, response)) AS last"
            ),
        )
        .select("request_id", "attempts", "last.*")
    )
    return with_json(dead_letters, "response").select(
        "request_id",
        "domain",
        "attempts",
        F.col("sent_at").alias("last_sent_at"),
        F.col("status").alias("last_status"),
        get_json_string("json", f"{ROOT}.errorCode").alias("error_code"),
        F.expr(f"{RETRYABLE} AS retryable"),
    )


def find_phase_violations(attempts: DataFrame) -> DataFrame:
    """Return attempts sent before ``barrier_at``, the time when all earlier phases of their run had finished."""
    phases = attempts.groupBy("run_id", "phase").agg(
        F.expr("min(sent_at) AS began_at"),
        F.expr(
            "max(sent_at + coalesce(latency_ms, 0) * INTERVAL 1 MILLISECOND) AS ended_at"
        ),
    )
    window = "PARTITION BY run_id ORDER BY phase ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    violations = phases.selectExpr(
        "*", f"max(ended_at) OVER ({window}) AS barrier_at"
    ).filter("began_at < barrier_at")
    return (
        skew_join(attempts, violations, ["run_id", "phase"])
        .filter("sent_at < barrier_at")
        .select("delivery_id", "run_id", "phase", "sent_at", "barrier_at")
        .distinct()
    )


def compute_catalog_lag(captures: DataFrame, attempts: DataFrame) -> DataFrame:
    """Match each capture to the next successful delivery of its domain's flow, and compute the lag in seconds."""
    runs = (
        captures.filter("domain IS NOT NULL")
        .select("capture_id", "domain", "captured_at")
        .distinct()
    )
    accepted = attempts.filter(
        f"domain IS NOT NULL AND phase = {Phase.FLOW} AND status BETWEEN 200 AND 299"
    )
    accepted = accepted.groupBy("domain", "sent_at").agg(
        F.min("delivery_id").alias("delivery_id")
    )
    matched = asof_join(
        runs,
        accepted,
        ["domain"],
        "captured_at",
        ["sent_at", "delivery_id"],
        "first_from",
    )
    return matched.selectExpr(
        "capture_id",
        "domain",
        "event.delivery_id",
        f"{seconds_between('captured_at', 'event.sent_at')} AS lag_seconds",
    )


def estimate_latency_percentiles(
    attempts: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per day and endpoint. The relative rank error is at most ``1 / accuracy``."""
    timed_attempts = attempts.filter("latency_ms IS NOT NULL")
    return (
        timed_attempts.selectExpr(
            "delivery_id", "date(sent_at) AS day", "endpoint", "latency_ms"
        )
        .distinct()
        .groupBy("day", "endpoint")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(
                f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {accuracy}) AS p"
            ),
        )
        .selectExpr(
            "day", "endpoint", "attempts", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99"
        )
    )

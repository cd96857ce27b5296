"""Trace confirmed incidents to the downstream runs they affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.flows.tables import resolve_run_inputs, extract_runs
from planloom.operators.paths import distances
from planloom.operators.rows import get_latest_by_key
from planloom.operators.timeline import RunningAggregate, with_previous, with_running
from planloom.plans.captures import CAPTURE_ORDER
from planloom.plans.history import compute_plan_fingerprints

# Adding this offset makes IDs positive and fixed-width, so their string order matches their numeric order.
_ID_OFFSET = f"{10**20 + 2**63}BD"


def find_faulty_runs(captures: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``capture_id, incident_capture_id`` for runs of each plan version whose first capture was an incident."""
    incidents = reviews.filter("incident").select("capture_id", "incident").distinct()
    runs = (
        compute_plan_fingerprints(captures)
        .distinct()
        .join(incidents, "capture_id", "left")
    )
    version_start_expr = f"IF(plan <=> previous.plan, NULL, struct({', '.join(CAPTURE_ORDER)}, incident))"
    flagged = with_previous(runs, ["domain"], CAPTURE_ORDER, ["plan"])
    flagged = flagged.selectExpr(
        "domain", *CAPTURE_ORDER, f"{version_start_expr} AS own_start"
    )
    versioned = with_running(
        flagged,
        ["domain"],
        CAPTURE_ORDER,
        {"earlier_start": RunningAggregate("max", "own_start")},
    )
    versioned = versioned.selectExpr(
        "capture_id", "coalesce(own_start, earlier_start) AS start"
    )
    return versioned.filter("start.incident").selectExpr(
        "capture_id", "start.capture_id AS incident_capture_id"
    )


def find_tainted_runs(captures: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return faulty runs and their direct and transitive consumers, each with the nearest incident.

    A run reads the most recent prior write of a table, so readers after a clean overwrite are not tainted.
    ``needs_rerun`` is true if the run's target has not been overwritten since.
    """
    runs = extract_runs(captures)
    reads = resolve_run_inputs(runs).filter("writer_capture_id IS NOT NULL")
    edges = reads.selectExpr(
        "string(writer_capture_id) AS src", "string(capture_id) AS dst"
    )
    seeds = find_faulty_runs(captures, reviews).selectExpr(
        "string(capture_id) AS vertex",
        f"string(incident_capture_id + {_ID_OFFSET}) AS origin",
    )
    tainted = distances(edges, seeds).selectExpr(
        "bigint(vertex) AS capture_id",
        "distance AS hops",
        f"bigint(CAST(origin AS decimal(21)) - {_ID_OFFSET}) AS incident_capture_id",
    )
    latest_writes = get_latest_by_key(
        runs.filter("target IS NOT NULL").select("target", *CAPTURE_ORDER),
        ["target"],
        CAPTURE_ORDER,
    )
    return (
        runs.join(tainted, "capture_id")
        .join(
            latest_writes.select("capture_id", F.lit(True).alias("is_last")),
            "capture_id",
            "left",
        )
        .selectExpr(
            "capture_id",
            "domain",
            "target",
            "hops",
            "incident_capture_id",
            "is_last IS TRUE AS needs_rerun",
        )
    )

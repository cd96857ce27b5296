"""Build and export the catalog requests for each plan in dependency order."""

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.lineage import payloads
from planloom.lineage.steps import with_all_steps
from planloom.lineage.style import LOSSLESS, Style
from planloom.plans.captures import current_plans
from planloom.plans.ingest import write_rejected_captures
from planloom.plans.nodes import get_plan_level_columns
from planloom.session import run_concurrently
from planloom.storage.tables import replace_table_if_changed

# Cap the file size: gzip is not splittable, so each file is read by a single task.
_REQUESTS_PER_FILE = 200_000


class Phase(IntEnum):
    """Export phase. Payloads only reference earlier phases, so requests within a phase can be sent in any order."""

    TYPES = 0
    DATASETS = 1
    PROCESSES = 2
    FLOW = 3
    RELATIONSHIPS = 4

    @property
    def endpoint(self) -> str:
        return {Phase.TYPES: "types/typedefs", Phase.RELATIONSHIPS: "relationship"}.get(
            self, "entity"
        )


def _request_sequence_sql(style: Style) -> str:
    """Return SQL that builds a plan's ordered requests from ``steps``, each with a phase and a step.

    The first two entries are placeholders for the flow's output and input datasets. Only the flow payload needs
    multiple steps, so it is rendered here; the others are rendered after the explode, where codegen applies.
    """

    def request_sql(
        phase: Phase, step: str = "steps[0]", body: str = "string(NULL)"
    ) -> str:
        return f"struct({phase} AS phase, {step} AS step, {body} AS flow_body)"

    def owner_requests_sql(phase: Phase, entity: str) -> str:
        return f"transform(filter(steps, step -> step.place.owns_{entity}), step -> {request_sql(phase, 'step')})"

    return f"""
        CASE WHEN size(steps) > 0 THEN concat(
            array_repeat({request_sql(Phase.DATASETS)}, 2),
            {owner_requests_sql(Phase.DATASETS, "link")},
            {owner_requests_sql(Phase.PROCESSES, "process")},
            array({request_sql(Phase.FLOW, body=payloads.flow_body(style))}),
            {owner_requests_sql(Phase.RELATIONSHIPS, "relationship")}
        ) END
    """


def _phase_case_sql(dataset: str, process: str, flow: str, relationship: str) -> str:
    return f"""
        CASE phase
            WHEN {Phase.DATASETS} THEN {dataset}
            WHEN {Phase.PROCESSES} THEN {process}
            WHEN {Phase.FLOW} THEN {flow}
            WHEN {Phase.RELATIONSHIPS} THEN {relationship}
        END
    """


def build_requests_or_placeholder(
    plans: DataFrame, style: Style = LOSSLESS
) -> DataFrame:
    """Explode valid plans into requests, passing plan-level columns through.

    A plan with no requests yields one row with null request columns.
    """
    plan_columns = get_plan_level_columns(plans)
    dataset_key = f"IF(seq = 1, {style.flow_input}, {style.output_name})"
    relationship_key = f"concat({style.parent_name}, '>', {style.process_name})"
    endpoint = _phase_case_sql(
        *(f"'{phase.endpoint}'" for phase in Phase if phase > Phase.TYPES)
    )
    request_key = _phase_case_sql(
        dataset_key, style.process_name, style.flow_name, relationship_key
    )
    body = _phase_case_sql(
        payloads.dataset_body_sql(style, "request_key"),
        payloads.process_body_sql(style),
        "flow_body",
        payloads.relationship_body_sql(style),
    )
    return (
        with_all_steps(plans, style)
        .selectExpr(*plan_columns, "filter(steps, step -> step.place.kept) AS steps")
        .selectExpr(
            *plan_columns,
            f"posexplode_outer({_request_sequence_sql(style)}) AS (seq, item)",
        )
        .selectExpr(*plan_columns, "seq", "item.*")
        .selectExpr("*", f"{request_key} AS request_key")
        .selectExpr(
            *plan_columns,
            "seq",
            "phase",
            f"{endpoint} AS endpoint",
            "request_key",
            f"{body} AS body",
        )
    )


def build_plan_requests(plans: DataFrame, style: Style = LOSSLESS) -> DataFrame:
    """Return ``domain, seq, phase, endpoint, request_key, body`` for current plans, without a shuffle."""
    return build_requests_or_placeholder(plans.select("domain", "nodes"), style).filter(
        "seq IS NOT NULL"
    )


def build_incremental_requests(
    published: DataFrame, incoming: DataFrame, style: Style = LOSSLESS
) -> DataFrame:
    """Return the requests that update a catalog from the ``published`` plans to the ``incoming`` plans.

    Both inputs must be current plans. ``action`` is create or update, with the payload to send, or delete for
    anything missing from the new plan. Most runs have an unchanged plan, and these are skipped before rendering.
    """
    existing = published.selectExpr(
        "domain", "captured_at AS held_at", "capture_id AS held_id", "nodes AS held"
    )
    changed_plans = incoming.join(existing, "domain", "left").filter(
        "held IS NULL OR (nodes <> held AND (captured_at, capture_id) > (held_at, held_id))"
    )
    plan_versions = changed_plans.selectExpr(
        "domain", "stack(2, false, held, true, nodes) AS (is_new, nodes)"
    )
    diff = (
        build_requests_or_placeholder(plan_versions.filter("nodes IS NOT NULL"), style)
        .groupBy("domain", "phase", "endpoint", "request_key")
        .agg(
            F.expr("max(body) FILTER (WHERE NOT is_new) AS before"),
            F.expr("max(body) FILTER (WHERE is_new) AS body"),
        )
        .filter("body IS DISTINCT FROM before")
    )
    action = "CASE WHEN before IS NULL THEN 'create' WHEN body IS NULL THEN 'delete' ELSE 'update' END"
    return diff.selectExpr(
        "domain", "phase", "endpoint", "request_key", f"{action} AS action", "body"
    )


def export_files(
    captures: DataFrame, path: str, style: Style = LOSSLESS, compression: str = "gzip"
) -> DataFrame:
    """Write the requests for all current plans as JSON files partitioned by phase, and read them back.

    Overwrites ``<path>/requests``, skipping the write if nothing changed. Invalid captures are listed in
    ``<path>/rejects``. Payloads are highly repetitive, so the files are compressed unless ``compression``
    is ``none``.
    """
    options = {"compression": compression, "maxRecordsPerFile": str(_REQUESTS_PER_FILE)}
    requests = build_plan_requests(current_plans(captures), style)
    _, exported_requests = run_concurrently(
        captures.sparkSession,
        lambda: write_rejected_captures(captures, f"{path}/rejects"),
        lambda: replace_table_if_changed(
            requests, f"{path}/requests", "json", ["phase"], **options
        ),
    )
    return exported_requests

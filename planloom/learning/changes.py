"""Anomaly detection for plan changes, based on each flow's history.

Each change is classified into one or more change types. Every flow has its own rate per type, estimated only from
its earlier captures and smoothed towards the global rate while its history is short. A change's ``surprise`` is
its information content under those rates, in bits. A flow whose date literal changes on every run is never
flagged for that, but one that drops a filter it has had for months is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.functions.sql_text import mask_literals
from planloom.functions.strict_json import fingerprint
from planloom.learning.training import stable
from planloom.operators.rows import count_where
from planloom.operators.timeline import RunningAggregate, with_previous, with_running
from planloom.plans.captures import CAPTURE_ORDER, get_valid_captures
from planloom.storage.scratch import saved

# SQL predicate for each change type, comparing a capture's summary with the previous capture's.
CHANGE_CONDITIONS = {
    "filter_removed": "filters < previous.filters",
    "filter_added": "filters > previous.filters",
    "filter_rewritten": "filters = previous.filters AND conditions <> previous.conditions",
    "source_removed": "size(array_except(previous.sources, sources)) > 0",
    "source_added": "size(array_except(sources, previous.sources)) > 0",
    "target_changed": "(target <> previous.target) IS TRUE",
    "union_changed": "unions <> previous.unions",
    "columns_changed": "columns <> previous.columns",
}
MINOR_EDIT = "minor_edit"

# Change types that can silently add unwanted rows or drop expected ones.
RISKY_CHANGES = ("filter_removed", "source_removed", "target_changed")


def _summarize_captures(captures: DataFrame) -> DataFrame:
    """Summarize each valid capture as counts and hashes. Literals are masked so that changing one is a minor edit."""
    conditions = F.expr("filter(nodes, node -> node.kind = 'Filter').condition")
    columns = F.array_join(F.flatten(F.array_compact("nodes.columns")), ",")
    summaries = get_valid_captures(captures).select(
        "domain",
        *CAPTURE_ORDER,
        "target",
        fingerprint(F.col("nodes")).alias("plan"),
        F.size(conditions).alias("filters"),
        F.xxhash64(F.sort_array(F.transform(conditions, mask_literals))).alias(
            "conditions"
        ),
        F.xxhash64(mask_literals(columns)).alias("columns"),
        F.expr("xxhash64(filter(nodes, node -> node.kind = 'Union')) AS unions"),
        F.expr(
            "transform(array_distinct(array_compact(nodes.source)), name -> xxhash64(name)) AS sources"
        ),
    )
    return summaries.distinct()


def detect_unusual_changes(
    captures: DataFrame, prior_weight: int = 10, threshold_bits: float = 8.0
) -> DataFrame:
    """Return each capture that differs from the previous one, with its ``changes``, ``surprise`` and ``unusual`` flag.

    The global rates act as a prior worth ``prior_weight`` of a flow's own captures. A change is flagged when it scores
    at least ``threshold_bits``, or half of that if it is risky. Minor edits, such as a new literal, are never flagged.
    """
    summaries = _summarize_captures(captures)
    lag_cols = [
        name for name in summaries.columns if name not in ("domain", *CAPTURE_ORDER)
    ]
    diffs = with_previous(summaries, ["domain"], CAPTURE_ORDER, lag_cols).filter(
        "previous IS NOT NULL"
    )
    diffs = diffs.selectExpr(
        "domain",
        *CAPTURE_ORDER,
        "previous.capture_id AS previous_capture_id",
        *(
            f"{predicate} AS {change_type}"
            for change_type, predicate in CHANGE_CONDITIONS.items()
        ),
        f"plan <> previous.plan AND NOT ({' OR '.join(CHANGE_CONDITIONS.values())}) AS {MINOR_EDIT}",
    )
    change_types = [*CHANGE_CONDITIONS, MINOR_EDIT]
    diffs = saved(diffs, "changes")
    total, *counts = count_where(diffs, "true", *change_types)
    global_rates = {
        change_type: (count + 1) / (total + 2)
        for change_type, count in zip(change_types, counts)
    }

    running_counts = {
        f"past_{change_type}": RunningAggregate("sum", f"int({change_type})")
        for change_type in change_types
    } | {"past": RunningAggregate("sum", "1")}
    surprise_terms = (
        f"IF({change_type}, -log2((past_{change_type} + {prior_weight * global_rates[change_type]}D) / (past + {prior_weight})), 0)"
        for change_type in change_types
    )
    change_labels_sql = ", ".join(
        f"IF({change_type}, '{change_type}', NULL)" for change_type in change_types
    )
    return (
        with_running(diffs, ["domain"], CAPTURE_ORDER, running_counts)
        .filter(" OR ".join(change_types))
        .withColumn("surprise", stable(F.expr(" + ".join(surprise_terms))))
        .selectExpr(
            "capture_id",
            "domain",
            "captured_at",
            "previous_capture_id",
            f"concat_ws(',', {change_labels_sql}) AS changes",
            "surprise",
            f"surprise >= {threshold_bits} / IF({' OR '.join(RISKY_CHANGES)}, 2, 1) AND NOT {MINOR_EDIT} AS unusual",
        )
    )

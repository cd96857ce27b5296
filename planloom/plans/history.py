"""Reports over the full capture history, mainly on how each domain's plan changes.

Only plan fingerprints are carried through the sort. Nodes are joined back afterwards, and only for captures
where the plan changed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.functions.strict_json import fingerprint
from planloom.functions.times import to_timestamp_literal
from planloom.operators.rows import explode_once, skew_join
from planloom.operators.timeline import RunningAggregate, with_previous, with_running
from planloom.plans.captures import (
    CAPTURE_ORDER,
    NODE_DETAIL_FIELDS,
    get_valid_captures,
)
from planloom.plans.nodes import explode_nodes_with_positions
from planloom.storage.scratch import saved


def compute_plan_fingerprints(captures: DataFrame) -> DataFrame:
    """Return ``domain, captured_at, capture_id, plan`` per valid capture, where ``plan`` is a digest of its nodes."""
    plan_fingerprint = fingerprint(F.col("nodes")).alias("plan")
    return get_valid_captures(captures).select(
        "domain", *CAPTURE_ORDER, plan_fingerprint
    )


def _with_nodes(df: DataFrame, captures: DataFrame, capture_id_col: str) -> DataFrame:
    """Join capture nodes to ``df`` on ``capture_id_col``. Duplicate captures each produce a row."""
    return skew_join(
        captures.selectExpr(f"capture_id AS {capture_id_col}", "nodes"),
        df,
        [capture_id_col],
    )


def diff_captures(captures: DataFrame) -> DataFrame:
    """Return the nodes added, removed or edited since each capture's predecessor, matched by kind and label."""
    lagged = with_previous(
        compute_plan_fingerprints(captures).distinct(),
        ["domain"],
        CAPTURE_ORDER,
        ["plan"],
    )
    diff_sides = lagged.filter("plan <> previous.plan").selectExpr(
        "capture_id",
        "domain",
        "previous.capture_id AS previous_capture_id",
        "explode(array(capture_id, previous.capture_id)) AS side",
    )
    nodes = explode_nodes_with_positions(
        _with_nodes(diff_sides, captures, "side")
    ).withColumns(
        {
            "label": F.col("unique_label"),
            "content": fingerprint(F.struct("num_children", *NODE_DETAIL_FIELDS)),
        }
    )
    change_expr = """
        CASE
            WHEN min(side) = max(side) THEN IF(max(side) = capture_id, 'added', 'removed')
            WHEN min(content) <> max(content) THEN 'edited'
        END AS change
    """
    grouped_nodes = nodes.groupBy(
        "capture_id", "kind", "label", "domain", "previous_capture_id"
    )
    return grouped_nodes.agg(F.expr(change_expr)).filter("change IS NOT NULL")


def build_plan_versions(captures: DataFrame) -> DataFrame:
    """Return one row per run of consecutive identical plans in a domain, with its nodes and validity period (SCD2)."""
    sequenced = with_running(
        compute_plan_fingerprints(captures).distinct(),
        ["domain"],
        CAPTURE_ORDER,
        {
            "previous": RunningAggregate(
                "max", "struct(captured_at, capture_id, plan)"
            ),
            "captures_after": RunningAggregate("sum", "1", over="later"),
        },
    )
    version_starts = saved(
        sequenced.filter("plan IS DISTINCT FROM previous.plan").drop(
            "plan", "previous"
        ),
        "versions",
    )
    versions = with_running(
        version_starts,
        ["domain"],
        CAPTURE_ORDER,
        {
            "versions_before": RunningAggregate("sum", "1"),
            "next": RunningAggregate(
                "min", "struct(captured_at, capture_id, captures_after)", over="later"
            ),
        },
    ).selectExpr(
        "domain",
        "int(versions_before + 1) AS version",
        "capture_id AS first_capture_id",
        "captured_at AS valid_from",
        "next.captured_at AS valid_to",
        "captures_after - coalesce(next.captures_after, -1) AS captures",
    )
    versions_with_nodes = _with_nodes(versions, captures, "first_capture_id").select(
        *versions.columns, "nodes"
    )
    return versions_with_nodes.dropDuplicates(["first_capture_id"])


def get_plans_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``build_plan_versions`` rows valid at ``as_of``, usable as input to any ``lineage`` function."""
    as_of_literal = to_timestamp_literal(as_of)
    return versions.filter(
        f"valid_from <= {as_of_literal} AND (valid_to IS NULL OR valid_to > {as_of_literal})"
    )


def find_frequent_conditions(
    captures: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return exact counts for conditions that account for at least ``1 / inverse_support`` of all executed filters.

    Conditions are counted by digest. At most ``inverse_support`` can be frequent, and only their text is joined back.
    """
    conditions_expr = "array_compact(filter(nodes, node -> node.kind = 'Filter').condition) AS conditions"
    conditions = get_valid_captures(captures, ["condition"]).selectExpr(
        "capture_id", conditions_expr
    )
    digests = conditions.selectExpr(
        "capture_id", "transform(conditions, text -> unhex(md5(text))) AS digests"
    ).distinct()
    counts = (
        explode_once(digests, "digests", "at", "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("occurrences"))
    )
    is_frequent = (
        F.col("occurrences") * inverse_support
        >= counts.select(F.sum("occurrences")).scalar()
    )
    texts = explode_once(conditions, "conditions", "at", "condition").withColumn(
        "digest", F.unhex(F.md5("condition"))
    )
    frequent = skew_join(
        texts, saved(counts.filter(is_frequent), "frequent"), ["digest"]
    )
    return frequent.select("condition", "occurrences").distinct()

"""Validate captures and select the current plan for each domain.

A capture lists its plan's nodes in pre-order, each with its child count. The domain is the caller-defined
name of the data flow that the plan belongs to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.operators.rows import get_latest_by_key
from planloom.sources.tables import NODE_SCHEMA, read_table
from planloom.storage.folders import Folder
from planloom.storage.tables import KeyedTable

# Node kinds that have a dedicated type in the catalog.
SUPPORTED_KINDS = ("Project", "Filter", "Union", "LocalRelation", "LogicalRelation")
RELATION_KINDS = ("LocalRelation", "LogicalRelation")

NODE_DETAIL_FIELDS = ("columns", "condition", "by_name", "allow_missing", "source")
CAPTURE_ORDER = ("captured_at", "capture_id")
PLAN_STORE_CONF_KEY = "spark.planloom.planStore.dir"

# Each node fills one open slot in the tree and opens one per child. A valid tree ends with no open slots.
_REJECT_REASON_SQL = """
    CASE
        WHEN domain IS NULL THEN 'null_domain'
        WHEN nodes.kind IS NULL OR size(nodes.kind) = 0 THEN 'no_nodes'
        WHEN exists(nodes.kind, kind -> kind IS NULL)
            OR exists(nodes.num_children, children -> children IS NULL OR children < 0) THEN 'bad_node'
        ELSE aggregate(
            nodes.num_children,
            1L,
            (places, children) -> IF(places > 0, places - 1 + children, -1L),
            places -> CASE WHEN places < 0 THEN 'extra_nodes' WHEN places > 0 THEN 'missing_nodes' END
        )
    END
"""


def with_reject_reason(captures: DataFrame) -> DataFrame:
    """Add ``reason``: why the capture failed validation, or null if it is valid."""
    return captures.withColumn("reason", F.expr(_REJECT_REASON_SQL))


def get_rejected_captures(captures: DataFrame) -> DataFrame:
    """Return one ``capture_id, domain, reason`` row per invalid capture."""
    return (
        with_reject_reason(captures)
        .filter("reason IS NOT NULL")
        .select("capture_id", "domain", "reason")
        .distinct()
    )


def select_node_details(captures: DataFrame, details: Sequence[str]) -> DataFrame:
    """Prune each node to its kind, its child count and the fields in ``details``.

    SQL text accounts for nearly all of a plan's size. Fields that aren't requested are never read from the files.
    """
    if set(details) == set(NODE_DETAIL_FIELDS):
        return captures
    fields = ", ".join(f"nodes.{name}" for name in ("kind", "num_children", *details))
    return captures.withColumn("nodes", F.expr(f"arrays_zip({fields})"))


def get_valid_captures(
    captures: DataFrame, details: Sequence[str] = NODE_DETAIL_FIELDS
) -> DataFrame:
    """Return the valid captures, including duplicates, with the requested node ``details``."""
    return select_node_details(
        captures.filter(f"{_REJECT_REASON_SQL} IS NULL"), details
    )


def current_plans(
    captures: DataFrame, details: Sequence[str] = NODE_DETAIL_FIELDS
) -> DataFrame:
    """Return the latest valid capture for each domain.

    Each task emits only one capture per domain, so domains that run frequently don't cause skew
    downstream.
    """
    plans = get_valid_captures(captures, details).select(
        "domain", "capture_id", "captured_at", "target", "nodes"
    )
    return get_latest_by_key(plans, ["domain"], CAPTURE_ORDER)


def open_plan_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the table of current plans in an ``ingest.PlanStore`` directory."""
    schema = f"domain string, capture_id bigint, captured_at timestamp_ntz, target string, nodes array<{NODE_SCHEMA}>"
    return KeyedTable(spark, f"{store_dir}/plans", schema, ["domain"])


def read_current_plans(
    spark: SparkSession, input_dir: str, details: Sequence[str] = NODE_DETAIL_FIELDS
) -> DataFrame:
    """Read the captures table in ``input_dir`` and return its ``current_plans``.

    If the session sets ``PLAN_STORE_CONF_KEY``, read from that plan store instead, without scanning the history.
    """
    if not (store_dir := spark.conf.get(PLAN_STORE_CONF_KEY, None)):
        return current_plans(read_table(spark, input_dir, "plan_captures"), details)
    if not Folder(spark, f"{store_dir}/plans").exists():
        raise FileNotFoundError(
            f"{PLAN_STORE_CONF_KEY} names {store_dir}, which holds no plans."
        )
    return select_node_details(open_plan_table(spark, store_dir).read(), details)


def filter_newer_plans(plans: DataFrame, stored_plans: DataFrame) -> DataFrame:
    """Return the plans whose domain is missing from ``stored_plans`` (one row per domain) or has an older row there."""
    order_expr = f"struct({', '.join(CAPTURE_ORDER)})"
    stored_order = stored_plans.selectExpr("domain", f"{order_expr} AS held")
    return (
        plans.join(stored_order, "domain", "left")
        .filter(f"held IS NULL OR {order_expr} > held")
        .drop("held")
    )

"""Reconstruct the plans of historical export runs from their queued process bodies.

Aggregate counts determine whether a run's processes can form a tree. Only runs that pass are collected into a
single row, so a very large invalid run does not cause task skew.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.catalog.posts import ATTRIBUTES, entity_posts, extract_referenced_names
from planloom.functions.strict_json import (
    get_json_array,
    get_json_boolean,
    get_json_string,
)
from planloom.lineage.style import CLASSIC, KIND_NAMES, Style
from planloom.operators.rows import skew_join, with_column_once
from planloom.session import register_module_by_value, run_concurrently
from planloom.storage.scratch import saved
from planloom.storage.tables import replace_table

register_module_by_value(__name__)

_FAILURE_REASON_SQL = """
    CASE
        WHEN node_count IS NULL THEN 'no_processes'
        WHEN fewest_writers = 0 THEN 'unwritten_input'
        WHEN most_writers > 1 THEN 'ambiguous_input'
        WHEN roots <> 1 OR most_parents > 1 THEN 'not_a_tree'
        WHEN NOT root_ends_flow THEN 'no_output'
    END AS reason
"""


def _extract_processes(requests: DataFrame, style: Style) -> DataFrame:
    """Return each run's distinct process bodies, with their ``digest``, ``node``, and the datasets read and written."""

    def get_dataset_names(attribute: str) -> Column:
        return F.filter(
            extract_referenced_names(attribute),
            lambda name: ~name.startswith(f"{style.dataset_prefix}input@"),
        )

    cases = " ".join(
        f"WHEN '{style.type_name(names.type_stem)}' THEN '{kind}'"
        for kind, names in KIND_NAMES.items()
    )
    posts = (
        entity_posts(requests)
        .withColumn("kind", F.expr(f"CASE type_name {cases} END"))
        .filter("kind IS NOT NULL")
    )
    posts = posts.withColumns(
        {
            "reads": get_dataset_names("inputs"),
            "writes": F.array_distinct(get_dataset_names("outputs")),
        }
    )
    node = F.struct(
        "kind",
        F.size("reads").alias("num_children"),
        F.transform(
            get_json_array("json", f"{ATTRIBUTES}.columns"),
            lambda item: get_json_string(item),
        ).alias("columns"),
        get_json_string("json", f"{ATTRIBUTES}.condition").alias("condition"),
        get_json_boolean("json", f"{ATTRIBUTES}.byName").alias("by_name"),
        get_json_boolean("json", f"{ATTRIBUTES}.isAll").alias("allow_missing"),
        F.expr("string(NULL) AS source"),
    )
    processes = posts.select(
        "run_id",
        F.expr("unhex(md5(body)) AS digest"),
        node.alias("node"),
        "reads",
        "writes",
    )
    return processes.distinct()


def _resolve_input_links(processes: DataFrame) -> DataFrame:
    """Return each process input's position (``place``), writer count (``writers``) and one writer (``child``)."""
    outputs = processes.selectExpr("run_id", "digest", "explode(writes) AS name")
    writers = outputs.groupBy("run_id", "name").agg(
        F.count("*").alias("writers"), F.min("digest").alias("child")
    )
    inputs = processes.selectExpr(
        "run_id", "digest", "posexplode(reads) AS (place, name)"
    )
    return (
        skew_join(inputs, writers, ["run_id", "name"], "left")
        .fillna(0, ["writers"])
        .drop("name")
    )


def _validate_runs(
    requests: DataFrame, processes: DataFrame, links: DataFrame, style: Style
) -> DataFrame:
    """Return every run with its ``node_count`` and a ``reason`` if it fails the count-based plan checks."""
    parent_counts = links.groupBy("run_id", F.col("child").alias("digest")).agg(
        F.count("*").alias("parents")
    )
    writes_output_sql = (
        f"exists(writes, name -> startswith(name, '{style.dataset_prefix}output@'))"
    )
    graph_stats = (
        processes.join(parent_counts, ["run_id", "digest"], "left")
        .groupBy("run_id")
        .agg(
            F.expr("int(count(*)) AS node_count"),
            F.expr("count_if(parents IS NULL) AS roots"),
            F.expr("max(parents) AS most_parents"),
            F.expr(f"any(parents IS NULL AND {writes_output_sql}) AS root_ends_flow"),
        )
    )
    writer_aggs = F.min("writers").alias("fewest_writers"), F.max("writers").alias(
        "most_writers"
    )
    input_stats = links.groupBy("run_id").agg(*writer_aggs)
    runs = requests.groupBy("run_id").agg(
        F.max("domain").alias("domain"), F.min("queued_at").alias("queued_at")
    )
    run_stats = runs.join(graph_stats, "run_id", "left").join(
        input_stats, "run_id", "left"
    )
    return run_stats.selectExpr(
        *runs.columns, _FAILURE_REASON_SQL, "coalesce(node_count, 0) AS node_count"
    )


def _traverse_preorder(members: list[dict]) -> list[int]:
    """Return the indices of the nodes reachable from the root, in preorder.

    Each node has at most one parent, so no node is visited twice.
    """
    index_by_digest = {node["digest"]: index for index, node in enumerate(members)}
    order = []
    stack = list(
        index_by_digest.keys()
        - {child for node in members for child in node["children"]}
    )
    while stack:
        order.append(index_by_digest[stack.pop()])
        stack += reversed(members[order[-1]]["children"])
    return order


def _build_plan_trees(
    processes: DataFrame, links: DataFrame, runs: DataFrame
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def preorder_udf(member_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_traverse_preorder(members.as_py()) for members in member_lists],
            pa.list_(pa.int32()),
        )

    processes, links = (
        skew_join(df, runs, ["run_id"], "left_semi") for df in (processes, links)
    )
    children = links.groupBy("run_id", "digest").agg(
        F.expr("sort_array(collect_list(struct(place, child))) AS below")
    )
    member_sql = "struct(digest, coalesce(below.child, array()) AS children, node)"
    grouped = processes.join(children, ["run_id", "digest"], "left").groupBy("run_id")
    grouped = grouped.agg(F.expr(f"collect_list({member_sql}) AS members"))
    ordered = with_column_once(
        grouped,
        "places",
        preorder_udf(F.expr("arrays_zip(members.digest, members.children)")),
    )
    return ordered.selectExpr(
        "run_id", "transform(places, place -> members[place].node) AS nodes"
    )


def recover_plans(requests: DataFrame, path: str, style: Style = CLASSIC) -> DataFrame:
    """Return ``run_id, node_count, reason, nodes`` for every run. Exactly one of ``reason`` and ``nodes`` is null.

    A process's children are the writers of its input datasets. Recovered plans are also written to
    ``<path>/plans`` using the capture schema, and unrecoverable runs to ``<path>/quarantine``.
    """
    processes = saved(_extract_processes(requests, style), "processes")
    links = saved(_resolve_input_links(processes), "links")
    validation_results = saved(
        _validate_runs(requests, processes, links, style), "verdicts"
    )
    trees = _build_plan_trees(
        processes, links, validation_results.filter("reason IS NULL").select("run_id")
    )
    # The count-based checks can't detect a cycle that is disconnected from the tree.
    cycle_reason = F.expr("IF(size(nodes) < node_count, 'not_a_tree', reason)")
    runs = validation_results.join(trees, "run_id", "left").withColumn(
        "reason", F.coalesce("reason", cycle_reason)
    )
    runs = saved(
        runs.withColumn("nodes", F.expr("IF(reason IS NULL, nodes, NULL)")),
        "recovered-runs",
    )

    timestamp_exprs = ("queued_at AS captured_at", "queued_at AS received_at")
    plans = runs.selectExpr(
        "run_id AS capture_id",
        "domain",
        *timestamp_exprs,
        "string(NULL) AS target",
        "nodes",
    )
    run_concurrently(
        requests.sparkSession,
        lambda: replace_table(plans.filter("nodes IS NOT NULL"), f"{path}/plans"),
        lambda: replace_table(
            runs.filter("nodes IS NULL").drop("nodes"), f"{path}/quarantine"
        ),
    )
    return runs.select("run_id", "node_count", "reason", "nodes")

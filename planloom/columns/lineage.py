"""Column lineage across flows. A scanned column is linked to every flow output with the same table and name.

All functions take current ``resolved_plans``. Plans are traced within their partitions, and only the trace endpoints
are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.columns.resolved import (
    direct_origins,
    find_join_key_pairs,
    find_required_columns,
)
from planloom.operators.paths import distances
from planloom.operators.rows import skew_join
from planloom.storage.scratch import saved

_OUTPUT_COLUMNS = ("domain", "output_idx", "output_name")
_ORIGIN_COLUMNS = ("origin_table", "origin_column", "resolution")


def _key(*columns: str) -> str:
    """Build a SQL expression that hashes the columns into a compact vertex ID, or null if any column is null."""
    concat_args = ", ".join(f"length({column}), ':', {column}" for column in columns)
    return f"base64(unhex(md5(concat({concat_args}))))"


_WRITTEN = _key("target", "output_name")
_SCANNED = _key("origin_table", "origin_column")


def trace_upstream_columns(plans: DataFrame) -> DataFrame:
    """Return the direct origins (columns scanned by its own flow) and terminal origins of every output column.

    ``resolution`` is exact for a scanned column. When lineage ends inside a flow, it is constant, or opaque if the
    capture lacks the information. The origin is then the column that flow writes, or null for the output's own flow.
    ``is_final`` marks terminal origins, ``hops`` is the number of flows on the shortest path, and ``computed`` is
    false if a passthrough-only path exists. Intermediate columns are omitted; they can be derived from one-hop rows.
    """
    traced = (
        direct_origins(plans)
        .groupBy(*_OUTPUT_COLUMNS, "target", *_ORIGIN_COLUMNS)
        .agg(F.every("computed").alias("computed"))
    )
    traced = saved(traced, "column-traces")
    written_columns = traced.selectExpr(
        "target AS origin_table", "output_name AS origin_column", "false AS is_final"
    )
    direct = skew_join(
        traced,
        written_columns.dropna().distinct(),
        ["origin_table", "origin_column"],
        "left",
    )
    direct = saved(direct.fillna(True, ["is_final"]), "direct-origins")
    non_terminal = direct.filter("NOT is_final")

    # Hashed vertex IDs don't compress, so compute them on demand instead of carrying them through each stage.
    intermediate_columns = non_terminal.selectExpr(
        "origin_table AS target", "origin_column AS output_name"
    ).distinct()
    upstream = skew_join(
        direct.drop("domain", "output_idx"),
        intermediate_columns,
        ["target", "output_name"],
        "left_semi",
    )
    upstream = saved(upstream, "read-columns").selectExpr(
        "*", f"{_WRITTEN} AS written", f"{_SCANNED} AS scanned"
    )
    # Layer A has all edges and layer C only passthrough edges, so one traversal also finds passthrough-only paths.
    layered = upstream.selectExpr(
        "*", "explode(IF(computed, array('A'), array('A', 'C'))) AS layer"
    )
    terminals = layered.filter("is_final").selectExpr(
        "layer || written AS vertex",
        "coalesce(origin_table, target) AS origin_table",
        "coalesce(origin_column, output_name) AS origin_column",
        "resolution",
    )
    terminals = saved(
        terminals.selectExpr("*", f"{_key(*_ORIGIN_COLUMNS)} AS origin"),
        "final-origins",
    )
    edges = (
        layered.filter("NOT is_final")
        .selectExpr("layer || scanned AS src", "layer || written AS dst")
        .distinct()
    )
    reachable = (
        distances(edges, terminals, origins=None)
        .groupBy(F.expr("substr(vertex, 2) AS scanned"), "origin")
        .agg(
            F.expr("min(distance) + 2 AS hops"),
            F.expr("every(startswith(vertex, 'A')) AS changed"),
        )
    )
    reachable = skew_join(
        reachable, terminals.select("origin", *_ORIGIN_COLUMNS).distinct(), ["origin"]
    )
    multi_hop = skew_join(
        non_terminal.selectExpr(*_OUTPUT_COLUMNS, f"{_SCANNED} AS scanned", "computed"),
        reachable,
        ["scanned"],
    )
    single_hop = direct.selectExpr(
        *_OUTPUT_COLUMNS, *_ORIGIN_COLUMNS, "is_final", "1 AS hops", "computed"
    )
    return (
        single_hop.filter("is_final")
        .union(
            multi_hop.selectExpr(
                *_OUTPUT_COLUMNS,
                *_ORIGIN_COLUMNS,
                "true",
                "hops",
                "computed OR changed",
            )
        )
        .groupBy(*_OUTPUT_COLUMNS, *_ORIGIN_COLUMNS, "is_final")
        .agg(F.min("hops").alias("hops"), F.every("computed").alias("computed"))
        .union(single_hop.filter("NOT is_final"))
    )


def classify_column_usage(plans: DataFrame) -> DataFrame:
    """Classify each output column of a non-terminal flow as ``carried``, ``steering`` or ``dead``.

    A flow is terminal if no other flow scans its target. A column is ``carried`` if it reaches a terminal flow's
    output, and ``steering`` if it affects which rows any node produces, as in a filter, join or grouping. If a capture
    doesn't record a column's dependencies, it is assumed to depend on all inputs of its node.
    """
    plans = saved(plans.select("domain", "target", "nodes"), "resolved-plans")
    scans = plans.selectExpr(
        "domain", "inline(arrays_zip(nodes.kind, nodes.source))"
    ).filter("kind = 'LogicalRelation'")
    readers = scans.groupBy(F.col("source").alias("target")).agg(
        F.expr("array(min(domain), max(domain)) AS ends")
    )
    upstream_flows = skew_join(
        plans.selectExpr("domain", "target", "nodes[0].outputs.name AS names"),
        readers,
        ["target"],
    )
    upstream_flows = saved(
        upstream_flows.filter("ends <> array(domain, domain)").drop("ends"),
        "feeding-flows",
    )

    dependencies = find_required_columns(plans).join(
        upstream_flows.selectExpr("domain", "true AS feeds"), "domain", "left"
    )
    usage_expr = "CASE WHEN output_idx IS NULL THEN 'steering' WHEN feeds IS NULL THEN 'carried' END AS origin"
    dependencies = saved(
        dependencies.selectExpr(
            f"{_WRITTEN} AS src", f"{_SCANNED} AS dst", usage_expr
        ).distinct(),
        "column-needs",
    )
    # All distances are 0, so each column gets the usage label that sorts first.
    edges = dependencies.filter("origin IS NULL AND src IS NOT NULL").selectExpr(
        "src", "dst", "0 AS length"
    )
    used_columns = distances(
        edges,
        dependencies.filter("origin IS NOT NULL").selectExpr("dst AS vertex", "origin"),
    )
    outputs = upstream_flows.selectExpr(
        "domain", "target", "posexplode(names) AS (output_idx, output_name)"
    )
    return skew_join(
        outputs.selectExpr("*", f"{_WRITTEN} AS vertex"),
        used_columns,
        ["vertex"],
        "left",
    ).selectExpr(
        *_OUTPUT_COLUMNS, "target AS table_name", "coalesce(origin, 'dead') AS state"
    )


def count_join_key_pairs(plans: DataFrame) -> DataFrame:
    """Count the ``joins`` and ``domains`` that use each unordered pair of table columns as equi-join keys."""
    pairs = find_join_key_pairs(plans).selectExpr(
        "domain", "pos", "least(one, other) AS a", "greatest(one, other) AS b"
    )
    pair_columns = ("table_a", "column_a", "table_b", "column_b")
    joins = (
        pairs.select("a.*", "b.*", "domain", "pos")
        .toDF(*pair_columns, "domain", "pos")
        .distinct()
    )
    per_domain = joins.groupBy(*pair_columns, "domain").count()
    return per_domain.groupBy(*pair_columns).agg(
        F.sum("count").alias("joins"), F.count("*").alias("domains")
    )

"""Connected and strongly connected components, using space linear in the size of the graph.

Edges are rows of ``src`` and ``dst``, both non-null strings.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.operators.paths import distances
from planloom.operators.rows import skew_join
from planloom.storage.scratch import Scratch


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join ``labels`` (``vertex, label``) to both endpoints, adding ``src_label`` and ``dst_label``."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            labels.selectExpr(f"vertex AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
        )
    return edges


def _propagate_labels(
    labels: DataFrame, next_labels: DataFrame, label_expr: str
) -> DataFrame:
    """Replace each ``label`` with the SQL expression ``label_expr``.

    The expression can reference ``label`` and ``onward``: that label's own label in ``next_labels``, or null.
    """
    lookup = next_labels.selectExpr("vertex AS label", "label AS onward")
    return skew_join(labels, lookup, ["label"], "left").selectExpr(
        "vertex", f"{label_expr} AS label"
    )


def connected_components(edges: DataFrame, max_files: int | None = None) -> DataFrame:
    """Return ``vertex, label`` for each vertex in ``edges``, with one distinct label per connected component.

    In each iteration, every vertex selects its first neighbour in a new pseudo-random order and merges into that
    neighbour or the neighbour's own selection, whichever sorts first. Chains contract by a constant factor, and a
    hub absorbs all its leaves at once. Numeric vertices are also supported. ``max_files`` is passed to ``Scratch``.
    """
    merge_store = Scratch(edges.sparkSession, "merges", max_files)
    merges = []
    with Scratch(edges.sparkSession, "contracted-edges", max_files) as edge_store:
        edges = edge_store.replace(edges.select("src", "dst"))
        for seed in count():
            min_neighbours = (
                edges.selectExpr("stack(2, src, dst, dst, src) AS (vertex, neighbour)")
                .groupBy("vertex")
                .agg(
                    F.expr(
                        f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour AS label"
                    )
                )
            )
            min_label_expr = (
                f"IF(xxhash64({seed}, onward) < xxhash64({seed}, label), onward, label)"
            )
            merges.append(
                merge_store.save(
                    _propagate_labels(min_neighbours, min_neighbours, min_label_expr)
                )
            )
            contracted = (
                with_endpoint_labels(edges, merges[-1])
                .filter("src_label <> dst_label")
                .selectExpr(
                    "least(src_label, dst_label) AS src",
                    "greatest(src_label, dst_label) AS dst",
                )
            )
            edges = edge_store.replace(contracted.distinct())
            if edges.isEmpty():
                break
    return reduce(
        lambda acc, labels: _propagate_labels(labels, acc, "coalesce(onward, label)"),
        reversed(merges),
    )


def _union_with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Return the disjoint union of the graph and its reverse, so one path operator run covers both directions."""
    forward = "struct('>' || src AS src, '>' || dst AS dst)"
    backward = "struct('<' || dst AS src, '<' || src AS dst)"
    return edges.selectExpr(f"inline(array({forward}, {backward}))", "0 AS length")


def cyclic_components(edges: DataFrame, max_landmarks: int = 16) -> DataFrame:
    """Return ``vertex, label`` for each vertex on a cycle, with one label per strongly connected component.

    Each vertex collects its first ancestors and descendants in a pseudo-random order, up to ``max_landmarks`` of
    each. Both endpoints of an edge on a cycle have the same landmarks, so all other edges are dropped. A landmark
    that is both ancestor and descendant becomes the component label. The few unresolved edges are searched again.
    """
    scratch = Scratch(edges.sparkSession, "cycles")
    edges = scratch.save(edges.select("src", "dst"))
    label_dfs = []
    for seed in count():
        candidates = with_endpoint_labels(
            edges, _find_landmarks(edges, max_landmarks, seed)
        ).filter("src_label = dst_label")
        label_expr = (
            "array_min(array_intersect(src_label.ancestors, src_label.descendants))"
        )
        candidates = scratch.save(
            candidates.selectExpr("src", "dst", f"{label_expr} AS label")
        )
        label_dfs.append(
            candidates.filter("label IS NOT NULL").selectExpr("src AS vertex", "label")
        )
        edges = candidates.filter("label IS NULL").select("src", "dst")
        if edges.isEmpty():
            break
    return reduce(DataFrame.unionByName, label_dfs).distinct()


def _find_landmarks(edges: DataFrame, max_landmarks: int, seed: int) -> DataFrame:
    """Return ``vertex, label``, where the label holds the first ``ancestors`` and ``descendants`` in hash order."""
    combined_edges = _union_with_reversed_graph(edges)
    neighbours = combined_edges.selectExpr("dst AS vertex", "substr(src, 2) AS name")
    seeds = neighbours.selectExpr(
        "vertex", f"concat(hex(hash({seed}, name)), ':', name) AS origin"
    )

    def build_origins_expr(prefix: str) -> str:
        return f"sort_array(collect_list(origin) FILTER (WHERE startswith(vertex, '{prefix}')))"

    label = F.expr(
        f"struct({build_origins_expr('>')} AS ancestors, {build_origins_expr('<')} AS descendants) AS label"
    )
    return (
        distances(combined_edges, seeds, max_landmarks)
        .groupBy(F.expr("substr(vertex, 2) AS vertex"))
        .agg(label)
    )

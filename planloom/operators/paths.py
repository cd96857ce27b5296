"""Shortest and longest paths in directed graphs of any depth, including cyclic graphs.

Edges are rows of ``src`` and ``dst``, both non-null strings. Lineage graphs consist mostly of long chains,
where advancing one edge per Spark job is too slow, so these operators use path doubling.

``distances`` and ``waves`` track two kinds of row per vertex. A *resolved* row (``via`` is null) holds the best
path found so far. A *pending* row records that any path to ``via`` extends to the vertex by ``length``. Each
iteration propagates resolved paths along pending rows and applies pointer jumping to every row whose ``via``
itself depends on exactly one vertex. Chains halve with each iteration, all other paths advance by at least one
edge, and pending rows never outnumber edges.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.operators.rows import count_where, skew_join
from planloom.storage.scratch import Scratch

# Path lengths around a cycle double with every iteration, so cap them to prevent overflow.
_INFINITE_LENGTH = 2**60
# Pruning converged vertices costs a job, so require this many resolved rows and this reduction factor in pending rows.
_WORTH_SETTING_ASIDE, _SHRINKAGE = 1000, 4


def _init_pending_rows(edges: DataFrame) -> DataFrame:
    length = "length" if "length" in edges.columns else "1"
    return edges.selectExpr(
        "dst AS vertex",
        "src AS via",
        f"bigint({length}) AS length",
        "string(NULL) AS origin",
    )


def _extend_paths(state: DataFrame) -> DataFrame:
    """Return the resolved rows of ``state`` plus the rows derived from its pending rows, flagged as ``fresh``."""
    resolved = state.filter("via IS NULL").select("vertex", "via", "length", "origin")
    pending = state.filter("via IS NOT NULL")
    shortcuts = pending.groupBy("vertex").agg(
        F.expr("IF(count(*) = 1, min(via), vertex) AS via"),
        F.expr("IF(count(*) = 1, min(length), 0) AS length"),
        F.expr("string(NULL) AS origin"),
    )
    dependents = pending.selectExpr(
        "vertex AS asker", "via AS vertex", "length AS step"
    )
    derived = skew_join(
        dependents, resolved.unionByName(shortcuts), ["vertex"]
    ).selectExpr(
        "asker AS vertex",
        "via",
        f"least(length + step, {_INFINITE_LENGTH}) AS length",
        "origin",
        "true AS fresh",
    )
    return resolved.selectExpr("*", "false AS fresh").unionByName(derived)


def _with_converged_flag(state: DataFrame) -> DataFrame:
    """Add ``settled``: true for vertices that appear in no pending row and so can never become active again."""
    active = state.filter("via IS NOT NULL").selectExpr(
        "explode(array(vertex, via)) AS vertex", "false AS settled"
    )
    return skew_join(state, active.distinct(), ["vertex"], "left").fillna(
        True, ["settled"]
    )


def distances(edges: DataFrame, seeds: DataFrame, origins: int | None = 1) -> DataFrame:
    """Return ``vertex, origin, distance`` for every vertex reachable from ``seeds`` (``vertex, origin``).

    ``origins`` is the number of nearest origins to return per vertex, or None for all. Ties go to the smallest origin.
    Edges may have a non-negative ``length`` column, which defaults to 1.

    Converged vertices are pruned from the working set, so a few long paths don't force the rest to be reprocessed.
    """
    scratch, converged_store = (
        Scratch(edges.sparkSession, purpose)
        for purpose in ("distances", "settled-distances")
    )
    flagged, n_pending_at_prune = None, math.inf
    seed_rows = seeds.selectExpr(
        "vertex", "string(NULL) AS via", "0L AS length", "origin"
    )
    state = scratch.replace(_init_pending_rows(edges).unionByName(seed_rows))
    keys = ["vertex", "via"] if origins == 1 else ["vertex", "via", "origin"]
    while True:
        shortest = (
            _extend_paths(state)
            .filter("via IS DISTINCT FROM vertex")
            .groupBy(*keys)
            .agg(F.expr("min(struct(length, origin, fresh)) AS best"))
            .select("vertex", "via", "best.*")
        )
        if origins not in (1, None):
            rank = F.expr(
                "row_number() OVER (PARTITION BY vertex, via ORDER BY length, origin)"
            )
            shortest = (
                shortest.withColumn("rank", rank)
                .filter(f"rank <= {origins}")
                .drop("rank")
            )
        state = scratch.replace(shortest)
        n_pending, n_resolved, n_improved = count_where(
            state, "via IS NOT NULL", "via IS NULL", "via IS NULL AND fresh"
        )
        if not (n_pending and n_improved):
            break
        if n_resolved >= _WORTH_SETTING_ASIDE and _SHRINKAGE * n_pending <= min(
            n_resolved, n_pending_at_prune
        ):
            flagged = converged_store.save(_with_converged_flag(state))
            n_pending_at_prune = n_pending
            state = flagged.filter("NOT settled").drop("settled")
    if flagged is not None:
        state = state.unionByName(
            converged_store.together(flagged.schema).filter("settled").drop("settled")
        )
    return state.filter("via IS NULL").selectExpr(
        "vertex", "origin", "int(length) AS distance"
    )


def waves(edges: DataFrame) -> DataFrame:
    """Return ``vertex, wave`` for each vertex with an incoming edge. ``wave`` is the length of the longest path to it.

    ``wave`` is null on or downstream of a cycle. Edges may have a ``length`` column, which defaults to 1.
    """
    scratch = Scratch(edges.sparkSession, "waves")
    initial = _init_pending_rows(edges).selectExpr(
        "vertex", "explode(array(via, NULL)) AS via", "length", "origin"
    )
    state = scratch.replace(_keep_longest_paths(initial))
    n_pending, prev_n_pending = None, -1
    # A row resolves as soon as its `via` converges, so once the count stops changing, the rest are blocked by cycles.
    while n_pending not in (0, prev_n_pending):
        state = scratch.replace(_keep_longest_paths(_extend_paths(state)))
        n_pending, prev_n_pending = state.filter("via IS NOT NULL").count(), n_pending
    return state.groupBy("vertex").agg(
        F.expr("int(IF(count(via) = 0, max(length), NULL)) AS wave")
    )


def _keep_longest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("vertex", "via", "origin").agg(F.max("length").alias("length"))


def closure(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``src, dst, hops``, with the minimum hop count (at least 1) for each pair.

    Each iteration extends the longest known paths by known paths of up to ``stride`` edges and stores only the
    new pairs. The stride doubles while the graph remains chain-like. In highly branched graphs it stays
    small, because a large stride would generate each pair many times.
    """
    scratch = Scratch(edges.sparkSession, "closure")
    new_pairs = scratch.save(edges.selectExpr("src", "dst", "1 AS hops").distinct())
    edge_count = pair_count = frontier_size = new_pairs.count()
    radius = stride = 1
    while frontier_size:
        if pair_count <= 2 * radius * edge_count:
            stride = radius
        known_pairs = scratch.together(new_pairs.schema)
        frontier = new_pairs.filter(f"hops = {radius}").selectExpr(
            "src", "dst AS middle"
        )
        extensions = known_pairs.filter(f"hops <= {stride}").selectExpr(
            "src AS middle", "dst", "hops"
        )
        new_pairs = scratch.save(
            skew_join(frontier, extensions, ["middle"])
            .groupBy("src", "dst")
            .agg(F.expr(f"min(hops) + {radius} AS hops"))
            .join(known_pairs, ["src", "dst"], "left_anti")
        )
        radius += stride
        new_pair_count, frontier_size = count_where(
            new_pairs, "true", f"hops = {radius}"
        )
        pair_count += new_pair_count
    return scratch.together(new_pairs.schema)

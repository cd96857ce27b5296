"""Connect 64-bit fingerprints within a small Hamming distance using a self-join of their binary trie.

Spark partitions the trie and tasks traverse it. The bits are split into ``max_distance + 1`` blocks, so two matching
fingerprints agree on at least one whole block and share a subtrie in the trie that branches on that block first.
Each such subtrie is self-joined. A subtrie too large for one task is split the same way on its remaining bits.
This terminates after a few rounds, because n free bits allow only 2**n distinct fingerprints.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm.batches import offsets
from planloom.operators.rows import skew_join
from planloom.session import register_module_by_value
from planloom.storage.scratch import Scratch

register_module_by_value(__name__)

_SUBTRIE_KEY = ["mask", "path"]
_NODE_PAIR_BATCH_SIZE = 1 << 16


def find_pairs_within_distance(
    fingerprints: np.ndarray, trie_offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints in the same trie that differ in at most ``max_distance`` bits.

    Trie i is ``fingerprints[trie_offsets[i]:trie_offsets[i + 1]]``. Its values must be distinct and in ascending
    unsigned order, so each node is an index range. Node pairs are traversed together; their distance grows by one
    where they take different branches, and they are pruned once it exceeds ``max_distance``. Batches are processed
    depth-first to bound the number of pairs in memory.
    """
    prefix_sums_by_bit = {}
    stack = [
        (
            63,
            np.stack(
                [
                    trie_offsets[:-1],
                    trie_offsets[1:],
                    trie_offsets[:-1],
                    trie_offsets[1:],
                    np.zeros_like(trie_offsets[1:]),
                ]
            ),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue
        if bit not in prefix_sums_by_bit:
            prefix_sums_by_bit[bit] = offsets(
                fingerprints >> np.uint64(bit) & np.uint64(1)
            ).astype(np.int32)
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair], prefix_sums_by_bit[bit], max_distance
        )
        for start in range(0, children.shape[1], _NODE_PAIR_BATCH_SIZE):
            stack.append((bit - 1, children[:, start : start + _NODE_PAIR_BATCH_SIZE]))


def _expand_child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    def split_node(begin: np.ndarray, end: np.ndarray) -> tuple:
        middle = end - (bit_prefix_sums[end] - bit_prefix_sums[begin])
        return (begin, middle), (middle, end)

    left = split_node(pairs[0], pairs[1])
    right = split_node(pairs[2], pairs[3])
    distances = pairs[4]
    pairs = np.hstack(
        [
            np.stack([*left[a], *right[b], distances + (a != b)])
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return pairs[
        :,
        (pairs[0] < pairs[1])
        & (pairs[2] < pairs[3])
        & (pairs[0] <= pairs[2])
        & (pairs[4] <= max_distance),
    ]


def _find_component_roots(
    n_nodes: int, edge_batches: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    parents = np.arange(n_nodes)
    for left, right in edge_batches:
        while not np.array_equal(a := parents[left], b := parents[right]):
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
    return parents


def _iter_complete_subtries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows as ``fingerprints, trie_offsets`` so that no subtrie spans a batch boundary."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in (*_SUBTRIE_KEY, "fingerprint")],
            ]
        )
        trie_offsets = np.concatenate(
            [[0], np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1]
        )
        yield buffer[2, : trie_offsets[-1]], trie_offsets
        buffer = buffer[:, trie_offsets[-1] :]
    yield buffer[2], np.unique([0, buffer.shape[1]])


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits evenly into ``n_blocks`` and return ``mask`` with each block set, as signed integers."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_subtrie: int
) -> DataFrame:
    """Return ``mask, path, fingerprint``, where a subtrie is the set of rows with ``fingerprint & mask == path``."""
    scratch = Scratch(fingerprints.sparkSession, "subtries")
    pending_df, masks, completed_dfs = (
        fingerprints.selectExpr("0L AS mask", "fingerprint"),
        {0},
        [],
    )
    while True:
        refined_masks = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        cases = " ".join(
            f"WHEN {m}L THEN array({', '.join(f'{f}L' for f in refined_masks[m])})"
            for m in refined_masks
        )
        pending_df = pending_df.selectExpr(
            f"explode(CASE mask {cases} END) AS mask", "fingerprint"
        )
        pending_df = pending_df.selectExpr(
            "mask", "fingerprint & mask AS path", "fingerprint"
        )
        oversized = scratch.save(
            pending_df.groupBy(*_SUBTRIE_KEY)
            .count()
            .filter(F.col("count") > max_subtrie)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, pending_df)
        completed_dfs.append(
            skew_join(pending_df, oversized, _SUBTRIE_KEY, "left_anti")
        )
        pending_df = scratch.save(
            skew_join(pending_df, oversized, _SUBTRIE_KEY, "left_semi")
        )
        masks = {row.mask for row in oversized.select("mask").distinct().collect()}


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie: int = 100_000
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` values must be distinct and non-null. Each task reduces a subtrie's pairs to at most one edge
    per fingerprint, so a dense cluster produces no more rows than a sparse one. ``max_subtrie`` bounds task memory
    and does not affect connectivity.
    """
    if max_distance < 0 or max_subtrie < 2**max_distance:
        raise ValueError(
            "The budget must not be negative, and a subtrie must have room for 2**budget fingerprints."
        )

    def join_subtries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, trie_offsets in _iter_complete_subtries(batches):
            component_roots = values[
                _find_component_roots(
                    len(values),
                    find_pairs_within_distance(
                        values.view(np.uint64), trie_offsets, max_distance
                    ),
                )
            ]
            yield pa.record_batch(
                {
                    "src": values[values != component_roots],
                    "dst": component_roots[values != component_roots],
                }
            )

    # Deduplicate, because different split orders can produce the same subtrie.
    subtries = (
        _partition_into_subtries(fingerprints, max_distance, max_subtrie)
        .repartition(*_SUBTRIE_KEY)
        .distinct()
    )
    sorted_subtries = subtries.sortWithinPartitions(
        *_SUBTRIE_KEY, F.col("fingerprint") < 0, "fingerprint"
    )
    return sorted_subtries.mapInArrow(join_subtries, "src bigint, dst bigint")

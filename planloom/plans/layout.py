"""Compute each node's tree position from pre-order child counts.

In SQL this requires either a fold that is quadratic in plan size or four sorted windows over the
exploded nodes. On an Arrow batch, a few prefix sums and integer sorts process thousands of plans at
once, regardless of depth or width. The nodes' SQL text never leaves the JVM.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from planloom.session import register_module_by_value

register_module_by_value(__name__)

POSITION_FIELDS = {
    "parent_pos": "int",
    "depth": "int",
    "sibling_idx": "int",
    "level_idx": "int",
    "size": "int",
}
ADJACENCY_FIELDS = {
    "kept": "boolean",
    "depth": "int",
    "index": "int",
    "parent_pos": "int",
    "parent_index": "int",
    "parent_kind": "string",
    "child_indexes": "array<int>",
    "owns_process": "boolean",
    "owns_link": "boolean",
    "owns_relationship": "boolean",
}


def _rank_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        np.where(np.diff(values, prepend=-1) != 0, indices, 0)
    )


class Forest:
    """A batch of well-formed trees, with nodes indexed consecutively across the batch."""

    def __init__(self, child_counts: pa.Array):
        num_children = child_counts.flatten().to_numpy().astype(np.int64)
        tree_sizes = child_counts.value_lengths().to_numpy()
        self.offsets = np.append(0, np.cumsum(tree_sizes))
        self.node = np.arange(len(num_children))
        self.root = np.repeat(self.offsets[:-1], tree_sizes)
        self.is_root = self.node == self.root

        # A subtree ends at the first leaf reached with the same number of unfilled child slots as its root.
        open_slots = np.cumsum(num_children - 1) - (num_children - 1)
        slot_order = np.argsort(open_slots, kind="stable")
        is_leaf = num_children[slot_order] == 0
        self.end = np.empty_like(self.node)
        self.end[slot_order] = slot_order[is_leaf][np.cumsum(is_leaf) - is_leaf] + 1
        self.depth = self.on_path(np.ones(len(num_children), bool))

        # In level order, the children of consecutive nodes are contiguous.
        level = self.root + self.depth
        level_order = np.argsort(level, kind="stable")
        non_roots = level_order[~self.is_root[level_order]]
        self.parent = self.node.copy()
        self.parent[non_roots] = np.repeat(level_order, num_children[level_order])
        self.sibling_idx = np.zeros_like(self.node)
        self.sibling_idx[non_roots] = _rank_in_runs(self.parent[non_roots])
        self.level_idx = np.empty_like(self.node)
        self.level_idx[level_order] = _rank_in_runs(level[level_order])

    @classmethod
    def of_nodes(cls, plans: pa.Array) -> "Forest":
        """Build a forest from lists of node structs with a ``num_children`` field."""
        offsets = np.append(0, np.cumsum(plans.value_lengths().to_numpy()))
        return cls(
            pa.ListArray.from_arrays(offsets, plans.flatten().field("num_children"))
        )

    def on_path(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` on the path from each node to its root, inclusive."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def is_last(self, mask: np.ndarray, *keys: np.ndarray) -> pa.Array:
        """Flag the last node selected by ``mask`` for each combination of tree, level and ``keys``."""
        group_keys = pd.DataFrame(
            dict(enumerate((mask, self.root + self.depth, *keys)))
        )
        return pa.array(mask & ~group_keys.duplicated(keep="last").to_numpy())

    def of_parent(self, values: pa.Array) -> pa.Array:
        return values.take(pa.array(self.parent, mask=self.is_root))

    def of_children(self, values: pa.Array, mask: np.ndarray) -> pa.Array:
        children = self.node[mask]
        children = children[np.argsort(self.parent[children], kind="stable")]
        offsets = np.append(
            0, np.cumsum(np.bincount(self.parent[children], minlength=len(self.node)))
        )
        return pa.ListArray.from_arrays(offsets, values.take(children))

    def per_tree(self, **fields: pa.Array) -> pa.Array:
        nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(self.offsets, nodes)


def _to_int32_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int32))


def _struct_array_ddl(fields: dict[str, str]) -> str:
    return f"array<struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in fields.items())}>>"


def compute_positions(child_counts: Column | str) -> Column:
    """Compute ``POSITION_FIELDS`` for each node of a well-formed plan.

    ``level_idx`` is the number of preceding nodes at the same depth, and ``size`` is the subtree's node count.
    """

    @F.arrow_udf(_struct_array_ddl(POSITION_FIELDS))
    def node_positions(counts: pa.Array) -> pa.Array:
        forest = Forest(counts)
        return forest.per_tree(
            parent_pos=forest.of_parent(_to_int32_array(forest.node - forest.root)),
            depth=_to_int32_array(forest.depth),
            sibling_idx=_to_int32_array(forest.sibling_idx),
            level_idx=_to_int32_array(forest.level_idx),
            size=_to_int32_array(forest.end - forest.node),
        )

    return node_positions(child_counts)


def compute_adjacency(
    child_counts: Column | str,
    kinds: Column | str,
    by_level: bool,
    kept_kinds: Sequence[str] | None,
) -> Column:
    """Compute parent and child metadata (``ADJACENCY_FIELDS``) for each node of a well-formed plan.

    Nodes are indexed within their level if ``by_level`` is set, otherwise among siblings. A node is kept if
    it and all its ancestors match ``kept_kinds``; None keeps every node. ``child_indexes`` lists only kept
    children. If kept nodes collide on a process, link or relationship name, the last node owns it.
    """

    @F.arrow_udf(_struct_array_ddl(ADJACENCY_FIELDS))
    def node_adjacency(counts: pa.Array, kind_lists: pa.Array) -> pa.Array:
        forest = Forest(counts)
        kinds = kind_lists.flatten()
        keep_mask = np.ones(len(kinds), bool)
        if kept_kinds is not None:
            is_allowed_kind = pc.is_in(
                kinds, pa.array(kept_kinds, kinds.type)
            ).to_numpy(zero_copy_only=False)
            keep_mask = forest.on_path(~is_allowed_kind) == 0
        child_mask = keep_mask & ~forest.is_root
        kind_id = kinds.dictionary_encode().indices.to_numpy()
        index = forest.level_idx if by_level else forest.sibling_idx
        return forest.per_tree(
            kept=pa.array(keep_mask),
            depth=_to_int32_array(forest.depth),
            index=_to_int32_array(index),
            parent_pos=forest.of_parent(_to_int32_array(forest.node - forest.root)),
            parent_index=forest.of_parent(_to_int32_array(index)),
            parent_kind=forest.of_parent(kinds),
            child_indexes=forest.of_children(_to_int32_array(index), child_mask),
            owns_process=forest.is_last(keep_mask, index, kind_id),
            owns_link=forest.is_last(child_mask, index, index[forest.parent]),
            owns_relationship=forest.is_last(
                child_mask, index, index[forest.parent], kind_id, kind_id[forest.parent]
            ),
        )

    return node_adjacency(child_counts, kinds)

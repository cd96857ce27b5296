"""Vectorized column lineage tracing over Arrow batches of plans.

Each step of a trace depends on the previous one, and plans can be thousands of nodes deep. Joins would shuffle every
column of every node once per doubling of that depth, so plans are traced within their partitions. Every node output
is a numbered *slot*. Slot dependencies are resolved once, and all traces then traverse integer edges.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planloom.plans.layout import Forest
from planloom.session import register_module_by_value

register_module_by_value(__name__)

_PLAN_BATCH_SIZE = 2000


def to_bool_mask(values: pa.Array) -> np.ndarray:
    return values.fill_null(False).to_numpy(zero_copy_only=False)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of (range indices, values)."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


class ColumnSlots:
    """Sequential IDs for the output columns of all nodes in a forest. ``widths`` is the column count per node."""

    def __init__(self, forest: Forest, widths: np.ndarray):
        self.widths = widths
        self.first = np.cumsum(widths) - widths
        self.node, self.index = expand_ranges(np.zeros_like(widths), widths)
        self.plan = (np.cumsum(forest.is_root) - 1)[self.node]
        self.pos = (forest.node - forest.root)[self.node]
        self.of_roots = np.flatnonzero(self.pos == 0)


class SlotEdges:
    """Directed edges from slots to their dependencies, which are always deeper in the plan."""

    def __init__(self, n_slots: int, *edge_lists: tuple[np.ndarray, np.ndarray]):
        sources, targets = map(np.concatenate, zip(*edge_lists))
        self._counts = np.bincount(sources, minlength=n_slots)
        self._first = np.cumsum(self._counts) - self._counts
        self._targets = targets[np.argsort(sources)]

    def _step(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        source_idx, edge_idx = expand_ranges(self._first[slots], self._counts[slots])
        return source_idx, self._targets[edge_idx]

    def ends(
        self, start_slots: np.ndarray, is_terminal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (index into ``start_slots``, reachable terminal slot) pairs as parallel arrays."""
        stride = max(len(is_terminal), 1)
        encoded_pairs = [start_slots[:0]]
        start_idx = np.arange(len(start_slots))
        frontier = start_slots
        while len(frontier):
            encoded_pairs.append((start_idx * stride + frontier)[is_terminal[frontier]])
            source_idx, frontier = self._step(frontier)
            start_idx, frontier = np.divmod(
                np.unique(start_idx[source_idx] * stride + frontier), stride
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), stride)

    def reachable(self, start_slots: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the slots reachable from any of ``start_slots``."""
        visited = np.zeros(len(self._counts), bool)
        frontier = start_slots
        while len(frontier := np.unique(frontier[~visited[frontier]])):
            visited[frontier] = True
            frontier = self._step(frontier)[1]
        return visited


def trace_plans(
    plans: DataFrame,
    trace_fn: Callable[[pa.Array], tuple[np.ndarray, dict]],
    result_schema: str,
) -> DataFrame:
    """Apply ``trace_fn`` to the ``nodes`` of valid plans and return its rows with the plans' other columns.

    ``trace_fn`` returns each row's plan index and a dict of columns matching ``result_schema``.
    """
    retained_schema = plans.drop("nodes").schema

    def trace_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PLAN_BATCH_SIZE):
                chunk = batch.slice(start, _PLAN_BATCH_SIZE)
                plan_idx, result_columns = trace_fn(chunk["nodes"])
                yield pa.record_batch(
                    {name: chunk[name].take(plan_idx) for name in retained_schema.names}
                    | result_columns
                )

    return plans.mapInArrow(
        trace_batches, f"{retained_schema.toDDL()}, {result_schema}"
    )

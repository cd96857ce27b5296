"""Column lineage within resolved plans, whose nodes reference each output's inputs by position.

A node's inputs are the concatenated outputs of its children. All functions take current ``resolved_plans``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from planloom.columns.tracing import (
    SlotEdges,
    ColumnSlots,
    to_bool_mask,
    get_list_lengths,
    expand_ranges,
    trace_plans,
)
from planloom.plans.layout import Forest
from planloom.session import register_module_by_value

register_module_by_value(__name__)

_OUTPUT_SCHEMA = "output_idx int, output_name string"
_ORIGIN_SCHEMA = "origin_table string, origin_column string"


class _ColumnDependencyGraph:
    """Column dependencies for a batch of plans. A non-scan slot is ``broken`` if its refs are missing or invalid."""

    def __init__(self, plans: pa.Array):
        self.nodes = plans.flatten()
        forest = Forest.of_nodes(plans)
        self.slots = slots = ColumnSlots(
            forest, get_list_lengths(self.nodes.field("outputs"))
        )
        self.names, expressions, refs = self.nodes.field("outputs").flatten().flatten()
        self.is_copy = to_bool_mask(expressions.is_null())
        self.is_scanned = to_bool_mask(
            pc.equal(self.nodes.field("kind"), "LogicalRelation")
        )[slots.node]
        self.is_named = self.is_scanned & to_bool_mask(self.names.is_valid())
        self.is_named &= to_bool_mask(self.nodes.field("source").is_valid())[slots.node]

        children = np.flatnonzero(~forest.is_root)
        children = children[np.argsort(forest.parent[children], kind="stable")]
        child_idx, self._inputs = expand_ranges(
            slots.first[children], slots.widths[children]
        )
        self._n_inputs = np.bincount(
            forest.parent[children[child_idx]], minlength=len(self.nodes)
        )
        self._first_input = np.cumsum(self._n_inputs) - self._n_inputs

        parent_slots = np.repeat(np.arange(len(refs)), get_list_lengths(refs))
        child_slots = self.inputs_at(slots.node[parent_slots], refs.flatten())
        has_invalid_refs = to_bool_mask(refs.is_null()) | (
            np.bincount(parent_slots[child_slots < 0], minlength=len(refs)) > 0
        )
        self.broken = has_invalid_refs & ~self.is_scanned
        self.is_constant = (
            (get_list_lengths(refs) == 0) & ~has_invalid_refs & ~self.is_scanned
        )
        self._above, self._below = (
            endpoints[(child_slots >= 0) & ~self.is_scanned[parent_slots]]
            for endpoints in (parent_slots, child_slots)
        )

    def inputs_at(self, nodes: np.ndarray, positions: pa.Array) -> np.ndarray:
        """Return the slot at each position in a node's inputs, or -1 if the position is null or out of range."""
        offsets = positions.fill_null(-1).to_numpy()
        in_bounds = (offsets >= 0) & (offsets < self._n_inputs[nodes])
        input_slots = np.full(len(offsets), -1)
        input_slots[in_bounds] = self._inputs[
            (self._first_input[nodes] + offsets)[in_bounds]
        ]
        return input_slots

    def listed(self, field: str) -> tuple[np.ndarray, pa.Array]:
        """Explode a list field of the nodes into (node indices, elements)."""
        lists = self.nodes.field(field)
        return (
            np.repeat(np.arange(len(lists)), get_list_lengths(lists)),
            lists.flatten(),
        )

    def recorded_edges(self) -> SlotEdges:
        return SlotEdges(len(self.names), (self._above, self._below))

    def copy_edges(self) -> SlotEdges:
        is_copy_edge = self.is_copy[self._above]
        return SlotEdges(
            len(self.names), (self._above[is_copy_edge], self._below[is_copy_edge])
        )

    def cautious_edges(self) -> SlotEdges:
        """Return the recorded edges plus conservative edges from each broken slot to every input of its node."""
        broken_slots = np.flatnonzero(self.broken)
        broken_idx, input_idx = expand_ranges(
            self._first_input[self.slots.node[broken_slots]],
            self._n_inputs[self.slots.node[broken_slots]],
        )
        return SlotEdges(
            len(self.names),
            (self._above, self._below),
            (broken_slots[broken_idx], self._inputs[input_idx]),
        )

    def outputs(self, slots: np.ndarray) -> dict:
        """Return the ``_OUTPUT_SCHEMA`` columns for root slots, with nulls where the slot is -1."""
        slot_ids = pa.array(slots, mask=slots < 0)
        output_idx = pa.array(self.slots.index, pa.int32())
        return {
            "output_idx": output_idx.take(slot_ids),
            "output_name": self.names.take(slot_ids),
        }

    def origins(self, slots: np.ndarray) -> dict:
        """Return the ``_ORIGIN_SCHEMA`` columns, with nulls unless the slot is a named column of a named table."""
        is_unnamed = ~self.is_named[slots]
        return {
            "origin_table": self.nodes.field("source").take(
                pa.array(self.slots.node[slots], mask=is_unnamed)
            ),
            "origin_column": self.names.take(pa.array(slots, mask=is_unnamed)),
        }


def direct_origins(plans: DataFrame) -> DataFrame:
    """Trace each output to its origins within its plan. Every output has at least one row; duplicates are possible.

    ``resolution`` is exact for a scanned column, constant for a value with no column dependencies, and opaque if the
    capture lacks the information. ``computed`` is false if a passthrough-only path exists.
    """

    def trace(batch: pa.Array) -> tuple[np.ndarray, dict]:
        graph = _ColumnDependencyGraph(batch)
        root_slots = graph.slots.of_roots
        is_terminal = graph.is_scanned | graph.broken | graph.is_constant
        root_idx, origin_slots = graph.recorded_edges().ends(root_slots, is_terminal)
        copy_root_idx, copy_origin_slots = graph.copy_edges().ends(
            root_slots, is_terminal & graph.is_copy
        )
        resolution = pa.array(["opaque", "exact", "constant"]).take(
            (graph.is_named + 2 * graph.is_constant)[origin_slots]
        )
        computed = ~np.isin(
            root_idx * len(is_terminal) + origin_slots,
            copy_root_idx * len(is_terminal) + copy_origin_slots,
        )
        result_columns = graph.outputs(root_slots[root_idx]) | graph.origins(
            origin_slots
        )
        return graph.slots.plan[origin_slots], result_columns | {
            "resolution": resolution,
            "computed": computed,
        }

    result_schema = (
        f"{_OUTPUT_SCHEMA}, {_ORIGIN_SCHEMA}, resolution string, computed boolean"
    )
    return trace_plans(plans.select("domain", "target", "nodes"), trace, result_schema)


def find_required_columns(plans: DataFrame) -> DataFrame:
    """Return the scanned columns each output may depend on, plus those that affect any node's rows (null output)."""

    def trace(batch: pa.Array) -> tuple[np.ndarray, dict]:
        graph = _ColumnDependencyGraph(batch)
        edges = graph.cautious_edges()
        used_slots = graph.inputs_at(*graph.listed("uses"))
        root_idx, data_deps = edges.ends(graph.slots.of_roots, graph.is_named)
        control_deps = np.flatnonzero(
            edges.reachable(used_slots[used_slots >= 0]) & graph.is_named
        )
        output_slots = np.append(
            graph.slots.of_roots[root_idx], np.full_like(control_deps, -1)
        )
        origin_slots = np.append(data_deps, control_deps)
        return graph.slots.plan[origin_slots], graph.outputs(
            output_slots
        ) | graph.origins(origin_slots)

    return trace_plans(
        plans.select("domain", "target", "nodes"),
        trace,
        f"{_OUTPUT_SCHEMA}, {_ORIGIN_SCHEMA}",
    )


def find_join_key_pairs(plans: DataFrame) -> DataFrame:
    """Return the pairs of scanned columns that reach the join at ``pos`` unchanged and are compared as join keys."""

    def trace(batch: pa.Array) -> tuple[np.ndarray, dict]:
        graph = _ColumnDependencyGraph(batch)
        edges, (join_nodes, join_keys) = graph.copy_edges(), graph.listed("join_keys")
        is_join = to_bool_mask(pc.equal(graph.nodes.field("kind"), "Join"))[join_nodes]

        def trace_join_side(positions: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            key_slots = graph.inputs_at(join_nodes, positions)
            valid_keys = np.flatnonzero(is_join & (key_slots >= 0))
            key_idx, origin_slots = edges.ends(
                key_slots[valid_keys], graph.is_named & graph.is_copy
            )
            return valid_keys[key_idx], origin_slots

        (left_keys, left_slots), (right_keys, right_slots) = map(
            trace_join_side, join_keys.flatten()
        )
        n_right = np.bincount(right_keys, minlength=len(join_keys))
        left_idx, right_idx = expand_ranges(
            (np.cumsum(n_right) - n_right)[left_keys], n_right[left_keys]
        )
        slots_by_side = {"one": left_slots[left_idx], "other": right_slots[right_idx]}
        result_columns = {
            name: pa.record_batch(graph.origins(slots)).to_struct_array()
            for name, slots in slots_by_side.items()
        }
        root_nodes = (graph.slots.node - graph.slots.pos)[left_slots[left_idx]]
        return (
            graph.slots.plan[left_slots[left_idx]],
            {"pos": join_nodes[left_keys[left_idx]] - root_nodes} | result_columns,
        )

    result_schema = (
        f"pos bigint, one struct<{_ORIGIN_SCHEMA}>, other struct<{_ORIGIN_SCHEMA}>"
    )
    return trace_plans(plans.select("domain", "nodes"), trace, result_schema)

"""Following copied columns by name, in captures that hold only the SQL text of their columns."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.columns.tracing import (
    SlotEdges,
    ColumnSlots,
    to_bool_mask,
    get_list_lengths,
    expand_ranges,
    trace_plans,
)
from planloom.functions.sql_text import output_body, output_name
from planloom.plans.captures import RELATION_KINDS
from planloom.plans.layout import Forest
from planloom.session import register_module_by_value

register_module_by_value(__name__)

_ORIGIN_SCHEMA = "output_idx int, relation_pos int, output_name string, source string, origin_column string"


def _prepare_node(node: Column) -> Column:
    """A node with the ``names`` and ``bodies`` of its columns, so that Python needn't look into SQL text."""
    bodies = F.when(
        node["kind"] == "Project", F.transform(node["columns"], output_body)
    ).otherwise(node["columns"])
    fields = (
        node[name].alias(name) for name in ("kind", "num_children", "by_name", "source")
    )
    return F.struct(
        *fields,
        F.transform(node["columns"], output_name).alias("names"),
        bodies.alias("bodies")
    )


def _trace_origins(plans: pa.Array) -> tuple[np.ndarray, dict]:
    kinds, n_children, by_name, sources, names, bodies = plans.flatten().flatten()
    forest = Forest.of_nodes(plans)
    has_child = n_children.to_numpy() > 0

    def is_a(*wanted: str) -> np.ndarray:
        return to_bool_mask(pc.is_in(kinds, pa.array(wanted, kinds.type)))

    # A filter or union shows the columns of its first child, which is the next node.
    shows_child = is_a("Filter", "Union") & has_child
    owner = np.minimum.accumulate(np.where(shows_child, len(kinds), forest.node)[::-1])[
        ::-1
    ]
    n_listed = get_list_lengths(names)
    slots = ColumnSlots(forest, (n_listed * is_a("Project", *RELATION_KINDS))[owner])
    listed_at = (np.cumsum(n_listed) - n_listed)[owner[slots.node]] + slots.index
    names, bodies = names.flatten(), bodies.flatten()
    codes = (
        pa.concat_arrays([names, bodies])
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    name, body = codes.reshape(2, -1)[:, listed_at]

    named = np.flatnonzero(name >= 0)
    keys, first = np.unique(
        slots.node[named] * len(codes) + name[named], return_index=True
    )
    first_named = np.append(named[first], -1)

    # One candidate edge for each slot and each child that it passes to.
    passes = is_a("Union")[forest.parent] | (
        is_a("Project", "Filter")[forest.parent] & (forest.sibling_idx == 0)
    )
    children = np.flatnonzero(passes & ~forest.is_root)
    which, above = expand_ranges(
        slots.first[forest.parent[children]], slots.widths[forest.parent[children]]
    )
    child = children[which]
    node = slots.node[above]
    index = slots.index[above]
    projects = is_a("Project")[node]
    wanted = child * len(codes) + np.where(projects, body[above], name[above])
    by_position = np.where(index < slots.widths[child], slots.first[child] + index, -1)
    matches_names = projects | (is_a("Union") & to_bool_mask(by_name))[node]
    below = np.where(
        matches_names, first_named[pd.Index(keys).get_indexer(wanted)], by_position
    )
    exists = (below >= 0) & (name[above] >= 0)

    edges = SlotEdges(len(name), (above[exists], below[exists]))
    which, ends = edges.ends(
        slots.of_roots, is_a(*RELATION_KINDS)[slots.node] & (name >= 0)
    )
    outputs = slots.of_roots[which]
    return slots.plan[ends], {
        "output_idx": slots.index[outputs].astype(np.int32),
        "relation_pos": slots.pos[ends].astype(np.int32),
        "output_name": names.take(listed_at[outputs]),
        "source": sources.take(slots.node[ends]),
        "origin_column": bodies.take(listed_at[ends]),
    }


def find_passthrough_columns(plans: DataFrame) -> DataFrame:
    """The relation columns whose values each output of a current plan carries unchanged."""
    return trace_plans(
        plans.select("domain", F.transform("nodes", _prepare_node).alias("nodes")),
        _trace_origins,
        _ORIGIN_SCHEMA,
    )

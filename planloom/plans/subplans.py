"""Detect identical subplans across flows."""

from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.functions.strict_json import render
from planloom.session import register_module_by_value

register_module_by_value(__name__)


def _hash_subtrees(child_counts: Column | str, serialized_nodes: Column) -> Column:
    """Compute each subtree's ``digest`` and ``size``, and whether it ``repeats`` an earlier one in the same plan.

    A digest covers the node's content and its children's digests, so each node is hashed once regardless of
    depth. When iterating over a pre-order list in reverse, a node's children are on top of the stack.
    """

    @F.arrow_udf("array<struct<digest: binary, size: int, repeats: boolean>>")
    def subtree_digests(counts: pa.Array, node_texts: pa.Array) -> pa.Array:
        num_children = counts.flatten().to_numpy().tolist()
        digests = (
            node_texts.flatten().cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        sizes, stack = [1] * len(num_children), []
        for node in reversed(range(len(num_children))):
            hasher = sha256(digests[node])
            for _ in range(num_children[node]):
                child = stack.pop()
                hasher.update(digests[child])
                sizes[node] += sizes[child]
            digests[node] = hasher.digest()
            stack.append(node)
        is_duplicate = pd.DataFrame(
            {"plan": counts.value_parent_indices(), "digest": digests}
        ).duplicated()
        subtrees = pa.StructArray.from_arrays(
            [
                pa.array(digests, pa.binary()),
                pa.array(sizes, pa.int32()),
                pa.array(is_duplicate),
            ],
            ["digest", "size", "repeats"],
        )
        offsets = counts.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], subtrees)

    return subtree_digests(child_counts, serialized_nodes)


def find_shared_subplans(plans: DataFrame) -> DataFrame:
    """Return each subtree of two or more nodes shared by multiple current plans, with its first occurrence."""
    occurrences = (
        plans.withColumn(
            "subtrees",
            _hash_subtrees("nodes.num_children", F.transform("nodes", render)),
        )
        .selectExpr(
            "domain", "posexplode(arrays_zip(nodes.kind, subtrees)) AS (pos, node)"
        )
        .select("domain", "pos", "node.kind", "node.subtrees.*")
        .where("size > 1")
    )
    return (
        occurrences.groupBy("digest", "kind", "size")
        .agg(
            F.expr("min(struct(domain, pos)) AS first"),
            F.expr("count_if(NOT repeats) AS domains"),
            F.expr("count(*) AS occurrences"),
        )
        .where("domains > 1")
        .selectExpr(
            "first.domain AS first_domain",
            "first.pos AS first_pos",
            "kind AS root_kind",
            "size AS node_count",
            "domains",
            "occurrences",
        )
    )

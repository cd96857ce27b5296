"""Capture the logical plan of a live DataFrame as a single row.

This is the only module that inspects Spark's internal plan nodes, and it requires a classic session, not Spark
Connect. It uses the analyzed plan, where names are resolved but the optimizer hasn't yet merged or reordered
the original operators. Subqueries inside an expression remain part of that expression's SQL text.
"""

import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame

from planloom.sources.tables import SCHEMAS, create_inline_table
from planloom.storage.folders import Folder

_ATTRIBUTE_REFERENCE = "AttributeReference"
# Node kinds in which no column affects row selection. For unknown kinds, assume every input column does.
_PASSTHROUGH_KINDS = (
    "Project",
    "Union",
    "SubqueryAlias",
    "View",
    "GlobalLimit",
    "LocalLimit",
    "Repartition",
    "ResolvedHint",
)


def capture_plan(df: DataFrame, domain: str, target: str | None = None) -> DataFrame:
    """Capture the plan of ``df`` as a ``plan_captures`` row for the flow ``domain``, without executing the query.

    ``target`` is the output table, or the output directory if it contains a slash. Other flows are
    linked to this one if they scan that target.
    """
    return _build_capture(df, domain, target, "plan_captures", _describe_node)


def capture_resolved_plan(
    df: DataFrame, domain: str, target: str | None = None
) -> DataFrame:
    """Like ``capture_plan``, but return a ``resolved_plans`` row with column-level lineage for every node."""
    return _build_capture(df, domain, target, "resolved_plans", _describe_resolved_node)


def _build_capture(
    df: DataFrame, domain: str, target: str | None, table: str, describe_node: Callable
) -> DataFrame:
    if target and "/" in target:
        fs, path = Folder(df.sparkSession, target).hadoop()
        target = fs.makeQualified(path).toString()
    now = datetime.now(UTC).replace(tzinfo=None)
    row = {
        "capture_id": uuid.uuid4().int >> 65,
        "domain": domain,
        "captured_at": now,
        "received_at": now,
        "target": target,
        "nodes": list(
            _traverse_preorder(df._jdf.queryExecution().analyzed(), describe_node)
        ),
    }
    return create_inline_table(df.sparkSession, [row], SCHEMAS[table])


def _seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _traverse_preorder(root, describe_node: Callable) -> Iterator[dict]:
    stack = [root]
    while stack:
        plan = stack.pop()
        kind = plan.nodeName()
        children = _seq_to_list(plan.children())
        yield {"kind": kind, "num_children": len(children), **describe_node(kind, plan)}
        stack.extend(reversed(children))


def _describe_resolved_node(kind: str, plan) -> dict:
    """Resolve column lineage by expression ID. Outputs that match no input or expression get null ``refs``."""
    ids_by_child = [
        [column.exprId().id() for column in _seq_to_list(child.output())]
        for child in _seq_to_list(plan.children())
    ]
    positions = {
        expr_id: position
        for position, expr_id in enumerate(chain.from_iterable(ids_by_child))
    }
    expressions = _seq_to_list(plan.expressions())
    aliased_exprs = {
        alias.exprId().id(): alias.child()
        for alias in expressions
        if alias.nodeName() == "Alias"
    }

    def get_refs(*exprs) -> list[int | None]:
        """Return the referenced input positions. None represents subquery columns, which aren't among the inputs."""
        refs = {
            positions.get(attr.exprId().id())
            for expr in exprs
            for attr in _seq_to_list(expr.references().toSeq())
        }
        return sorted(refs - {None}) + [None] * (
            None in refs or any("subquery" in expr.sql() for expr in exprs)
        )

    def describe_output(index: int, column) -> dict:
        expr = aliased_exprs.get(column.exprId().id())
        expr_id = column.exprId().id()
        if kind in ("Union", "Intersect"):
            lineage = {
                "refs": [
                    index + len(ids_by_child[0]) * child_idx
                    for child_idx in range(len(ids_by_child))
                ]
            }
        elif expr_id in positions:
            lineage = {"refs": [positions[expr_id]]}
        elif (expr := plan.generator() if kind == "Generate" else expr) is not None:
            lineage = {
                "refs": get_refs(expr),
                "expression": (
                    None if expr.nodeName() == _ATTRIBUTE_REFERENCE else expr.sql()
                ),
            }
        else:
            lineage = {"refs": [] if kind in ("LocalRelation", "Range") else None}
        return {"name": column.name(), **lineage}

    control_exprs = (
        expressions if kind in ("Filter", "Join", "Sort", "Generate") else None
    )
    control_exprs = (
        _seq_to_list(plan.groupingExpressions())
        if kind == "Aggregate"
        else control_exprs
    )
    equality_refs = map(
        get_refs, _extract_column_equalities(expressions if kind == "Join" else [])
    )
    join_keys = [
        tuple(pair)
        for pair in equality_refs
        if pair[0] < len(ids_by_child[0]) <= pair[-1]
    ]
    return {
        "source": _source(plan) if kind == "LogicalRelation" else None,
        "outputs": [
            describe_output(index, column)
            for index, column in enumerate(_seq_to_list(plan.output()))
        ],
        "condition": (
            expressions[0].sql() if kind in ("Filter", "Join") and expressions else None
        ),
        "uses": (
            []
            if kind in _PASSTHROUGH_KINDS
            else (
                list(positions.values())
                if control_exprs is None
                else get_refs(*control_exprs)
            )
        ),
        "join_keys": [
            {"left_ref": left, "right_ref": right} for left, right in join_keys
        ],
    }


def _extract_column_equalities(conditions: list) -> Iterator:
    """Yield the conjuncts that test two column references for equality."""
    for expr in conditions:
        operands = _seq_to_list(expr.children())
        if expr.nodeName() == "And":
            yield from _extract_column_equalities(operands)
        elif expr.nodeName() in ("EqualTo", "EqualNullSafe") and {
            x.nodeName() for x in operands
        } == {_ATTRIBUTE_REFERENCE}:
            yield expr


def _describe_node(kind: str, plan) -> dict:
    if kind == "Filter":
        return {"condition": plan.condition().sql()}
    if kind == "Union":
        return {"by_name": plan.byName(), "allow_missing": plan.allowMissingCol()}
    if kind in ("Project", "LocalRelation", "LogicalRelation"):
        expressions = plan.projectList() if kind == "Project" else plan.output()
        source = _source(plan) if kind == "LogicalRelation" else None
        return {
            "columns": [expression.sql() for expression in _seq_to_list(expressions)],
            "source": source,
        }
    return {}


def _source(scan) -> str | None:
    """Return a scan's ``database.table``, falling back to its root path if it has exactly one."""
    if scan.catalogTable().isDefined():
        table = scan.catalogTable().get()
        return f"{table.database()}.{table.identifier().table()}"
    if scan.relation().getClass().getSimpleName() == "HadoopFsRelation":
        root_paths = scan.relation().location().rootPaths()
        return root_paths.head().toString() if root_paths.size() == 1 else None
    return None

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from planloom.plans.captures import (
    PLAN_STORE_CONF_KEY,
    current_plans,
    read_current_plans,
    get_rejected_captures,
)
from planloom.plans.history import build_plan_versions, get_plans_as_of
from planloom.plans.ingest import PlanStore, read_capture_files
from planloom.plans.nodes import mask_plans, explode_nodes, explode_nodes_with_positions
from planloom.plans.subplans import find_shared_subplans
from planloom.sources.files import write_files
from tests.support import (
    at,
    make_capture,
    node,
    make_scan,
    table,
    collect_sorted_tuples,
)

TREES = st.recursive(
    st.just(node("Range")),
    lambda trees: st.lists(trees, min_size=1, max_size=4).map(
        lambda t: node("Union", *t)
    ),
)


def make_nodes_from_child_counts(*child_counts: int | None) -> list[dict]:
    return [{"kind": "Union", "num_children": count} for count in child_counts]


def reference_positions(nodes: list[dict]) -> list[tuple]:
    positions, counts_by_depth = [], Counter()

    def visit(parent_pos: int | None, depth: int, sibling_idx: int) -> None:
        pos = len(positions)
        level_idx = counts_by_depth[depth]
        counts_by_depth[depth] += 1
        positions.append(None)
        for child_idx in range(nodes[pos]["num_children"]):
            visit(pos, depth + 1, child_idx)
        positions[pos] = (
            pos,
            parent_pos,
            depth,
            sibling_idx,
            level_idx,
            len(positions) - pos,
        )

    visit(None, 1, 0)
    return positions


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(trees=st.lists(TREES, min_size=10, max_size=30))
def test_node_positions_match_recursive_traversal(spark, trees):
    plans = table(
        spark,
        "plan_captures",
        (make_capture(n, "d", tree) for n, tree in enumerate(trees)),
    ).coalesce(2)
    actual = collect_sorted_tuples(
        explode_nodes_with_positions(plans),
        "capture_id",
        "pos",
        "parent_pos",
        "depth",
        "sibling_idx",
        "level_idx",
        "size",
    )
    assert actual == [
        (n, *position)
        for n, tree in enumerate(trees)
        for position in reference_positions(tree)
    ]


def test_node_positions_handle_very_deep_and_wide_plans(spark):
    size = 100_000
    deep_plan = make_nodes_from_child_counts(*[1] * size, 0)
    wide_plan = make_nodes_from_child_counts(size, *[0] * size)
    nodes_df = explode_nodes_with_positions(
        table(
            spark,
            "plan_captures",
            [make_capture(1, "deep", deep_plan), make_capture(2, "wide", wide_plan)],
        )
    )
    assert collect_sorted_tuples(
        nodes_df.filter(f"pos = {size}"), "domain", "parent_pos", "sibling_label"
    ) == [
        ("deep", size - 1, f"{size + 1}_0"),
        ("wide", 0, f"2_{size - 1}"),
    ]


def test_invalid_captures_report_first_rejection_reason(spark):
    cases = [
        (None, [], "null_domain"),
        ("d", None, "no_nodes"),
        ("d", [], "no_nodes"),
        ("d", [None], "bad_node"),
        ("d", make_nodes_from_child_counts(0, None), "bad_node"),
        ("d", make_nodes_from_child_counts(-1), "bad_node"),
        ("d", make_nodes_from_child_counts(0, 1), "extra_nodes"),
        ("d", make_nodes_from_child_counts(2, 0), "missing_nodes"),
        ("d", make_nodes_from_child_counts(2**31 - 1, 2**31 - 1), "missing_nodes"),
        ("", make_nodes_from_child_counts(1, 0), None),
    ]
    captures = [
        make_capture(n, domain, nodes) for n, (domain, nodes, _) in enumerate(cases)
    ]
    actual = collect_sorted_tuples(
        get_rejected_captures(table(spark, "plan_captures", captures * 2)),
        "capture_id",
        "reason",
    )
    assert actual == [(n, reason) for n, (_, _, reason) in enumerate(cases) if reason]


def test_current_plan_is_latest_valid_capture(spark):
    captures = [
        make_capture(1, "d", make_scan(), captured_at=at(days=2)),
        make_capture(2, "d", make_scan(), captured_at=at(days=2)),
        make_capture(3, "d", make_scan(), captured_at=at(days=1)),
        make_capture(4, "d", [], captured_at=at(days=3)),
        make_capture(5, "d ", make_scan()),
    ]
    assert collect_sorted_tuples(
        current_plans(table(spark, "plan_captures", captures)), "capture_id"
    ) == [(2,), (5,)]


def test_reverted_plan_creates_new_version_with_its_nodes(spark):
    sources = ["t", "t", "u", "t", "t", "t"]
    captures = [
        make_capture(50 * n, "d", make_scan(source)) for n, source in enumerate(sources)
    ]
    versions = build_plan_versions(table(spark, "plan_captures", captures * 2))
    assert collect_sorted_tuples(
        versions.selectExpr("version", "valid_to", "captures", "nodes[0].source")
    ) == [
        (1, at(minutes=100), 2, "t"),
        (2, at(minutes=150), 1, "u"),
        (3, None, 3, "t"),
    ]
    assert collect_sorted_tuples(
        explode_nodes(get_plans_as_of(versions, at(minutes=100))), "version", "source"
    ) == [(2, "u")]


def test_shared_subplans_require_identical_fields(spark):
    def make_projection(columns):
        return node("Project", make_scan("t"), columns=columns)

    variants = [None, [], [None], [""], ["a", "b"], ["a,b"], ["b", "a"]]
    captures = [
        make_capture(n, f"d{n}", make_projection(columns))
        for n, columns in enumerate(variants)
    ]
    captures.append(
        make_capture(
            9, "twice", node("Union", make_projection([None]), make_projection([None]))
        )
    )
    shared_subplans = find_shared_subplans(
        table(spark, "plan_captures", captures).coalesce(1)
    )
    assert collect_sorted_tuples(shared_subplans) == [("d2", 0, "Project", 2, 2, 3)]


def test_mask_plans_replaces_only_literals(spark):
    plan = node(
        "Project",
        node("Filter", make_scan("t1", "c1"), condition="c1 > 5"),
        columns=["'x' AS y", None],
    )
    masked = explode_nodes(
        mask_plans(table(spark, "plan_captures", [make_capture(1, "d", plan)]))
    )
    assert collect_sorted_tuples(masked, "pos", "columns", "condition", "source") == [
        (0, ["? AS y", None], None, None),
        (1, None, "c1 > ?", None),
        (2, ["c1"], None, "t1"),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_ingestion_is_order_independent_and_idempotent(spark, tmp_path, order):
    latest_timestamp = at(days=1, microseconds=123_456)
    batches = [
        [
            make_capture(1, "a", make_scan("old")),
            make_capture(2, "b", make_scan("b")),
            make_capture(3, None, make_scan()),
        ],
        [
            make_capture(4, "a", make_scan("new"), captured_at=latest_timestamp),
            make_capture(5, "b", make_nodes_from_child_counts(1)),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        write_files(
            table(spark, "plan_captures", batch), f"{tmp_path}/in{batch_id}", "json"
        )
    # Deliberately malformed records for this test.
    (tmp_path / "in1" / "broken.json").write_text(
        '{"capture_id": 6, "doma\n{"domain": "no id"}\n'
    )
    store = PlanStore(spark, str(tmp_path / "store"))
    for batch_id in order:
        store.load(read_capture_files(spark, f"{tmp_path}/in{batch_id}"))
    assert collect_sorted_tuples(
        store.plans.read().selectExpr("domain", "captured_at", "nodes[0].source")
    ) == [
        ("a", latest_timestamp, "new"),
        ("b", at(minutes=2), "b"),
    ]
    assert collect_sorted_tuples(
        store.quarantine.table.read(), "capture_id", "reason"
    ) == [
        (None, "unreadable"),
        (None, "unreadable"),
        (3, "null_domain"),
        (5, "missing_nodes"),
    ]


def test_read_current_plans_uses_plan_store_when_configured(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(PLAN_STORE_CONF_KEY, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_current_plans(session, "unused")
    captures = table(
        spark,
        "plan_captures",
        [
            make_capture(1, "d", make_scan("old")),
            make_capture(2, "d", make_scan("new")),
        ],
    )
    PlanStore(spark, str(tmp_path)).load(captures)
    assert collect_sorted_tuples(
        read_current_plans(session, "unused", ["source"])
    ) == collect_sorted_tuples(current_plans(captures, ["source"]))

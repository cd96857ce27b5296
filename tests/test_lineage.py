import gzip
import json
from collections import Counter
from pathlib import Path

import pytest

from planloom.lineage import graph, jobs
from planloom.lineage.export import (
    build_incremental_requests,
    export_files,
    build_plan_requests,
)
from planloom.lineage.store import ProcessStore, build_graph
from planloom.lineage.style import CLASSIC, LOSSLESS, Style
from planloom.plans.captures import current_plans
from planloom.sources.batches import split_by_arrival_time
from planloom.storage.tables import open_table
from planloom.typedefs.builtin import (
    CATALOG_ATTRIBUTES,
    CATALOG_TYPES,
    build_builtin_bundles,
)
from tests.awkward import EdgeCaseGenerator
from tests.support import make_capture, node, make_scan, table, collect_sorted_tuples

BRANCH = node("Project", node("Filter", make_scan()))

# Each entry is a plan and its expected counts of distinct processes, datasets and relationships in the classic style.
SHAPES = {
    "leaf": (make_scan(), 1, 2, 0),
    "cousins": (
        node("Union", node("Filter", make_scan()), node("Filter", make_scan())),
        4,
        6,
        4,
    ),
    "second cousins": (node("Union", BRANCH, BRANCH), 5, 7, 5),
    "false leaf": (node("Project", node("Join", make_scan(), make_scan())), 1, 2, 0),
    "unsupported root": (node("Aggregate", node("Filter", make_scan())), 0, 0, 0),
    "gap": (node("Union", make_scan(), node("Range"), node("LocalRelation")), 3, 4, 2),
}


@pytest.fixture(scope="module")
def random_captures():
    generator = EdgeCaseGenerator(seed=2)
    return [make_capture(i, f'd"{i}', generator.plan()) for i in range(40)]


def collect_referenced_names(value) -> list[str]:
    if isinstance(value, dict) and "uniqueAttributes" in value:
        return [value["uniqueAttributes"]["qualifiedName"]]
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
    return [name for child in children for name in collect_referenced_names(child)]


def test_classic_style_merges_name_collisions_and_prunes_unsupported_nodes(spark):
    plans = table(
        spark,
        "plan_captures",
        (make_capture(0, name, shape[0]) for name, shape in SHAPES.items()),
    )
    request_counts = Counter(
        collect_sorted_tuples(
            build_plan_requests(plans.coalesce(1), CLASSIC), "domain", "phase"
        )
    )
    for name, (_, *expected) in SHAPES.items():
        assert [request_counts[name, phase] for phase in (2, 1, 4)] == expected, name


def test_inputs_are_in_numeric_order(spark):
    plans = table(
        spark,
        "plan_captures",
        [make_capture(1, "d", node("Union", *[make_scan()] * 12))],
    )
    inputs = graph.processes(plans).filter("pos = 0").first().input_names
    assert inputs == [f"lin_spark_data_1_0-2_{child}@d" for child in range(12)]


@pytest.mark.parametrize(
    "style",
    [LOSSLESS, CLASSIC, Style("own", unsupported="prune"), Style(labels="sibling")],
)
def test_bodies_refer_only_to_earlier_phases_and_use_only_declared_attributes(
    spark, random_captures, style
):
    attributes_by_type = dict.fromkeys(CATALOG_TYPES, set(CATALOG_ATTRIBUTES))
    for bundle in build_builtin_bundles(style).values():
        for typedef in bundle["entityDefs"]:
            attributes_by_type[typedef["name"]] = attributes_by_type[
                typedef["superTypes"][0]
            ] | {a["name"] for a in typedef["attributeDefs"]}
    requests = build_plan_requests(
        table(spark, "plan_captures", random_captures), style
    ).collect()
    phases = {request.request_key: request.phase for request in requests}
    assert len(phases) == len(requests)
    for request in requests:
        body = json.loads(request.body)
        assert all(
            phases[name] < request.phase for name in collect_referenced_names(body)
        )
        if request.endpoint == "entity":
            assert (
                set(body["entity"]["attributes"])
                <= attributes_by_type[body["entity"]["typeName"]]
            )


def test_request_bodies_preserve_special_characters(spark):
    text = 'a = "b" \\ \n\t\x00\x1f / é 🚚 \u2028'
    plans = table(
        spark,
        "plan_captures",
        [make_capture(1, text, node("Filter", make_scan(None), condition=text))],
    )
    attributes = [
        json.loads(row.body)["entity"]["attributes"]
        for row in build_plan_requests(plans).filter("phase = 2").collect()
    ]
    assert (attributes[0]["qualifiedName"], attributes[0]["condition"]) == (
        f"lin_Filter_1_0@{text}",
        text,
    )
    assert attributes[1]["columns"] == []


def test_lossless_graph_preserves_all_nodes_and_edges(spark, tmp_path, random_captures):
    tables = build_graph(table(spark, "plan_captures", random_captures), str(tmp_path))
    plan_count = len(random_captures)
    node_count = sum(len(row["nodes"]) for row in random_captures)
    assert [df.count() for df in tables] == [
        node_count,
        node_count + plan_count,
        plan_count,
        node_count - plan_count,
    ]
    links = collect_sorted_tuples(
        tables.datasets.filter("role = 'link'"), "qualified_name"
    )
    edges = tables.edges()
    assert (
        collect_sorted_tuples(
            edges.filter("edge_type = 'read' AND from_name NOT LIKE '%input@%'"),
            "from_name",
        )
        == links
    )
    assert (
        collect_sorted_tuples(
            edges.filter("edge_type = 'write' AND to_name NOT LIKE '%output@%'"),
            "to_name",
        )
        == links
    )


def test_export_overwrites_previous_output(spark, tmp_path):
    export_files(
        table(spark, "plan_captures", [make_capture(1, "gone", BRANCH)]), str(tmp_path)
    )
    captures = table(
        spark,
        "plan_captures",
        [make_capture(2, "d", make_scan()), make_capture(3, "d", [])],
    )
    second_export = export_files(captures, str(tmp_path), compression="gzip")
    assert {Path(file).parent.name for file in second_export.inputFiles()} == {
        "phase=1",
        "phase=2",
        "phase=3",
    }
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/requests", "json"), "domain", "seq"
    ) == [("d", n) for n in range(4)]
    assert collect_sorted_tuples(open_table(spark, f"{tmp_path}/rejects")) == [
        (3, "d", "no_nodes")
    ]


def test_exported_files_are_compressed_json_lines(spark, tmp_path):
    captures = table(
        spark, "plan_captures", [make_capture(1, "d", node("Union", *[BRANCH] * 50))]
    )
    compressed_export = export_files(captures, f"{tmp_path}/packed")
    assert collect_sorted_tuples(compressed_export) == collect_sorted_tuples(
        export_files(captures, f"{tmp_path}/plain", compression="none")
    )
    compressed, uncompressed = (
        [file.read_bytes() for file in sorted(tmp_path.rglob(pattern))]
        for pattern in ("*.json.gz", "*.json")
    )
    assert list(map(gzip.decompress, compressed)) == uncompressed
    assert 10 * sum(map(len, compressed)) < sum(map(len, uncompressed))


def test_job_persists_tables_across_runs_when_tables_dir_is_set(
    spark, data_root, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.planloom.tables.dir", str(tmp_path))
    counts = [
        jobs.export_requests(session, str(data_root / "sf0.001")).count()
        for _ in range(2)
    ]
    assert (
        counts == [open_table(spark, f"{tmp_path}/export/requests", "json").count()] * 2
    )
    assert (
        spark.read.text(f"{tmp_path}/export/requests", recursiveFileLookup=True).count()
        == counts[0]
    )


def test_applying_incremental_requests_matches_full_export(spark):
    def get_bodies_by_key(captures) -> dict[str, str]:
        return dict(
            collect_sorted_tuples(
                build_plan_requests(current_plans(captures), CLASSIC),
                "request_key",
                "body",
            )
        )

    captures = table(
        spark, "plan_captures", EdgeCaseGenerator(seed=6).tables()["plan_captures"]
    )
    initial_batch, incremental_batch = split_by_arrival_time(captures, "received_at")
    catalog = get_bodies_by_key(initial_batch)
    changes = build_incremental_requests(
        current_plans(initial_batch), current_plans(incremental_batch), CLASSIC
    ).collect()
    assert {change.action for change in changes} == {"create", "update", "delete"}
    for change in changes:
        previous_body = catalog.pop(change.request_key, None)
        assert previous_body != change.body
        assert (previous_body is None) == (change.action == "create")
        if change.action != "delete":
            catalog[change.request_key] = change.body
    assert catalog == get_bodies_by_key(captures)


def test_incremental_merge_is_idempotent(spark, tmp_path):
    initial_batch = [
        make_capture(
            5, "d", node("Project", node("Filter", make_scan(), condition="a"))
        ),
        make_capture(6, "late", make_scan()),
    ]
    incremental_batch = [
        make_capture(
            7, "d", node("Project", node("Filter", node("Range"), condition="b"))
        ),
        make_capture(1, "late", BRANCH),
    ]
    store = ProcessStore(spark, str(tmp_path))
    store.merge(table(spark, "plan_captures", initial_batch))
    assert collect_sorted_tuples(
        store.merge(table(spark, "plan_captures", incremental_batch)),
        "qualified_name",
        "action",
    ) == [
        ("lin_Filter_2_0@d", "update"),
        ("lin_LogicalRelation_3_0@d", "delete"),
        ("lin_Project_1_0@d", "unchanged"),
        ("lin_Range_3_0@d", "insert"),
    ]
    merged = collect_sorted_tuples(store.table.read())
    assert len(merged) == 4
    assert store.merge(table(spark, "plan_captures", incremental_batch)).isEmpty()
    assert collect_sorted_tuples(store.table.read()) == merged


def test_merge_stores_and_compares_undeclared_attributes(spark, tmp_path):
    store = ProcessStore(spark, str(tmp_path))
    store.merge(
        table(
            spark,
            "plan_captures",
            [make_capture(1, "d", node("Join", condition="a = b"))],
        )
    )
    store.merge(
        table(
            spark,
            "plan_captures",
            [make_capture(2, "d", node("Join", condition="a = c"))],
        )
    )
    assert collect_sorted_tuples(store.table.read(), "condition", "action") == [
        ("a = c", "update")
    ]


@pytest.mark.parametrize(
    "choice",
    [{"prefix": "it's"}, {"prefix": ""}, {"labels": "x"}, {"unsupported": "x"}],
)
def test_style_rejects_invalid_options(choice):
    with pytest.raises(ValueError):
        Style(**choice)

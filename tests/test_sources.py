import json
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from planloom.cars import jobs as cars
from planloom.lineage import graph
from planloom.sources.files import (
    write_type_documents,
    read_text_files,
    read_type_documents,
)
from planloom.sources.live import capture_plan
from planloom.sources.small_files import write_shards
from planloom.storage.folders import Folder
from planloom.typedefs.builtin import build_builtin_bundles
from planloom.typedefs.documents import build_bundle_requests, get_rejected_documents
from tests.support import at, table, collect_sorted_tuples


def test_capture_plan_preserves_example_job_structure(spark, data_root):
    capture_df = capture_plan(cars.cars_job(spark, str(data_root / "sf0.001")), "d")
    processes = collect_sorted_tuples(
        graph.processes(capture_df), "pos", "name", "columns", "condition", "by_name"
    )
    timestamp_expr = "TIMESTAMP_NTZ '2025-04-01 00:00:00' AS processedDDTM"
    assert [row[1:] for row in processes] == [
        ("lin_project_1_0", ["model", "manufacturer", timestamp_expr], None, None),
        ("lin_project_2_0", ["model", "manufacturer"], None, None),
        ("lin_filter_3_0", None, "(NOT (manufacturer = 'Audi'))", None),
        ("lin_union_4_0", None, None, False),
        ("lin_logicalRelation_5_0@d", ["model", "manufacturer"], None, None),
        ("lin_project_5_1", ["_1 AS model", "_2 AS manufacturer"], None, None),
        ("lin_local_relation_6_0@d", ["_1", "_2"], None, None),
    ]


def test_example_job_publishes_its_lineage(spark, data_root):
    type_stems = [
        "data",
        "process",
        "project",
        "filter",
        "union",
        "LocalRelation",
        "LogicalRelation",
        "flow",
    ]
    dataset_labels = [
        "output",
        "input",
        "1_0-2_0",
        "2_0-3_0",
        "3_0-4_0",
        "4_0-5_0",
        "4_0-5_1",
        "5_1-6_0",
    ]
    node_names = "Project_1_0 Project_2_0 Filter_3_0 Union_4_0 LogicalRelation_5_0 Project_5_1 LocalRelation_6_0"
    processes = [f"lin_{node_name}@cars.example" for node_name in node_names.split()]
    parents = [processes[pos] for pos in (0, 1, 2, 3, 3, 5)]
    expected = [
        *((0, "types/typedefs", f"lin_spark_{stem}_type") for stem in type_stems),
        (0, "types/typedefs", "lin_x_lin"),
        *(
            (1, "entity", f"lin_spark_data_{label}@cars.example")
            for label in dataset_labels
        ),
        *((2, "entity", name) for name in processes),
        (3, "entity", "lin_spark_flow@cars.example"),
        *(
            (4, "relationship", f"{parent}>{child}")
            for parent, child in zip(parents, processes[1:])
        ),
    ]
    sent_requests_df = cars.cars_job_lineage_export(spark, str(data_root / "sf0.001"))
    assert collect_sorted_tuples(sent_requests_df) == [
        (seq, *request) for seq, request in enumerate(expected)
    ]


def test_capture_plan_records_sources_without_executing_query(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "files"))
    spark.range(1).write.saveAsTable("captured_table")
    joined_df = spark.table("captured_table").join(
        spark.read.parquet(str(tmp_path / "files")), "id"
    )
    row = capture_plan(
        joined_df.select(F.raise_error("must not run")), "d", target="mart.out"
    ).first()
    assert row.target == "mart.out"
    assert "Join" in [node.kind for node in row.nodes]
    assert [node.source for node in row.nodes if node.source] == [
        "default.captured_table",
        f"file:{tmp_path}/files",
    ]


def test_source_and_target_paths_normalize_to_same_name(spark, tmp_path):
    row = capture_plan(
        spark.read.schema("id int").parquet(str(tmp_path)), "d", target=f"{tmp_path}/"
    ).first()
    assert row.target == row.nodes[0].source


def test_run_timestamp_is_read_from_config(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.planloom.runAt", "2026-01-02T05:00+02:00")
    timestamped_df = cars.project_run_timestamp(session, str(data_root / "sf0.001"))
    assert timestamped_df.first().processedDDTM == datetime(2026, 1, 2, 3)


def test_type_documents_are_read_from_whole_files(spark, tmp_path):
    bundles = list(build_builtin_bundles().values())
    (tmp_path / "own.json").write_text(json.dumps(bundles, indent=2))
    (tmp_path / "object.json").write_text("{}")
    documents_df = read_type_documents(spark, str(tmp_path))
    assert [
        json.loads(body)
        for _, body in collect_sorted_tuples(
            build_bundle_requests(documents_df), "ordinal", "body"
        )
    ] == bundles
    assert collect_sorted_tuples(get_rejected_documents(documents_df), "reason") == [
        ("not_array",)
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_writes_one_file_per_document_and_lists_mounted_files_on_executors(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Folder, "mount_path", lambda _: None)
    # The malformed bodies are synthetic test data.
    bodies = ["[]", "[]", "", None, '\ufeff["é",\r\n', "[1]\n"]
    rows = (
        {"doc_id": n, "submitted_at": at(), "body": body}
        for n, body in enumerate(bodies)
    )
    write_type_documents(
        table(spark, "typedef_docs", rows), str(output_dir := tmp_path / "type files")
    )
    expected = [(n, f"{body}\n") for n, body in enumerate(bodies) if body is not None]
    assert sorted(
        file.read_bytes().decode() for file in output_dir.rglob("*.txt")
    ) == sorted(body for _, body in expected)
    documents_df = read_type_documents(spark, str(output_dir))
    assert collect_sorted_tuples(documents_df, "doc_id", "body") == expected
    assert sum(file.endswith(".txt") for file in documents_df.inputFiles()) == (
        0 if mounted else len(expected)
    )
    if mounted:
        assert (
            "Broadcast"
            not in documents_df._jdf.queryExecution().executedPlan().toString()
        )


def test_write_shards_does_not_duplicate_files_on_task_retry(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    text_df = (
        session.range(5, numPartitions=1)
        .selectExpr("string(id) AS text")
        .mapInArrow(fail_once, "text string")
    )
    write_shards(text_df, output_dir := str(tmp_path / "files"))
    assert collect_sorted_tuples(read_text_files(spark, output_dir)) == [
        (f"{n}\n",) for n in range(5)
    ]

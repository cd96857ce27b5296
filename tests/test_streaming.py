"""Streaming tests with out-of-order, late and duplicate rows, restarting the query after every batch."""

import pytest
from pyspark.errors import StreamingQueryException

from planloom.sources.tables import SCHEMAS
from planloom.storage.tables import KeyedTable
from planloom.streaming import captures, deliveries
from planloom.streaming.relationships import RelationshipTracker
from planloom.streaming.replay import StreamReplay
from planloom.streaming.upserts import StreamTable
from tests.support import (
    at,
    attempt,
    make_capture,
    make_entity_body,
    node,
    make_relationship_body,
    request,
    make_scan,
    table,
    collect_sorted_tuples,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class FileStreamSource:
    def __init__(self, spark, base_dir, name: str):
        self._spark = spark
        self._name = name
        self._path = base_dir / name
        self._path.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self._path))

    def put(self, *rows: dict) -> None:
        table(self._spark, self._name, rows).coalesce(1).write.mode("append").parquet(
            str(self._path)
        )


def process_available_data(job):
    job.writer.trigger(availableNow=True).start().awaitTermination()
    return job.read()


def test_continuous_export_uses_latest_valid_plan(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "plan_captures")
    export = captures.ContinuousExport(source.stream, str(tmp_path / "job"))
    source.put(make_capture(2, "d", node("Filter", make_scan())))
    assert (
        collect_sorted_tuples(process_available_data(export), "capture_id")
        == [(2,)] * 7
    )
    source.put(make_capture(3, "d", make_scan()), make_capture(4, "d", []))
    process_available_data(export)
    source.put(
        make_capture(1, "d", node("Project", make_scan())), make_capture(4, "d", [])
    )
    assert (
        collect_sorted_tuples(
            process_available_data(export).filter("body IS NOT NULL"), "capture_id"
        )
        == [(3,)] * 4
    )
    assert collect_sorted_tuples(
        export.quarantine.table.read(), "capture_id", "reason"
    ) == [(4, "no_nodes")]


def test_batch_failing_after_write_is_not_double_counted(spark, tmp_path, monkeypatch):
    original_upsert = KeyedTable.upsert
    failures = [OSError("lost after writing")]

    def upsert_then_fail_once(self, changes):
        original_upsert(self, changes)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail_once)
    source = FileStreamSource(spark, tmp_path, "plan_captures")
    plans_table = StreamTable(
        captures.aggregate_distinct_plans(source.stream),
        str(tmp_path / "job"),
        ["domain", "plan"],
    )
    source.put(make_capture(50_000, "d", make_scan()))
    with pytest.raises(StreamingQueryException):
        process_available_data(plans_table)
    source.put(
        make_capture(50_000, "d", make_scan()), make_capture(1, "d", make_scan())
    )
    assert collect_sorted_tuples(
        process_available_data(plans_table),
        "first_capture_id",
        "last_seen_at",
        "captures",
    ) == [(1, at(minutes=50_000), 2)]


def test_watermark_drops_late_rows_to_bound_state(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "plan_captures")
    health_table = StreamTable(
        captures.aggregate_hourly_health(source.stream, "1 day"),
        str(tmp_path / "job"),
        ["window_start"],
    )
    source.put(make_capture(6000, "d", make_scan()))
    process_available_data(health_table)
    source.put(
        make_capture(6000, "d", make_scan()),
        make_capture(6001, None, make_scan()),
        make_capture(1, "too late", make_scan()),
    )
    assert collect_sorted_tuples(process_available_data(health_table)) == [
        (at(minutes=6000), 2, 1, 0)
    ]


def test_relationship_is_linked_only_after_both_entities_arrive(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "catalog_requests")
    tracker = RelationshipTracker(source.stream, str(tmp_path / "job"))
    source.put(
        request(3, make_relationship_body("a", "b"), endpoint="relationship"),
        request(1, make_entity_body("a")),
    )
    assert collect_sorted_tuples(
        process_available_data(tracker), "state", "linked_at"
    ) == [("waiting", None)]
    source.put(request(9, make_entity_body("b")))
    assert collect_sorted_tuples(
        process_available_data(tracker), "state", "linked_at"
    ) == [("linked", at(minutes=9))]
    source.put(request(5, make_entity_body("b", "another_type")))
    assert collect_sorted_tuples(
        process_available_data(tracker), "state", "linked_at"
    ) == [("linked", at(minutes=5))]


def test_batch_does_not_scan_stored_requests_or_linked_relationships(
    spark, tmp_path, monkeypatch
):
    scanned_tables = set()
    original_scan = KeyedTable._scan

    def record_and_scan(self, commits):
        scanned_tables.update(commit.folder.path.split("/")[-2] for commit in commits)
        return original_scan(self, commits)

    monkeypatch.setattr(KeyedTable, "_scan", record_and_scan)
    capture_source = FileStreamSource(spark, tmp_path, "plan_captures")
    request_source = FileStreamSource(spark, tmp_path, "catalog_requests")
    jobs = captures.ContinuousExport(
        capture_source.stream, f"{tmp_path}/a"
    ), RelationshipTracker(request_source.stream, f"{tmp_path}/b")
    for n in (1, 2):
        capture_source.put(make_capture(n, "d", make_scan()))
        request_source.put(
            request(n, make_entity_body("a")),
            request(9, make_relationship_body("a", "a" * n), endpoint="relationship"),
        )
        for query in [job.writer.trigger(availableNow=True).start() for job in jobs]:
            query.awaitTermination()
    assert scanned_tables == {"exported", "entities", "waiting"}


def test_replay_does_not_modify_session_config(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"Changed {args[1:]}")
    )
    replay = StreamReplay(spark, batches=1)
    observed_shuffle_partitions = []
    stream_df = replay.stream(
        table(spark, "delivery_log", [attempt(1, 1, 200)]), "sent_at"
    )
    replay.run(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: observed_shuffle_partitions.append(
                batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
            )
        )
    )
    assert observed_shuffle_partitions == [spark.conf.get(SHUFFLE_PARTITIONS_KEY)]


def test_late_attempts_merge_and_retract_outages(spark, tmp_path):
    def make_attempts(
        first_id: int, count: int, status: int | None, minute: int
    ) -> list[dict]:
        return [
            attempt(first_id + n, 1, status, sent_at=at(minutes=minute))
            for n in range(count)
        ]

    source = FileStreamSource(spark, tmp_path, "delivery_log")
    failure_counts_table = StreamTable(
        deliveries.count_failures_by_window(source.stream),
        str(tmp_path / "job"),
        ["slot_start"],
    )
    source.put(
        *make_attempts(0, 5, 503, 0),
        *make_attempts(10, 5, None, 29),
        *make_attempts(20, 5, 500, 60),
    )
    assert (
        deliveries.detect_outages(process_available_data(failure_counts_table)).count()
        == 3
    )
    source.put(
        *make_attempts(0, 5, 503, 0),
        *make_attempts(30, 5, 503, 10),
        *make_attempts(40, 6, 200, 60),
    )
    assert collect_sorted_tuples(
        deliveries.detect_outages(process_available_data(failure_counts_table))
    ) == [(at(), at(minutes=30), 15, 15)]


def test_request_timeliness_depends_only_on_event_time(spark, tmp_path):
    request_source = FileStreamSource(spark, tmp_path, "catalog_requests")
    delivery_source = FileStreamSource(spark, tmp_path, "delivery_log")
    timeliness_df = deliveries.compute_request_timeliness(
        request_source.stream, delivery_source.stream
    )
    timeliness_table = StreamTable(timeliness_df, str(tmp_path / "job"), ["request_id"])
    delays = {0: -1, 1: 0, 2: 600_000_000, 3: 600_000_001}
    delivery_source.put(
        *(
            attempt(n, n, 200, sent_at=at(minutes=7, microseconds=delay))
            for n, delay in delays.items()
        )
    )
    process_available_data(timeliness_table)
    request_source.put(*(request(n, None, queued_at=at(minutes=7)) for n in range(6)))
    assert collect_sorted_tuples(
        process_available_data(timeliness_table).filter("on_time"), "request_id"
    ) == [(1,), (2,)]
    delivery_source.put(attempt(8, 4, 409), attempt(9, 5, 400))
    assert collect_sorted_tuples(
        process_available_data(timeliness_table).filter("NOT on_time"), "request_id"
    ) == [(0,), (3,), (5,)]

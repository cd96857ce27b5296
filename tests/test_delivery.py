"""Tests for catalog delivery. No sockets are opened; all URLs, credentials and malformed bodies are synthetic."""

import base64
import http.client
import io
import json
import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from planloom.delivery import jobs, sender
from planloom.delivery.client import CatalogClient
from planloom.delivery.dry_run import (
    refuse_lost_attributes,
    refuse_malformed,
    stall_on_flows,
    make_stub_catalog,
)
from planloom.delivery.publish import (
    Publisher,
    build_lineage_requests,
    publish_captures,
    register_documents,
)
from planloom.delivery.sender import DeliveryLog, PhasedDelivery, deliver
from planloom.delivery.settings import (
    PASSWORD_ENV_VAR,
    CONFIG_PREFIX,
    configured_catalog,
)
from planloom.delivery.type_waves import send_types
from planloom.functions.strict_json import fingerprint
from planloom.storage.tables import open_table
from planloom.typedefs.builtin import build_builtin_bundles
from planloom.typedefs.jobs import scan_typedefs
from tests.support import (
    at,
    attempt,
    make_capture,
    node,
    request,
    make_scan,
    table,
    collect_sorted_tuples,
    write_tables,
)

URL = "http://catalog.test:8080/api/"
AUTH_HEADER = "Basic " + base64.b64encode(b"tester:made-up").decode()


class RecordingCatalog:
    """Stub catalog that logs requests from all tasks to a file in arrival order."""

    def __init__(self, log_path: Path, handler=refuse_malformed):
        def transport(req):
            with log_path.open("a") as log_file:
                log_file.write(json.dumps(req._asdict()) + "\n")
            return handler(req)

        self._log = log_path
        self.catalog = CatalogClient(URL, "tester", "made-up", transport)

    def requests(self) -> list[dict]:
        return [json.loads(line) for line in self._log.read_text().splitlines()]

    def bodies(self) -> list[str]:
        return [req["body"] for req in self.requests()]


@pytest.fixture
def recorder(tmp_path):
    return RecordingCatalog(tmp_path / "requests.log")


@pytest.fixture
def wire(monkeypatch):
    """Mock ``http.client`` sockets to return canned responses and record the bytes sent."""
    state = SimpleNamespace(answers=[], written=[], connections=0)

    def connect(connection):
        state.connections += 1
        connection.sock = SimpleNamespace(
            sendall=state.written.append,
            makefile=lambda mode: io.BytesIO(state.answers.pop(0)),
            close=lambda: None,
        )

    monkeypatch.setattr(http.client.HTTPConnection, "connect", connect)
    return state


def answer(status: int, text: str = "") -> bytes:
    return f"HTTP/1.1 {status} -\r\nContent-Length: {len(text.encode())}\r\n\r\n{text}".encode()


def test_requests_reuse_connection(wire):
    wire.answers += [answer(200, "é"), answer(400, "no")]
    catalog = CatalogClient(URL, "tester", "made-up")
    receipts = [catalog.post("entity", '"é"'), catalog.post("relationship", None)]
    assert [(receipt.status, receipt.response) for receipt in receipts] == [
        (200, "é"),
        (400, "no"),
    ]
    header_lines = wire.written[0].decode().split("\r\n")
    body = wire.written[1]
    assert (header_lines[0], body) == ("POST /api/entity HTTP/1.1", '"é"'.encode())
    assert {
        "Host: catalog.test:8080",
        f"Authorization: {AUTH_HEADER}",
        "Content-Length: 4",
    } <= set(header_lines)
    assert wire.connections == 1


def test_reconnects_after_server_closes_connection(wire):
    wire.answers += [answer(200), b"", answer(201)]
    catalog = CatalogClient(URL, "tester", "made-up")
    assert [catalog.post("entity", "{}").status for _ in range(2)] == [200, 201]


def test_connection_error_is_recorded_without_raising(wire):
    wire.answers.append(b"")
    receipt = CatalogClient(URL, "tester", "made-up").post("entity", "{}")
    assert receipt.status is None
    assert receipt.error_text.startswith("RemoteDisconnected")


@pytest.mark.parametrize(
    ("statuses", "last"),
    [([503, 429, 200], (3, 200)), ([400], (1, 400)), ([500] * 3, (3, 500))],
)
def test_retries_only_transient_errors(wire, statuses, last):
    wire.answers += map(answer, statuses)
    receipt = CatalogClient(
        URL, "tester", "made-up", attempts=3, backoff_seconds=0
    ).post("entity", "{}")
    assert (receipt.attempt, receipt.status) == last


def test_client_uses_session_config_and_omits_password_from_repr(spark, monkeypatch):
    session = spark.newSession()
    assert configured_catalog(session) is None
    session.conf.set(f"{CONFIG_PREFIX}.url", URL)
    with pytest.raises(ValueError, match=PASSWORD_ENV_VAR):
        configured_catalog(session)
    session.conf.set(f"{CONFIG_PREFIX}.user", "tester")
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    catalog = configured_catalog(session)
    assert (catalog.url, catalog.password) == (URL, "made-up")
    assert "made-up" not in repr(catalog)


@pytest.mark.parametrize("max_senders", [None, 1])
def test_publishes_types_first_then_each_domain_in_order(
    spark, tmp_path, recorder, max_senders
):
    plan = node("Filter", make_scan("t"), condition="pin = 1234")
    captures_df = table(
        spark, "plan_captures", (make_capture(n, f"domain{n}", plan) for n in range(6))
    )
    catalog = replace(recorder.catalog, max_senders=max_senders)
    receipts = publish_captures(captures_df, catalog, str(tmp_path), mask_literals=True)
    assert (
        receipts.lineage.count()
        == receipts.lineage.filter("status = 200 AND response <> ''").count()
        == 6 * 7
    )

    bodies = recorder.bodies()
    assert len(bodies) == 9 + 6 * 7
    assert [json.loads(body) for body in bodies[:9]] == list(
        build_builtin_bundles().values()
    )
    for domain_index in range(6):
        domain_bodies = [
            json.loads(body) for body in bodies if f"@domain{domain_index}" in body
        ]
        stems = [
            body.get("entity", body)["typeName"].split("_")[-2]
            for body in domain_bodies
        ]
        assert stems == [
            "data",
            "data",
            "data",
            "filter",
            "LogicalRelation",
            "flow",
            "x",
        ]
    assert not any("1234" in body for body in bodies)
    headers = {
        "Authorization": AUTH_HEADER,
        "Content-Type": "application/json",
        "Accept": "application/json",
    }
    assert all(
        (req["method"], req["headers"]) == ("POST", headers)
        for req in recorder.requests()
    )
    endpoints = {req["url"].removeprefix(URL) for req in recorder.requests()}
    assert endpoints == {"types/typedefs", "entity", "relationship"}


def test_retried_task_resends_requests_but_logs_them_once(spark, tmp_path, recorder):
    recording_transport = recorder.catalog.transport

    def crash_once(req):
        if req.body == "3" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return recording_transport(req)

    requests_df = table(
        spark, "catalog_requests", (request(n, str(n)) for n in range(5))
    ).coalesce(1)
    receipts_df = deliver(
        requests_df,
        replace(recorder.catalog, transport=crash_once),
        str(tmp_path / "receipts"),
    )
    assert collect_sorted_tuples(receipts_df, "request_id", "status") == [
        (n, 200) for n in range(5)
    ]
    assert "".join(recorder.bodies()) == "012" + "01234"


def test_pickled_client_works_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).post('entity', '{').status)"
    pickled_client = cloudpickle.dumps(make_stub_catalog(refuse_malformed))
    process = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_client,
        cwd=tmp_path,
        capture_output=True,
    )
    assert process.stdout.strip() == b"400", process.stderr


def test_restarted_delivery_does_not_resend_requests(spark, tmp_path, recorder):
    bodies = {
        (1, 0): "10",
        (1, 1): "{",
        (1, 2): "12",
        (2, 1): "21",
        (2, 3): None,
        (2, 4): "24",
        (3, 4): "34",
    }
    rows = [
        request(n, body, run_id=run_id, phase=phase)
        for n, ((run_id, phase), body) in enumerate(bodies.items())
    ]
    requests_df = table(
        spark, "catalog_requests", [*rows, request(7, "11", run_id=1, phase=1)]
    )
    PhasedDelivery(spark, str(tmp_path), recorder.catalog).send(
        requests_df, last_phase=1
    )
    assert (recorder.bodies()[0], set(recorder.bodies()[1:])) == (
        "10",
        {"{", "11", "21"},
    )
    outcomes_df = PhasedDelivery(spark, str(tmp_path), recorder.catalog).send(
        requests_df
    )
    assert [
        outcome
        for _, outcome in collect_sorted_tuples(outcomes_df, "request_id", "outcome")
    ] == (
        "delivered failed held_back delivered failed held_back delivered delivered".split()
    )
    assert recorder.bodies()[4:] == [None, "34"]


def test_sends_bundles_in_file_order_and_reports_invalid_documents(
    spark, tmp_path, recorder
):
    bodies = [json.dumps(list(range(30))), "[{", "{}", "[]"]
    documents_df = table(
        spark,
        "typedef_docs",
        ({"doc_id": n, "body": body} for n, body in enumerate(bodies)),
    )
    register_documents(documents_df, recorder.catalog, str(tmp_path))
    assert recorder.bodies() == [str(n) for n in range(30)]
    rejected_df = open_table(spark, f"{tmp_path}/rejected-documents")
    assert collect_sorted_tuples(rejected_df, "doc_id", "reason") == [
        (1, "malformed"),
        (2, "not_array"),
    ]


def test_reused_log_path_sends_only_new_and_changed_requests(spark, tmp_path, recorder):
    def send(*bodies: str) -> list[tuple]:
        requests_df = table(
            spark,
            "catalog_requests",
            (request(n, body) for n, body in enumerate(bodies)),
        )
        return collect_sorted_tuples(
            PhasedDelivery(spark, str(tmp_path), recorder.catalog).send(requests_df),
            "outcome",
        )

    assert send("1", "2") == [("delivered",)] * 2
    assert send("1", "3", "4") == [("delivered",)] * 3
    assert sorted(recorder.bodies()) == ["1", "2", "3", "4"]


def test_outbox_stores_only_bodies_due_for_delivery(
    spark, tmp_path, recorder, monkeypatch
):
    work_dirs = iter(outboxes := [str(tmp_path / name) for name in ("first", "second")])
    monkeypatch.setattr(
        "planloom.delivery.sender.work_folder", lambda *_: next(work_dirs)
    )
    requests_df = table(
        spark, "catalog_requests", (request(n, str(n), phase=n) for n in (1, 2))
    )
    for last_phase in (1, None):
        PhasedDelivery(spark, str(tmp_path), recorder.catalog).send(
            requests_df, last_phase
        )
    stored_rows = [
        collect_sorted_tuples(spark.read.parquet(outbox), "request_id", "body")
        for outbox in outboxes
    ]
    assert stored_rows == [[(1, "1"), (2, None)], [(1, None), (2, "2")]]
    assert recorder.bodies() == ["1", "2"]


def test_log_entries_with_full_length_hashes_still_match(spark, tmp_path, recorder):
    log = DeliveryLog(spark, str(tmp_path), recorder.catalog, ["request_id"])
    requests_df = table(spark, "catalog_requests", [request(1, "1")])
    hash_inputs = {
        "request_hash": F.struct("request_id"),
        "body_hash": F.struct("endpoint", "body"),
    }
    log.send(
        requests_df.withColumns(
            {name: fingerprint(value) for name, value in hash_inputs.items()}
        )
    )
    row = log.with_outcomes(log.identified(requests_df)).first()
    assert (row.outcome, row.attempts, len(row.request_hash), len(row.body_hash)) == (
        "delivered",
        1,
        16,
        16,
    )


@pytest.mark.parametrize("max_senders", [None, 2])
def test_skips_shuffle_when_batch_has_files_for_all_senders(
    spark, tmp_path, recorder, monkeypatch, max_senders
):
    batches, original_sending = [], sender._sending
    monkeypatch.setattr(
        sender,
        "_sending",
        lambda df, catalog: batches.append(df) or original_sending(df, catalog),
    )
    num_runs = spark.sparkContext.defaultParallelism + 1
    requests_df = spark.range(2 * num_runs, numPartitions=num_runs).selectExpr(
        "id AS request_id",
        "id DIV 2 AS run_id",
        "int(id % 2 + 1) AS phase",
        "'entity' AS endpoint",
        "IF(id = 0, '{', string(id)) AS body",
    )
    outcomes_df = PhasedDelivery(
        spark, str(tmp_path), replace(recorder.catalog, max_senders=max_senders)
    ).send(requests_df)
    expected = ["failed", "held_back"] + ["delivered"] * (2 * num_runs - 2)
    assert collect_sorted_tuples(outcomes_df, "request_id", "outcome") == list(
        enumerate(expected)
    )
    assert len(batches) == 2
    for batch_df in batches:
        assert (
            "hashpartitioning"
            not in batch_df._jdf.queryExecution().executedPlan().toString()
        )
        assert batch_df.rdd.getNumPartitions() <= (max_senders or num_runs)


def make_session(
    spark, monkeypatch, tables_dir: Path, catalog: CatalogClient, **settings: str
):
    monkeypatch.setattr(jobs, "configured_catalog", lambda _: catalog)
    session = spark.newSession()
    for name, value in {"tables_dir": str(tables_dir), **settings}.items():
        session.conf.set(f"spark.planloom.{name.replace('_', '.')}", value)
    return session


def test_job_resumes_after_crash_without_resending(
    spark, tmp_path, monkeypatch, recorder
):
    rows = [request(n, str(n), phase=n) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, {"catalog_requests": rows, "delivery_log": [attempt(1, 3, 200)]}
    )
    session = make_session(spark, monkeypatch, tmp_path, recorder.catalog)
    original_send = PhasedDelivery.send
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            PhasedDelivery,
            "send",
            lambda *args, **kwargs: (original_send(*args, **kwargs), 1 / 0),
        )
        jobs.publish_resume(session, data_dir)
    assert recorder.bodies() == ["1"]
    assert (
        collect_sorted_tuples(jobs.publish_resume(session, data_dir), "outcome")
        == [("delivered",)] * 2
    )
    assert recorder.bodies() == ["1", "2"]


def test_applies_style_prefix_and_masking_config_and_logs_every_attempt(
    spark, tmp_path, monkeypatch
):
    recorder = RecordingCatalog(tmp_path / "requests.log", stall_on_flows)
    catalog = replace(recorder.catalog, attempts=3, backoff_seconds=0, max_senders=2)
    settings = {
        "catalog_style": "lossless",
        "catalog_prefix": "own",
        "catalog_maskLiterals": "false",
    }
    plans = [
        make_capture(1, "d", node("Filter", node("Range"), condition="pin = 1234"))
    ]
    session = make_session(spark, monkeypatch, tmp_path, catalog, **settings)
    result_df = jobs.publish_configured_catalog(
        session, write_tables(tmp_path, {"plan_captures": plans})
    )
    assert collect_sorted_tuples(
        result_df.filter("phase IN (2, 3)"), "request_key", "attempts", "condition"
    ) == [
        ("own_Filter_1_0@d", 1, "pin = 1234"),
        ("own_Range_2_0@d", 1, None),
        ("own_spark_flow@d", 2, None),
    ]
    assert len(recorder.bodies()) == 9 + 7 + 1 and not any(
        "lin_" in body for body in recorder.bodies()
    )
    log_df = spark.read.parquet(f"{tmp_path}/configured-lineage/*/lineage/attempts/*")
    assert collect_sorted_tuples(log_df.filter("phase = 3"), "attempt", "status") == [
        (1, 503),
        (2, 200),
    ]


def test_no_lineage_is_sent_if_builtin_type_is_rejected(spark, tmp_path):
    recorder = RecordingCatalog(
        tmp_path / "requests.log",
        lambda req: (400 if "AGGREGATION" in req.body else 200, ""),
    )
    requests_df = build_lineage_requests(
        table(spark, "plan_captures", [make_capture(1, "d", make_scan())])
    )
    outcomes_df = Publisher(spark, recorder.catalog, str(tmp_path)).publish(requests_df)
    assert (
        collect_sorted_tuples(outcomes_df, "outcome", "attempts")
        == [("held_back", 0)] * 4
    )
    assert [json.loads(body) for body in recorder.bodies()] == list(
        build_builtin_bundles().values()
    )


@pytest.mark.parametrize("in_a_row", [1, 500])
def test_sends_types_in_dependency_order_and_reports_all_outcomes(
    spark, tmp_path, in_a_row
):
    recorder = RecordingCatalog(
        tmp_path / "requests.log",
        lambda req: (500 if '"name":"bad"' in req.body else 200, ""),
    )
    supertypes = {
        "b": "a",
        "a": "DataSet",
        "orphan": "ghost",
        "ring": "ring",
        "bad": "Process",
        "heir": "bad",
    }
    bundles = [
        {"entityDefs": [{"name": name, "superTypes": [parent]}]}
        for name, parent in supertypes.items()
    ]
    relationships = [
        {"name": end, "endDef1": {"type": "a"}, "endDef2": {"type": end}}
        for end in ("b", "heir")
    ]
    body = json.dumps([*bundles, {"relationshipDefs": relationships}])
    documents_df = table(
        spark, "typedef_docs", [{"doc_id": 1, "submitted_at": at(), "body": body}]
    )
    outcomes_df = send_types(
        documents_df, recorder.catalog, str(tmp_path), in_a_row=in_a_row
    )
    assert collect_sorted_tuples(
        outcomes_df, "category", "type_name", "wave", "outcome"
    ) == [
        ("entity", "a", 0, "created"),
        ("entity", "b", 1, "created"),
        ("entity", "bad", 0, "refused"),
        ("entity", "heir", 1, "held_back"),
        ("entity", "orphan", None, "held_back"),
        ("entity", "ring", None, "held_back"),
        ("relationship", "b", 2, "created"),
        ("relationship", "heir", 2, "held_back"),
    ]
    assert [json.loads(body) for body in recorder.bodies()[2:]] == [
        bundles[0],
        {"relationshipDefs": relationships[:1]},
    ]


def test_migrates_types_from_user_supplied_files(spark, tmp_path, monkeypatch):
    def make_typedef(name: str, *attributes: str, **fields) -> dict:
        return {
            "name": name,
            "attributeDefs": [{"name": attribute} for attribute in attributes],
            **fields,
        }

    existing = [
        make_typedef("same", superTypes=["ghost"]),
        make_typedef("grown", "a"),
        make_typedef("shrunk", "a"),
    ]
    desired = [
        dict(reversed(existing[0].items())),
        make_typedef("grown", "b", "a"),
        make_typedef("shrunk"),
    ]
    desired += [
        make_typedef("new", superTypes=["same", "grown"]),
        make_typedef("stuck", superTypes=["shrunk"]),
    ]
    (types_dir := tmp_path / "files").mkdir()
    for day, text in enumerate(
        ["[{", *(json.dumps([{"entityDefs": types}]) for types in (existing, desired))]
    ):
        (types_dir / f"{day}.json").write_text(text)
        os.utime(types_dir / f"{day}.json", (0, day * 86_400))
    recorder = RecordingCatalog(tmp_path / "requests.log", refuse_lost_attributes)
    settings = {"typeFiles_dir": str(types_dir), "typesHeldBefore": "1970-01-03"}
    result_df = jobs.migrate_type_files(
        make_session(spark, monkeypatch, tmp_path, recorder.catalog, **settings),
        "unused",
    )
    expected = {
        "same": "unchanged",
        "grown": "updated",
        "shrunk": "refused",
        "new": "created",
        "stuck": "held_back",
    }
    assert dict(collect_sorted_tuples(result_df, "type_name", "outcome")) == expected
    assert [req["method"] for req in recorder.requests()] == ["PUT", "PUT", "POST"]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/migration/*/rejected-documents/*"), "reason"
    ) == [("malformed",)]

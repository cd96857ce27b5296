"""Tests for request repair and the catalog mirror. All malformed and truncated bodies are synthetic."""

import json
import re

import pytest

from planloom.catalog import jobs
from planloom.catalog.contents import CatalogMirror
from planloom.catalog.repair import repair_requests
from tests.support import (
    at,
    get_reference_rows,
    make_entity_body,
    pointer,
    make_relationship_body,
    request,
    table,
    collect_sorted_tuples,
)

# Synthetic SQL snippets covering the ways unescaped interpolation can corrupt a JSON body.
EDGE_CASE_TEXTS = [
    "(a = 'the \"blue\" lot')",
    "(a = 'it\\'s late')",
    "(a = 'one\ntwo\tthree 🚚')",
    "(path = 'C:\\\\new\\\\\"x')",
    "(a = 'x\", \"y')",
    '(a = \'{"k": "v", "l": ["m"]}\')',
    '`odd", "name`',
    '"',
]


def render_unescaped(body: str) -> str:
    """Return ``body`` with its JSON strings quoted but not escaped."""
    return re.sub(
        r'"(?:[^"\\]|\\.)*"', lambda match: f'"{json.loads(match.group())}"', body
    )


def test_unescaped_bodies_are_recovered_exactly(spark):
    originals = []
    for text in EDGE_CASE_TEXTS:
        originals += [
            make_entity_body("f", condition=text, inputs=[pointer("in")], outputs=[]),
            make_entity_body("f", condition=text, steward="somebody"),
            make_entity_body(
                "p",
                columns=["a", f"{text} AS b", None, "", "c"],
                inputs=[pointer("a"), pointer("b")],
            ),
            make_entity_body("p", columns=[None, text, None], inputs=[]),
            json.dumps(
                json.loads(make_entity_body("p", columns=[text], isAll=None)), indent=2
            ),
        ]
    originals.append(
        make_entity_body(
            'd@old"copy',
            name='d@old"copy',
            inputs=[pointer('i@old"copy')],
            domain='old"copy',
        )
    )
    rows = [request(n, render_unescaped(body)) for n, body in enumerate(originals)]
    originals.append(make_relationship_body('a@old"copy', 'b@old"copy'))
    rows.append(
        request(len(rows), render_unescaped(originals[-1]), endpoint="relationship")
    )
    repaired = dict(
        collect_sorted_tuples(
            repair_requests(table(spark, "catalog_requests", rows * 2)),
            "request_id",
            "body",
        )
    )
    for row, original in zip(rows, originals):
        if row["request_id"] in repaired:
            assert json.loads(repaired[row["request_id"]] or "null") == json.loads(
                original
            ), row["body"]
        else:
            json.loads(row["body"])


def test_truncated_bodies_are_not_repaired(spark):
    full_body = make_entity_body("p", columns=["a", "b"], inputs=[pointer("in")])
    rows = [request(length, full_body[:length]) for length in range(len(full_body) + 1)]
    actual = collect_sorted_tuples(
        repair_requests(table(spark, "catalog_requests", rows)),
        "request_id",
        "repaired",
        "body",
    )
    assert actual == [(length, False, None) for length in range(len(full_body))]


def test_malformed_sample_bodies_are_repaired_unless_truncated(spark, data_root):
    data_dir = data_root / "sf0.1"
    malformed_bodies = {
        row["request_id"]: row["body"]
        for row in get_reference_rows(data_dir, "parsed_requests")
        if row["doc"] is None
        and row["body"] is not None
        and row["endpoint"] != "types/typedefs"
    }
    actual = dict(
        collect_sorted_tuples(
            jobs.catalog_repair_bodies(spark, str(data_dir)), "request_id", "body"
        )
    )
    assert actual.keys() == malformed_bodies.keys()
    for request_id, body in malformed_bodies.items():
        assert (actual[request_id] and render_unescaped(actual[request_id])) == (
            body if "}}}" in body else None
        )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_mirror_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [request(1, make_entity_body("e", name="old", columns=["a"])), request(2, "{")],
        [
            request(1, make_entity_body("e", name="old", columns=["a"])),
            request(3, make_entity_body("e", name="new")),
        ],
    ]
    mirror = CatalogMirror(spark, str(tmp_path))
    for batch_index in order:
        mirror.merge(table(spark, "catalog_requests", batches[batch_index]))
    actual = collect_sorted_tuples(
        mirror.entities.read(), "name", "column_count", "first_queued_at", "posts"
    )
    assert actual == [("new", None, at(minutes=1), 2)]
    assert collect_sorted_tuples(
        mirror.quarantine.read(), "request_id", "reason", "body"
    ) == [(2, "malformed", "{")]

"""Test jobs on small inputs against hand-computed results. All data, including the malformed bodies, is synthetic."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from planloom.registry import get_all_jobs
from tests.support import (
    at,
    attempt,
    make_capture,
    make_entity_body,
    node,
    pointer,
    make_relationship_body,
    request,
    make_scan,
    write_tables,
)

RUN_AT = datetime(2025, 4, 1)
LONGEST, TOO_LONG = "🚚" * 1000, "x" * 1001
OUTPUT = "lin_spark_data_output@c"

BRANCHES = [
    node("Filter", make_scan("t", "a", "B"), condition=text)
    for text in (LONGEST, TOO_LONG)
]
JOIN_PLAN = node(
    "Join",
    node("Filter", make_scan("mart")),
    node("LocalRelation", columns=["_1", None]),
    make_scan("mart"),
)
TYPES = [
    {
        "name": "lin_spark_data_type",
        "superTypes": ["base", "ghost"],
        "relationshipDefs": [{"name": "stray"}],
    },
    {
        "name": "base",
        "superTypes": ["lin_spark_data_type"],
        "attributeDefs": [{"name": "inputs"}],
    },
]
RELATIONSHIP_DEF = {
    "name": "link",
    "relationshipLabel": 7,
    "endDef1": {"type": "base", "isContainer": True},
}
CSV = (
    'model,manufacturer\r\n074,AUDI,x\r\n\r\nmodel,manufacturer\n,"a, b"\nA6,Audi\nlone'
)
TABLES = {
    "car_files": [{"file_id": 1, "csv_text": CSV}, {"file_id": 2, "csv_text": None}],
    "car_offers": [
        {
            "offer_id": 1,
            "manufacturer": "Quorvane ",
            "model": None,
            "age_years": 19,
            "price": 3001,
        },
        {
            "offer_id": 2,
            "manufacturer": "",
            "model": "m",
            "age_years": 19,
            "price": 3000,
        },
    ],
    "plan_captures": [
        make_capture(1, "u", node("Union", make_scan("t"), by_name=False)),
        *[make_capture(2, "u", node("Union", *BRANCHES, by_name=True), "mart")] * 2,
        make_capture(3, "u", []),
        make_capture(4, "c", node("Project", JOIN_PLAN, columns=["a AS b", None])),
    ],
    "source_tables": [
        {"source_name": "t", "column_names": ["b", "a", None]},
        {"source_name": "idle"},
    ],
    "flow_owners": [{"domain": "u", "team": "red"}, {"domain": "C", "team": "blue"}],
    "typedef_docs": [
        {
            "doc_id": 1,
            "submitted_at": at(),
            "body": json.dumps(
                [{"entityDefs": TYPES, "relationshipDefs": [RELATIONSHIP_DEF]}]
            ),
        }
    ],
    "catalog_requests": [
        *[
            request(
                1,
                make_entity_body(
                    "p", inputs=[pointer("never")], outputs=[pointer(OUTPUT)]
                ),
            )
        ]
        * 2,
        request(2, make_entity_body(OUTPUT), seq=9),
        request(3, make_entity_body(OUTPUT, "misspelt")),
        request(4, make_relationship_body("p", "p"), endpoint="relationship"),
        request(
            5, make_relationship_body(OUTPUT, "p"), endpoint="relationship", run_id=2
        ),
        request(6, None),
        request(7, '{"a":"it\\\'s"}'),
        request(8, '{"entity":{"typeName":7}}'),
        request(9, '{"typeName":"lin_x_lin"}', endpoint="relationship"),
        request(10, "7", endpoint="types/typedefs"),
    ],
    "delivery_log": [
        *[attempt(1, 1, None)] * 2,
        attempt(2, 1, 409, domain="u"),
        attempt(
            3, 2, 400, domain="u", sent_at=at(minutes=15), response='{"errorCode":"E1"}'
        ),
        attempt(4, 2, 400, domain="U"),
    ],
}
DEALER_CARS = [
    ("074", "AUDI"),
    ("model", "manufacturer"),
    (None, "a, b"),
    ("A6", "Audi"),
    ("lone", None),
]
HOUSE_CARS = [("i8", "BMW"), ("911", "Porsche"), ("Corolla", "Toyota"), ("A4", "Audi")]
OFFERED_CARS = [(None, "Quorvane "), ("m", "")]
SCANNED_COLUMNS = [
    (pos, ordinal, name) for pos in (2, 4) for ordinal, name in enumerate("aB")
]

# Each key is a job name, optionally followed by a SQL predicate that filters the output before comparison.
EXPECTED = {
    "cars_job": [(*car, RUN_AT) for car in DEALER_CARS[:3] + HOUSE_CARS[:3]],
    "scan_csv_header": DEALER_CARS,
    "scan_local_relation": DEALER_CARS + HOUSE_CARS,
    "project_columns": OFFERED_CARS,
    "filter_predicate": [(1, "Quorvane ", None, 19, 3001)],
    "union_positional": DEALER_CARS + OFFERED_CARS,
    "union_by_name": DEALER_CARS + OFFERED_CARS,
    "union_by_name_missing model IN ('074', 'm')": [
        ("074", "AUDI", 1, None, None, None),
        ("m", "", None, 2, 19, 3000),
    ],
    "plan_node_kinds kind < 'K' OR roots > 0": [
        ("Filter", True, 3, 2, 0),
        ("Join", False, 1, 1, 0),
        ("Project", True, 1, 1, 1),
        ("Union", True, 1, 1, 1),
    ],
    "plan_union_flags": [("u", 0, True, None, 2)],
    "plan_filter_conditions": [("u", 1, LONGEST), ("u", 3, TOO_LONG), ("c", 2, None)],
    "plan_project_columns": [("c", 0, 0, "a AS b"), ("c", 0, 1, None)],
    "plan_relation_columns domain = 'u'": [
        ("u", pos, n, "LogicalRelation", "t", name) for pos, n, name in SCANNED_COLUMNS
    ],
    "plan_local_columns": [("c", 4, 0, "_1"), ("c", 4, 1, None)],
    "plan_source_columns": [
        ("u", pos, ordinal, "t", name) for pos, ordinal, name in SCANNED_COLUMNS
    ],
    "plan_capture_diffs": [
        (2, "Union", "1_0", "u", 1, "edited"),
        (2, "LogicalRelation", "2_0", "u", 1, "removed"),
        *((2, "Filter", label, "u", 1, "added") for label in ("2_0", "2_1")),
        *((2, "LogicalRelation", label, "u", 1, "added") for label in ("3_0", "3_1")),
    ],
    "approx_frequent_conditions": [(LONGEST, 1), (TOO_LONG, 1)],
    "audit_label_collisions": [("u", "lin_LogicalRelation_3_0@u", "process", 2, 2, 4)],
    "audit_pruning_loss": [("u", 5, 0, 0, 0, None), ("c", 1, 5, 2, 1, "Join")],
    "publish_lineage status <> 200": [("u", 2, "lin_Filter_2_1@u", "entity", 413)],
    "typedef_relationship_types": [
        (1, 0, 0, 1, "link", None, None, None, "base", None, True, None),
        (1, 0, 0, 2, "link", None, None, None, None, None, None, None),
    ],
    "catalog_request_rejects": [
        (6, "entity", None, "no_body"),
        (7, "entity", None, "malformed"),
        (8, "entity", None, "no_type"),
        (9, "relationship", None, "no_name"),
    ],
    "catalog_dangling_references": [
        (1, "inputs", "never", "never_posted"),
        (1, "outputs", OUTPUT, "posted_later"),
    ],
    "catalog_type_violations": [
        (1, "outputs", "lin_spark_data_type", "undeclared_attribute"),
        (3, "", "misspelt", "unknown_type"),
    ],
    "catalog_repeated_sends": [(1, OUTPUT, 2, 2, True, 2)],
    "catalog_parent_conflicts": [("p", 2, OUTPUT, False)],
    "catalog_reconcile qualified_name NOT LIKE '%@u'": [
        ("p", "stale", at(minutes=1)),
        (OUTPUT, "present", at(minutes=3)),
        *(
            (f"lin_{name}@c", "missing", None)
            for name in ("spark_data_input", "spark_flow", "Project_1_0")
        ),
    ],
    "catalog_output_distance": [(OUTPUT, 0), ("p", 1), ("never", 2)],
    "sink_delivery_log": [
        (1, 0, 1, 1, 0, at(minutes=1), None),
        (1, 409, 1, 1, 1, at(minutes=2), None),
        (1, 400, 2, 1, 2, at(minutes=15), '{"errorCode":"E1"}'),
    ],
    "delivery_dead_letters": [(2, "u", 2, at(minutes=15), 400, "E1", False)],
    "flow_links": [("u", "c", "mart", 2, "red", None)],
    "source_usage": [
        ("t", True, 1, 0, at(minutes=2)),
        ("mart", False, 1, 1, at(minutes=4)),
        ("idle", True, 0, 0, None),
    ],
    "run_input_versions": [
        (1, "t", None, None, None),
        (2, "t", None, None, None),
        (4, "mart", 2, "u", 120),
    ],
    "source_schema_drift pos = 2": [
        ("u", 2, "B", "t", "not_registered"),
        ("u", 2, "b", "t", "not_scanned"),
    ],
    "stream_delivery_error_rates": [
        (at(minutes=-45), "entity", 3, 2, 2 / 3),
        *((at(minutes=start), "entity", 4, 3, 0.75) for start in (-30, -15, 0)),
        (at(minutes=15), "entity", 1, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_case(case: str) -> list:
        job_name, _, predicate = case.partition(" ")
        return (
            get_all_jobs()[job_name](spark, data_dir)
            .filter(predicate or "true")
            .collect()
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_case, case) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED)
def test_job_returns_expected_rows(results, case):
    assert Counter(map(tuple, results[case].result())) == Counter(EXPECTED[case])

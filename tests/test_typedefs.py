import json

import pytest

from planloom.typedefs import hierarchy, history
from planloom.typedefs.documents import (
    extract_entity_attributes,
    extract_entity_definitions,
)
from tests.support import at, table, collect_sorted_tuples


def bundle(name: str, *supertypes: str, **attributes: str | None) -> dict:
    attribute_defs = [
        {"name": attribute, "typeName": type_name}
        for attribute, type_name in attributes.items()
    ]
    return {
        "entityDefs": [
            {"name": name, "superTypes": supertypes, "attributeDefs": attribute_defs}
        ]
    }


def documents(spark, *bodies: list):
    rows = (
        {"doc_id": n, "submitted_at": at(), "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    )
    return table(spark, "typedef_docs", rows)


@pytest.fixture(scope="module")
def types(spark):
    diamond_hierarchy = [
        bundle("top", "DataSet", size="int", owner="string"),
        bundle("left", "top", size="long"),
        bundle("right", "top", size="double"),
        bundle("bottom", "right", "left", "top"),
    ]
    unresolvable_types = [
        bundle("ring", "ring"),
        bundle("orphan", "ghost"),
        bundle("heir", "top", "orphan"),
    ]
    return hierarchy.get_current_types(
        documents(
            spark, [bundle("top", "outdated")], diamond_hierarchy, unresolvable_types
        )
    )


def test_ancestor_distance_uses_shortest_path(types):
    assert collect_sorted_tuples(
        hierarchy.find_ancestors(types).filter("type_name IN ('bottom', 'ring')")
    ) == [
        ("bottom", "DataSet", 2, False),
        ("bottom", "left", 1, True),
        ("bottom", "right", 1, True),
        ("bottom", "top", 1, True),
        ("ring", "ring", 1, True),
    ]


def test_effective_attributes_resolve_by_distance_then_type_name(types):
    assert collect_sorted_tuples(
        hierarchy.resolve_effective_attributes(types).filter(
            "type_name IN ('bottom', 'right')"
        )
    ) == [
        ("bottom", "owner", "string", "top", 1),
        ("bottom", "size", "long", "left", 1),
        ("right", "owner", "string", "top", 1),
        ("right", "size", "double", "right", 0),
    ]


def test_registration_waves_use_longest_path(types):
    expected = {
        "top": 0,
        "left": 1,
        "right": 1,
        "bottom": 2,
        "ring": None,
        "orphan": None,
        "heir": None,
    }
    assert (
        dict(collect_sorted_tuples(hierarchy.compute_registration_waves(types)))
        == expected
    )


def test_entries_with_invalid_json_types_retain_positions(spark):
    entity_def = {
        "name": 7,
        "superTypes": ["a", 1, None, "a"],
        "attributeDefs": [3, {"name": "x", "isOptional": "true"}],
    }
    assert collect_sorted_tuples(
        extract_entity_attributes(
            documents(spark, ["text", {"entityDefs": [None, entity_def]}])
        )
    ) == [
        (0, 1, 0, -1, None, "", None, None, None),
        (0, 1, 1, 0, None, "a,a", None, None, None),
        (0, 1, 1, 1, None, "a,a", "x", None, None),
    ]


def test_reports_unknown_and_forward_referenced_supertypes(spark):
    documents_df = documents(
        spark, [bundle("a", "a", "b", "ghost", "Process")], [bundle("b", "a")]
    )
    unresolved = collect_sorted_tuples(
        history.find_unresolved_supertypes(extract_entity_definitions(documents_df)),
        "type_name",
        "super_type",
        "reason",
    )
    assert unresolved == [("a", "b", "defined_later"), ("a", "ghost", "unknown")]


def test_attribute_changes(spark):
    documents_df = documents(
        spark,
        [bundle("t", kept=None, gone="int", changed="int")],
        [
            bundle("t", overruled="int"),
            bundle("t", changed=None, new="date", kept=None),
        ],
    )
    assert collect_sorted_tuples(
        history.find_attribute_changes(extract_entity_definitions(documents_df))
    ) == [
        ("t", 1, "changed", "retyped", "int", None),
        ("t", 1, "gone", "removed", "int", None),
        ("t", 1, "new", "added", None, "date"),
    ]

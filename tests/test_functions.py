"""All malformed JSON and SQL text in this module is synthetic test data."""

import json
import random
import string

import pytest
from pyspark.sql import functions as F

from planloom.functions import sql_text
from planloom.functions.json_text import member_elements, value_digest
from planloom.functions.strict_json import (
    ROOT,
    get_json_array,
    get_json_boolean,
    get_json_keys,
    get_json_string,
    with_json,
)
from planloom.sources.tables import create_inline_table
from planloom.typedefs.documents import build_bundle_requests, get_rejected_documents
from tests.awkward import MALFORMED_JSON, NON_OBJECT_JSON
from tests.support import table, collect_sorted_tuples

WORD_CHARS = string.ascii_letters + string.digits + "_"


def make_text_df(spark, values):
    return create_inline_table(spark, [(value,) for value in values], "text string")


def reference_tokenize(text: str) -> list[str]:
    """Tokenize SQL text one character at a time."""
    tokens, start = [], 0
    while start < len(text):
        first_char, end = text[start], start + 1
        if first_char in "'`":
            while end < len(text) and text[end] != first_char:
                end += 2 if first_char == "'" and text[end] == "\\" else 1
            end += 1
        elif first_char in WORD_CHARS:
            while end < len(text) and text[end] in WORD_CHARS + (
                "." if first_char in string.digits else ""
            ):
                end += 1
        tokens.append(text[start:end])
        start = end
    return tokens


def test_only_standard_json_is_accepted(spark):
    valid = [
        *NON_OBJECT_JSON,
        '{"a":1,"a":2}',
        "1e999",
        '"\\u0000"',
        "\t[\r\n]\n",
        "-0.5E-3",
        '"\x7f"',
    ]
    invalid = [
        *MALFORMED_JSON,
        "1,2",
        "1],[2",
        '{"a":1}}',
        "+1",
        "1.",
        "/**/1",
        "{a:1}",
        "Infinity",
        "\ufeff[]",
    ]
    validity_by_text = {
        row.text: row.json is not None
        for row in with_json(make_text_df(spark, valid + invalid), "text").collect()
    }
    assert validity_by_text == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )


def test_json_getters_return_null_on_type_mismatch(spark):
    values = ["true", "7", "[1]", True, 7, 1, ["x"], {"k": None}, None]
    parsed = with_json(
        make_text_df(
            spark, [json.dumps({"v": value, "V": "other"}) for value in values]
        ),
        "text",
    )
    result_df = parsed.select(
        get_json_string("json", f"{ROOT}.v"),
        get_json_boolean("json", f"{ROOT}.v"),
        F.array_size(get_json_array("json", f"{ROOT}.v")),
        get_json_keys("json", f"{ROOT}.v"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            value if isinstance(value, str) else None,
            value if isinstance(value, bool) else None,
            len(value) if isinstance(value, list) else None,
            list(value) if isinstance(value, dict) else None,
        )
        for value in values
    ]


def test_duplicate_json_keys_keep_last_value(spark):
    parsed = with_json(make_text_df(spark, ['{"a":"first","a":"last"}']), "text")
    assert parsed.select(get_json_string("json", f"{ROOT}.a")).first()[0] == "last"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_valid_json_beyond_parser_limits_is_accepted_and_preserved(spark):
    bundles = [
        "[" * 1001 + "]" * 1001,
        '{"a":[' * 40_000 + "]}" * 40_000,
        "7" * 1001,
        f'{{"{"n" * 50_001}":1}}',
    ]
    bundles += [
        f'"{"s" * 21_000_000}"',
        "1e400",
        "123456789" * 5,
        '"\\ud800"',
        '{"b":" ,]\\" ","a":1.50}',
    ]
    bodies = [f'[ {bundle} ,\n{{ "entityDefs": [ {{ }} ] }}]' for bundle in bundles]
    bodies += [
        "[" * 40_000 + "1," + "]" * 40_000,
        "[" * 40_000 + "]" * 39_999,
        "[0" + "7" * 1001 + "]",
    ]
    documents = table(
        spark,
        "typedef_docs",
        ({"doc_id": n, "body": body} for n, body in enumerate(bodies)),
    )
    assert collect_sorted_tuples(
        get_rejected_documents(documents), "doc_id", "reason"
    ) == [(n, "malformed") for n in (9, 10, 11)]
    requests = collect_sorted_tuples(
        build_bundle_requests(documents), "ordinal", "doc_id", "body", "entity_types"
    )
    assert [row[2] == bundle for row, bundle in zip(requests, bundles)] == [True] * 9
    assert requests[9:] == [(1, n, '{"entityDefs":[{}]}', 1) for n in range(9)]


def test_equal_values_have_equal_digests():
    assert value_digest('{"a":100,"b":["é",-0.0]}') == value_digest(
        '{ "b": ["\\u00e9", 0], "a": 1.0E2 }'
    )
    distinct_values = [
        "1",
        "-1",
        "10",
        "0.1",
        '"1"',
        "true",
        "[1]",
        "9" * 45,
        "9" * 44 + "8",
        "[1,2]",
        "[2,1]",
    ]
    assert len(set(map(value_digest, distinct_values))) == len(distinct_values)


def test_sql_text_functions_match_reference_tokenizer(spark):
    rng = random.Random(3)
    samples = [
        "".join(rng.choices("a_1.'`\\ \né🚚", k=rng.randrange(14))) for _ in range(3000)
    ]
    masked_col = sql_text.mask_literals("text")
    result_df = make_text_df(spark, samples).select(
        "text",
        masked_col,
        sql_text.mask_literals(masked_col),
        sql_text.count_literals("text"),
        sql_text.mentioned_names("text"),
    )
    for text, masked, masked_twice, literal_count, names in result_df.collect():
        tokens = reference_tokenize(text)
        masked_tokens = ["?" if token[0] in "'1" else token for token in tokens]
        words = {
            word
            for token in tokens
            if token[0] in WORD_CHARS
            for word in token.split(".")
            if word
        }
        assert (masked, literal_count) == (
            "".join(masked_tokens),
            masked_tokens.count("?"),
        ), text
        assert masked_twice == masked
        assert set(names) == words | {
            token for token in tokens if token[0] == "`"
        }, text


def test_long_sql_text_does_not_overflow_stack(spark):
    text = "a b " * 100_000 + "'" + "x\\'" * 100_000 + "' c " + "'', " * 100_000
    result_df = make_text_df(spark, [text]).select(
        sql_text.count_literals("text"), sql_text.mentioned_names("text")
    )
    assert tuple(result_df.first()) == (100_001, ["a", "b", "c"])


@pytest.mark.parametrize(
    ("text", "body", "name"),
    [
        ("x", "x", "x"),
        ("CAST(🚚 AS INT) AS y", "CAST(🚚 AS INT)", "y"),
        ("a AS AS b", "a AS", "b"),
        (" AS ", "", ""),
    ],
)
def test_select_items_split_at_their_last_alias(spark, text, body, name):
    result_df = make_text_df(spark, [text]).select(
        sql_text.output_body(F.col("text")), sql_text.output_name("text")
    )
    assert tuple(result_df.first()) == (body, name)


@pytest.mark.parametrize("depth", [1, 100_000])
def test_member_elements_are_extracted_verbatim(depth):
    nested = "[" * depth + "]" * depth
    number = "9" * 5000
    text = f'[{{"a": [0], "\\u0061": [1.50, " ],", {nested}, {number}], "b": {{"a": [2]}}}}, [3], {{}}]'
    empty_members = {"a": [], "b": []}
    assert member_elements(text, ["a", "b"]) == [
        {"a": ["1.50", '" ],"', nested, number], "b": []},
        empty_members,
        empty_members,
    ]

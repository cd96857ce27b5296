"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planloom.llm import jobs
from planloom.llm.pii import detect_pii, find_pii_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    get_executed_plan,
    read_sample_texts,
)
from tests.support import collect_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_base_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn_sum = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind, p in PATTERNS.items()
        for m in re.finditer(p, text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+( é0٣",
                "b.c",
                "@x.y",
                "255",
                "256",
                "1.2.",
                "4111",
                "1111 ",
                "0000",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        (s["kind"], s["start"], s["end"])
        for s in find_pii_spans(text, 0.5)
        if s["base"]
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pay 4111 1111 1111 1111", [("card", 0.7)]),
        ("Credit card: 4111-1111-1111-1111", [("card", 1.0)]),
        ("order 4111111111111111", [("card", 0.4)]),
        ("card 4111111111111112", []),
        ("4111111111111111 5500000000000004", [("listed_card", 0.5)] * 2),
        ("IBAN GB82 WEST 1234 5698 7654 32", [("iban", 1.0)]),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        ("BE68 5390 0754 7034 EUR", [("iban", 0.8)]),
        ("BE68 5390 0754 7034 FROM 2024 ON", [("iban", 0.8)]),
        ("BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32", [("iban", 0.8)] * 2),
        ("FY24 BE68 5390 0754 7034", [("iban", 0.8)]),
        ("219-09-9999", []),
        ("social security 219-09-9999", [("ssn", 0.7)]),
        ("social security 666-09-9999", []),
        ("call (212) 555-0199", [("local_phone", 0.6)]),
        ("call +1 (212) 555-0199", [("phone", 0.9)]),
        ("from 2001:db8::8a2e:370:7334 at 12:30:45", [("ipv6", 0.6)]),
        ('token = "04dbebab91ab85687d33eeaa"', [("secret", 0.6)]),
        ("commit 04dbebab91ab85687d33eeaa", []),
    ],
)
def test_validates_matches_and_adjusts_scores_by_context(text, expected):
    assert [
        (span["kind"], span["score"]) for span in find_pii_spans(text, 0.5)
    ] == expected


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1." * 150_000,
        "+1" + " " * 300_000,
        "0" * 9000 + ".1.1.1",
    ):
        find_pii_spans(text, 0.5)
    assert time.process_time() - start_time < 20


def test_redacts_pii_and_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        *EDGE_CASE_ROWS,
        (1, "😀 jo@mail.example or 10.0.0.1"),
        (2, long_text + "1.2.3.4@mail.example!"),
    ]
    result_df = detect_pii(documents(spark, rows, extra=["spans"]))
    assert collect_sorted_tuples(
        result_df, "doc_id", "redacted_text", "spans.start"
    ) == sort_rows(
        [(doc_id, text or "", []) for doc_id, text in EDGE_CASE_ROWS]
        + [
            (1, "😀 [EMAIL] or [IP]", [2, 21]),
            (2, long_text + "[EMAIL]!", [len(long_text)] * 2),
        ]
    )
    assert_conflicting_columns_preserved(result_df)
    assert detect_pii(documents(spark, [])).collect() == []


def test_job_hashes_and_counts_base_spans_in_one_pass(spark, data_root):
    texts = read_sample_texts(data_root / "sf0.01")
    result_df = jobs.personal_data(spark, str(data_root / "sf0.01"))
    assert get_executed_plan(result_df).count(
        "personal_data("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    for row in result_df.collect():
        spans = reference_base_spans(texts.pop(row.doc_id))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(s[0] == kind for s in spans) for kind in PATTERNS
        ]
    assert not texts

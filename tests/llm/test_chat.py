"""Tests for chat deduplication and formatting. All conversations are synthetic."""

import random
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from planloom.llm import jobs
from planloom.llm.chat import ChatTemplate, deduplicate_snapshots, format_chats
from planloom.llm.tables import SCHEMAS
from planloom.sources.tables import create_inline_table
from tests.llm.corpus import assert_no_python_operators
from tests.support import collect_sorted_tuples

MINIMAL_TEMPLATE = ChatTemplate("<", ":", ">", "bot")


def make_conversations_df(spark, rows):
    conflicting_columns = {
        name: F.lit("x")
        for name in ("digest", "position", "prefix", "part", "_hash", "_route", "low")
    }
    return create_inline_table(spark, rows, SCHEMAS["conversations"]).withColumns(
        conflicting_columns
    )


def test_drops_duplicate_and_prefix_conversations_and_splits_long_ones(spark):
    rng = random.Random(1)
    turns = [("user", "a"), ("bot", "a"), ("user", "b")]
    chats = {
        conv_id: tuple(rng.choices(turns, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    chats[200] = tuple(rng.choices(turns, k=500))
    chats[201] = chats[200][:499]
    rows = [
        (conv_id, conv_id + 3 * n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = [
        (
            conv_id,
            start // 64,
            len(duplicate_ids),
            "".join(f"<{role}:{text}>" for role, text in chat[start : start + 64]),
        )
        for conv_id, chat in chats.items()
        if not any(other != chat == other[: len(chat)] for other in chats.values())
        and conv_id
        == min(duplicate_ids := [other for other in chats if chats[other] == chat])
        for start in range(0, len(chat), 64)
    ]
    formatted_df = format_chats(
        make_conversations_df(spark, rows), MINIMAL_TEMPLATE, turns_per_part=64
    )
    assert (
        collect_sorted_tuples(formatted_df, "conv_id", "part", "n_copies", "text")
        == expected
    )


def test_formats_edge_case_rows_with_trained_spans(spark):
    long_text = "x" * 300_000
    rows = [
        *[(1, 0, "user", "hi😀")] * 3,
        (1, 1, "bot", "yes"),
        (1, None, "bot", None),
        (1, 2, None, ""),
        (2, 0, "user", "tie"),
        (2, 0, "bot", long_text),
        (3, 7, "user", "hi😀"),
        (None, 0, "user", "lost"),
    ]
    assert collect_sorted_tuples(
        format_chats(make_conversations_df(spark, rows), MINIMAL_TEMPLATE),
        "conv_id",
        "n_turns",
        "text",
        "trained_spans",
    ) == [
        (1, 4, "<user:hi😀><bot:yes><unknown:><bot:>", [(15, 19), (34, 35)]),
        (2, 2, f"<bot:{long_text}><user:tie>", [(5, 300_006)]),
    ]
    assert format_chats(make_conversations_df(spark, [])).collect() == []


@pytest.mark.parametrize("turns_per_part", [3, 100])
def test_snapshot_dedup_and_tie_breaking_are_independent_of_part_size(
    spark, turns_per_part
):
    tied_texts = sorted("abcdefg", key=lambda text: md5(text.encode()).digest())
    rows = [
        *((1, None, "user", text) for text in tied_texts),
        *(
            (10 + length, n, "user", text)
            for length in range(1, 8)
            for n, text in enumerate(tied_texts[:length])
        ),
        *[(2, 0, "user", "logged again and again")] * 9,
        (3, 5, "user", "logged again and again"),
    ]
    chats = {}
    for row in (
        deduplicate_snapshots(make_conversations_df(spark, rows), turns_per_part)
        .orderBy("part")
        .collect()
    ):
        assert len(row.turns) <= turns_per_part
        chats.setdefault((row.conv_id, row.n_copies), []).extend(
            turn.text for turn in row.turns
        )
    assert chats == {(1, 2): tied_texts, (2, 2): ["logged again and again"]}


def test_job_trained_spans_match_assistant_turns(spark, data_root):
    result_df = jobs.chat_transcripts(spark, str(data_root / "sf0.001"))
    assert_no_python_operators(result_df)
    assert (rows := result_df.collect())
    for row in rows:
        assistant_turns = [
            turn.removeprefix("assistant\n")
            for turn in row.text.split("<|im_start|>")
            if turn[:9] == "assistant"
        ]
        assert [
            row.text[start:end] for start, end in row.trained_spans
        ] == assistant_turns

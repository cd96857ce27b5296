import random
from collections import Counter

import pytest

from planloom.llm import jobs
from planloom.llm.substring_dedup import find_difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[bytes]) -> list[bytes]:
        return [
            b" ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words)
    )
    results = []
    for doc_id, words in tokenized_docs:
        removed = {
            start + n
            for start, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for n in range(window)
        }
        kept_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), kept_text.decode()))
    return sort_rows(results)


@pytest.mark.parametrize("period", [*range(1, 22), 32, 49, 50, 99])
def test_difference_cover_generates_all_residues(period):
    cover = find_difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


def test_removes_window_length_duplicates_at_every_alignment(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 60_000) + " " + generate_text(1, 50)),
        (2, "ha " * 3000),
        (3, "ho " * 35),
    ]
    rows += [(4, generate_text(4, 40))] * 2 + [
        (4, generate_text(5, 40)),
        (None, generate_text(6, 40)),
        (None, generate_text(6, 38) + " end"),
    ]
    rows += [
        (10 + i, f"{generate_text(7, 90)} {generate_text(20 + i % 5, i % 5 * 9)}")
        for i in range(40)
    ]
    for pair in range(2 * 21 * 21):
        passage = generate_text(10_000 + pair, 34 + pair // 441)
        for side, offset in enumerate([pair % 21, pair // 21 % 21]):
            doc_id = 1000 + 2 * pair + side
            rows.append(
                (
                    doc_id,
                    f"{doc_id} " * offset
                    + passage.replace(" ", " \n"[side])
                    + f" {doc_id}" * (pair % 3),
                )
            )
    deduped_df = remove_repeated_passages(documents(spark, rows, extra=["n_words"]))
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force(rows, 35)
    assert set(CONFLICTING_COLUMNS) < set(deduped_df.columns)


@pytest.mark.parametrize("window, period", [(7, 7), (9, 4)])
def test_matches_brute_force_on_repetitive_random_text(spark, window, period):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abA", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window, period)
    actual = collect_sorted_tuples(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text", "removed_spans"
    )
    assert [row[:4] for row in actual] == brute_force(rows, window)
    assert all(
        sum(end - start for start, end in spans) == n_removed
        for _, _, n_removed, _, spans in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, jobs.substring_dedup, data_root / "sf0.001")

import random
import re

import pytest

from planloom.llm import jobs
from planloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    documents,
    sort_rows,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_sorted_tuples


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def get_shingles(words: list[str], width: int) -> set:
        return set(zip(*(words[offset:] for offset in range(width))))

    matches = set()
    for doc_id, text in docs:
        doc_shingles = set().union(
            *(
                get_shingles(re.findall(r"\w+", (text or "").lower()), width)
                for width in range(1, 6)
            )
        )
        for item_id, item_text in items:
            item_shingles = get_shingles(
                words := re.findall(r"\w+", (item_text or "").lower()),
                min(len(words), 5),
            )
            if (
                item_shingles
                and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
            ):
                matches.add(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(item_shingles & doc_shingles),
                    )
                )
    return sort_rows(matches)


def test_matches_brute_force_around_overlap_threshold(spark):
    rng = random.Random(1)
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([5, 6, 9, 14, 14, 20, 21, 36, 37, 69, 300] * 3)
    ]
    items += [
        (100 + n, f"{generate_text(99, 12)} {generate_text(100 + n, n)}")
        for n in range(14)
    ]
    docs = list(EDGE_CASE_ROWS)
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        prefix = words[: round(4 + (len(words) - 4) * rng.uniform(0.7, 0.9))]
        docs.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, 30)} {rng.choice([' ', ', ', '\n', '—']).join(prefix).upper()}!",
            )
        )
    docs.append(
        (500, f"{generate_text(2, 60_000)} {items[3][1]} {generate_text(3, 60_000)}")
    )
    items += [
        (200, None),
        (201, "?!"),
        (202, "Same row"),
        (None, "text without an id"),
        items[0],
        (0, items[1][1]),
    ]

    expected = brute_force(docs, items)
    assert any(5 * n_shared == 4 * size for *_, size, n_shared in expected)
    matches_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id", "n_shingles", "n_shared")
        == expected
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("broadcast_limit, shuffled", [("10MB", False), ("1B", True)])
def test_shuffles_documents_only_when_matches_exceed_broadcast_threshold(
    spark, broadcast_limit, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    item_text = generate_text(1, 20)
    docs_df = documents(
        session,
        [
            *EDGE_CASE_ROWS,
            (None, item_text),
            (905, f"{generate_text(2, 50)} {item_text}"),
            (1, item_text),
            (1, item_text),
        ],
    )
    decontaminated_df = drop_contaminated(
        docs_df, benchmark(session, [(0, item_text), (1, item_text)])
    )
    assert (
        "Exchange hashpartitioning" in get_executed_plan(decontaminated_df)
    ) == shuffled
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_job_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(
        spark, jobs.benchmark_contamination, data_root / "sf0.001"
    )

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from planloom.llm import jobs
from planloom.llm.hamming import find_pairs_within_distance, build_spanning_edges
from planloom.llm.simhash import find_near_duplicate_groups
from planloom.sources.tables import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_texts,
)
from tests.support import collect_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def generate_fingerprint_clusters(seed: int) -> list[int]:
    """Generate chains with 1-3 bit steps, plus a dense and a sparse cluster whose members share most bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(20):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(15):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    return sorted(
        {
            *fingerprints,
            *(n << 57 for n in range(128)),
            *(rng.getrandbits(16) << 9 for _ in range(300)),
        }
    )


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_join_finds_each_pair_within_distance_once(budget):
    hashes = np.array(generate_fingerprint_clusters(budget), np.uint64)
    batches = find_pairs_within_distance(hashes, np.array([0, len(hashes)]), budget)
    actual = [
        pair
        for left, right in batches
        for pair in zip(hashes[left].tolist(), hashes[right].tolist())
    ]
    assert sorted(actual) == pairs_within(hashes.tolist(), budget)


def test_splitting_oversized_subtries_preserves_connected_components(spark):
    hashes = generate_fingerprint_clusters(7)
    df = create_inline_table(
        spark,
        [(value - (value >> 63 << 64),) for value in hashes],
        "fingerprint bigint",
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    try:
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in build_spanning_edges(df, 2, max_subtrie=12).collect()
        ]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert reference_components(hashes, edges) == reference_components(
        hashes, pairs_within(hashes, 2)
    )


def brute_force(rows) -> list[tuple]:
    hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = [value for _, value in hashes]
    groups = reference_components(values, pairs_within(values, 2))
    return sort_rows(
        (i, value, sort_rows(row for row in hashes if row[1] in groups[value])[0][0])
        for i, value in hashes
    )


def test_groups_edge_case_rows_and_near_duplicates(spark):
    long_text = generate_text(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "Two WORDS"),
        (2, "two\nwords"),
        (3, "É"),
        (4, "é"),
        (5, generate_text(2, 30_000)),
    ]
    rows += [(10 + n, f"{long_text} {generate_text(n, n)}") for n in range(12)]
    actual = [
        (i, value % 2**64, group)
        for i, value, group in find_near_duplicate_groups(
            documents(spark, rows)
        ).collect()
    ]
    assert sort_rows(actual) == brute_force(rows)
    assert len({value for _, value, group in actual if group == 10}) > 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_root):
    expected = brute_force(read_sample_texts(data_root / "sf0.001").items())
    assert collect_sorted_tuples(
        jobs.simhash_groups(spark, str(data_root / "sf0.001"))
    ) == [(doc_id, f"{value:016x}", group) for doc_id, value, group in expected]

import random
from collections import defaultdict

from planloom.llm import jobs
from planloom.llm.line_dedup import LineIndex, drop_repeated_lines, line_sightings
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    assert_no_python_operators,
    documents,
    sort_rows,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_sorted_tuples

FOOTER = "a footer that every page has"


def brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    lines = [generate_text(n, 5) for n in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        " " + "é" * 20,
        "",
    ] * 2
    formatters = [str, str.upper, " {}\r".format, "\x0b{}".format]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(formatters)(line)
                for line in rng.choices(lines, k=rng.randrange(8))
            ),
        )
        for doc_id in range(-20, 130)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[3],
        rows[3],
        (4, rows[9][1]),
        (None, FOOTER),
        (200, FOOTER),
        (201, f"{FOOTER}\n{FOOTER}"),
    ]
    rows.append(
        (
            199,
            "\n".join(
                f"{FOOTER}\nline number {n} of a very long text" for n in range(20_000)
            ),
        )
    )
    deduped_df = drop_repeated_lines(documents(spark, rows, extra=["n_lines"]))
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "n_lines", "n_dropped", "kept_text"
    ) == brute_force(rows)
    assert set(CONFLICTING_COLUMNS) < set(deduped_df.columns)
    assert_no_python_operators(deduped_df)


def test_index_appends_compacts_and_persists_across_restarts(spark, tmp_path):
    def ingest_batch(batch_id: int, doc_id: int) -> tuple[int, list[int]]:
        index = LineIndex(spark, str(tmp_path), buckets=3, fan_in=2)
        docs_df = documents(spark, [(doc_id, FOOTER)])
        index.add(line_sightings(docs_df), batch_id)
        return index.clean(docs_df, line_sightings(docs_df)).first().n_dropped, [
            run.level for run in index.runs.live()
        ]

    (tmp_path / "level-0-batches-0-0-buckets-8-unfinished").mkdir()
    assert ingest_batch(0, 9) == (0, [0])
    assert ingest_batch(1, 8) == ingest_batch(1, 8) == (0, [1])
    assert ingest_batch(2, 7) == (1, [1, 0])
    assert ingest_batch(3, 6) == (1, [2])
    assert ingest_batch(4, 5) == (1, [2, 0])

    runs = LineIndex(spark, str(tmp_path), buckets=3).runs
    compacted_df, latest_df = map(runs.read, runs.live())
    assert (
        collect_sorted_tuples(compacted_df, "n_docs", "keeper") == [(4, 9)]
        and latest_df.isEmpty()
    )
    assert "Exchange" not in get_executed_plan(
        latest_df.join(compacted_df.hint("merge"), "line_hash", "left_anti")
    )
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run_")
    ]


def test_bucket_count_is_capped_at_spark_max_buckets(spark, tmp_path, request):
    # Creating a DataFrame activates its session, and Spark reads maxBuckets from the active session.
    request.addfinalizer(
        lambda: spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
    )
    session = spark.newSession()
    session.conf.set("spark.sql.sources.bucketing.maxBuckets", "2")
    docs_df = documents(session, [(doc_id, FOOTER) for doc_id in range(3)])
    index = LineIndex(session, str(tmp_path), buckets=1_000_000)
    index.add(line_sightings(docs_df), 0)
    assert [run.buckets for run in index.runs.live()] == [2]
    assert collect_sorted_tuples(
        index.clean(docs_df, line_sightings(docs_df)), "doc_id", "n_dropped"
    ) == [(0, 1), (1, 1), (2, 0)]


def test_job_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, jobs.line_dedup, data_root / "sf0.01")

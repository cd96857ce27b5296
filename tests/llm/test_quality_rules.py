from pyspark.sql import functions as F

from planloom.llm import jobs
from planloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from planloom.sources.tables import create_inline_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    assert_no_python_operators,
    documents,
    generate_text,
)
from tests.support import collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"{number:06d}" for number in range(start, start + count))


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c\n\n \na b c\n \na b c \n<é😀>|"),
        (2, "x x x x"),
        (3, make_numbered_words(0, 49)),
        (4, make_numbered_words(0, 50)),
        (5, make_numbered_words(0, 45) + " " + make_numbered_words(0, 15)),
        (6, make_numbered_words(0, 44) + " " + make_numbered_words(0, 15)),
        (7, make_numbered_words(0, 100_000) + "\n" + make_numbered_words(5, 3)),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS, extra=["kept"]).withColumn(
        "source", F.lit(None).cast("string")
    )
    result_df = apply_quality_rules(docs_df)
    assert collect_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS) == [
        (None, 5, 16, 0, 0, 0, True),
        (1, 10, 14, 3, 1, 9, True),
        (2, 4, 4, 0, 0, 4, True),
        (3, 49, 294, 0, 0, 0, True),
        (4, 50, 300, 0, 0, 0, False),
        (5, 60, 360, 0, 0, 30, False),
        (6, 59, 354, 0, 0, 30, True),
        (7, 100_003, 600_018, 0, 0, 6, False),
        *((doc_id, 0, 0, 0, 0, 0, True) for doc_id in (901, 902, 903)),
        (904, 3, 20, 0, 0, 0, True),
        *[(905, 4, 15, 0, 0, 0, True)] * 2,
        (905, 6, 25, 0, 0, 0, True),
    ]
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
    assert_no_python_operators(result_df)
    assert apply_quality_rules(docs_df.limit(0)).collect() == []


def test_boilerplate_detection_counts_distinct_documents_per_host(spark):
    body = generate_text(1, 20)
    rows = [
        (1, "a", f"Page 1 of 9\n{body}\n\npage 2  OF 9"),
        (2, "a", "page 3 of 9\nfour five"),
        (3, "a", "page 4 of 9\nfour six"),
        *[(4, "b", "page 1 of 9\npage 1 of 9")] * 3,
        (5, "b", "page 1 of 9"),
        *((doc_id, None, "page 1 of 9") for doc_id in (6, 7, 8)),
        *(
            (
                doc_id,
                "large",
                "page 1 of 9" if doc_id < 13 else generate_text(doc_id, 5),
            )
            for doc_id in range(10, 40)
        ),
    ]
    docs_df = create_inline_table(
        spark, rows, "doc_id bigint, site string, text string"
    )
    thresholds = QualityThresholds(
        min_words=1, max_repeat_percent=100, max_line_documents=2, max_line_percent=10
    )
    actual = collect_sorted_tuples(
        apply_quality_rules(docs_df, "site", thresholds),
        "doc_id",
        "n_boilerplate_lines",
        "kept_text",
        "kept",
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1] or not row[3]] == [
        (1, 2, f"{body}\n", True),
        (2, 1, "four five", True),
        (3, 1, "four six", False),
        *((doc_id, 1, "", False) for doc_id in (6, 7, 8)),
    ]


def test_job_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, jobs.quality_rules, data_root / "sf0.01")

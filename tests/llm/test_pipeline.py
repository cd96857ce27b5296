import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from planloom.llm.batches import ddl_to_arrow_type, read_tokenizer_file
from planloom.llm.jobs import PIECE_MODEL
from planloom.llm.tables import SCHEMAS
from planloom.session import run_concurrently
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)

FOOTER = "a footer that every page has"
BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Deliberately corrupted texts that the classifier should reject.
    corrupted_texts = {
        doc_id: generate_text(doc_id, 200).replace(" ", "### ")
        for doc_id in range(20, 30)
    }
    texts = (
        CLEAN_TEXTS
        | corrupted_texts
        | {doc_id: f"{CLEAN_TEXTS[doc_id]}\n{FOOTER}" for doc_id in (1, 2, 3)}
    )
    texts |= {
        29: f"{corrupted_texts[29]}\n{FOOTER}",
        30: CLEAN_TEXTS[5].replace(" ", "  "),
        31: f"{generate_text(31, 200)} {BENCHMARK_ITEM}",
        32: None,
    }
    tables = {
        "documents": [
            (doc_id, text, "en", None, None) for doc_id, text in texts.items()
        ],
        "labels": [(doc_id, int(doc_id in CLEAN_TEXTS), 0) for doc_id in range(10, 28)],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_struct_array(
                pa.array(rows, ddl_to_arrow_type(SCHEMAS[name]))
            ),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(PIECE_MODEL)
    )
    rows = run(spark, folder).collect()
    assert {
        row.doc_id: tokenizer.decode(row.token_ids) for row in rows
    } == CLEAN_TEXTS | {3: f"{CLEAN_TEXTS[3]}\n{FOOTER}"}
    assert len(rows) == len(CLEAN_TEXTS) and all(row.round_trip for row in rows)


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [*EDGE_CASE_ROWS, (900, generate_text(1, 50_000))]
    extra_columns = [
        "score",
        "predicted",
        "kept_text",
        "n_lines",
        "fingerprint",
        "leader",
        "token_ids",
    ]
    null_columns = {
        "lang": F.expr("string(NULL)"),
        "source": F.expr("string(NULL)"),
        "n_chars": F.expr("bigint(NULL)"),
    }
    docs_df = documents(spark, rows, extra_columns).withColumns(null_columns)
    result, empty_result = run_concurrently(
        spark,
        lambda: stage(spark, docs_df, folder).collect(),
        lambda: stage(spark, docs_df.limit(0), folder).collect(),
    )

    expected_ids_by_stage = {
        "quality_classifier": [None, 900, 904, 905, 905, 905],
        "simhash_near_dedup": [None, 900, 901, 904, 905, 905],
    }
    expected_ids = expected_ids_by_stage.get(
        name, [doc_id for doc_id, _ in sort_rows(rows)]
    )
    assert [
        doc_id for doc_id, in sort_rows((row.doc_id,) for row in result)
    ] == expected_ids
    assert empty_result == []
    if stage is not STAGES[-1][1]:
        assert list(result[0].asDict()) == docs_df.columns
        assert all(
            row[column] == column
            for row in result
            for column in (*CONFLICTING_COLUMNS, *extra_columns)
        )
    if name == "line_dedup":
        assert all(row.n_chars == len(row.text) for row in result)

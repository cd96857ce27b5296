import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from planloom.llm import jobs
from planloom.llm.batches import read_tokenizer_file
from planloom.llm.token_counts import TokenCounter, count_tokens
from planloom.llm.transducer import Transducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    get_executed_plan,
    generate_text,
    read_sample_texts,
)
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"'stmdrvel \n\t1²é日😀=\x85\x1c ",
    "'ll",
    "'re",
    "  ",
    "the",
    "====",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_tokenizer_file(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def cramped_counter():
    """Return a counter with chunk, block and state table limits small enough for the test texts to exceed."""
    return TokenCounter(
        read_tokenizer_file(jobs.BYTE_TOKENIZER),
        chunk=3,
        chunks_at_once=5,
        max_states=40,
    )


def reference_token_counts(tokenizer: Tokenizer, texts) -> list[int]:
    return [
        len(ids)
        for ids in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_transducer_propagates_state_across_chunks():
    symbols = np.random.default_rng(1).integers(0, 7, 5000).astype(np.uint8)
    running_sum = Transducer(
        0,
        lambda total, symbol: ((total + symbol) % 11,) * 2,
        7,
        chunk=8,
        chunks_at_once=100,
    )
    assert (
        running_sum.run(symbols, np.zeros(5000, bool)).tolist()
        == (np.cumsum(symbols) % 11).tolist()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer(cramped_counter, library, texts):
    assert cramped_counter.count(pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_counts_single_and_concatenated_vocabulary_tokens(library):
    tokens = library.decode_batch(
        [[token_id] for token_id in range(library.get_vocab_size())]
    )
    texts = [*tokens, *(a + b.strip() for a, b in zip(tokens[::5], tokens[::-5]))]
    counter = TokenCounter(read_tokenizer_file(jobs.BYTE_TOKENIZER))
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_counts_tokens_in_edge_case_rows(spark, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 120_000)),
        (2, "a" * 70_001),
        (3, "=" * 70_003),
        (4, "<|endoftext|>" * 3),
    ]
    counts_df = count_tokens(
        documents(spark, rows, extra=["n_tokens"]), jobs.BYTE_TOKENIZER
    )
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(
        (doc_id, len((text or "").encode()), *reference_token_counts(library, [text]))
        for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(counts_df)
    assert count_tokens(documents(spark, []), jobs.BYTE_TOKENIZER).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), "word_bpe_49k.json")


def test_job_counts_each_document_once(spark, data_root, library):
    texts = read_sample_texts(data_root / "sf0.01")
    result_df = jobs.token_counts(spark, str(data_root / "sf0.01"))
    assert get_executed_plan(result_df).count(
        "token_count("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_tokens", "over_limit"
    ) == sorted(
        (doc_id, count, count > 512)
        for doc_id, count in zip(texts, reference_token_counts(library, texts.values()))
    )

import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from planloom.llm import jobs
from planloom.llm.batches import read_tokenizer_file
from planloom.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
)
from planloom.llm.pieces import TokenizerBackend, SentencePieceCodec, encode_documents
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


@pytest.fixture(scope="module")
def backend():
    return TokenizerBackend(read_tokenizer_file(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def original():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(jobs.PIECE_MODEL)
    )


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_toy_model(algorithm: int, *extra_pieces: tuple) -> bytes:
    """Serialize a toy model that removes extra whitespace and whose optimal segmentation of "abc" is not greedy."""
    scores = {
        "▁": -2.1,
        "a": -3.3,
        "b": -3.7,
        "c": -9.0,
        "ab": -1.0,
        "bc": -2.0,
        "▁a": -5.9,
        "<": -8.0,
        "s": -8.5,
    }
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        *((f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)),
    ]
    pieces += [
        *((text, score, NORMAL) for text, score in scores.items()),
        *extra_pieces,
    ]
    entries = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, kind))
        for text, score, kind in pieces
    )
    return (
        b"".join(entries)
        + field(2, field(3, algorithm) + field(35, 1))
        + field(3, field(1, b"identity"))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from([" ", "     ", "\n", "▁", "<s>", "<unk>", "<0x41>", "< >"])
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(backend, original, parts):
    text = "".join(parts)
    ids = backend.encode(pa.array([text]))
    assert ids.to_pylist() == [original.encode(text)]
    assert backend.decode(ids).to_pylist() == [text.replace("▁", " ")]


@pytest.mark.parametrize(
    "algorithm, expected", [(UNIGRAM, ["▁", "a", "bc"]), (BPE, ["▁", "ab", "c"])]
)
def test_conversion_preserves_scores_normalizer_and_byte_fallback(algorithm, expected):
    model_proto = build_toy_model(algorithm)
    converted = TokenizerBackend(model_proto)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    converted.verify_parity()
    texts = ["abc", "  ab   é😀 <s> \n ", " "]
    ids = converted.encode(pa.array(texts))
    assert reference.id_to_piece(ids[0].as_py()) == expected
    assert ids.to_pylist() == reference.encode(texts)
    assert converted.decode(ids).to_pylist() == ["abc", "ab é😀 <s> \n", ""]


@pytest.fixture(scope="module", params=[(UNIGRAM, "nmt_nfkc"), (BPE, "nfkc_cf")])
def normalising(request):
    algorithm, rule_name = request.param
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_proto = build_toy_model(algorithm) + normalizer.serialized_model_proto()
    return TokenizerBackend(model_proto), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


def test_character_map_applies_longest_matching_rule(normalising):
    converted, reference = normalising
    converted.verify_parity()
    composed_forms = {
        "\uff41\u0301": "á",
        "a\u0323\u0302": "ậ",
        "\u1112\u1161\u11ab": "한",
        "\uff76\uff9e": "ガ",
    }
    ids = converted.encode(pa.array(list(composed_forms)))
    assert ids.to_pylist() == reference.encode(list(composed_forms))
    assert converted.decode(ids).to_pylist() == list(composed_forms.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=3)
        | st.sampled_from([*"aA \t\0\x01▁¨\u0301\u0323\u200b", "<\u3000>", "< >"])
    )
)
def test_normalized_encoding_matches_sentencepiece(normalising, parts):
    converted, reference = normalising
    assert converted.encode(pa.array(["".join(parts)])).to_pylist() == [
        reference.encode("".join(parts))
    ]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="differently"):
        TokenizerBackend(
            build_toy_model(BPE, ("[cue]", 0.0, USER_DEFINED))
        ).verify_parity()
    with pytest.raises(ValueError, match="not a SentencePiece"):
        TokenizerBackend(b'{"model": {}}')


def test_decode_skips_control_and_invalid_ids_and_parity_check_flags_mismatches(
    backend, original
):
    hello_ids = original.encode("hello")
    id_lists = pa.array(
        [None, [], [1, *hello_ids, None, -5, 10**6, 2], hello_ids], pa.list_(pa.int32())
    )
    assert backend.decode(id_lists).to_pylist() == ["", "", "hello", "hello"]
    assert backend.agrees(
        pa.array(["", None, "hello", "hello"]), id_lists
    ).to_pylist() == [False, True, False, True]


def test_encodes_edge_case_rows(spark, original):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 40_000).replace("a ", "a  ")),
        (2, "x" * 50_000),
        (3, "a▁marker"),
    ]
    encoded_df = encode_documents(
        documents(spark, rows, extra=["token_ids"]), jobs.PIECE_MODEL
    )
    codec = SentencePieceCodec(spark, jobs.PIECE_MODEL)
    check_columns = codec.parity("text", codec.encode("text")), codec.decode(
        "token_ids"
    )
    assert collect_sorted_tuples(
        encoded_df, "doc_id", "token_ids", "round_trip", *check_columns
    ) == sort_rows(
        (
            doc_id,
            original.encode(text or ""),
            doc_id != 3,
            True,
            (text or "").replace("▁", " "),
        )
        for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(encoded_df)
    assert encode_documents(documents(spark, []), jobs.PIECE_MODEL).collect() == []


def test_job_encodes_each_document_once(spark, data_root, original):
    result_df = jobs.sentencepiece_ids(spark, str(data_root / "sf0.01"))
    assert get_executed_plan(result_df).count(
        "encode_pieces("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    expected = {
        doc_id: original.encode(text)
        for doc_id, text in read_sample_texts(data_root / "sf0.01").items()
    }
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_tokens", "token_ids", "round_trip"
    ) == sorted((doc_id, len(ids), ids, True) for doc_id, ids in expected.items())

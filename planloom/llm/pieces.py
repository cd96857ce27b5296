"""SentencePiece encoding and decoding with the ``tokenizers`` library, validated against ``sentencepiece``.

In a typical model, no piece spans a word boundary. Each worker therefore tokenizes only uncached words and assembles
the results with Arrow. This makes it affordable to validate every word against the reference implementation.
"""

import os
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.llm.batches import (
    offsets,
    broadcast_with_worker_cache,
    slices,
    iter_text_slices,
    read_tokenizer_file,
    to_utf8_bytes,
)
from planloom.llm.documents import with_struct_fields
from planloom.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from planloom.session import register_module_by_value

register_module_by_value(__name__)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BATCH_BYTES, _BATCH_IDS = 1 << 22, 1 << 21
# The tokenizer library needs about 100 bytes of memory per input byte.
_LIBRARY_BYTES = 1 << 17
_MAX_CACHE_BYTES = 1 << 25
# Words are packed into rows for tokenization. The separator can't occur in a word, as text is split at its space.
_SEPARATOR, _WORDS_IN_A_ROW = "< >", 32


class _MemoizedBatchFunction:
    """Memoize a batch function over byte strings, caching up to ``_MAX_CACHE_BYTES`` of entries without eviction."""

    def __init__(
        self, function: Callable[[list[bytes]], pa.Array], result_type: pa.DataType
    ):
        self._function = function
        self._keys = pa.array([], pa.large_binary())
        self._values = pa.array([], result_type)

    def of_parts(self, data: np.ndarray, boundaries: np.ndarray) -> pa.Array:
        """Return the result for the bytes of each segment of ``data`` between consecutive ``boundaries``."""
        buffers = [None, pa.py_buffer(boundaries * data.itemsize), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        dict_indices = (
            pc.index_in(self._keys, segments.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(segments.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        missing_keys = segments.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        computed = (
            self._function(to_utf8_bytes(missing_keys[chunk]))
            for chunk in iter_text_slices(missing_keys, _LIBRARY_BYTES)
        )
        values = pa.concat_arrays([self._values, *computed])
        if self._keys.nbytes + missing_keys.nbytes + values.nbytes <= _MAX_CACHE_BYTES:
            self._keys, self._values = (
                pa.concat_arrays([self._keys, missing_keys]),
                values,
            )
        return values.take(cache_indices[segments.indices.to_numpy()])


class TokenizerBackend:
    """Run a model's converted tokenizer on Arrow arrays, using ``sentencepiece`` as the reference for validation."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel.parse(content)
        self._tokenizer = model.tokenizer()
        self._original = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._is_printed = np.array(
            [*(piece.kind != CONTROL for piece in model.pieces), False]
        )
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        # Text is split only at a space between two of these bytes, which never normalize to a space or space marker.
        word_bytes = (
            range(33, 127 if model.character_map else 256)
            if model.words_are_independent
            else ()
        )
        self._is_solid = np.array(
            [
                byte in word_bytes and byte not in SPACE_MARKER.encode()
                for byte in range(256)
            ]
        )
        # Don't pack words if there is a character map, as it could normalize a word to the separator.
        self._in_a_row = (
            _WORDS_IN_A_ROW if word_bytes and not model.character_map else 1
        )
        self._tokenizer.add_special_tokens([_SEPARATOR] if self._in_a_row > 1 else [])
        self._encoded, self._decoded = _MemoizedBatchFunction(
            self._encode_words, _TOKEN_IDS_TYPE
        ), _MemoizedBatchFunction(self._decode_words, pa.string())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Raises ValueError if ``sentencepiece`` encodes any word differently."""
        return pa.concat_arrays(
            [
                self._encode_batch(to_utf8_bytes(texts[chunk]))
                for chunk in iter_text_slices(texts, _BATCH_BYTES)
            ]
        )

    def _encode_batch(self, texts: list[bytes]) -> pa.ListArray:
        """Encode texts word by word. Each word includes its trailing delimiter; a text's last word gets a newline."""
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        text_offsets = offsets([len(t) + 1 for t in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_word_byte = self._is_solid[data]
        is_boundary[2:-1] = (
            is_word_byte[:-2] & (data[1:-1] == ord(" ")) & is_word_byte[2:]
        )
        is_boundary[text_offsets] = True
        ids = self._encoded.of_parts(data, word_offsets := np.flatnonzero(is_boundary))
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        words = [word[:-1].decode() for word in words]
        normalized = (
            map(self._model.character_map.apply, words)
            if self._model.character_map
            else words
        )
        packed_rows = [
            _SEPARATOR.join(row) for row in batched(normalized, self._in_a_row)
        ]
        separator_id = len(self._model.pieces)
        encodings = self._tokenizer.encode_batch_fast(
            packed_rows, add_special_tokens=False
        )
        flat_ids = np.concatenate(
            [[*encoding.ids, separator_id] for encoding in encodings], dtype=np.int32
        )
        word_ends = np.flatnonzero(flat_ids == separator_id)
        ids = pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(flat_ids, word_ends),
        )
        if not ids.equals(
            expected := pa.array(
                self._original.encode(words, num_threads=1), _TOKEN_IDS_TYPE
            )
        ):
            word = next(
                word
                for word, actual_ids, expected_ids in zip(words, ids, expected)
                if actual_ids != expected_ids
            )
            raise ValueError(
                f"The rebuilt model encodes {word[:80]!r} differently from the original."
            )
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.concat_arrays(
            [
                self._decode_batch(id_lists[chunk])
                for chunk in slices(id_lists.value_lengths(), _BATCH_IDS)
            ]
        )

    def _decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        skipped_indices = np.flatnonzero(
            ~self._is_printed[np.clip(ids, -1, len(self._model.pieces))]
        )
        list_offsets = offsets(id_lists.value_lengths().fill_null(0))
        ids = np.delete(ids, skipped_indices)
        list_offsets = list_offsets - np.searchsorted(skipped_indices, list_offsets)
        is_boundary = np.append(self._opens_word[ids], True)
        is_boundary[list_offsets] = True
        words = self._decoded.of_parts(ids, word_offsets := np.flatnonzero(is_boundary))
        texts = pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, list_offsets), words
        )
        return pc.binary_join(texts, " " if self._model.drops_first_marker else "")

    def _decode_words(self, words: list[bytes]) -> pa.Array:
        ids = [memoryview(word).cast("i").tolist() for word in words]
        return pa.array(
            self._tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string()
        )

    def round_trips(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning a struct of ``token_ids, n_tokens, round_trip``."""
        ids = self.encode(texts)
        is_lossless = pc.equal(self.decode(ids), texts.fill_null(""))
        columns = {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "round_trip": is_lossless,
        }
        return pa.record_batch(columns).to_struct_array()

    def agrees(self, texts: pa.Array, id_lists: pa.ListArray) -> pa.Array:
        """Return, for each text, whether ``sentencepiece`` encodes it to the corresponding ids in ``id_lists``."""
        matches = []
        for chunk in iter_text_slices(texts, _LIBRARY_BYTES):
            expected = self._original.encode(
                texts[chunk].fill_null("").to_pylist(), num_threads=1
            )
            matches += [
                ids.is_valid and np.array_equal(ids.values, expected_ids)
                for ids, expected_ids in zip(id_lists[chunk], expected)
            ]
        return pa.array(matches, pa.bool_())

    def verify_parity(self) -> None:
        """Check that both libraries agree on every piece (alone and concatenated), runs of spaces and rare characters."""
        piece_texts = [
            piece.text.replace(SPACE_MARKER, " ") for piece in self._model.pieces
        ]
        rare_chars = (
            chr(code_point)
            for code_point in (
                *range(0x300),
                *range(0x300, 0xD800, 97),
                *range(0x1F300, 0x1F700, 13),
            )
        )
        space_runs = (
            f"{affix}{' ' * width}{affix}"
            for width in range(70)
            for affix in ("", "a", "\n")
        )
        samples = pa.array(
            [
                *piece_texts,
                *map("".join, batched(piece_texts, 50)),
                *map("a ".join, batched(rare_chars, 8)),
                *space_runs,
            ]
        )
        if len(
            mismatches := samples.filter(
                np.logical_not(self.agrees(samples, self.encode(samples)))
            )
        ):
            raise ValueError(
                f"The rebuilt model encodes some texts differently, such as {mismatches[0].as_py()!r}."
            )


class SentencePieceCodec:
    """Column functions for the model file ``model``, which must pass ``TokenizerBackend.verify_parity``.

    Each task encodes and decodes on ``n_threads`` threads. No BOS or EOS ids are added, and special token strings
    in the input are treated as ordinary text.
    """

    def __init__(self, spark: SparkSession, model: str, n_threads: int = 2):
        def build_backend(content: bytes) -> TokenizerBackend:
            os.environ.update(
                TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(n_threads)
            )
            return TokenizerBackend(content)

        content = read_tokenizer_file(model)
        TokenizerBackend(content).verify_parity()
        self._backend = broadcast_with_worker_cache(spark, build_backend, content)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids. Null or empty text gives an empty array."""
        backend = self._backend

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return backend().encode(texts)

        return encode_pieces(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null, control and out-of-range ids. A null array gives an empty string."""
        backend = self._backend

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return backend().decode(id_lists)

        return decode_pieces(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text)."""
        backend = self._backend

        @F.arrow_udf("token_ids array<int>, n_tokens bigint, round_trip boolean")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    backend().round_trips(texts[chunk])
                    for chunk in iter_text_slices(texts, _BATCH_BYTES)
                )

        return encode_pieces(text)

    def parity(self, text: Column | str, ids: Column | str) -> Column:
        """Return whether ``sentencepiece`` encodes the full text to ``ids``. Intended for auditing."""
        backend = self._backend

        @F.arrow_udf("boolean")
        def check_parity(texts: pa.Array, id_lists: pa.Array) -> pa.Array:
            return backend().agrees(texts, id_lists)

        return check_parity(text, ids)


def encode_documents(docs: DataFrame, model: str, n_threads: int = 2) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``. The job fails on any mismatch with ``sentencepiece``.

    ``round_trip`` is true if the ids decode back to the text. It is false if normalization changes the text or the
    text contains the marker ▁, which decodes as a space. Null or empty text has no ids and passes the check.
    """
    return with_struct_fields(
        docs,
        SentencePieceCodec(docs.sparkSession, model, n_threads).encode_and_decode(
            "text"
        ),
    )

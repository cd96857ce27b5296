"""Exact token counts for a byte-level BPE tokenizer, compiled into two deterministic transducers.

The first reads characters and marks the pre-token boundaries defined by the tokenizer's split pattern. The second
reads the bytes of each pre-token and emits the change in token count for each byte. Tokens are never materialized.
"""

import json
import re
from bisect import bisect_left
from collections import defaultdict
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from planloom.llm.batches import (
    offsets,
    broadcast_with_worker_cache,
    iter_text_slices,
    read_tokenizer_file,
    to_utf8_bytes,
)
from planloom.llm.documents import text_or_empty
from planloom.llm.transducer import Transducer
from planloom.session import register_module_by_value

register_module_by_value(__name__)

# Character classes used by the split pattern, including the letters in 's, 't, 'm, 'd, 're, 've and 'll.
_CHAR_CLASSES = (
    "unseen",
    "letter",
    "number",
    "other",
    "blank",
    " ",
    "'",
    "stmd",
    "rv",
    "e",
    "l",
)
_CUT_HERE, _CUT_BEFORE, _UNCUT_BEFORE = 1, 2, 4


def _pretokenize_step(state: str, symbol: int) -> tuple[str, int]:
    """Return the next state and boundary flags for the split pattern.

    The pattern has one character of lookahead, so the flags may also revise the previous character's boundary.
    """
    char_class = _CHAR_CLASSES[symbol]
    run_class = (
        "other"
        if char_class == "'"
        else "letter" if char_class in ("stmd", "rv", "e", "l") else char_class
    )
    if char_class in (" ", "blank"):
        return char_class, 0 if state in (" ", "blank") else _CUT_HERE
    if state == " ":
        return run_class, _CUT_BEFORE
    if (state, char_class) == ("'", "stmd"):
        return "start", 0
    if (state, char_class) in (("'", "rv"), ("'", "l")):
        return state + char_class, _CUT_HERE
    if (state, char_class) in (("'rv", "e"), ("'l", "l")):
        return "start", _UNCUT_BEFORE
    if run_class == {"'": "other", "'rv": "letter", "'l": "letter"}.get(state, state):
        return run_class, 0
    return "'" if char_class == "'" else run_class, _CUT_HERE | (
        _CUT_BEFORE if state == "blank" else 0
    )


def _classify_char(character: str) -> int:
    """Return the character's class index, using the library's pre-tokenizer because letters vary by Unicode version."""
    for literal_class in _CHAR_CLASSES[_CHAR_CLASSES.index(" ") :]:
        if character in literal_class:
            return _CHAR_CLASSES.index(literal_class)
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {"letter": "a", "number": "1", "other": "!", "blank": "\n"}
    return next(
        _CHAR_CLASSES.index(name)
        for name, example in examples.items()
        if len(split(example + character)) == 1
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(fallback_chars)
        for byte in range(256)
    ]


class _BpeMerges:
    """Transition function for byte-level BPE.

    Each new byte starts as a token and repeatedly merges leftwards, taking the lowest-ranked merge with a preceding
    token that still exists at that rank. A state therefore only needs the pending merges. Each is a tuple
    ``(left, suffix, rank_limit, count_offset)``: a token, the bytes read after it, the rank from which it is merged
    away or can no longer merge, and the number of tokens before it minus the current count. The state space is finite.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self._alphabet = _build_byte_alphabet()
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._ranks_beyond = defaultdict(list)
        vocab = set(self._alphabet)
        for rank, (left, right) in enumerate(merges):
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "Each token must come from one merge, listed after those that make its parts."
                )
            vocab.add(left + right)
            for length in range(len(right)):
                self._ranks_beyond[left, right[:length]].append(rank)

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        token, count_offset = self._alphabet[byte], 0
        pending = [
            (left, suffix + token, rank_limit, count_offset)
            for left, suffix, rank_limit, count_offset in state
        ]
        candidates = [(self._ranks.get(item[:2], inf), *item) for item in pending]
        while best := min(
            (item for item in candidates if item[2] == token and item[0] < item[3]),
            default=None,
        ):
            pending.append((token, "", best[0], count_offset))
            token, count_offset = best[1] + token, best[4]
        pending.append((token, "", inf, count_offset))
        count_delta, next_state = count_offset + 1, []
        for left, suffix, rank_limit, count_offset in pending:
            ranks = self._ranks_beyond.get((left, suffix), ())
            if n_eligible := bisect_left(ranks, rank_limit):
                next_state.append(
                    (
                        left,
                        suffix,
                        ranks[n_eligible - 1] + 1,
                        count_offset - count_delta,
                    )
                )
        return tuple(next_state), count_delta


class TokenCounter:
    """Token counter compiled from a ``tokenizers`` JSON file. ``options`` are passed to each ``Transducer``."""

    def __init__(self, content: bytes, **options: int):
        spec = json.loads(content)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens") or []
        unsupported_options = (
            spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            ),
        )
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported_options):
            raise ValueError("Only plain byte-level BPE tokenizers can be compiled.")
        merges = _BpeMerges(
            [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        )
        self._specials = "|".join(
            map(
                re.escape,
                sorted((t["content"] for t in added_tokens), key=len, reverse=True),
            )
        )
        self._classes = np.zeros(0x110000, np.uint8)
        self._splitter = Transducer(
            "start", _pretokenize_step, len(_CHAR_CLASSES), **options
        )
        self._merger = Transducer((), merges.step, 256, **options)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. A special token counts as one and splits the surrounding text."""
        if not self._specials:
            return self._count_plain(texts)
        parts = pc.split_pattern_regex(texts.fill_null(""), self._specials)
        n_parts = parts.value_lengths().to_numpy()
        return (
            np.add.reduceat(self._count_plain(parts.flatten()), offsets(n_parts)[:-1])
            + n_parts
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        encoded = to_utf8_bytes(texts)
        sizes = np.fromiter(map(len, encoded), np.int64)
        data = b"".join(encoded)
        counts = np.zeros(len(encoded), np.int64)
        starts = offsets(sizes[sizes > 0])[:-1]
        if data:
            count_deltas = self._merger.run(
                np.frombuffer(data, np.uint8), self._piece_starts(data, starts)
            )
            counts[sizes > 0] = np.add.reduceat(count_deltas, starts, dtype=np.int32)
        return counts

    def _piece_starts(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        classes = self._classes[code_points]
        if not classes.all():
            for code_point in np.unique(code_points[classes == 0]).tolist():
                self._classes[code_point] = _classify_char(chr(code_point))
            classes = self._classes[code_points]
        starts = np.zeros(len(data), bool)
        is_first_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        starts[text_starts] = True
        flags = self._splitter.run(classes, starts[is_first_byte])
        is_boundary = flags & _CUT_HERE > 0
        is_boundary[:-1] = (is_boundary[:-1] | (flags[1:] & _CUT_BEFORE > 0)) & (
            flags[1:] & _UNCUT_BEFORE == 0
        )
        starts[is_first_byte] = is_boundary
        return starts


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, matching the ``tokenizers`` library's count for ``tokenizer_path``.

    No tokens are inserted, and no truncation or padding is applied. A special token's string within a text counts as
    that token. Null and empty texts have zero bytes and tokens. Tokenizers other than byte-level BPE are rejected
    before any task runs.
    """
    content = read_tokenizer_file(tokenizer_path)
    TokenCounter(content)
    get_counter = broadcast_with_worker_cache(docs.sparkSession, TokenCounter, content)

    @F.arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [get_counter().count(texts[part]) for part in iter_text_slices(texts)]
            )
        )

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": token_count("text"),
        }
    )

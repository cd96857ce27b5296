"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from planloom.session import register_module_by_value

register_module_by_value(__name__)

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Bit flags of a double-array trie unit.
_ENDS_RULE = 1 << 8
_FAR_CHILDREN = 1 << 9
_IS_VALUE = 1 << 31


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )


class CharacterMap:
    """A model's normalization rules, such as NFKC, stored as a double-array trie over UTF-8 followed by replacements.

    The ``tokenizers`` library also reads this format, but uses the shortest match where SentencePiece uses the
    longest. That drops accents and fails to compose decomposed Hangul and half-width kana.
    """

    def __init__(self, content: bytes):
        trie_end = 4 + int.from_bytes(content[:4], "little")
        self._units = [
            unit for (unit,) in struct.iter_unpack("<I", content[4:trie_end])
        ]
        self._replacements = content[trie_end:]

    def apply(self, text: str) -> str:
        data = text.encode()
        normalized = bytearray()
        start = 0
        while start < len(data):
            start, replacement = max(
                self._rules_at(data, start),
                default=(start + 1, data[start : start + 1]),
            )
            normalized += replacement
        return normalized.decode()

    def _rules_at(self, data: bytes, start: int) -> Iterator[tuple[int, bytes]]:
        """Yield the end offset and replacement of each rule that matches at ``start``."""
        child_base = self._children(0)
        for position in range(start, len(data)):
            node = child_base ^ data[position]
            if self._units[node] & (_IS_VALUE | 0xFF) != data[position]:
                return
            child_base = self._children(node)
            if self._units[node] & _ENDS_RULE:
                offset = self._units[child_base] & ~_IS_VALUE
                yield position + 1, self._replacements[
                    offset : self._replacements.index(0, offset)
                ]

    def _children(self, node: int) -> int:
        unit = self._units[node]
        return node ^ (unit >> 10 << (8 if unit & _FAR_CHILDREN else 0))


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        try:
            fields = list(_iter_protobuf_fields(content))
            entries = (
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == 1
            )
            pieces = [
                Piece(
                    e[1].decode(),
                    *struct.unpack("<f", e.get(2, bytes(4))),
                    e.get(3, NORMAL),
                )
                for e in entries
            ]
            trainer_spec, normalizer_spec = (
                dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
                for field_number in (2, 3)
            )
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("This is not a SentencePiece model.") from error
        return cls(
            pieces,
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=(
                CharacterMap(normalizer_spec[2]) if normalizer_spec.get(2) else None
            ),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_spaces=bool(normalizer_spec.get(4, True)),
        )

    @property
    def words_are_independent(self) -> bool:
        """Whether encoding each word separately gives the same pieces as encoding the whole text."""
        return self.add_dummy_prefix and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    @property
    def drops_first_marker(self) -> bool:
        """Whether decoding strips a leading space marker instead of converting it to a space."""
        return self.add_dummy_prefix or self.remove_extra_spaces

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer. Its input must already be normalized with ``character_map``, if the model has one."""
        tokenizer = Tokenizer(self._segmenter())
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(list(self._pre_tokenizers()))
        strip_prefix = decoders.Strip(SPACE_MARKER, left=int(self.drops_first_marker))
        steps = [
            decoders.ByteFallback(),
            decoders.Fuse(),
            strip_prefix,
            decoders.Replace(SPACE_MARKER, " "),
        ]
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.remove_extra_spaces:
            yield normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        # Prepend explicitly, because Metaspace omits its prefix when the text starts with a space.
        if self.add_dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)

    def _pre_tokenizers(self) -> Iterator[pre_tokenizers.PreTokenizer]:
        yield pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        # Split literal text such as "<0x41>", which the unigram model would otherwise encode as a byte piece.
        if self.algorithm == UNIGRAM:
            yield pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )

    def _segmenter(self) -> models.Model:
        kinds = [piece.kind for piece in self.pieces]
        if self.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in kinds:
            raise ValueError(
                "Only unigram and BPE models with a piece for unknown characters can be rebuilt."
            )
        # Pre-tokenized text has no spaces, so it can never match a special token that contains one.
        tokens = [
            {UNKNOWN: self.unknown_surface, CONTROL: f" {p.text}"}.get(p.kind, p.text)
            for p in self.pieces
        ]
        if self.algorithm == UNIGRAM:
            scores = (piece.score for piece in self.pieces)
            return models.Unigram(
                list(zip(tokens, scores)), kinds.index(UNKNOWN), self.byte_fallback
            )
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        options = {
            "unk_token": self.unknown_surface,
            "fuse_unk": True,
            "byte_fallback": self.byte_fallback,
        }
        return models.BPE(vocab, self._merges(), cache_capacity=0, **options)

    def _merges(self) -> list[tuple[str, str]]:
        """Return all possible BPE merges, ordered by descending score.

        SentencePiece breaks ties by taking the leftmost merge, which is the one with the longest left piece.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = (
            (text[:position], text[position:])
            for text in scores
            for position in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(merges, key=lambda pair: (-scores["".join(pair)], -len(pair[0])))

"""PII detection: patterns find candidate spans, validators check them, and context words adjust their scores."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm.batches import ddl_to_arrow_type, iter_text_slices
from planloom.llm.documents import text_or_empty, with_struct_fields
from planloom.session import register_module_by_value

register_module_by_value(__name__)

_SPAN_SCHEMA = (
    "struct<kind: string, start: int, end: int, score: double, base: boolean>"
)
_FINDINGS_SCHEMA = f"spans array<{_SPAN_SCHEMA}>, redacted_text string"
_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
# Context words suggesting that a number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order serial sku tracking version".split()
)

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IBAN_RE = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_DIGIT_OR_AT_RE = re.compile("[0-9@]")
_LETTERS_RE = re.compile(r"[^\W\d_]+")


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate an IBAN's mod-97 checksum, mapping the letters A-Z to 10-35."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_card(text: str) -> bool:
    return 12 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    return 15 <= len(iban := text.replace(" ", "")) <= 34 and passes_mod97(iban)


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(_extract_digits(text)) >= 4


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 10 and 0 < len(_extract_digits(text)) < len(text)


def _make_span_finder(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by searching from the ``@``. Matching the local part first is quadratic on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield start, (search_start := domain.end())


def _find_iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN spans. A match can include short words or the next number, so trim trailing groups until valid."""
    position = 0
    while match := _IBAN_RE.search(text, position):
        candidate = match[0]
        while candidate and not _is_iban(candidate):
            candidate = candidate.rpartition(" ")[0]
        position = match.start() + max(len(candidate), 1)
        if candidate:
            yield match.start(), position


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. Spans must contain a digit or ``@``. ``base`` kinds bypass the score threshold."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str
    base: bool = False

    def scored(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
        words = set(_LETTERS_RE.findall(context_text.lower()))
        evidence = (not words.isdisjoint(self.context.split())) - (
            not words.isdisjoint(_NON_PII_CONTEXT_WORDS)
        )
        return round(min(1.0, max(0.0, self.score + _CONTEXT_WEIGHT * evidence)), 2)


_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone tel telephone mobile call fax telefon téléphone teléfono"
_HOST_CONTEXT_WORDS = "ip ipv address host client server"

RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_spans,
        bool,
        0.9,
        "email mail contact courriel correo",
        base=True,
    ),
    Recognizer(
        "ip",
        _make_span_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _HOST_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "card",
        _make_span_finder(r"[0-9](?:[\x20-]?[0-9])+"),
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        _make_span_finder(r"\+[0-9][\x20().0-9-]+[0-9]"),
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban", _find_iban_spans, _is_iban, 0.8, "iban account bank konto compte cuenta"
    ),
    # Catch card numbers adjacent to another number, which the base pattern would merge into a single match.
    Recognizer(
        "listed_card",
        _make_span_finder(r"\b[0-9]{4}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}\b"),
        _is_card,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        _make_span_finder(r"\(?\b[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b"),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _make_span_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _is_ssn,
        0.4,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "ipv6",
        _make_span_finder(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b"),
        _is_ipv6,
        0.6,
        _HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        _make_span_finder(r"[A-Za-z0-9_+/-]{20,}"),
        _looks_random,
        0.3,
        "token key secret password bearer",
    ),
)


def find_pii_spans(
    text: str, min_score: float, recognizers: tuple[Recognizer, ...] = RECOGNIZERS
) -> list[dict]:
    """Return PII spans sorted by start, then recognizer order. Non-base spans inside an earlier span are dropped."""
    if not _DIGIT_OR_AT_RE.search(text):
        return []
    candidates = [
        {
            "kind": rec.kind,
            "start": start,
            "end": end,
            "score": rec.scored(text, start, end),
            "base": rec.base,
        }
        for rec in recognizers
        for start, end in rec.propose(text)
        if rec.confirm(text[start:end])
    ]
    spans, max_end = [], 0
    for span in sorted(candidates, key=lambda span: span["start"]):
        if span["base"] or (span["score"] >= min_score and span["end"] > max_end):
            spans.append(span)
            max_end = max(max_end, span["end"])
    return spans


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: tuple[Recognizer, ...] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans`` (``kind, start, end, score, base``) and ``redacted_text``, with placeholders like ``[EMAIL]``.

    Offsets are in code points, end exclusive. Candidates of one kind are leftmost, non-overlapping matches, and those
    that fail validation are dropped. Spans of different kinds may overlap and then share the first span's placeholder.
    Null or empty text yields no spans and an empty ``redacted_text``. Runtime is linear in the text length.
    """
    findings_type = ddl_to_arrow_type(_FINDINGS_SCHEMA)

    def scan_text(text: str | None) -> dict:
        spans = find_pii_spans(text or "", min_score, recognizers)
        return {
            "spans": spans,
            "redacted_text": _redact_spans(text, spans) if spans else None,
        }

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def detect_pii_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            list(map(scan_text, texts[chunk].to_pylist()))
            for chunk in iter_text_slices(texts)
        )
        return pa.concat_arrays([pa.array(chunk, findings_type) for chunk in chunks])

    # The UDF returns a null redacted_text when it finds no PII, to avoid sending unchanged text back to the JVM.
    return with_struct_fields(docs, detect_pii_udf("text")).withColumn(
        "redacted_text", F.ifnull("redacted_text", text_or_empty())
    )

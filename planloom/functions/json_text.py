"""Pure-Python JSON helpers that run per row on executors, for cases Spark's JSON functions can't handle.

Spark alters long numbers and lone surrogates when it serializes a parsed value, and its parser rejects some valid JSON.
Values sent downstream are therefore sliced from the original text, and parse failures are revalidated here.
"""

import hashlib
import json
import re
from collections.abc import Callable, Sequence
from itertools import batched, pairwise

from planloom.session import register_module_by_value

register_module_by_value(__name__)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRUCTURAL_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|[\[\]{{}},:]", re.DOTALL)
_NON_WHITESPACE_RE = re.compile(rf'{_STRING_PATTERN}|[^" \t\r\n]+', re.DOTALL)
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}

# All within the limits of Spark's JSON parser.
MAX_DEPTH = 200
MAX_NAME = 20_000
MAX_STRING = 9_000_000


def compact(text: str) -> str:
    """Minify valid JSON by removing the whitespace between tokens."""
    return "".join(_NON_WHITESPACE_RE.findall(text))


def _scan_top_level_delimiters(text: str) -> list[int]:
    """Return the offsets of top-level brackets and separators in minified JSON. Iterative, so any depth works."""
    offsets, depth = [0], 0
    for token in _STRUCTURAL_TOKEN_RE.finditer(text):
        depth += _DEPTH_DELTAS.get(token[0], 0)
        if depth == 0 or (depth == 1 and token[0] in (",", ":")):
            offsets.append(token.start())
    return offsets


def _split_top_level(text: str, open_bracket: str) -> list[str]:
    """Split a minified array into its elements, or a minified object into alternating keys and values.

    Return an empty list if the text doesn't start with ``open_bracket``.
    """
    offsets, decoder = [0], json.JSONDecoder(parse_int=len, parse_float=len)
    try:
        while text.startswith(open_bracket) and offsets[-1] + 2 < len(text):
            offsets.append(decoder.raw_decode(text, offsets[-1] + 1)[1])
    except RecursionError:
        offsets = _scan_top_level_delimiters(text)
    return [text[start + 1 : end] for start, end in pairwise(offsets)]


def elements(text: str) -> list[str]:
    """Return the minified text of each element of a valid JSON array, or an empty list for any other value."""
    return _split_top_level(compact(text), "[")


def member_elements(text: str, members: Sequence[str]) -> list[dict[str, list[str]]]:
    """For each element of a valid JSON array, map each key in ``members`` to the ``elements`` of its value."""
    results = []
    for element in elements(text):
        values = {
            json.loads(key): value
            for key, value in batched(_split_top_level(element, "{"), 2)
        }
        results.append(
            {
                member: _split_top_level(values.get(member, ""), "[")
                for member in members
            }
        )
    return results


def _parse_json(text: str, parse_number: Callable[[str], object] = lambda digits: 0):
    # int() rejects exactly the non-standard constants that Python accepts, such as NaN.
    return json.loads(
        text, parse_int=parse_number, parse_float=parse_number, parse_constant=int
    )


def _truncate_deep_json(text: str) -> str:
    """Validate and remove content nested beyond ``MAX_DEPTH``, parsing that many levels at a time."""
    stack, depth, offset = [[]], 0, 0
    for token in _STRUCTURAL_TOKEN_RE.finditer(text):
        delta = _DEPTH_DELTAS.get(token[0], 0)
        depth += delta
        if delta > 0 and depth == len(stack) * MAX_DEPTH:
            stack[-1].append(text[offset : (offset := token.start())])
            stack.append([])
        elif delta < 0 and 0 < depth == (len(stack) - 1) * MAX_DEPTH - 1:
            _parse_json("".join([*stack.pop(), text[offset : (offset := token.end())]]))
            stack[-1].append("[]")
    return "".join([*stack[0], text[offset:] if len(stack) == 1 else ""])


def _prune_to_depth(value, depth: int):
    if isinstance(value, str):
        return value[:MAX_STRING]
    if isinstance(value, list):
        return [_prune_to_depth(item, depth + 1) for item in value if depth < MAX_DEPTH]
    if isinstance(value, dict):
        return {
            key[:MAX_NAME]: _prune_to_depth(item, depth + 1)
            for key, item in value.items()
            if depth < MAX_DEPTH
        }
    return value


def outline(text: str) -> str | None:
    """Reduce strict JSON of any size to text with the same structure that Spark can parse; None if it is invalid.

    Duplicate keys keep their last value, numbers become 0, and depth, keys and strings are truncated to the limits.
    """
    try:
        try:
            value = _parse_json(text)
        except RecursionError:
            value = _parse_json(_truncate_deep_json(text))
    except ValueError:
        return None
    return json.dumps(_prune_to_depth(value, 0))


def _canonicalize_number(text: str) -> bytes:
    """Normalize a number to its significant digits and a base-10 exponent."""
    mantissa, _, exponent = text.lower().partition("e")
    integer_part, _, fractional_part = mantissa.lstrip("-").partition(".")
    digits = (integer_part + fractional_part).rstrip("0")
    power = int(exponent or 0) + len(integer_part) - len(digits)
    return (
        f"{'-' * text.startswith('-')}{digits.lstrip('0')}e{power}".encode()
        if digits
        else b"0"
    )


def value_digest(text: str) -> str:
    """Hash valid JSON, ignoring key order, string escaping and number formatting.

    JSON that is nested too deeply for Python, or has an exponent of thousands of digits, is hashed as minified text.
    """
    try:
        # NaN never appears in valid JSON, so no other value can collide with a number's placeholder.
        text = json.dumps(
            _parse_json(text, _canonicalize_number),
            sort_keys=True,
            default=lambda n: [float("nan"), n.decode()],
        )
    except (RecursionError, ValueError):
        text = compact(text)
    return hashlib.sha256(text.encode()).hexdigest()

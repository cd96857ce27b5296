"""Repair JSON request bodies that were built by interpolating unescaped text.

The structure of such a body is intact, but a quote, backslash or newline in a value makes it invalid JSON. The
field names are known, so value boundaries can be inferred: a value ends at the first quote followed by
another known field or by closing brackets. Each extracted value is then re-escaped. Truncated bodies
can't be recovered, and their missing content is never inferred.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.catalog.posts import parse_requests

# JSON fields that can follow a string value in an entity or relationship body.
_MEMBER_NAMES = (
    "typeName|attributes|uniqueAttributes|qualifiedName|name|description|domain|columns|condition"
    "|isAll|byName|inputs|outputs|relatedEntities|end1|end2"
)
_MEMBER_SEPARATOR = r"(?:,\s*+null)*+[\s}\]]*+,[\s{]*+"
_KNOWN_MEMBER = rf'"(?:{_MEMBER_NAMES})"\s*+:'
_UNKNOWN_LAST_MEMBER = r'"\w++"\s*+:\s*+"[^"\\]*+"(?:\s*+\}){3}\s*+\z'
_END_OF_BODY = r"(?:,\s*+null)*+\s*+[}\]][\s}\]]*+\z"
_VALUE_END_LOOKAHEAD = (
    rf"(?={_MEMBER_SEPARATOR}(?:{_KNOWN_MEMBER}|{_UNKNOWN_LAST_MEMBER})|{_END_OF_BODY})"
)

# Captures the JSON prefix before the opening quote of a value or column list, then the raw text up to its closing quote.
_NEXT_VALUE = (
    rf'(?s)\G(?>(.*?"\s*+:\s*+(?:\[[\snul,]*+)?+)")(.*?)"{_VALUE_END_LOOKAHEAD}'
)

# In a column list, ignore separators inside SQL string literals and backtick-quoted identifiers.
_NEXT_ITEM = r"""(?s)\G((?:'(?:[^'\\]++|\\.)*+'|`[^`]*+`|(?!",\s*+(?:null,\s*+)*+").)*+)"(,[\snul,]*+)\""""


def _quote_json_string(text: Column) -> Column:
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)\[(.*)\]", 1)


def _quote_json_items(text: Column) -> Column:
    terminated = F.concat(text, F.lit('","'))
    items, separators = (
        F.regexp_extract_all(terminated, F.lit(_NEXT_ITEM), group) for group in (1, 2)
    )
    joined = F.array_join(
        F.zip_with(
            items, separators, lambda item, sep: F.concat(_quote_json_string(item), sep)
        ),
        "",
    )
    return F.rtrim(joined, F.lit(","))


def reescape(body: Column | str) -> Column:
    """JSON-escape each string value in ``body``, treating it as raw text."""

    def escape_value(prefix: Column, value: Column) -> Column:
        is_array = prefix.rlike(r"\[[\snul,]*+\z")
        return F.concat(
            prefix,
            F.when(is_array, _quote_json_items(value)).otherwise(
                _quote_json_string(value)
            ),
        )

    prefixes, values = (
        F.regexp_extract_all(body, F.lit(_NEXT_VALUE), group) for group in (1, 2)
    )
    suffix = F.regexp_replace(body, _NEXT_VALUE, "")
    return F.concat(
        F.array_join(F.zip_with(prefixes, values, escape_value), ""), suffix
    )


def repair_requests(requests: DataFrame) -> DataFrame:
    """Attempt to repair malformed entity and relationship requests, returning one row for each.

    If ``repaired`` is true, ``body`` is strict JSON and ``request_key`` identifies what it posts; otherwise both are
    null. A request can be resent unless it has a ``remaining_fault``, such as a name missing from the original body.
    """
    passthrough_cols = ["request_id", "run_id", "domain", "endpoint"]
    parsed = parse_requests(requests.filter("endpoint IN ('entity', 'relationship')"))
    reescaped = (
        parsed.filter("reason = 'malformed'")
        .select(*passthrough_cols, reescape("body").alias("body"))
        .distinct()
    )
    return parse_requests(reescaped).selectExpr(
        *passthrough_cols,
        "json IS NOT NULL AS repaired",
        "reason AS remaining_fault",
        "coalesce(qualified_name, concat(end1, '>', end2)) AS request_key",
        "IF(json IS NULL, NULL, body) AS body",
    )

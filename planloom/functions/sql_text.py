"""Regex helpers for inspecting the SQL text of Spark expressions without parsing it.

Every quantifier is possessive, so matching takes linear time and constant stack space on text of any length.
An unclosed quote extends to the end of the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_LITERAL = r"'(?:[^'\\]++|\\.?+)*+'?+"
_QUOTED_IDENTIFIER = r"`[^`]*+`?+"
_NUMERIC_LITERAL = r"\d[\w.]*+"

# Anchored at the end of the previous match, so a quote inside an identifier or string never starts a match.
_NEXT_LITERAL = rf"(?s)\G((?:[^\d'`]++|(?<=\w)\d++|{_QUOTED_IDENTIFIER})*+)(?:{_STRING_LITERAL}|{_NUMERIC_LITERAL})"
_NEXT_IDENTIFIER = (
    rf"(?s)\G(?:{_STRING_LITERAL}|[^\w'`]++)*+({_QUOTED_IDENTIFIER}|\w++)"
)

_ALIAS_SEPARATOR = " AS "


def mask_literals(text: Column | str) -> Column:
    """Replace every string and numeric literal with ``?``."""
    return F.regexp_replace(text, _NEXT_LITERAL, "$1?")


def count_literals(text: Column | str) -> Column:
    """Count the string and numeric literals in the text."""
    return F.regexp_count(text, F.lit(_NEXT_LITERAL))


def mentioned_names(text: Column | str) -> Column:
    """Extract the distinct words and backtick-quoted identifiers outside string literals."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_NEXT_IDENTIFIER)))


def output_name(expression: Column | str) -> Column:
    """Return a select item's alias (the text after its last ``AS``), or the whole item if it has none."""
    return F.substring_index(expression, _ALIAS_SEPARATOR, -1)


def output_body(expression: Column) -> Column:
    """Return a select item's expression (the text before its last ``AS``), or the whole item if it has no alias."""
    length = (
        F.length(expression) - F.length(output_name(expression)) - len(_ALIAS_SEPARATOR)
    )
    return F.when(
        expression.contains(_ALIAS_SEPARATOR), F.left(expression, length)
    ).otherwise(expression)

"""Strict JSON parsing that matches the catalog's rules: RFC 8259 only, with no type coercion.

Spark's readers are permissive. They accept single quotes, ignore trailing text and cast numbers to
strings on request. The catalog would reject a body that relies on this, so it fails validation here
too, and a field of the wrong type is treated as missing.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from planloom.functions import json_text
from planloom.operators.rows import with_column_once

# The path of the parsed value within the column that ``with_json`` adds.
ROOT = "$[0]"

_TEXT_BATCH_SIZE = 128


def _apply_text_udf(
    func: Callable[..., object],
    return_type: pa.DataType,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to each non-null text and its ``extra_cols``, in small batches to limit Python memory use."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], return_type)]
        for start in range(0, len(columns[0]), _TEXT_BATCH_SIZE):
            rows = zip(
                *(
                    column.slice(start, _TEXT_BATCH_SIZE).to_pylist()
                    for column in columns
                )
            )
            chunks.append(
                pa.array(
                    [None if row[0] is None else func(*row) for row in rows],
                    return_type,
                )
            )
        result = pa.concat_arrays(chunks)
        chunks.clear()
        pa.default_memory_pool().release_unused()
        return result

    return apply_in_batches(text, *extra_cols)


def _with_checksum_pair(df: DataFrame, text_col: str) -> DataFrame:
    return with_column_once(
        df,
        "_pair",
        F.expr(
            f"try_parse_json(concat('[', {text_col}, ',', xxhash64({text_col}), ']'))"
        ),
    )


def _checksum_matches_sql(text_col: str) -> str:
    return f"try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({text_col})"


def _parsed_json_sql(text_col: str, outline_col: str) -> str:
    return f"IF({_checksum_matches_sql(text_col)}, _pair, try_parse_json(concat('[', {outline_col}, ']'))) AS json"


def with_json(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` once into the variant column ``json``, which is null unless the text is strict JSON.

    The text is parsed as ``[text, checksum]``. It is exactly one value only if the second element equals the
    checksum, which trailing text can't forge. The parsed value is at path ``ROOT``.

    Spark also rejects valid JSON with duplicate keys, very deep nesting or huge tokens. Only rows that fail to parse
    fall back to Python validation, and the valid ones are then parsed from their ``json_text.outline``.
    """
    outline = _apply_text_udf(
        json_text.outline, pa.string(), F.expr(f"IF(_pair IS NULL, {text_col}, NULL)")
    )
    with_outline = with_column_once(
        _with_checksum_pair(df, text_col), "_outline", outline
    )
    return with_outline.selectExpr(
        "* EXCEPT (_pair, _outline)", _parsed_json_sql(text_col, "_outline")
    )


def with_json_and_fragments(
    df: DataFrame,
    text_col: str,
    extract: Callable[[str], object],
    return_type: pa.DataType,
) -> DataFrame:
    """Like ``with_json``, but also add ``pieces``: the result of calling ``extract`` on each valid text.

    Each Python step in a task needs its own worker process and batches, so validation and extraction share one UDF.
    """
    build_outline = json_text.outline

    def validate_and_extract(text: str, needs_validation: bool) -> tuple | None:
        outline = build_outline(text) if needs_validation else None
        return (
            None if needs_validation and outline is None else (outline, extract(text))
        )

    candidate = F.expr(
        f"IF(_pair IS NULL OR {_checksum_matches_sql(text_col)}, {text_col}, NULL)"
    )
    udf_schema = pa.struct([("outline", pa.string()), ("pieces", return_type)])
    udf_result = _apply_text_udf(
        validate_and_extract, udf_schema, candidate, F.isnull("_pair")
    )
    return with_column_once(
        _with_checksum_pair(df, text_col), "_found", udf_result
    ).selectExpr(
        "* EXCEPT (_pair, _found)",
        _parsed_json_sql(text_col, "_found.outline"),
        "_found.pieces",
    )


def hash_json_value(text: Column | str) -> Column:
    """Hash valid JSON so that texts with the same value get the same hash."""
    return _apply_text_udf(json_text.value_digest, pa.string(), text)


def _get_json_scalar(value: Column | str, path: str, sql_type: str) -> Column:
    field = value if path == "$" else F.try_variant_get(value, path, "variant")
    return F.when(
        F.schema_of_variant(field) == sql_type, F.try_variant_get(value, path, sql_type)
    )


def get_json_string(value: Column | str, path: str = "$") -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    return _get_json_scalar(value, path, "STRING")


def get_json_boolean(value: Column | str, path: str = "$") -> Column:
    """Return the JSON boolean at ``path``, or null for any other type."""
    return _get_json_scalar(value, path, "BOOLEAN")


def get_json_array(
    value: Column | str, path: str = "$", element_type: str = "variant"
) -> Column:
    """Return the JSON array at ``path``, or null for any other type.

    A struct ``element_type`` selects fields without copying the rest. Values that don't match it become null.
    """
    return F.try_variant_get(value, path, f"array<{element_type}>")


def filter_json_strings(variants: Column) -> Column:
    """Return the JSON strings in an array of variants, or an empty array if the input is null."""
    return F.coalesce(
        F.array_compact(F.transform(variants, lambda item: get_json_string(item))),
        F.array(),
    )


def get_json_keys(value: Column | str, path: str = "$") -> Column:
    """Return the keys of the JSON object at ``path``, or null for any other type."""
    return F.map_keys(F.try_variant_get(value, path, "map<string, variant>"))


def render(value: Column) -> Column:
    """Serialize to compact JSON in field order, omitting null fields but keeping null array elements."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def fingerprint(value: Column) -> Column:
    """Return a 32-byte hash of a nested value, so that comparisons don't have to shuffle the full value."""
    return F.unhex(F.sha2(render(value), 256))

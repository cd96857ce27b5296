"""Helpers for computing per-document results on narrow rows and joining them back to the documents."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

# Join key from narrow rows to their document. The variant distinguishes different texts that share an id.
ROW_KEY = ("doc_id", "variant")


def variant() -> Column:
    return F.hash("text").alias("variant")


def row_key(id_column: str = "doc_id") -> Column:
    """Return ``ROW_KEY`` as a single struct, so that joins on it also match null ids.

    The struct is cast to the type it has when read from a file. Otherwise a join would add a cast and an extra shuffle.
    """
    return F.struct(id_column, variant()).cast(
        f"struct<{id_column}: bigint, variant: int>"
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters``. For a small set, literal replacements are several times faster than one regex."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character), F.lit(replacement)),
        characters,
        text,
    )


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def split_words(text: Column) -> Column:
    return F.array_remove(
        F.split(replace_chars(text, WHITESPACE_CHARS.strip(" "), " "), " "), ""
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a top-level column for each field of ``struct_col``."""
    temp_name = get_unused_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_annotations(
    docs: DataFrame, annotations: DataFrame, build_columns: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``annotations`` to ``docs`` and expand the struct ``build_columns(annotation)`` into columns.

    ``annotations`` must have at most one row per ``ROW_KEY``; ``annotation`` is that row as a struct, or null. The
    join has its own shuffles, so adaptive query execution can split skewed partitions or broadcast small annotations.
    """
    variant_col = get_unused_column_name(docs, "variant")
    annotation_col = get_unused_column_name(docs, "note")
    join_condition = F.col("doc_id").eqNullSafe(F.col(annotation_col)["doc_id"]) & (
        F.col(variant_col) == F.col(annotation_col)["variant"]
    )
    joined = docs.withColumn(variant_col, variant()).join(
        annotations.select(F.struct("*").alias(annotation_col)), join_condition, "left"
    )
    return with_struct_fields(joined, build_columns(F.col(annotation_col))).drop(
        variant_col, annotation_col
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may drop rows or change ``text``, and return only the original columns of ``docs``."""
    packed = operator(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
        )
    )
    return packed.select(
        F.col("given").withField("text", F.col("text")).alias("given")
    ).select("given.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def remove_lines(line_numbers: Column) -> Column:
    """Return the text without the lines at the zero-based ``line_numbers``. A null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text_or_empty()).otherwise(
        let(F.split(text_or_empty(), "\n"), join_remaining_lines)
    )

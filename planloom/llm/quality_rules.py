"""Rule-based quality filtering using text metrics and boilerplate detection by per-host line frequency.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.llm.documents import (
    WHITESPACE_CHARS,
    ROW_KEY,
    has_word,
    let,
    replace_chars,
    variant,
    text_or_empty,
    with_struct_fields,
    with_annotations,
    remove_lines,
    split_words,
)
from planloom.operators.rows import skew_join
from planloom.storage.scratch import saved

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """A text fails the base rules with under ``min_words`` words or over ``max_repeat_percent`` in repeated trigrams.

    A line is boilerplate if it appears in more than ``max_line_documents`` and more than ``max_line_percent`` of a
    host's documents. The count threshold avoids false positives on small hosts, and the percentage threshold avoids
    flagging articles duplicated a few times on a large host. A document is marked ``depleted`` if boilerplate makes
    up more than ``max_removed_percent`` of its non-whitespace characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 1
    max_removed_percent: float = 50


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting by hash makes duplicate trigrams adjacent."""

    def hash_trigram(start: Column) -> Column:
        return F.struct(
            F.xxhash64(words[start], words[start + 1], words[start + 2]).alias("hash"),
            start.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram["hash"] == F.get(trigrams, index - 1)["hash"]) | (
                trigram["hash"] == F.get(trigrams, index + 1)["hash"]
            )

        spans = F.transform(
            F.filter(trigrams, is_duplicate)["at"],
            lambda start: F.array(start, start + 1, start + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    )
    return F.when(F.size(words) < 3, 0).otherwise(
        let(sorted_trigrams, count_covered_words)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of count metrics for a non-null text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in trigrams that occur more than once in the text.
    """
    non_blank_lines = F.filter(F.split(text, "\n"), has_word)

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_metrics)


def _hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Return one narrow row per non-blank line, with a hash that ignores case, whitespace and digit values."""
    stripped_lines = F.split(
        replace_chars(F.col("text"), WHITESPACE_CHARS.replace("\n", ""), ""), "\n"
    )
    lines = docs.select("doc_id", variant(), host, stripped_lines.alias("lines"))
    lines = lines.select(
        *ROW_KEY, "host", F.posexplode_outer("lines").alias("line_no", "line")
    )
    line_hash = F.xxhash64(F.regexp_replace(F.lower("line"), "[0-9]", "0"))
    return lines.filter(F.col("line") != "").select(
        *ROW_KEY,
        "host",
        "line_no",
        line_hash.alias("line_hash"),
        F.length("line").alias("chars")
    )


def find_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id, variant, line_numbers, chars`` for each document that contains its host's boilerplate."""
    host = F.xxhash64(host).alias("host")
    doc_count = F.count_distinct(F.struct("doc_id"))
    lines = saved(_hash_lines(docs, host), "host-lines")
    host_counts = (
        docs.select("doc_id", host).groupBy("host").agg(doc_count.alias("host_docs"))
    )
    line_counts = lines.groupBy("host", "line_hash").agg(doc_count.alias("line_docs"))
    frequent_hashes = (
        skew_join(
            line_counts.filter(F.col("line_docs") > thresholds.max_line_documents),
            host_counts,
            ["host"],
        )
        .filter(
            100 * F.col("line_docs") > thresholds.max_line_percent * F.col("host_docs")
        )
        .select("host", "line_hash")
    )
    boilerplate_lines = skew_join(
        lines, frequent_hashes, ["host", "line_hash"], "left_semi"
    ).select(*ROW_KEY, "line_no", "chars")
    return (
        boilerplate_lines.distinct()
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_list("line_no").alias("line_numbers"),
            F.sum("chars").alias("chars"),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the text metrics, ``base_failed``, ``kept_text``, ``n_boilerplate_lines``, ``depleted`` and ``kept``.

    ``kept_text`` is the text without its host's boilerplate. ``kept`` is true if neither ``base_failed`` nor
    ``depleted`` is set. A value equal to a threshold passes. See ``compute_text_metrics`` and ``QualityThresholds``.

    Null or empty text has no words and fails. Null hosts are grouped together. Blank lines are never boilerplate. Rows
    with the same id count as one document, and those that also share their text have the same lines removed.
    """

    def evaluate_rules(boilerplate: Column) -> Column:
        n_words = F.col("n_words")
        n_repeat_words = F.col("n_repeat_words")
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        exceeds_boilerplate_limit = F.coalesce(
            100 * boilerplate["chars"]
            > thresholds.max_removed_percent * F.col("word_chars"),
            F.lit(False),
        )
        return F.struct(
            base_failed.alias("base_failed"),
            F.coalesce(F.array_size(boilerplate["line_numbers"]), F.lit(0))
            .cast("long")
            .alias("n_boilerplate_lines"),
            exceeds_boilerplate_limit.alias("depleted"),
            (~base_failed & ~exceeds_boilerplate_limit).alias("kept"),
            boilerplate["line_numbers"].alias("kept_text"),
        )

    docs_with_metrics = with_struct_fields(docs, compute_text_metrics(text_or_empty()))
    annotated_docs = with_annotations(
        docs_with_metrics, find_boilerplate(docs, host, thresholds), evaluate_rules
    )
    # Remove lines in a separate step so Spark can prune the text from the shuffle when only the rule results are read.
    return annotated_docs.withColumn("kept_text", remove_lines(F.col("kept_text")))

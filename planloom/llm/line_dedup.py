"""Deduplicate lines across documents using an incrementally built index of line hashes.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. This module uses only
built-in Spark functions.
"""

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.llm.documents import (
    WHITESPACE_CHARS,
    ROW_KEY,
    variant,
    text_or_empty,
    with_annotations,
    remove_lines,
)
from planloom.llm.sorted_runs import SortedRuns
from planloom.operators.rows import skew_join
from planloom.storage.folders import work_folder
from planloom.storage.scratch import estimate_file_count, saved

_INDEX_ENTRY_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"


def line_sightings(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return ``doc_id, variant, line_no, line_hash`` for each line whose key has at least ``min_chars`` code points."""
    lines = docs.select("doc_id", variant(), F.split("text", "\n").alias("lines"))
    lines = lines.select(*ROW_KEY, F.posexplode_outer("lines").alias("line_no", "line"))
    # `btrim` and `translate` are slow, so apply them only to the lines that need them.
    needs_trim = reduce(
        or_,
        (
            predicate("line", F.lit(char))
            for predicate in (F.startswith, F.endswith)
            for char in WHITESPACE_CHARS
        ),
    )
    trimmed = F.when(needs_trim, F.btrim("line", F.lit(WHITESPACE_CHARS))).otherwise(
        F.col("line")
    )
    lines = lines.withColumn("line", trimmed).filter(F.length("line") >= min_chars)
    dedup_key = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return lines.select(
        *ROW_KEY, "line_no", F.unhex(F.md5(dedup_key)).alias("line_hash")
    )


def _combine(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )


class LineIndex:
    """Track whether each line hash occurs in at least ``min_documents`` documents, and their largest id (``keeper``).

    The index persists at ``path`` between runs. To deduplicate incrementally, ``add`` each batch and then ``clean``
    it. Each document must belong to exactly one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int,
        min_documents: int = 3,
        fan_in: int = 3,
    ):
        self.runs = SortedRuns(
            spark, path, _INDEX_ENTRY_SCHEMA, "line_hash", _combine, fan_in, buckets
        )
        self._is_repeated = F.col("n_docs") >= min_documents

    def add(self, occurrences: DataFrame, batch_id: int) -> None:
        """Index the new entries in a batch of ``line_sightings`` output. Idempotent for a given ``batch_id``.

        A sort-merge anti-join with each run skips lines it already marks as repeated with an equal or larger ``keeper``.
        """
        line_doc_pairs = occurrences.selectExpr(
            "line_hash", "bigint(doc_id) AS keeper"
        ).distinct()
        entries = _combine(line_doc_pairs.selectExpr("*", "1L AS n_docs"))
        for run in self.runs.live():
            known_duplicates = (
                self.runs.read(run)
                .filter(self._is_repeated)
                .selectExpr("line_hash AS known", "keeper AS held_by")
            )
            entries = entries.join(
                known_duplicates.hint("merge"),
                F.expr("line_hash = known AND keeper <= held_by"),
                "left_anti",
            )
        self.runs.add(entries, batch_id)

    def clean(self, docs: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to the documents that ``occurrences`` was computed from."""
        repeated_lines = self.runs.merged(self.runs.live()).filter(self._is_repeated)
        lines_to_drop = (
            skew_join(occurrences, repeated_lines, ["line_hash"])
            .filter("doc_id IS DISTINCT FROM keeper")
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("line_no").alias("line_numbers"))
        )

        def build_output_columns(annotation: Column) -> Column:
            n_newlines = F.octet_length(text_or_empty()) - F.octet_length(
                F.replace(text_or_empty(), F.lit("\n"))
            )
            return F.struct(
                (n_newlines + 1).cast("long").alias("n_lines"),
                F.coalesce(F.array_size(annotation["line_numbers"]), F.lit(0))
                .cast("long")
                .alias("n_dropped"),
                remove_lines(annotation["line_numbers"]).alias("kept_text"),
            )

        return with_annotations(docs, lines_to_drop, build_output_columns)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, n_batches: int = 4
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the text with cross-document duplicate lines removed.

    A line whose key has at least ``min_chars`` code points and occurs in ``min_documents`` or more documents is
    removed from all but the one with the largest ``doc_id``. The corpus is added to a new ``LineIndex`` in
    ``n_batches`` batches and cleaned after the last one, so the batch count does not affect the result.

    A null or empty text counts as one empty line. Rows that share an id count as one document, and all are returned.
    """
    spark = docs.sparkSession
    occurrences = saved(line_sightings(docs, min_chars), "line-sightings")
    index = LineIndex(
        spark,
        work_folder(spark, "line-index"),
        estimate_file_count(occurrences),
        min_documents,
    )
    doc_batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    for batch_id in range(n_batches):
        index.add(occurrences.filter(doc_batch_id == batch_id), batch_id)
    return index.clean(docs, occurrences)

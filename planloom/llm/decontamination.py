"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct shingles that occur in the document. A long
document's sketch can miss a short item, so only the items are sketched, using their smallest hashes, and every
document shingle probes the sketches. Items are partitioned by size in powers of two. A partition's sketch length
exceeds the number of shingles its largest item may be missing, so there are no false negatives above the threshold.
Candidates are then verified against the exact shingles.

Shingles are n-grams of lowercase alphanumeric words. The search scans the corpus once and shuffles no document text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm.batches import (
    WordBuffer,
    enumerate_groups,
    offsets,
    iter_text_slices,
    to_utf8_bytes,
)
from planloom.llm.bloom import broadcast_bloom_filter, might_contain
from planloom.llm.documents import row_key, get_unused_column_name
from planloom.operators.rows import skew_join
from planloom.session import register_module_by_value
from planloom.storage.scratch import saved

register_module_by_value(__name__)

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Shingles in more items than this are template text. They rank last for sketches, as they would match too often.
_TEMPLATE_ITEMS = 8


def _tokenize_words(texts: pa.Array) -> WordBuffer:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}\x00-\x7f]", " "
    )
    return WordBuffer(
        text.translate(_ASCII_NON_ALNUM_TO_SPACE) for text in to_utf8_bytes(normalized)
    )


def _hash_shingles(shingles: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64).view(
        np.int64
    )


def _build_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            words = _tokenize_words(rows["text"])
            widths = np.minimum(words.counts, shingle_words)
            row_indices, positions = enumerate_groups(
                np.where(widths > 0, words.counts - widths + 1, 0)
            )
            shingles = list(words.phrases(row_indices, positions, widths[row_indices]))
            item_columns = {
                "item": rows["item"].take(row_indices),
                "width": widths[row_indices],
            }
            yield pa.record_batch(
                item_columns
                | {
                    "hash": _hash_shingles(shingles),
                    "shingle": pa.array(shingles, pa.string()),
                }
            )

    keyed_items = items.select(row_key("item_id").alias("item"), "text")
    schema = "item struct<item_id: bigint, variant: int>, width bigint, hash bigint, shingle string"
    return keyed_items.mapInArrow(shingle_items, schema).distinct()


def _build_item_sketches(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``item, width, members, sketch, needed``, where a match requires at least ``needed`` sketch hits."""
    shingles = _build_item_shingles(items, shingle_words)
    frequencies = shingles.groupBy("hash").agg(
        F.expr(f"greatest(count(*), {_TEMPLATE_ITEMS}) AS uses")
    )
    members = F.sort_array(F.collect_list(F.struct("uses", "hash", "shingle")))
    shingle_sets = (
        skew_join(shingles, frequencies, ["hash"])
        .groupBy("item", "width")
        .agg(members.alias("members"))
    )
    size_upper_bound = F.pow(2, F.ceil(F.log2(F.size("members"))))
    sketch_length = F.ceil((1 - threshold) * size_upper_bound).cast("int") + 1
    max_missing = F.ceil((1 - threshold) * F.size("members"))
    sketches = shingle_sets.withColumn(
        "sketch", F.slice("members.hash", 1, sketch_length)
    )
    return sketches.withColumn("needed", F.size("sketch") - max_missing)


def _find_candidate_docs(docs: DataFrame, item_sketches: DataFrame) -> DataFrame:
    """Use Bloom filters to find documents that may match a sketch.

    ``probes`` holds the hashes that may be in a sketch, and ``shingles`` the shingles that may be in any item.
    """
    widths, n_shingles = item_sketches.selectExpr(
        "collect_set(width)", "coalesce(sum(size(members)), 0)"
    ).first()
    sketch_bloom = broadcast_bloom_filter(
        item_sketches.select(F.explode("sketch").alias("hash")), n_shingles
    )
    item_bloom = broadcast_bloom_filter(
        item_sketches.select(F.explode("members.hash").alias("hash")), n_shingles
    )

    def probe_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            words = _tokenize_words(rows["text"])
            for width in widths:
                row_indices, positions = enumerate_groups(
                    np.maximum(words.counts - width + 1, 0)
                )
                hashes = _hash_shingles(words.phrases(row_indices, positions, width))
                is_probe = might_contain(sketch_bloom.value, hashes)
                n_probes = np.bincount(row_indices[is_probe], minlength=len(rows))
                shared_indices = np.flatnonzero(n_probes[row_indices])
                shared_indices = shared_indices[
                    might_contain(item_bloom.value, hashes[shared_indices])
                ]
                n_shared = np.bincount(row_indices[shared_indices], minlength=len(rows))
                shingles = pa.array(
                    list(
                        words.phrases(
                            row_indices[shared_indices],
                            positions[shared_indices],
                            width,
                        )
                    ),
                    pa.string(),
                )
                columns = {
                    "doc": rows["doc"],
                    "width": np.full(len(rows), width),
                    "probes": pa.ListArray.from_arrays(
                        offsets(n_probes), hashes[is_probe]
                    ),
                    "shingles": pa.ListArray.from_arrays(offsets(n_shared), shingles),
                }
                yield pa.record_batch(columns).filter(n_probes > 0)

    schema = "doc struct<doc_id: bigint, variant: int>, width bigint, probes array<bigint>, shingles array<string>"
    candidate_docs = docs.select(row_key().alias("doc"), "text").mapInArrow(
        probe_sketches, schema
    )
    return candidate_docs.withColumns(
        {name: F.array_distinct(name) for name in ("probes", "shingles")}
    )


def _find_containment_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    items = saved(
        _build_item_sketches(items, shingle_words, threshold), "item-sketches"
    )
    candidate_docs = saved(_find_candidate_docs(docs, items), "suspects")
    probes = candidate_docs.select("doc", F.explode("probes").alias("hash"))
    sketches = items.select("item", "needed", F.explode("sketch").alias("hash"))
    hit_counts = (
        skew_join(probes, sketches, ["hash"]).groupBy("doc", "item", "needed").count()
    )
    candidate_pairs = skew_join(
        hit_counts.filter("count >= needed"),
        items.select("item", "width", "members"),
        ["item"],
    )
    overlaps = skew_join(candidate_docs, candidate_pairs, ["doc", "width"]).selectExpr(
        "doc",
        "item.item_id",
        "bigint(size(members)) AS n_shingles",
        "bigint(size(array_intersect(members.shingle, shingles))) AS n_shared",
    )
    containment = F.col("n_shared") / F.col("n_shingles")
    return overlaps.withColumn("containment", containment).filter(
        containment >= threshold
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, item_id, n_shingles, n_shared, containment`` for pairs with containment >= ``threshold``.

    ``items`` must have ``item_id`` and ``text``; extra columns in either table are ignored. An item shorter than one
    shingle must appear in full. Null texts and texts without words never match, and results are deduplicated.
    """
    matches = _find_containment_matches(docs, items, shingle_words, threshold)
    return matches.select(
        "doc.doc_id", "item_id", "n_shingles", "n_shared", "containment"
    ).distinct()


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches to an item, preserving all columns.

    The contaminated keys are materialized first so that Spark knows their size. If they fit within the broadcast
    threshold, no document text is shuffled.
    """
    join_key = get_unused_column_name(docs, "row_key")
    contaminated = (
        _find_containment_matches(docs, items, shingle_words, threshold)
        .select(F.col("doc").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(saved(contaminated, "contaminated"), join_key, "left_anti")
        .drop(join_key)
    )

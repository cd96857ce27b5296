"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.llm.batches import (
    WordBuffer,
    enumerate_groups,
    iter_text_slices,
    to_utf8_bytes,
)
from planloom.llm.documents import ROW_KEY, row_key, get_unused_column_name, variant
from planloom.llm.hamming import build_spanning_edges
from planloom.operators.components import connected_components
from planloom.operators.rows import skew_join
from planloom.session import register_module_by_value
from planloom.storage.scratch import Scratch, estimate_file_count, saved

register_module_by_value(__name__)

_SEED = 42


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = WordBuffer(map(bytes.lower, texts))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices, positions = enumerate_groups(n_shingles)
    shingles = words.phrases(text_indices, positions, widths[text_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(text_indices)
    )

    # Deriving bit counts from per-byte histograms takes an eighth of the work of counting bits directly.
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    fingerprint_bytes = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            text_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprint_bytes.append(
            np.packbits(2 * (histogram @ byte_to_bits) > n_shingles[:, None], axis=1)
        )
    return np.hstack(fingerprint_bytes).view("<i8").ravel()


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text returns 0.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(to_utf8_bytes(texts[chunk]), shingle_words)
                    for chunk in iter_text_slices(texts)
                ]
            )
        )

    return simhash_udf(text)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``ROW_KEY`` and fingerprint, and each fingerprint's ``leader`` (its cluster's min row key)."""
    fingerprints = docs.select(
        "doc_id", variant(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = saved(fingerprints, "fingerprints")
    scratch = Scratch(
        docs.sparkSession, "groups", n_files := estimate_file_count(fingerprints)
    )
    vertices = scratch.save(
        fingerprints.groupBy("fingerprint").agg(F.min(F.struct(*ROW_KEY)).alias("own"))
    )
    components = connected_components(
        build_spanning_edges(vertices, max_distance), n_files
    )
    members = scratch.save(
        vertices.join(
            components.withColumnRenamed("vertex", "fingerprint"), "fingerprint"
        )
    )
    assignments = skew_join(
        members, members.groupBy("label").agg(F.min("own").alias("leader")), ["label"]
    )
    representatives = vertices.join(
        assignments.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return fingerprints, representatives.select(
        "fingerprint", F.coalesce("leader", "own").alias("leader")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row, dropping all other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    id in the connected component, including the row's own. Blank texts have fingerprint 0 and are matched like any
    other. Fingerprints are deduplicated before the search, so identical texts and duplicate rows add no edges.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    clustered = skew_join(fingerprints, representatives, ["fingerprint"])
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group, preserving all columns."""
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    key_col = get_unused_column_name(docs, "row_key")
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    deduplicated = distinct_docs.join(
        representatives.select(F.col("leader").alias(key_col)).distinct(),
        key_col,
        "left_semi",
    )
    return deduplicated.drop(key_col)

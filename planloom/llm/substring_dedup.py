"""Substring deduplication: remove long repeated passages using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences produce every residue. For any two
positions, some shift smaller than the period moves both onto the cover. Two identical windows therefore share an
*anchor*: an n-gram of ``window - period + 1`` words at the same offset in each, starting on the cover in both texts.

Only anchors are hashed across the whole corpus (5 of every 21 positions by default). A repeated anchor is then extended
to its *context*, the span of all windows that contain it. If the entire context is duplicated, no further comparison is
needed. If the anchor has different contexts, one occurrence of each is compared window by window using 96-bit hashes.
Duplicates are found by sorting and counting occurrences, without generating pairs.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planloom.llm.batches import (
    WordBuffer,
    ddl_to_arrow_type,
    enumerate_groups,
    offsets,
    iter_text_slices,
    to_utf8_bytes,
)
from planloom.llm.documents import ROW_KEY, variant, with_annotations
from planloom.session import register_module_by_value
from planloom.storage.scratch import saved

register_module_by_value(__name__)

_SLICE_BYTES = 1 << 22
_MAX_SEARCHED_PERIOD = 31
_OCCURRENCE_SCHEMA = "doc_id bigint, variant int, position int"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text string"


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Return the smallest difference cover for a short period, or one of size about 2 * sqrt(period) otherwise."""
    if period > _MAX_SEARCHED_PERIOD:
        step = isqrt(period)
        return tuple(
            sorted(
                {
                    *range(step),
                    *(multiple % period for multiple in range(0, period + step, step)),
                }
            )
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _salt_keys(keys: np.ndarray) -> np.ndarray:
    """Salt duplicate keys into groups of two or three rows to limit skew. The first group keeps the original key.

    This preserves which rows have a duplicate, and no key receives more than three rows per call.
    """
    order = np.argsort(keys, kind="stable")
    group_sizes = np.unique(keys, return_counts=True)[1]
    group_indices, ranks = enumerate_groups(group_sizes)
    salted = keys.copy()
    salted[order] += (
        np.minimum(ranks, np.maximum(group_sizes[group_indices] - 2, 0)) // 2
    )
    return salted


def _salt_anchors(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Salt like ``_salt_keys``, preserving which contexts repeat and which share an anchor with another context."""
    _, first_indices, context_indices = np.unique(
        contexts, return_index=True, return_inverse=True
    )
    salted_contexts = _salt_keys(contexts)
    return np.where(
        salted_contexts == contexts,
        _salt_keys(keys[first_indices])[context_indices],
        salted_contexts,
    )


def _get_context_bounds(
    anchors: np.ndarray, n_words: np.ndarray | int, window: int, period: int
) -> tuple[np.ndarray, ...]:
    """Return the start and exclusive end word positions of each anchor's context."""
    return np.maximum(anchors - period + 1, 0), np.minimum(anchors + window, n_words)


def _build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _build_occurrence_batch(
    rows: pa.RecordBatch,
    text_indices: np.ndarray,
    positions: np.ndarray,
    **hash_columns,
) -> pa.RecordBatch:
    location_columns = {name: rows[name].take(text_indices) for name in ROW_KEY} | {
        "position": positions.astype(np.int32)
    }
    return pa.record_batch(hash_columns | location_columns)


def _map_sorted_partitions(
    docs: DataFrame, func: Callable, hash_schema: str
) -> DataFrame:
    """Sort each partition, then apply ``func``. Salting depends on row order and must be the same on task retries."""
    return docs.sortWithinPartitions(*ROW_KEY).mapInArrow(
        func, f"{hash_schema}, {_OCCURRENCE_SCHEMA}"
    )


def _extract_anchors(docs: DataFrame, window: int, period: int) -> DataFrame:
    cover = np.array(find_difference_cover(period))
    anchor_width = window - period + 1

    def hash_ngrams(*iterables) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, *iterables), np.uint64).view(
            np.int64
        )

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES)
        ):
            words = WordBuffer(to_utf8_bytes(rows["text"]))
            n_periods, remainders = np.divmod(
                np.where(words.counts >= window, words.counts - anchor_width + 1, 0),
                period,
            )
            text_indices, anchor_indices = enumerate_groups(
                n_periods * len(cover) + np.searchsorted(cover, remainders)
            )
            positions = (
                anchor_indices // len(cover) * period
                + cover[anchor_indices % len(cover)]
            )
            starts, ends = _get_context_bounds(
                positions, words.counts[text_indices], window, period
            )
            # Seed the hash with the anchor's offset, since several anchors in a short text can share the same context.
            contexts = hash_ngrams(
                words.phrases(text_indices, starts, ends - starts),
                (positions - starts).data,
            )
            keys = _salt_anchors(
                hash_ngrams(words.phrases(text_indices, positions, anchor_width)),
                contexts,
            )
            yield _build_occurrence_batch(
                rows, text_indices, positions, key=keys, context=contexts
            )

    return _map_sorted_partitions(docs, hash_anchors, "key bigint, context bigint")


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Return anchor positions per document: ``settled`` (duplicate context) and ``to_extend`` (needs window checks)."""
    key_window = Window.partitionBy("key").orderBy("context", *ROW_KEY, "position")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_previous, matches_next = (
        anchors.context.eqNullSafe(offset_func("context").over(key_window))
        for offset_func in (F.lag, F.lead)
    )
    contexts_differ = F.min("context").over(unbounded_window) < F.max("context").over(
        unbounded_window
    )
    flags = {
        "settled": matches_previous | matches_next,
        "to_extend": contexts_differ & ~matches_previous,
    }
    repeated = anchors.withColumns(flags).filter("settled OR to_extend")
    return repeated.groupBy(*ROW_KEY).agg(
        *(
            F.expr(f"collect_set(IF({flag}, position, NULL)) AS {flag}")
            for flag in flags
        )
    )


def _find_repeated_windows(
    docs_with_anchors: DataFrame, window: int, period: int
) -> DataFrame:
    """Return the ``starts`` of repeated windows per document, checking only windows with a ``to_extend`` anchor."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES)
        ):
            words = WordBuffer(to_utf8_bytes(rows["text"]))
            anchor_text_indices = np.repeat(
                np.arange(len(rows)), rows["to_extend"].value_lengths()
            )
            starts, ends = _get_context_bounds(
                rows["to_extend"].flatten().to_numpy(),
                words.counts[anchor_text_indices],
                window,
                period,
            )
            text_offsets = offsets(words.counts)[anchor_text_indices]
            candidate_mask = _build_coverage_mask(
                words.counts.sum(),
                text_offsets + starts,
                text_offsets + ends - window + 1,
            )
            text_indices, positions = (
                values[candidate_mask] for values in enumerate_groups(words.counts)
            )
            digests = np.fromiter(
                map(
                    xxhash.xxh3_128_digest,
                    words.phrases(text_indices, positions, window),
                ),
                "S16",
            )
            keys, checksums = digests.view(np.int64).reshape(-1, 2).T
            yield _build_occurrence_batch(
                rows,
                text_indices,
                positions,
                key=_salt_keys(keys),
                check=checksums.astype(np.int32),
            )

    windows = _map_sorted_partitions(
        docs_with_anchors, hash_windows, "key bigint, check int"
    )
    windows_with_counts = windows.withColumn(
        "occurrences", F.count("*").over(Window.partitionBy("key", "check"))
    )
    return (
        windows_with_counts.filter("occurrences > 1")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("starts"))
    )


def _remove_passages(annotation: Column, window: int, period: int) -> Column:
    result_type = ddl_to_arrow_type(_RESULT_SCHEMA)

    def remove_spans(
        text: bytes, matched_anchors: pa.ListScalar, window_starts: pa.ListScalar
    ) -> dict:
        remaining_words = words = text.split()
        removal_mask, boundaries = np.zeros(len(words), bool), []
        if matched_anchors.is_valid:
            removal_mask |= _build_coverage_mask(
                len(words),
                *_get_context_bounds(
                    matched_anchors.values.to_numpy(), len(words), window, period
                ),
            )
        if window_starts.is_valid:
            removal_mask |= _build_coverage_mask(
                len(words), starts := window_starts.values.to_numpy(), starts + window
            )
        if removal_mask.any():
            boundaries = np.flatnonzero(
                np.diff(removal_mask, prepend=False, append=False)
            ).tolist()
            remaining_words = [
                words[position] for position in np.flatnonzero(~removal_mask).data
            ]
        return {
            "n_words": len(words),
            "n_removed": len(words) - len(remaining_words),
            "removed_spans": [
                {"start": start, "end": end}
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ],
            "kept_text": b" ".join(remaining_words),
        }

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_passages_udf(
        texts: pa.Array, matched_anchors: pa.Array, window_starts: pa.Array
    ) -> pa.Array:
        chunks = (
            list(
                map(
                    remove_spans,
                    to_utf8_bytes(texts[chunk]),
                    matched_anchors[chunk],
                    window_starts[chunk],
                )
            )
            for chunk in iter_text_slices(texts)
        )
        return pa.concat_arrays([pa.array(chunk, result_type) for chunk in chunks])

    return remove_passages_udf("text", annotation["settled"], annotation["starts"])


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position in any document.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, end exclusive) and ``kept_text`` (the
    remaining words joined by single spaces). All occurrences are removed, so no tie-breaking is needed. ``period`` only
    affects performance: a longer period gives fewer but shorter anchors, with more false positives to extend.

    Null or empty text has no words, and text shorter than a window keeps all its words. Duplicate rows count as repeats.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window.")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = saved(
        _find_repeated_anchors(
            _extract_anchors(texts.withColumn("variant", variant()), window, period)
        ),
        "anchors",
    )
    docs_with_anchors = with_annotations(
        texts,
        anchors,
        lambda annotation: F.struct(annotation["to_extend"].alias("to_extend")),
    )
    windows = _find_repeated_windows(
        docs_with_anchors.filter("size(to_extend) > 0").withColumn(
            "variant", variant()
        ),
        window,
        period,
    )
    anchors, windows = (
        df.withColumn("row", F.struct(*ROW_KEY)) for df in (anchors, windows)
    )
    annotations = (
        anchors.drop("to_extend")
        .join(windows.select("row", "starts"), "row", "left")
        .drop("row")
    )
    return with_annotations(
        docs,
        annotations,
        lambda annotation: _remove_passages(annotation, window, period),
    )

"""A size-bounded Bloom filter, built with Spark and probed on executors."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.session import register_module_by_value

register_module_by_value(__name__)

# Each hash sets three bits in one 64-bit word. Its lowest bits select the bit positions, and the next bits the word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18
MIN_WORDS, MAX_WORDS = 1 << 16, 1 << 22


def broadcast_bloom_filter(hashes: DataFrame, expected_items: int) -> Broadcast:
    """Build and broadcast a Bloom filter over the ``hash`` column, capped at 32 MB.

    Exceeding its capacity only increases the false positive rate.
    """
    words = np.zeros(
        min(max(1 << (2 * expected_items).bit_length(), MIN_WORDS), MAX_WORDS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = F.expr(f"shiftright(hash, {_WORD_SHIFT}) & {len(words) - 1} AS word")
    nonzero_words = (
        hashes.groupBy(word_index)
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each signed hash for membership. False positives are possible, but false negatives are not."""
    probed_words = words[hashes >> _WORD_SHIFT & len(words) - 1]
    return np.logical_and.reduce(
        [probed_words >> (hashes >> shift & 63) & 1 for shift in _BIT_SHIFTS]
    )

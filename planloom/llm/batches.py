"""Helpers for processing Arrow batches of text on executors."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from planloom.session import register_module_by_value

register_module_by_value(__name__)

MAX_TOKENIZER_BYTES = 64 << 20


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def slices(sizes: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` of text to keep memory usage independent of batch size."""
    return slices(pc.binary_length(texts), max_bytes)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of sizes ``counts``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of sizes ``counts``."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets(counts)[group_ids]


class WordBuffer:
    """A contiguous buffer of words from multiple texts. Each word is followed by one space, so n-grams are slices."""

    def __init__(self, texts: Iterable[bytes]):
        normalized = [b" ".join([*text.split(), b""]) for text in texts]
        self._data = b"".join(normalized)
        self._starts = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord(" ")) + 1]
        )
        self._first = np.searchsorted(
            self._starts, offsets([len(text) for text in normalized])
        )
        self.counts = np.diff(self._first)

    def phrases(
        self, text_indexes: np.ndarray, positions: np.ndarray, widths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the space-separated n-gram of ``widths`` words (at least one) at each text index and word position."""
        first_word = self._first[text_indexes] + positions
        starts = self._starts[first_word]
        ends = self._starts[first_word + widths] - 1
        return map(self._data.__getitem__, map(slice, starts.data, ends.data))


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR`` if it is set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to be sent to every executor.")
    return file.read_bytes()


def broadcast_with_worker_cache[T](
    spark: SparkSession, build: Callable[[bytes], T], content: bytes
) -> Callable[[], T]:
    """Broadcast ``content`` and return a lazy getter for ``build(content)``, cached per worker across tasks."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["content"])
        return broadcast.value["built"]

    return get_or_build

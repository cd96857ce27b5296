"""Read and write large numbers of small text files on a mount shared by all executors.

On a mount, Hadoop may spawn two processes per file created, and the Spark driver then moves, lists and schedules
each file individually. Here each task writes or reads a shard directory, and the driver tracks only the shards.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

_SHARD_PREFIX = "shard-"
_FILES_PER_BATCH = 128


def write_shards(text_df: DataFrame, path: str) -> None:
    """Write each row of a single string column as a newline-terminated file under the new directory ``path``.

    Each partition is staged in a hidden directory until complete, so task retries don't produce duplicate files.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_dir = Path(path, f"_{uuid.uuid4().hex}")
        shard = Path(path, f"{_SHARD_PREFIX}{TaskContext.get().partitionId()}")
        staging_dir.mkdir()
        for index, text in enumerate(text for batch in batches for text in batch[0]):
            (staging_dir / f"{index}.txt").write_bytes(text.as_py() + b"\n")
        try:
            staging_dir.rename(shard)
        except OSError:
            if not shard.is_dir():
                raise
        yield pa.record_batch({"shard": [shard.name]})

    Path(path).mkdir(parents=True)
    text_df.select(text_df[0].cast("binary").alias("text")).mapInArrow(
        write_partition, "shard string"
    ).collect()


def find_shards(path: str) -> list[Path]:
    """List the shard directories committed by ``write_shards``."""
    return sorted(Path(path).glob(f"{_SHARD_PREFIX}*/"))


def read_shards(spark: SparkSession, shards: Sequence[Path]) -> DataFrame:
    """Read each file in ``shards`` as one row, with its content in ``value``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for index in batch[0].to_pylist()
            for file in shards[index].iterdir()
        )
        for file_batch in batched(files, _FILES_PER_BATCH):
            yield pa.record_batch({"value": [file.read_bytes() for file in file_batch]})

    shard_indices = spark.range(len(shards), numPartitions=len(shards))
    # Spark estimates the output size from the few shard indices; the merge hint stops joins from broadcasting it.
    return (
        shard_indices.mapInArrow(read_partition, "value binary")
        .selectExpr("string(value) AS value")
        .hint("merge")
    )

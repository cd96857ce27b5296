"""Intermediate tables that truncate query lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from planloom.storage.folders import Folder, work_folder

_TARGET_BYTES_PER_FILE = 16 << 20


class Scratch:
    """Sequentially numbered Parquet tables in a new work directory.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics, so downstream queries broadcast it
    exactly when it is small, and size estimates don't compound across iterations. When used as a context manager,
    the directory is deleted on exit; otherwise it remains until the application exits, so lazy DataFrames can
    still read it. For tables known to be small, ``max_files`` caps the files per table; see ``estimate_file_count``.
    """

    def __init__(self, spark: SparkSession, prefix: str, max_files: int | None = None):
        self._max_files = max_files
        self._folder = Folder(spark, work_folder(spark, prefix))
        self._tables = 0

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new scratch table and read it back."""
        self._tables += 1
        path = (self._folder / str(self._tables)).path
        (rows.coalesce(self._max_files) if self._max_files else rows).write.parquet(
            path
        )
        fs, scratch_path = self._folder.hadoop()
        fs.deleteOnExit(scratch_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Like ``save``, but then delete the previous table written by this instance."""
        saved_df = self.save(rows)
        if self._tables > 1:
            self._remove(self._folder / str(self._tables - 1))
        return saved_df

    def together(self, schema: StructType) -> DataFrame:
        """Read all tables saved so far in a single scan."""
        paths = ((self._folder / str(index + 1)).path for index in range(self._tables))
        return self._folder.spark.read.schema(schema).parquet(*paths)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    @staticmethod
    def _remove(scratch_dir: Folder) -> None:
        fs, path = scratch_dir.hadoop()
        fs.delete(path, True)


def saved(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table and read it back, to avoid recomputing an expensive result."""
    return Scratch(rows.sparkSession, prefix).save(rows)


def estimate_file_count(saved_df: DataFrame) -> int:
    """Estimate a file count from a saved table's size: one per core, or more to stay near the target file size."""
    size_bytes = int(
        saved_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return max(
        saved_df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _TARGET_BYTES_PER_FILE,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``rows`` for reuse across writes. Lineage is preserved, so lost blocks are recomputed."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()

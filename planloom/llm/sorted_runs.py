"""LSM-style sorted runs: Parquet directories bucketed and sorted by one key, with one run added per batch."""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.storage.folders import Folder, writer_with_success_marker

_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)-\w+")


class Run(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    buckets: int
    folder: Folder


class SortedRuns:
    """Runs stored under ``path``. When a level has ``fan_in`` runs, ``combine`` compacts them into one a level higher.

    After n batches there are O(log n) live runs, and each row has been rewritten O(log n) times. A run has one file per
    bucket, so Spark can join it on ``key`` without shuffling it. Runs are visible only once fully written and are never
    deleted. Assumes a single writer. ``buckets`` is capped at Spark's limit, beyond which each bucket grows instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int,
        buckets: int,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self._spark = spark
        self._root = Folder(spark, path)
        self._buckets = min(
            buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        self._schema = schema
        self._key = key
        self._combine = combine
        self._fan_in = fan_in

    def live(self) -> list[Run]:
        """Return the committed runs that haven't been superseded by compaction, oldest first."""
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self._root.names()))
        runs = (
            Run(*map(int, match.groups()), self._root / match[0]) for match in matches
        )
        live_runs = []
        for run in sorted(runs, key=lambda run: (run.first_batch, -run.level)):
            if (
                not live_runs or run.first_batch > live_runs[-1].last_batch
            ) and run.folder.is_complete():
                live_runs.append(run)
        return live_runs

    def read(self, run: Run) -> DataFrame:
        """Read a run through a short-lived external table, as Spark only gets bucketing metadata from the catalog."""
        table = f"run_{uuid.uuid4().hex}"
        location = run.folder.path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({self._schema}) USING parquet CLUSTERED BY ({self._key}) SORTED BY ({self._key}) "
            f"INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def merged(self, runs: list[Run]) -> DataFrame:
        """Merge ``runs`` into one row per key.

        The runs are read as plain Parquet files. Spark 4.1 plans a union of bucketed scans as bucketed but doesn't
        execute it that way, which would leave rows with the same key from different runs unmerged.
        """
        return self._combine(
            self._spark.read.schema(self._schema).parquet(
                *(run.folder.path for run in runs)
            )
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch as a new run, then compact. Batch ids must increase; replaying a stored batch adds no rows."""
        live_runs = self.live()
        if not live_runs or batch_id > live_runs[-1].last_batch:
            self._write(df, 0, batch_id, batch_id)
        while (
            len(to_compact := self.live()[-self._fan_in :]) == self._fan_in
            and to_compact[0].level == to_compact[-1].level
        ):
            self._write(
                self.merged(to_compact),
                to_compact[0].level + 1,
                to_compact[0].first_batch,
                to_compact[-1].last_batch,
            )

    def _write(
        self, df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        table = f"run_{uuid.uuid4().hex}"
        buckets = self._buckets
        folder = (
            self._root
            / f"level-{level}-batches-{first_batch}-{last_batch}-buckets-{buckets}-{table}"
        )
        repartitioned = df.repartition(F.pmod(F.hash(self._key), F.lit(buckets)))
        writer = (
            writer_with_success_marker(repartitioned)
            .bucketBy(buckets, self._key)
            .sortBy(self._key)
        )
        writer.saveAsTable(table, format="parquet", path=folder.path)
        self._spark.sql(f"DROP TABLE {table}")

"""Output tables that support safe overwrites and upserts without a table format.

A table is a sequence of numbered folders, one per commit. Each folder name also records the first commit that it
supersedes, and readers only see completed commits. A failed job therefore leaves the table unchanged, and a job can
read the table it is writing to. Nothing is deleted; ``superseded`` lists the folders that a retention job may
remove. Each table supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planloom.operators.rows import skew_join
from planloom.storage.folders import Folder, writer_with_success_marker

TOMBSTONE_COLUMN = "_deleted"

_COMMIT_NAME_PATTERN = re.compile(r"(\d{9})-since-(\d+)")


class Commit(NamedTuple):
    number: int
    since: int
    folder: Folder


class CommitLog:
    """The commit history of a table, stored as numbered folders."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def _writes(self) -> list[Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self._root.names()))
        return [
            Commit(int(match[1]), int(match[2]), self._root / match[0])
            for match in matches
        ]

    def next(self, since: int | None = None) -> Commit:
        """Return the next commit. If ``since`` is given, it supersedes all commits from that number onward."""
        number = max((commit.number + 1 for commit in self._writes()), default=0)
        since = number if since is None else since
        return Commit(number, since, self._root / f"{number:09d}-since-{since}")

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        live_commits = []
        for commit in reversed(self._writes()):
            if (
                not live_commits or commit.number < live_commits[-1].since
            ) and commit.folder.is_complete():
                live_commits.append(commit)
        return live_commits[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of commits that were replaced, or that failed before a later commit succeeded."""
        live = [commit.number for commit in self.live()]
        return [
            c.folder.path
            for c in self._writes()
            if c.number < max(live, default=0) and c.number not in live
        ]


def replace_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    commit_path = CommitLog(spark, path).next(since=0).folder.path
    writer_with_success_marker(df).format(file_format).partitionBy(*partition_by).save(
        commit_path, **options
    )
    return (
        spark.read.format(file_format)
        .schema(df.schema)
        .load(commit_path)
        .select(*df.columns)
    )


def replace_table_if_changed(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Like ``replace_table``, but skip the write if the table already contains exactly the same rows."""
    spark = df.sparkSession
    if commits := CommitLog(spark, path).live():
        stored_df = (
            spark.read.format(file_format)
            .schema(df.schema)
            .load(commits[0].folder.path)
            .select(*df.columns)
        )
        checksum_exprs = (
            "count(*)",
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28)))",
        )
        if (
            stored_df.selectExpr(*checksum_exprs).first()
            == df.selectExpr(*checksum_exprs).first()
        ):
            return stored_df
    return replace_table(df, path, file_format, partition_by, **options)


def open_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current snapshot of a table written by ``replace_table``."""
    live_commits = CommitLog(spark, path).live()
    if not live_commits:
        raise FileNotFoundError(f"No finished write under {path}")
    return spark.read.format(file_format).load(live_commits[0].folder.path)


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for each key it contains.

    An upsert writes only the changed rows, and reads resolve each key to its latest commit. This avoids shuffling
    the table as long as the changes are small relative to the base commit. After ``compact_after`` commits, the
    small recent ones are compacted into one; a large commit is rewritten only once later commits add up to its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored = (
            StructType(list(self._schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("_write", "integer")
        )
        self._keys = list(keys)
        self._compact_after = max(compact_after, 2)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on all of its columns."""
        return (
            self._last_versions(self._log.live(), matching)
            .filter(f"NOT {TOMBSTONE_COLUMN}")
            .select(*self._schema.names)
        )

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df`` and read the written rows back. A true ``TOMBSTONE_COLUMN`` deletes the key."""
        live_commits = self._log.live()
        if len(live_commits) >= self._compact_after:
            self._compact(live_commits)
        return self._write(changes_df, self._log.next())

    def _compact(self, live_commits: list[Commit]) -> None:
        sizes = [commit.folder.size() for commit in live_commits]
        start = len(live_commits) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = (
            self._last_versions(live_commits[start:]) if start else self.read()
        )
        self._write(compacted_df, self._log.next(since=live_commits[start].since))

    def _last_versions(
        self, commits: list[Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(commits)
        if matching is not None:
            df = skew_join(df, matching.distinct(), matching.columns, "left_semi")
        if len(commits) < 2:
            return df
        key = F.struct(*self._keys)
        updated_keys_df = (
            self._scan(commits[1:])
            .groupBy(key.alias("_key"))
            .agg(F.max("_write").alias("_last"))
        )
        return df.join(
            updated_keys_df,
            (key == F.col("_key")) & F.expr("_write < _last"),
            "left_anti",
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        df = self._spark.read.schema(self._stored).parquet(
            *(commit.folder.path for commit in commits)
        )
        # limit(0) tells the optimizer that the relation is empty, so it can prune downstream joins.
        return df if commits else df.limit(0)

    def _write(self, df: DataFrame, commit: Commit) -> DataFrame:
        tombstone_col = (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False).alias(TOMBSTONE_COLUMN)
        )
        output_df = df.select(
            *self._schema.names, tombstone_col, F.lit(commit.number).alias("_write")
        )
        writer_with_success_marker(output_df).parquet(commit.folder.path)
        return self._spark.read.schema(self._schema).parquet(commit.folder.path)

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from planloom.sources.tables import create_inline_table
from planloom.storage.folders import work_folder
from planloom.storage.scratch import Scratch
from planloom.storage.tables import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    CommitLog,
    open_table,
    replace_table,
)
from tests.support import collect_sorted_tuples

SCHEMA = "key string, value int"


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = work_folder(spark, "job")
    second_path = work_folder(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_replace_retains_only_latest_table(spark):
    scratch = Scratch(spark, "loop")
    df = spark.range(3)
    for _ in range(3):
        df = scratch.replace(df.selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(df) == [(3,), (4,), (5,)]
    assert (
        len(list(Path(df.inputFiles()[0].removeprefix("file:")).parents[1].iterdir()))
        == 1
    )


def test_scratch_tables_are_deleted_on_application_exit(tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not a scratch table")
    script = f"""
from planloom.session import build_session
from planloom.storage.scratch import saved

spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
assert saved(spark.range(3), "numbers").count() == 3
"""
    # The JVM inherits the stdout and stderr pipes, so capturing output also waits for the JVM to exit.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
    )
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [unrelated_file]


def test_replace_table_exposes_only_latest_write(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of the table")
    replace_table(spark.range(5), str(tmp_path))
    replace_table(spark.range(2), str(tmp_path))
    assert collect_sorted_tuples(open_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert len(CommitLog(spark, str(tmp_path)).superseded()) == 1
    assert unrelated_file.exists()


def test_opening_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upserts_and_deletes(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    assert collect_sorted_tuples(table.read()) == []
    for changes in (
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", None, False), ("b", None, True), ("c", None, True)],
        [("c", 3, False)],
    ):
        table.upsert(
            create_inline_table(spark, changes, f"{SCHEMA}, {TOMBSTONE_COLUMN} boolean")
        )
    assert collect_sorted_tuples(table.read()) == [("a", None), ("c", 3)]
    assert collect_sorted_tuples(
        table.read(matching=create_inline_table(spark, [("b",), ("c",)], "key string"))
    ) == [("c", 3)]
    assert len(CommitLog(spark, str(tmp_path)).live()) == min(compact_after, 3)


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    table.upsert(
        spark.range(50_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    for change in [
        ("1", None, True),
        ("2", 2, False),
        ("3", 3, False),
        ("2", None, True),
    ]:
        table.upsert(
            create_inline_table(
                spark, [change], f"{SCHEMA}, {TOMBSTONE_COLUMN} boolean"
            )
        )
    commit_log = CommitLog(spark, str(tmp_path))
    assert [commit.since for commit in commit_log.live()] == [0, 1, 6]
    assert len(commit_log.superseded()) == 4
    assert collect_sorted_tuples(table.read().filter("key IN ('1', '2', '3')")) == [
        ("3", 3)
    ]
    assert table.read().count() == 50_000 - 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_inline_table(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(
            spark.range(8).selectExpr("'a' AS key", "int(1 div (id - 7)) AS value")
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(create_inline_table(spark, [("a", 2)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.test:7077", "local-cluster[2,1,1024]"]
)
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=stub_context, conf={}), "job")

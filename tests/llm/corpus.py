"""Small test corpora and shared assertion helpers. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.definitions import definition
from planloom.llm.tables import SCHEMAS
from planloom.sources.tables import create_inline_table
from tests.support import assert_tables_equal

# Null and empty texts, unusual whitespace, a null ID, a duplicate row and an ID with two different texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "no break space İß😀 \x00\x1c\x85"),
    (None, "a text without an id"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (905, "and another text under that id"),
]

# Names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = "variant _variant Note record row_key given line lines host key count batch doc item words a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeéilnorstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra: Iterable[str] = ()
) -> DataFrame:
    """Build a two-partition ``doc_id, text`` DataFrame with conflicting columns, each set to its own name."""
    docs_df = create_inline_table(
        spark, list(rows), "doc_id bigint, text string"
    ).coalesce(2)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    row = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    assert list(row) == CONFLICTING_COLUMNS


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_texts(data_dir: Path) -> dict[int, str]:
    table = pq.read_table(data_dir / "documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def assert_matches_reference_sql(spark: SparkSession, job, data_dir: Path) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = conn.sql(definition(job.__name__)).to_arrow_table()
    assert expected.num_rows
    assert_tables_equal(job(spark, str(data_dir)).toArrow(), expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_operators(df: DataFrame) -> None:
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
        if keyword in get_executed_plan(df)
    ]

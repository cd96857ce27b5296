"""Test helpers for building small input tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planloom.definitions import definition
from planloom.sources.tables import SCHEMAS, create_inline_table

START_TIME = datetime(2025, 3, 1)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def node(kind: str, *children: list[dict], **details) -> list[dict]:
    """Build a plan as a pre-order node list from a root node and its child plans."""
    return [
        {"kind": kind, "num_children": len(children), **details},
        *(n for child in children for n in child),
    ]


def make_scan(source: str | None = None, *columns: str) -> list[dict]:
    return node("LogicalRelation", source=source, columns=list(columns))


def make_capture(
    capture_id: int,
    domain: str | None,
    nodes: list | None,
    target: str | None = None,
    **overrides,
) -> dict:
    """Build a capture row whose timestamps default to ``capture_id`` minutes after ``START_TIME``."""
    timestamp = at(minutes=capture_id)
    row = {"capture_id": capture_id, "domain": domain, "target": target, "nodes": nodes}
    return row | {"captured_at": timestamp, "received_at": timestamp} | overrides


def pointer(name: str) -> dict:
    return {
        "typeName": "lin_spark_data_type",
        "uniqueAttributes": {"qualifiedName": name},
    }


def make_entity_body(
    qualified_name: str, type_name: str = "lin_spark_data_type", **attributes
) -> str:
    attributes = {"qualifiedName": qualified_name, **attributes}
    return json.dumps({"entity": {"typeName": type_name, "attributes": attributes}})


def make_relationship_body(parent: str, child: str) -> str:
    return json.dumps(
        {"typeName": "lin_x_lin", "end2": pointer(child), "end1": pointer(parent)}
    )


def request(request_id: int, body: str | None, **overrides) -> dict:
    row = {
        "request_id": request_id,
        "run_id": 1,
        "phase": 1,
        "seq": request_id,
        "endpoint": "entity",
    }
    return row | {"queued_at": at(minutes=request_id), "body": body} | overrides


def attempt(delivery_id: int, request_id: int, status: int | None, **overrides) -> dict:
    row = {
        "delivery_id": delivery_id,
        "request_id": request_id,
        "run_id": 1,
        "phase": 1,
        "endpoint": "entity",
    }
    return (
        row
        | {"attempt": 1, "sent_at": at(minutes=delivery_id), "status": status}
        | overrides
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return create_inline_table(spark, list(rows), SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet, leaving unspecified ones empty. Requires an active SparkSession."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir: Path | str, name: str) -> list[dict]:
    return run_duckdb_query(data_dir, definition(name)).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples (nulls first), selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates but ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts, expected_counts = (
        Counter(zip(*side.to_pydict().values())) for side in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}; missing: {missing[:3]}"

"""Input tables and their schemas. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

NODE_SCHEMA = (
    "struct<kind: string, num_children: int, columns: array<string>, condition: string,"
    " by_name: boolean, allow_missing: boolean, source: string>"
)

RESOLVED_NODE_SCHEMA = (
    "struct<kind: string, num_children: int, source: string,"
    " outputs: array<struct<name: string, expression: string, refs: array<int>>>,"
    " condition: string, uses: array<int>, join_keys: array<struct<left_ref: int, right_ref: int>>>"
)

# The first column of each table is its key; rows with the same key are exact duplicates.
SCHEMAS = {
    "plan_captures": (
        "capture_id bigint, domain string, captured_at timestamp_ntz, received_at timestamp_ntz,"
        f" target string, nodes array<{NODE_SCHEMA}>"
    ),
    "resolved_plans": (
        f"capture_id bigint, domain string, captured_at timestamp_ntz, target string, nodes array<{RESOLVED_NODE_SCHEMA}>"
    ),
    "change_reviews": "capture_id bigint, reviewed_at timestamp_ntz, incident boolean",
    "source_tables": "source_name string, file_format string, restricted boolean, column_names array<string>",
    "flow_owners": "domain string, team string, assigned_at timestamp_ntz",
    "typedef_docs": "doc_id bigint, submitted_at timestamp_ntz, team string, body string",
    "catalog_requests": (
        "request_id bigint, run_id bigint, domain string, phase int, seq int, endpoint string,"
        " queued_at timestamp_ntz, body string"
    ),
    "delivery_log": (
        "delivery_id bigint, request_id bigint, run_id bigint, domain string, phase int, endpoint string,"
        " attempt int, sent_at timestamp_ntz, latency_ms int, status int, response string, error_text string"
    ),
    "car_files": "file_id bigint, file_name string, csv_text string",
    "car_offers": "offer_id bigint, manufacturer string, model string, age_years int, price bigint",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet`` with an explicit schema, so no files are opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def create_inline_table(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to embed them in the plan rather than a Python RDD."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, to_arrow_type(struct_type))),
        struct_type,
    )

"""Readers and writers for Spark's built-in file formats. Reads use explicit schemas rather than type inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planloom.functions.times import EPOCH
from planloom.operators.rows import skew_join
from planloom.sources.small_files import find_shards, read_shards, write_shards
from planloom.storage.folders import Folder

FORMATS = ("parquet", "orc", "json", "text")

_SUBMISSIONS_PATH = "_submissions/list"

# By default Spark writes JSON timestamps with only millisecond precision.
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_json_line(row: Column) -> Column:
    """Serialize a struct losslessly as a single line of JSON."""
    return F.to_json(row, _TIMESTAMP_FORMAT_OPTIONS)


def write_files(rows: DataFrame, path: str, file_format: str) -> None:
    """Write ``rows`` losslessly to a new directory. The text format uses JSON Lines."""
    if file_format == "text":
        rows = rows.select(to_json_line(F.struct("*")).alias("value"))
    rows.write.format(file_format).options(**_TIMESTAMP_FORMAT_OPTIONS).save(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a directory in the layout produced by ``write_files``."""
    if file_format == "text":
        return spark.read.text(path).select(
            F.inline(F.array(F.from_json("value", schema)))
        )
    return spark.read.format(file_format).schema(schema).load(path)


def write_text_files(rows: DataFrame, column: str, path: str) -> None:
    """Write each non-null value of ``column`` to a separate file in a new directory or its subdirectories.

    Creating a file costs far more than shuffling its content, so repartition across all shuffle partitions first.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_df = rows.select(column).dropna().repartition(num_partitions)
    if mount_path := Folder(rows.sparkSession, path).mount_path():
        write_shards(text_df, mount_path)
    else:
        text_df.write.option("maxRecordsPerFile", 1).text(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file written by ``write_text_files`` as one row, with its content in ``value``."""
    if (mount_path := Folder(spark, path).mount_path()) and (
        shards := find_shards(mount_path)
    ):
        return read_shards(spark, shards)
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, subfolders: bool = False
) -> DataFrame:
    """Read CSV files with a header row. Missing fields are null and extra fields are ignored.

    Without a ``schema``, column names come from the header and all columns are strings.
    """
    return spark.read.csv(
        path, schema=schema, header=True, recursiveFileLookup=subfolders
    )


def parse_csv_column(files: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse the CSV file contents in ``column`` as ``read_csv`` would, preserving the other columns."""
    other_cols = [name for name in files.columns if name != column]
    lines = files.select(
        *other_cols,
        F.posexplode(F.split(column, r"\r\n|\r|\n")).alias("line_no", "line"),
    )
    records = lines.filter(
        (F.col("line_no") > 0) & F.col("line").rlike(r"[^\x00-\x20]")
    )
    return records.select(*other_cols, F.inline(F.array(F.from_csv("line", schema))))


def write_type_documents(documents: DataFrame, path: str) -> None:
    """Write each ``typedef_docs`` body to a file in a new directory, along with a manifest of submission metadata."""
    write_text_files(documents, "body", path)
    manifest = documents.filter("body IS NOT NULL").selectExpr(
        "* EXCEPT (body)", r"sha2(body || '\n', 256) AS digest"
    )
    manifest.write.parquet(f"{path}/{_SUBMISSIONS_PATH}")


def read_type_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read type catalog files, each containing one JSON array, into the ``typedef_docs`` schema.

    If there is no manifest from ``write_type_documents``, ``submitted_at`` falls back to the file modification time.
    """
    if (manifest_dir := Folder(spark, path) / _SUBMISSIONS_PATH).exists():
        bodies = (
            read_text_files(spark, path)
            .selectExpr("sha2(value, 256) AS digest", "value AS body")
            .distinct()
        )
        return skew_join(
            spark.read.parquet(manifest_dir.path), bodies, ["digest"]
        ).drop("digest")
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS doc_id",
        f"{EPOCH} + unix_seconds(_metadata.file_modification_time) * INTERVAL 1 SECOND AS submitted_at",
        "string(NULL) AS team",
        "value AS body",
    )

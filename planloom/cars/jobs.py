"""The example job and standalone jobs for each of its steps. ``sf_dir`` is the input table directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.cars import feeds
from planloom.delivery.dry_run import refuse_malformed, make_stub_catalog
from planloom.delivery.publish import publish_captures
from planloom.lineage.style import CLASSIC
from planloom.session import run_concurrently
from planloom.settings import get_timestamp_setting
from planloom.sources.files import FORMATS, read_files, write_files
from planloom.sources.live import capture_plan
from planloom.sources.tables import SCHEMAS, read_table
from planloom.storage.folders import work_folder
from planloom.typedefs.builtin import build_builtin_bundles

DOMAIN = "cars.example"


def _read_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "car_offers")


def _read_dealer_cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feeds.parse_dealer_cars(read_table(spark, sf_dir, "car_files"))


def cars_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the car report from the dealer CSV files."""
    return feeds.build_car_report(
        scan_csv_header(spark, sf_dir), get_timestamp_setting(spark, "runAt")
    )


def cars_job_lineage_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capture the car report's query plan without executing it, publish its lineage, and list the sent requests."""
    captures = capture_plan(cars_job(spark, sf_dir), DOMAIN)
    published = publish_captures(
        captures,
        make_stub_catalog(refuse_malformed),
        work_folder(spark, "publish"),
        CLASSIC,
    )
    lineage_requests = published.lineage.withColumn(
        "seq", F.col("seq") + len(build_builtin_bundles(CLASSIC))
    )
    return published.types.unionByName(lineage_requests).select(
        "seq", "phase", "endpoint", "request_key"
    )


def scan_csv_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the dealer files and read them as CSV with a header row and all-string columns."""
    return feeds.stage_and_read_cars(
        read_table(spark, sf_dir, "car_files"), work_folder(spark, "car-files")
    )


def scan_file_relation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the offers in every supported file format and read each copy back."""
    offers = _read_offers(spark, sf_dir)
    output_dir = work_folder(spark, "offers")

    def round_trip(file_format: str) -> DataFrame:
        write_files(offers, f"{output_dir}/{file_format}", file_format)
        df = read_files(
            spark, f"{output_dir}/{file_format}", file_format, SCHEMAS["car_offers"]
        )
        return df.select(F.lit(file_format).alias("file_format"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(round_trip, fmt) for fmt in FORMATS)),
    )


def scan_local_relation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the dealer cars with the hard-coded in-house cars."""
    return feeds.append_in_house_cars(_read_dealer_cars(spark, sf_dir).drop("file_id"))


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the offers to the dealer feed's columns, in the same order."""
    return _read_offers(spark, sf_dir).select(*feeds.CAR_COLUMNS)


def project_rename(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename the offer columns by position to match a downstream consumer's schema."""
    return _read_offers(spark, sf_dir).toDF(
        "id", "make", "model", "age", "asking_price"
    )


def project_run_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the run timestamp to the offers."""
    return feeds.with_run_timestamp(
        _read_offers(spark, sf_dir), get_timestamp_setting(spark, "runAt")
    )


def filter_predicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the offers to classic cars."""
    return feeds.filter_classic_offers(_read_offers(spark, sf_dir))


def union_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the two feeds by position after aligning their column order."""
    return (
        _read_dealer_cars(spark, sf_dir)
        .drop("file_id")
        .union(project_columns(spark, sf_dir))
    )


def union_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the two feeds by name, with their columns in different orders."""
    offers = _read_offers(spark, sf_dir).select("manufacturer", "model")
    return _read_dealer_cars(spark, sf_dir).drop("file_id").unionByName(offers)


def union_by_name_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the two feeds by name, filling missing columns with nulls."""
    return _read_dealer_cars(spark, sf_dir).unionByName(
        _read_offers(spark, sf_dir), allowMissingColumns=True
    )

"""Car feed ingestion and report transformations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.functions.times import to_timestamp_literal
from planloom.sources.files import parse_csv_column, write_text_files, read_csv
from planloom.sources.tables import create_inline_table

CAR_COLUMNS = ("model", "manufacturer")
CAR_SCHEMA = "model string, manufacturer string"

# Models and manufacturers to include in the report even though no dealer feed supplies them.
IN_HOUSE_CARS = [
    ("i8", "BMW"),
    ("A4", "Audi"),
    ("911", "Porsche"),
    ("Corolla", "Toyota"),
]


def stage_and_read_cars(files: DataFrame, path: str) -> DataFrame:
    """Stage the dealer CSV files in a new directory and read them back."""
    write_text_files(files, "csv_text", path)
    return read_csv(files.sparkSession, path, CAR_SCHEMA, subfolders=True)


def parse_dealer_cars(files: DataFrame) -> DataFrame:
    """Parse the dealer CSV text without staging it, keeping each record's ``file_id``."""
    return parse_csv_column(files, "csv_text", CAR_SCHEMA).select(
        *CAR_COLUMNS, "file_id"
    )


def append_in_house_cars(cars: DataFrame) -> DataFrame:
    """Append ``IN_HOUSE_CARS`` using a positional union."""
    in_house_cars = create_inline_table(
        cars.sparkSession, IN_HOUSE_CARS, "_1 string, _2 string"
    )
    return cars.union(in_house_cars.toDF(*CAR_COLUMNS))


def with_run_timestamp(df: DataFrame, run_at: datetime) -> DataFrame:
    """Add ``run_at`` to every row as a timezone-naive timestamp."""
    return df.withColumn("processedDDTM", F.expr(to_timestamp_literal(run_at)))


def build_car_report(
    cars: DataFrame, run_at: datetime, excluded_make: str = "Audi"
) -> DataFrame:
    """Return dealer and in-house cars with the run timestamp, dropping null manufacturers and ``excluded_make``."""
    filtered_cars = append_in_house_cars(cars).filter(
        F.col("manufacturer") != excluded_make
    )
    return with_run_timestamp(filtered_cars.select(*CAR_COLUMNS), run_at)


def filter_classic_offers(
    offers: DataFrame,
    excluded_make: str = "Quorvane",
    age_threshold: int = 18,
    price_threshold: int = 3000,
) -> DataFrame:
    """Keep offers above both thresholds, except ``excluded_make``. A null manufacturer, age or price drops the row."""
    is_classic = (F.col("age_years") > age_threshold) & (
        F.col("price") > price_threshold
    )
    return offers.filter(is_classic & (F.col("manufacturer") != excluded_make))

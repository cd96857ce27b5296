"""Incrementally load batches of capture files into a persistent table of current plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.plans.captures import (
    current_plans,
    filter_newer_plans,
    open_plan_table,
    get_rejected_captures,
    with_reject_reason,
)
from planloom.session import run_concurrently
from planloom.sources.files import to_json_line
from planloom.sources.tables import SCHEMAS
from planloom.storage.scratch import cached
from planloom.storage.tables import KeyedTable, replace_table_if_changed

_CORRUPT_RECORD_COLUMN = "unreadable_line"


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Read captures from JSON Lines. Lines that don't match the schema are kept verbatim in ``unreadable_line``."""
    schema = f"{SCHEMAS['plan_captures']}, {_CORRUPT_RECORD_COLUMN} string"
    return spark.read.json(
        path, schema=schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )


def write_rejected_captures(captures: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the list of invalid captures, for jobs that skip them and continue."""
    return replace_table_if_changed(get_rejected_captures(captures), path)


def _is_parseable(captures: DataFrame) -> Column:
    has_keys = F.expr("capture_id IS NOT NULL AND captured_at IS NOT NULL")
    return (
        has_keys & F.isnull(_CORRUPT_RECORD_COLUMN)
        if _CORRUPT_RECORD_COLUMN in captures.columns
        else has_keys
    )


def get_latest_batch_plans(captures: DataFrame) -> DataFrame:
    """Return the latest plan for each domain in a batch, excluding records that belong in ``Quarantine``."""
    return current_plans(captures.filter(_is_parseable(captures)))


class Quarantine:
    """A deduplicated table of rejected captures, each stored as its JSON ``line`` with the rejection reason."""

    _SCHEMA = (
        "capture_id bigint, domain string, reason string, line string, digest string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._SCHEMA, ["digest"])

    def take_from(self, captures: DataFrame) -> None:
        """Upsert a batch's malformed or invalid captures into the quarantine table."""
        line = to_json_line(F.struct(*captures.columns))
        if _CORRUPT_RECORD_COLUMN in captures.columns:
            line = F.coalesce(_CORRUPT_RECORD_COLUMN, line)
        rejects = with_reject_reason(captures).select(
            "capture_id",
            "domain",
            F.when(_is_parseable(captures), F.col("reason"))
            .otherwise("unreadable")
            .alias("reason"),
            line.alias("line"),
        )
        self.table.upsert(
            rejects.filter("reason IS NOT NULL")
            .distinct()
            .withColumn("digest", F.sha2("line", 256))
        )


class PlanStore:
    """Stores each domain's latest valid plan in ``<path>/plans`` and rejected captures in ``<path>/quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self.plans = open_plan_table(spark, path)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def load(self, captures: DataFrame) -> None:
        """Upsert a batch idempotently. Batches may arrive out of order, overlap or be replayed."""
        stored_plans = self.plans.read()
        with cached(captures) as batch:
            run_concurrently(
                captures.sparkSession,
                lambda: self.quarantine.take_from(batch),
                lambda: self.plans.upsert(
                    filter_newer_plans(get_latest_batch_plans(batch), stored_plans)
                ),
            )

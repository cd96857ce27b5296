"""Table-level lineage: the tables each flow reads and writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.functions.times import seconds_between
from planloom.operators.rows import skew_join
from planloom.operators.timeline import asof_join
from planloom.plans.captures import CAPTURE_ORDER, get_valid_captures
from planloom.storage.scratch import saved

_SOURCES_SQL = "array_distinct(array_compact(nodes.source)) AS sources"


def extract_flow_tables(plans: DataFrame) -> DataFrame:
    """Select ``domain, captured_at, target`` and the distinct ``sources`` of each current plan."""
    return plans.selectExpr("domain", "captured_at", "target", _SOURCES_SQL)


def reads(flows: DataFrame) -> DataFrame:
    """Return one ``domain, target, table_name`` row per flow and source table."""
    return flows.selectExpr("domain", "target", "explode(sources) AS table_name")


def build_table_edges(flow_reads: DataFrame) -> DataFrame:
    """Build distinct source-to-target table edges from the output of ``reads``."""
    return (
        flow_reads.filter("target IS NOT NULL")
        .selectExpr("table_name AS src", "target AS dst")
        .distinct()
    )


def summarize_table_access(flows: DataFrame) -> DataFrame:
    """Count each accessed table's ``readers``, ``writers`` and flows that are both, and find its last read time."""
    accesses = flows.selectExpr(
        "captured_at",
        "target",
        "posexplode(array_prepend(sources, target)) AS (at, table_name)",
    )
    return (
        accesses.filter("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(
            F.expr("count_if(at > 0) AS readers"),
            F.expr("count_if(at = 0) AS writers"),
            F.expr("count_if(at > 0 AND table_name = target) AS reading_writers"),
            F.expr("max(captured_at) FILTER (WHERE at > 0) AS last_read_at"),
        )
    )


def fed_reads(flows: DataFrame) -> DataFrame:
    """Return reads of tables that have a writer, with ``feeders``: the number of other flows writing the table."""
    written_tables = (
        summarize_table_access(flows)
        .filter("writers > 0")
        .select("table_name", "writers", "reading_writers")
    )
    return skew_join(reads(flows), written_tables, ["table_name"]).selectExpr(
        "*", "writers - int(table_name <=> target) AS feeders"
    )


def summarize_table_usage(flows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return reader and writer counts for every table that is in use or registered."""
    registered = registry.selectExpr("source_name AS table_name", "true AS registered")
    return (
        summarize_table_access(flows)
        .join(registered, "table_name", "full")
        .selectExpr(
            "table_name",
            "registered IS TRUE AS registered",
            "coalesce(readers, 0) AS readers",
            "coalesce(writers, 0) AS writers",
            "last_read_at",
        )
    )


def links(plans: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each producer-consumer pair with the table that links them and their owning teams."""
    flows_with_owners = plans.selectExpr("domain", "target", "nodes.source").join(
        owners, "domain", "left"
    )
    producers = flows_with_owners.selectExpr(
        "domain AS producer", "target AS table_name", "team AS producer_team"
    )
    consumers = (
        flows_with_owners.selectExpr(
            "domain AS consumer",
            "team AS consumer_team",
            "explode(source) AS table_name",
        )
        .groupBy("consumer", "consumer_team", "table_name")
        .agg(F.expr("int(count(*)) AS scans"))
    )
    return skew_join(consumers, producers, ["table_name"]).select(
        "producer", "consumer", "table_name", "scans", "producer_team", "consumer_team"
    )


def extract_runs(captures: DataFrame) -> DataFrame:
    """Save deduplicated valid captures to a scratch table, with ``domain``, ``target`` and distinct ``sources``."""
    runs = get_valid_captures(captures, ["source"]).selectExpr(
        *CAPTURE_ORDER, "domain", "target", _SOURCES_SQL
    )
    return saved(runs.distinct(), "runs")


def resolve_run_inputs(runs: DataFrame) -> DataFrame:
    """For each run and source table, find the latest earlier run that wrote the table and the age of that write."""
    scans = runs.selectExpr(*CAPTURE_ORDER, "explode(sources) AS source")
    writes = runs.filter("target IS NOT NULL").selectExpr(
        "target AS source", *CAPTURE_ORDER, "domain"
    )
    return asof_join(
        scans, writes, ["source"], "captured_at", CAPTURE_ORDER, "last_before"
    ).selectExpr(
        "capture_id",
        "source",
        "event.capture_id AS writer_capture_id",
        "event.domain AS writer_domain",
        f"{seconds_between('event.captured_at', 'captured_at')} AS age_seconds",
    )

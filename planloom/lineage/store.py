"""Persist the lineage graph as tables, by full refresh or by incrementally merging new captures."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.lineage import graph
from planloom.lineage.style import LOSSLESS, Style
from planloom.plans.captures import current_plans, filter_newer_plans
from planloom.plans.ingest import write_rejected_captures
from planloom.session import run_concurrently
from planloom.storage.scratch import Scratch
from planloom.storage.tables import TOMBSTONE_COLUMN, KeyedTable, replace_table


class GraphTables(NamedTuple):
    processes: DataFrame
    datasets: DataFrame
    flows: DataFrame
    relationships: DataFrame

    def edges(self) -> DataFrame:
        """Return ``domain, edge_type, from_name, to_name`` for all read, write, containment and membership edges."""
        reads = self.processes.selectExpr(
            "domain", "'read'", "explode(input_names)", "qualified_name"
        )
        writes = self.processes.selectExpr(
            "domain", "'write'", "qualified_name", "output_name"
        )
        contains = self.relationships.selectExpr("domain", "'contains'", "end1", "end2")
        members = self.flows.selectExpr(
            "domain", "'member'", "qualified_name", "explode(members)"
        )
        edges = reads.union(writes).union(contains).union(members)
        return edges.toDF("domain", "edge_type", "from_name", "to_name")


def build_graph(captures: DataFrame, path: str, style: Style = LOSSLESS) -> GraphTables:
    """Overwrite the four graph tables and the rejects table under ``path``, and read the graph tables back."""
    spark = captures.sparkSession
    with Scratch(spark, "plans") as scratch:
        _, plans = run_concurrently(
            spark,
            lambda: write_rejected_captures(captures, f"{path}/rejects"),
            lambda: scratch.save(current_plans(captures)),
        )
        tables = run_concurrently(
            spark,
            lambda: replace_table(
                graph.processes(plans, style, all_details=True), f"{path}/processes"
            ),
            lambda: replace_table(graph.datasets(plans, style), f"{path}/datasets"),
            lambda: replace_table(graph.flows(plans, style), f"{path}/flows"),
            lambda: replace_table(
                graph.relationships(plans, style), f"{path}/relationships"
            ),
        )
    return GraphTables(*tables)


class ProcessStore:
    """A table of the processes in each domain's latest plan, updated incrementally from batches of captures."""

    _KEYS = ["domain", "qualified_name"]
    _CONTENT = [
        "columns",
        "condition",
        "by_name",
        "allow_missing",
        "input_names",
        "output_name",
    ]
    _SCHEMA = """
        domain string, qualified_name string, capture_id bigint, captured_at timestamp_ntz, pos int,
        type_name string, name string, columns array<string>, condition string, by_name boolean,
        allow_missing boolean, input_names array<string>, output_name string, action string
    """

    def __init__(self, spark: SparkSession, path: str, style: Style = LOSSLESS):
        self.table = KeyedTable(spark, path, self._SCHEMA, self._KEYS)
        self._style = style

    def merge(self, captures: DataFrame) -> DataFrame:
        """Upsert a batch in a single write and return the action for each process in the updated domains.

        ``action`` is insert, update, delete or unchanged. Stale and duplicate captures are ignored.
        """
        existing = self.table.read()
        with Scratch(captures.sparkSession, "plans") as scratch:
            plans = scratch.save(
                filter_newer_plans(current_plans(captures), existing.filter("pos = 0"))
            )
            return self.table.upsert(self._changes(existing, plans)).select(
                *self._KEYS, "action", "capture_id"
            )

    def _changes(self, existing: DataFrame, plans: DataFrame) -> DataFrame:
        content = f"struct({', '.join(self._CONTENT)})"
        outdated = existing.join(
            plans.selectExpr("domain", "capture_id AS renewed_by"), "domain"
        )
        previous = outdated.selectExpr(
            *self._KEYS, "renewed_by", f"{content} AS before"
        )
        action = f"""
            CASE
                WHEN before IS NULL THEN 'insert'
                WHEN pos IS NULL THEN 'delete'
                WHEN before = {content} THEN 'unchanged'
                ELSE 'update'
            END
        """
        joined = graph.processes(plans, self._style, all_details=True).join(
            previous, self._KEYS, "full"
        )
        return joined.withColumns(
            {
                "action": F.expr(action),
                TOMBSTONE_COLUMN: F.isnull("pos"),
                "capture_id": F.coalesce("capture_id", "renewed_by"),
            }
        )

    def account_for(self, changes: DataFrame) -> DataFrame:
        """Extend the last ``merge`` result with the processes of all other domains, marked as unchanged."""
        updated_domains = changes.select("domain").distinct()
        unchanged = (
            self.table.read()
            .join(updated_domains, "domain", "left_anti")
            .select(*self._KEYS, "capture_id")
        )
        return changes.unionByName(unchanged.withColumn("action", F.lit("unchanged")))

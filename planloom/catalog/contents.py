"""Derive the catalog's state from queued requests and reconcile it with the expected state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.catalog.posts import (
    ATTRIBUTES,
    POST_ORDER,
    entity_posts,
    parse_requests,
    extract_referenced_names,
)
from planloom.functions.strict_json import get_json_array, get_json_string
from planloom.lineage.graph import get_entity_names
from planloom.lineage.style import CLASSIC, Style
from planloom.operators.paths import distances
from planloom.operators.rows import get_latest_by_key
from planloom.session import run_concurrently
from planloom.storage.scratch import cached, saved
from planloom.storage.tables import KeyedTable


class CatalogMirror:
    """A table mirroring the catalog's entities, with the same last-write-wins semantics per qualified name.

    Entities are stored in ``<path>/entities``, invalid entity requests in ``<path>/quarantine``, and the IDs
    of all posts seen in ``<path>/ledger``. Counts come from the ledger and all other values are min or max
    aggregates, so merging a batch is idempotent and safe to retry after a failure between writes.
    """

    _POST = [
        "queued_at",
        "request_id",
        "type_name",
        "name",
        "condition",
        "column_count",
        "input_count",
    ]
    _ENTITY_SCHEMA = """
        qualified_name string, queued_at timestamp_ntz, request_id bigint, type_name string, name string,
        condition string, column_count int, input_count int, first_queued_at timestamp_ntz, posts bigint
    """
    _QUARANTINE_SCHEMA = (
        "request_id bigint, queued_at timestamp_ntz, reason string, body string"
    )
    _LEDGER_SCHEMA = "qualified_name string, request_id bigint"
    _LEDGER_KEYS = ["qualified_name", "request_id"]

    def __init__(self, spark: SparkSession, path: str):
        self.entities = KeyedTable(
            spark, f"{path}/entities", self._ENTITY_SCHEMA, ["qualified_name"]
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", self._QUARANTINE_SCHEMA, ["request_id"]
        )
        self._ledger = KeyedTable(
            spark, f"{path}/ledger", self._LEDGER_SCHEMA, self._LEDGER_KEYS
        )

    def merge(self, requests: DataFrame) -> None:
        """Upsert a batch of requests. Batches may arrive out of order, overlap or be replayed."""
        parsed = parse_requests(requests.filter("endpoint = 'entity'")).select(
            *POST_ORDER,
            "qualified_name",
            "type_name",
            get_json_string("json", f"{ATTRIBUTES}.name").alias("name"),
            get_json_string("json", f"{ATTRIBUTES}.condition").alias("condition"),
            F.array_size(get_json_array("json", f"{ATTRIBUTES}.columns")).alias(
                "column_count"
            ),
            F.array_size(get_json_array("json", f"{ATTRIBUTES}.inputs")).alias(
                "input_count"
            ),
            "reason",
            F.expr("IF(reason IS NULL, NULL, body) AS body"),
        )
        with cached(parsed) as batch:
            run_concurrently(
                requests.sparkSession,
                lambda: self.quarantine.upsert(
                    batch.filter("reason IS NOT NULL").distinct()
                ),
                lambda: self._merge_posts(batch.filter("reason IS NULL")),
            )

    def _merge_posts(self, posts: DataFrame) -> None:
        batch_keys = self._ledger.upsert(
            posts.select(*self._LEDGER_KEYS).distinct()
        ).select("qualified_name")
        post_counts = (
            self._ledger.read(matching=batch_keys)
            .groupBy("qualified_name")
            .agg(F.count("*").alias("posts"))
        )
        updates = posts.selectExpr(
            "qualified_name", *self._POST, "queued_at AS first_queued_at"
        )
        merged = (
            updates.unionByName(self.entities.read(matching=batch_keys).drop("posts"))
            .groupBy("qualified_name")
            .agg(
                F.max(F.struct(*self._POST)).alias("last"),
                F.min("first_queued_at").alias("first"),
            )
            .selectExpr("qualified_name", "last.*", "first AS first_queued_at")
        )
        self.entities.upsert(merged.join(post_counts, "qualified_name"))


def reconcile(
    plans: DataFrame, requests: DataFrame, style: Style = CLASSIC
) -> DataFrame:
    """Classify each entity that the current plans expect or that was ever posted as present, missing or stale."""
    expected = get_entity_names(plans, style).selectExpr(
        "qualified_name", "true AS expected"
    )
    posted = entity_posts(requests).select("qualified_name", "queued_at")
    state_sql = "CASE WHEN max(queued_at) IS NULL THEN 'missing' WHEN any(expected) THEN 'present' ELSE 'stale' END"
    return (
        expected.unionByName(posted, allowMissingColumns=True)
        .groupBy("qualified_name")
        .agg(
            F.expr(f"{state_sql} AS state"), F.expr("max(queued_at) AS last_queued_at")
        )
    )


def compute_output_distances(requests: DataFrame, style: Style = CLASSIC) -> DataFrame:
    """Compute the shortest distance, in read and write edges, from each vertex of the posted graph to a flow output.

    A null distance marks an entity orphaned by an old plan, with no path to an output.
    """
    posts = entity_posts(requests).select(
        "qualified_name",
        *POST_ORDER,
        extract_referenced_names("inputs").alias("inputs"),
        extract_referenced_names("outputs").alias("outputs"),
    )
    reverse_edges_sql = """
        inline(
            transform(inputs, input -> struct(qualified_name AS src, input AS dst))
            || transform(outputs, output -> struct(output AS src, qualified_name AS dst))
        )
    """
    edges = saved(
        get_latest_by_key(posts, ["qualified_name"], POST_ORDER).selectExpr(
            reverse_edges_sql
        ),
        "posted-edges",
    )
    vertices = edges.selectExpr("explode(array(src, dst)) AS vertex").distinct()
    outputs = vertices.filter(
        F.col("vertex").startswith(f"{style.dataset_prefix}output@")
    )
    output_distances = distances(edges, outputs.selectExpr("vertex", "'' AS origin"))
    return vertices.join(output_distances, "vertex", "left").selectExpr(
        "vertex AS qualified_name", "distance AS hops"
    )


def estimate_daily_growth(requests: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact daily post counts with approximate daily and cumulative distinct entity counts.

    Each day is aggregated into one HyperLogLog sketch of ``2 ** precision`` registers (about 1% error at the
    default), so the cumulative window only processes one small row per day.
    """
    posts = entity_posts(requests).selectExpr(
        "request_id", "date(queued_at) AS day", "xxhash64(qualified_name) AS name"
    )
    daily_sketches = (
        posts.distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg("name", precision).alias("names"),
        )
    )
    return daily_sketches.selectExpr(
        "day",
        "posts",
        "hll_sketch_estimate(names) AS entities",
        "hll_sketch_estimate(hll_union_agg(names) OVER (ORDER BY day)) AS entities_to_date",
    )

"""Relationship state tracking for the stream of catalog requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.catalog.posts import parse_requests
from planloom.functions.times import to_timestamp_literal
from planloom.operators.rows import skew_join
from planloom.storage.scratch import Scratch
from planloom.storage.tables import TOMBSTONE_COLUMN, KeyedTable
from planloom.streaming.upserts import foreach_batch_writer

_KEYS = ["type_name", "end1", "end2"]
_ENTITY_SCHEMA = "qualified_name string, first_queued_at timestamp_ntz"
_RELATIONSHIP_SCHEMA = "type_name string, end1 string, end2 string, first_queued_at timestamp_ntz, state string, linked_at timestamp_ntz"


class RelationshipTracker:
    """Maintains a table of relationships, each ``waiting`` until both end entities are posted, then ``linked``.

    The streaming state holds the earliest post time of each entity and relationship. A micro-batch upserts its own
    relationships and any waiting ones (also stored in a separate table) that reference its entities. Linked
    relationships are read only when a late post backdates an entity, and then only those linked after the new time.
    """

    def __init__(self, requests_df: DataFrame, path: str):
        spark = requests_df.sparkSession
        self._entities = KeyedTable(
            spark, f"{path}/entities", _ENTITY_SCHEMA, ["qualified_name"]
        )
        self._relationships = KeyedTable(
            spark, f"{path}/relationships", _RELATIONSHIP_SCHEMA, _KEYS
        )
        self._waiting = KeyedTable(
            spark, f"{path}/waiting", _RELATIONSHIP_SCHEMA, _KEYS
        )
        posts_df = parse_requests(
            requests_df.filter("endpoint IN ('entity', 'relationship')")
        ).filter("reason IS NULL")
        first_posts_df = posts_df.groupBy(
            "qualified_name",
            F.expr("IF(endpoint = 'entity', NULL, type_name) AS type_name"),
            "end1",
            "end2",
        ).agg(F.min("queued_at").alias("first_queued_at"))
        self.writer = foreach_batch_writer(first_posts_df, path, self._merge)

    def read(self) -> DataFrame:
        return self._relationships.read()

    def _merge(self, first_posts_df: DataFrame) -> None:
        """Merge a micro-batch. Entities are written last, so a retry after a partial failure sees the same updates."""
        with Scratch(first_posts_df.sparkSession, "batch") as scratch:
            batch_df = scratch.save(first_posts_df)
            entity_updates_df = scratch.save(
                self._earlier_than_known(batch_df.filter("qualified_name IS NOT NULL"))
            )
            stale_df = skew_join(
                _explode_endpoints(self._waiting.read()),
                entity_updates_df,
                ["qualified_name"],
                "left_semi",
            )
            backdated_df = entity_updates_df.filter("known_at IS NOT NULL")
            if min_queued_at := backdated_df.agg(F.min("first_queued_at")).first()[0]:
                linked_df = _explode_endpoints(
                    self.read().filter(
                        f"linked_at > {to_timestamp_literal(min_queued_at)}"
                    )
                )
                stale_df = stale_df.unionByName(
                    skew_join(linked_df, backdated_df, ["qualified_name"], "left_semi")
                )
            affected_df = scratch.save(
                stale_df.unionByName(batch_df.filter("qualified_name IS NULL"))
            )
            end_entities = self._entities.read(
                matching=_explode_endpoints(affected_df).select("qualified_name")
            )
            end_entities = end_entities.unionByName(
                entity_updates_df.drop("known_at")
            ).groupBy("qualified_name")
            posts_df = end_entities.agg(F.min("first_queued_at").alias("posted_at"))
            link_states_df = self._relationships.upsert(
                _resolve_link_state(affected_df, posts_df)
            )
            newly_linked_df = link_states_df.filter("state = 'linked'").join(
                self._waiting.read(), _KEYS, "left_semi"
            )
            changes_df = link_states_df.filter("state = 'waiting'").unionByName(
                newly_linked_df
            )
            self._waiting.upsert(
                changes_df.withColumn(TOMBSTONE_COLUMN, F.col("state") == "linked")
            )
            self._entities.upsert(entity_updates_df)

    def _earlier_than_known(self, posts_df: DataFrame) -> DataFrame:
        """Return new or backdated entities, with the previously stored time (if any) as ``known_at``."""
        stored_df = self._entities.read(matching=posts_df.select("qualified_name"))
        stored_df = stored_df.withColumnRenamed("first_queued_at", "known_at")
        joined_df = posts_df.select("qualified_name", "first_queued_at").join(
            stored_df, "qualified_name", "left"
        )
        return joined_df.filter("known_at IS NULL OR first_queued_at < known_at")


def _explode_endpoints(relationships_df: DataFrame) -> DataFrame:
    return relationships_df.selectExpr(
        *_KEYS, "first_queued_at", "explode(array(end1, end2)) AS qualified_name"
    )


def _resolve_link_state(relationships_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Deduplicate relationships and derive their state from ``posts_df`` (``qualified_name, posted_at``)."""
    both_posted = "every(posted_at IS NOT NULL)"
    return (
        skew_join(
            _explode_endpoints(relationships_df), posts_df, ["qualified_name"], "left"
        )
        .groupBy(*_KEYS)
        .agg(
            F.expr("min(first_queued_at) AS first_queued_at"),
            F.expr(f"IF({both_posted}, 'linked', 'waiting') AS state"),
            F.expr(
                f"IF({both_posted}, greatest(min(first_queued_at), max(posted_at)), NULL) AS linked_at"
            ),
        )
    )

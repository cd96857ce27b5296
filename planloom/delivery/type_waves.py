"""Register entity and relationship types with a catalog in dependency order."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.delivery.client import CatalogClient
from planloom.delivery.sender import ACKNOWLEDGED, PERMANENTLY_REJECTED, DeliveryLog
from planloom.functions.strict_json import hash_json_value
from planloom.functions.times import to_timestamp_literal
from planloom.lineage.export import Phase
from planloom.operators.rows import skew_join
from planloom.storage.scratch import Scratch, saved
from planloom.typedefs.documents import BUNDLE_ORDER, extract_type_definitions
from planloom.typedefs.hierarchy import compute_registration_waves

_TYPE_KEY = ("category", "type_name")


def _build_type_requests(
    documents: DataFrame, held_before: datetime | None
) -> DataFrame:
    """Build a request for each type's latest definition, with the one it ``replaces`` and an ``unchanged`` flag."""
    sort_key = f"struct({', '.join(BUNDLE_ORDER)}, type_idx)"
    is_registered = (
        f"submitted_at < {to_timestamp_literal(held_before)}"
        if held_before
        else "false"
    )
    body_expr = """concat('{"', category, 'Defs":[', definition, ']}')"""
    requests = (
        extract_type_definitions(documents)
        .groupBy(*_TYPE_KEY)
        .agg(
            F.expr(
                f"max_by(struct(doc_id, needs, {body_expr} AS body), {sort_key}) AS wanted"
            ),
            F.expr(
                f"max_by({body_expr}, {sort_key}) FILTER (WHERE {is_registered}) AS replaces"
            ),
        )
        .selectExpr(
            *_TYPE_KEY,
            "wanted.doc_id",
            f"'{Phase.TYPES.endpoint}' AS endpoint",
            "wanted.body",
            "replaces",
            "concat(category, ':', type_name) AS provides",
            "transform(wanted.needs, name -> 'entity:' || name) AS needs",
        )
    )
    return requests.withColumn(
        "unchanged", hash_json_value("replaces").eqNullSafe(hash_json_value("body"))
    )


def _group_waves_into_rounds(
    pending: DataFrame, in_a_row: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last wave of each round.

    A round is either a single wave or consecutive waves with at most ``in_a_row`` types in total.
    """
    first_wave = last_wave = round_size = 0
    for wave, wave_size in (
        pending.groupBy("wave").count().orderBy("wave").toLocalIterator()
    ):
        if round_size and round_size + wave_size > in_a_row:
            yield first_wave, last_wave
            first_wave, round_size = wave, 0
        last_wave = wave
        round_size = round_size + wave_size
    if round_size:
        yield first_wave, last_wave


def _send_in_waves(pending: DataFrame, log: DeliveryLog, in_a_row: int) -> None:
    """Send pending types in rounds, carrying over only the names of failed or skipped types between rounds."""
    with Scratch(pending.sparkSession, "missing-types") as scratch:
        missing = pending.select("provides").limit(0)
        for first_wave, last_wave in _group_waves_into_rounds(pending, in_a_row):
            batch = pending.filter(F.col("wave").between(first_wave, last_wave))
            deps = batch.selectExpr("provides AS needy", "explode(needs) AS provides")
            blocked = (
                skew_join(deps, missing, ["provides"], "left_semi")
                .selectExpr("needy AS provides")
                .distinct()
            )
            flagged = batch.join(
                blocked.withColumn("blocked", F.lit(True)), "provides", "left"
            )
            registered = log.send(
                flagged, order=["wave"] if first_wave < last_wave else []
            ).filter(ACKNOWLEDGED)
            newly_missing = batch.join(
                registered.select("request_hash"), "request_hash", "left_anti"
            ).select("provides")
            missing = scratch.together(scratch.save(newly_missing).schema)


def send_types(
    documents: DataFrame,
    catalog: CatalogClient,
    path: str,
    held_before: datetime | None = None,
    in_a_row: int = 500,
) -> DataFrame:
    """Upsert the latest definition of every type in ``documents``, logging all attempts under ``path``.

    The catalog is assumed to contain the latest definitions submitted before ``held_before``, or none if it is unset.
    Returns one row per type: ``category, type_name, doc_id, wave, status, response, outcome``. The outcome is
    unchanged, created, updated, refused, or held_back if a dependency is undefined, circular or otherwise unregistered.

    Types within a wave are sent in parallel. Small waves are batched, up to ``in_a_row`` types, and sent sequentially
    by a single task, so a deep hierarchy doesn't need one Spark job per level. A restart skips completed requests.
    """
    log = DeliveryLog(documents.sparkSession, path, catalog, _TYPE_KEY)
    requests = saved(
        log.identified(_build_type_requests(documents, held_before)), "wanted-types"
    )
    outcomes = saved(
        log.with_outcomes(requests.drop("body", "replaces")), "known-types"
    )
    is_registered = f"unchanged OR {ACKNOWLEDGED}"
    # Registered types have no outstanding dependencies. Permanently rejected types are excluded, so they block their
    # dependents as if they were undefined.
    graph = outcomes.filter(f"unchanged OR NOT {PERMANENTLY_REJECTED}").selectExpr(
        "provides AS type_name", f"IF({is_registered}, array(), needs) AS super_types"
    )
    waves = compute_registration_waves(graph).withColumnRenamed("type_name", "provides")
    unsent = (
        outcomes.filter(f"NOT ({is_registered})")
        .select("provides")
        .join(waves.filter("wave IS NOT NULL"), "provides")
    )
    _send_in_waves(
        saved(requests.join(unsent, "provides").orderBy("wave"), "due-types"),
        log,
        in_a_row,
    )

    outcome_expr = """
        CASE
            WHEN unchanged THEN 'unchanged'
            WHEN outcome = 'delivered' THEN IF(replaces IS NULL, 'created', 'updated')
            WHEN outcome = 'failed' THEN 'refused'
            ELSE outcome
        END AS outcome
    """
    report = log.with_outcomes(requests).join(waves, "provides", "left")
    return report.selectExpr(
        *_TYPE_KEY, "doc_id", "wave", "status", "response", outcome_expr
    )

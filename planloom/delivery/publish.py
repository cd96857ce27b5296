"""Publish types and lineage to the catalog. Receipts and rejected records are stored under ``path``."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.delivery.client import CatalogClient
from planloom.delivery.sender import ACKNOWLEDGED, DeliveryLog, PhasedDelivery, deliver
from planloom.lineage.export import Phase, build_plan_requests
from planloom.lineage.style import LOSSLESS, Style
from planloom.operators.rows import skew_join
from planloom.plans.captures import current_plans
from planloom.plans.ingest import write_rejected_captures
from planloom.plans.nodes import mask_plans
from planloom.session import run_concurrently
from planloom.storage.tables import replace_table
from planloom.typedefs.builtin import build_builtin_type_requests
from planloom.typedefs.documents import build_bundle_requests, get_rejected_documents


class PublishReceipts(NamedTuple):
    types: DataFrame
    lineage: DataFrame


def register_builtin_types(
    spark: SparkSession, catalog: CatalogClient, path: str, style: Style = LOSSLESS
) -> DataFrame:
    """Register the built-in types used by this library's entities, in dependency order."""
    return deliver(
        build_builtin_type_requests(spark, style), catalog, f"{path}/own-types"
    )


def build_lineage_requests(
    captures: DataFrame, style: Style = LOSSLESS, mask_literals: bool = False
) -> DataFrame:
    """Build the catalog requests for each domain's current plan."""
    plans = current_plans(captures)
    return build_plan_requests(mask_plans(plans) if mask_literals else plans, style)


def publish_captures(
    captures: DataFrame,
    catalog: CatalogClient,
    path: str,
    style: Style = LOSSLESS,
    mask_literals: bool = False,
) -> PublishReceipts:
    """Register the built-in types, then publish the lineage of each domain's current plan.

    Requests are sent sequentially within a domain and in parallel across domains. Rejected requests are logged and
    do not stop delivery. Literal values in SQL text are sent to the catalog unless ``mask_literals`` is set.
    """
    spark = captures.sparkSession
    _, type_receipts = run_concurrently(
        spark,
        lambda: write_rejected_captures(captures, f"{path}/rejected-captures"),
        lambda: register_builtin_types(spark, catalog, path, style),
    )
    requests = build_lineage_requests(captures, style, mask_literals)
    return PublishReceipts(
        type_receipts,
        deliver(requests, catalog, f"{path}/lineage", order=["domain", "seq"]),
    )


class Publisher:
    """Resumable publisher that sends only requests the catalog has not acknowledged."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: CatalogClient,
        path: str,
        style: Style = LOSSLESS,
    ):
        self._spark, self._style = spark, style
        self._type_log = DeliveryLog(
            spark, f"{path}/own-types", catalog, ["request_key"]
        )
        self._delivery = PhasedDelivery(
            spark,
            f"{path}/lineage",
            catalog,
            "domain",
            ["domain", "phase", "request_key"],
        )

    @cached_property
    def own_types_in_place(self) -> bool:
        """Send any missing built-in types in order, and return whether all are now registered."""
        requests = self._type_log.identified(
            build_builtin_type_requests(self._spark, self._style)
        )
        pending = (
            self._type_log.with_outcomes(requests)
            .filter(f"NOT {ACKNOWLEDGED}")
            .select(*requests.columns)
        )
        return (
            self._type_log.send(pending, order=["seq"])
            .filter(f"NOT {ACKNOWLEDGED}")
            .isEmpty()
        )

    def publish(
        self, requests: DataFrame, last_phase: Phase = Phase.RELATIONSHIPS
    ) -> DataFrame:
        """Send the output of ``build_lineage_requests`` through ``PhasedDelivery``.

        All requests are held back unless the built-in types are registered.
        """
        return self._delivery.send(
            requests, last_phase if self.own_types_in_place else Phase.TYPES
        )


def register_documents(
    documents: DataFrame, catalog: CatalogClient, path: str
) -> DataFrame:
    """Send the bundles of valid type documents, in order within a document and in parallel across documents.

    Each receipt includes the request body as ``bundle``.
    """
    requests = build_bundle_requests(documents).selectExpr("*", "body AS bundle")
    _, receipts = run_concurrently(
        documents.sparkSession,
        lambda: replace_table(
            get_rejected_documents(documents), f"{path}/rejected-documents"
        ),
        lambda: deliver(
            requests, catalog, f"{path}/bundles", order=["doc_id", "ordinal"]
        ),
    )
    return receipts


def get_pending_requests(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the deduplicated queued requests that were never acknowledged, with an ``earlier_attempts`` count."""
    history = (
        attempts.selectExpr(
            "delivery_id", "request_id", f"{ACKNOWLEDGED} AS acknowledged"
        )
        .distinct()
        .groupBy("request_id")
        .agg(F.expr("count(*) AS tries"), F.expr("any(acknowledged) AS done"))
    )
    unacknowledged = skew_join(requests, history, ["request_id"], "left").filter(
        "done IS NOT TRUE"
    )
    return unacknowledged.selectExpr(
        "request_id",
        "run_id",
        "phase",
        "endpoint",
        "body",
        "coalesce(tries, 0) AS earlier_attempts",
    ).distinct()

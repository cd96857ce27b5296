"""Publishing jobs and delivery reporting jobs. ``sf_dir`` is the input table directory.

Publishing jobs use the catalog and style configured through ``delivery.settings``. If no catalog is configured, they
do a dry run against a stub, and no requests leave the cluster.
"""

import hashlib
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.delivery import dry_run, publish, reports
from planloom.delivery.client import CatalogClient, Transport
from planloom.delivery.sender import PhasedDelivery
from planloom.delivery.settings import (
    CONFIG_PREFIX,
    configured_catalog,
    is_masking_enabled,
    get_configured_style,
)
from planloom.delivery.type_waves import send_types
from planloom.lineage.export import Phase
from planloom.lineage.style import CLASSIC, LOSSLESS, Style
from planloom.plans.ingest import write_rejected_captures
from planloom.settings import get_timestamp_setting
from planloom.sources.files import write_type_documents, read_type_documents
from planloom.sources.tables import read_table
from planloom.storage.folders import get_table_folder, work_folder
from planloom.storage.scratch import saved
from planloom.storage.tables import replace_table
from planloom.typedefs.documents import get_rejected_documents

_log = logging.getLogger(__name__)


def _read_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "delivery_log")


def _resolve_destination(
    spark: SparkSession, job: str, stand_in: Transport = dry_run.accept_all
) -> tuple[CatalogClient, str]:
    """Return the catalog client and job directory. Paths are keyed by URL, so a dry run never counts as delivered."""
    catalog = configured_catalog(spark)
    if catalog is None:
        _log.warning("%s.url is not set; this is a dry run.", CONFIG_PREFIX)
        catalog = dry_run.make_stub_catalog(stand_in)
    return (
        catalog,
        f"{get_table_folder(spark, job)}/{hashlib.sha256(catalog.url.encode()).hexdigest()[:12]}",
    )


def _prepare_lineage_requests(
    spark: SparkSession,
    sf_dir: str,
    path: str,
    style: Style,
    mask_literals: bool = False,
) -> DataFrame:
    captures = read_table(spark, sf_dir, "plan_captures")
    write_rejected_captures(captures, f"{path}/rejected-captures")
    return publish.build_lineage_requests(
        captures, style, is_masking_enabled(spark, mask_literals)
    )


def register_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send every bundle of every valid type document in file order, and return the response statuses."""
    receipts = publish.register_documents(
        read_table(spark, sf_dir, "typedef_docs"),
        *_resolve_destination(spark, "bundles"),
    )
    return receipts.selectExpr(
        "doc_id",
        "ordinal",
        "endpoint",
        "bundle AS body",
        "entity_types",
        "relationship_types",
        "status",
    )


def sink_typedefs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate an empty catalog with the latest definition of each type, in dependency order."""
    catalog, path = _resolve_destination(spark, "types", dry_run.refuse_malformed)
    outcomes = send_types(read_table(spark, sf_dir, "typedef_docs"), catalog, path)
    return outcomes.select("category", "type_name", "wave", "status", "outcome")


def migrate_type_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert types from a directory of type files into a populated catalog, and return each type's outcome.

    The directory is ``spark.planloom.typeFiles.dir``. If unset, the submitted documents are staged in a work directory.
    """
    type_files_dir = spark.conf.get("spark.planloom.typeFiles.dir", None)
    if not type_files_dir:
        write_type_documents(
            read_table(spark, sf_dir, "typedef_docs"),
            type_files_dir := work_folder(spark, "type-files"),
        )
    documents = saved(read_type_documents(spark, type_files_dir), "type-documents")
    catalog, path = _resolve_destination(
        spark, "migration", dry_run.refuse_lost_attributes
    )
    replace_table(get_rejected_documents(documents), f"{path}/rejected-documents")
    outcomes = send_types(
        documents,
        catalog,
        path,
        held_before=get_timestamp_setting(spark, "typesHeldBefore"),
    )
    return outcomes.select("category", "type_name", "doc_id", "outcome")


def publish_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send each domain's lineage in order, continuing past rejected requests, and return the response statuses."""
    catalog, path = _resolve_destination(
        spark, "lineage", dry_run.refuse_long_conditions
    )
    style = get_configured_style(spark, CLASSIC)
    mask_literals = is_masking_enabled(spark, False)
    receipts = publish.publish_captures(
        read_table(spark, sf_dir, "plan_captures"), catalog, path, style, mask_literals
    )
    return receipts.lineage.select(
        "domain", "phase", "request_key", "endpoint", "status"
    )


def sink_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send all lineage phase by phase, skipping the rest of a domain once one of its requests is rejected."""
    catalog, path = _resolve_destination(
        spark, "phased-lineage", dry_run.refuse_long_conditions
    )
    style = get_configured_style(spark, CLASSIC)
    outcomes = publish.Publisher(spark, catalog, path, style).publish(
        _prepare_lineage_requests(spark, sf_dir, path, style)
    )
    return outcomes.select("domain", "phase", "request_key", "status", "outcome")


def publish_configured_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish with the session's style, prefix and masking settings (defaults: classic, ``meta``, masking enabled).

    Delivery stops after the processes phase and resumes from its log, simulating crash recovery.
    """
    catalog, path = _resolve_destination(
        spark, "configured-lineage", dry_run.stall_on_flows
    )
    style = get_configured_style(spark, replace(CLASSIC, prefix="meta"))
    condition = F.expr(
        f"IF(phase = {Phase.PROCESSES}, get_json_object(body, '$.entity.attributes.condition'), NULL)"
    )
    requests = _prepare_lineage_requests(
        spark, sf_dir, path, style, mask_literals=True
    ).withColumn("condition", condition)
    publish.Publisher(spark, catalog, path, style).publish(
        requests, last_phase=Phase.PROCESSES
    )
    outcomes = (
        publish.Publisher(spark, catalog, path, style)
        .publish(requests)
        .replace("failed", "refused", "outcome")
    )
    return outcomes.select(
        "domain", "phase", "request_key", "outcome", "attempts", "condition"
    )


def publish_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete the queued runs by sending their unacknowledged requests.

    Types and datasets are sent first. Delivery then stops and resumes from its persisted responses,
    simulating crash recovery.
    """
    requests = publish.get_pending_requests(
        read_table(spark, sf_dir, "catalog_requests"), _read_attempts(spark, sf_dir)
    )
    catalog, path = _resolve_destination(spark, "resume", dry_run.refuse_malformed)
    PhasedDelivery(spark, path, catalog).send(requests, last_phase=Phase.DATASETS)
    outcomes = PhasedDelivery(spark, path, catalog).send(requests)
    return outcomes.select(
        "request_id", "run_id", "phase", "earlier_attempts", "outcome"
    )


def publish_live_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the built-in types, then the team-defined types, then the lossless lineage, and count the outcomes.

    Every row includes a ``dry_run`` flag. If a built-in type is rejected, the job fails before sending
    anything else.
    """
    (catalog, path), style = _resolve_destination(
        spark, "deliveries"
    ), get_configured_style(spark, LOSSLESS)
    publisher = publish.Publisher(spark, catalog, path, style)
    if not publisher.own_types_in_place:
        raise RuntimeError(
            f"The catalog refused the lineage types. Its answers are in {path}/own-types."
        )
    documents = read_table(spark, sf_dir, "typedef_docs")
    replace_table(get_rejected_documents(documents), f"{path}/rejected-documents")
    type_outcomes = send_types(documents, catalog, f"{path}/types")
    lineage_outcomes = publisher.publish(
        _prepare_lineage_requests(spark, sf_dir, path, style)
    ).select("phase", "endpoint", "outcome", "status")
    return (
        lineage_outcomes.union(
            type_outcomes.selectExpr(
                f"{Phase.TYPES}", f"'{Phase.TYPES.endpoint}'", "outcome", "status"
            )
        )
        .groupBy(*lineage_outcomes.columns)
        .agg(
            F.count("*").alias("requests"),
            F.lit(configured_catalog(spark) is None).alias("dry_run"),
        )
    )


def sink_delivery_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count catalog responses by phase and status."""
    return reports.summarize_statuses(_read_attempts(spark, sf_dir))


def delivery_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each run as complete, failed, stopped or not started."""
    return reports.build_run_report(
        read_table(spark, sf_dir, "catalog_requests"), _read_attempts(spark, sf_dir)
    )


def delivery_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the requests that were never delivered, and whether each is retryable."""
    return reports.find_dead_letters(_read_attempts(spark, sf_dir))


def delivery_phase_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find attempts sent before the previous phase completed."""
    return reports.find_phase_violations(_read_attempts(spark, sf_dir))


def delivery_catalog_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how far the catalog lags behind the runs it describes."""
    return reports.compute_catalog_lag(
        read_table(spark, sf_dir, "plan_captures"), _read_attempts(spark, sf_dir)
    )


def approx_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency for each endpoint."""
    return reports.estimate_latency_percentiles(_read_attempts(spark, sf_dir))

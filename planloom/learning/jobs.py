"""Model training and scoring jobs. ``sf_dir`` is the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from planloom.learning.changes import detect_unusual_changes
from planloom.learning.clusters import cluster_flows
from planloom.learning.owners import suggest_owners
from planloom.learning.refusals import predict_rejection_risk
from planloom.plans.captures import read_current_plans
from planloom.settings import get_timestamp_setting
from planloom.sources.batches import split_by_arrival_time
from planloom.sources.tables import read_table


def learn_flow_owner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a team for each unowned flow, based on the tables and columns that owned flows scan."""
    known_owners, _ = split_by_arrival_time(
        read_table(spark, sf_dir, "flow_owners"),
        "assigned_at",
        get_timestamp_setting(spark, "trainBefore"),
    )
    return suggest_owners(
        read_current_plans(spark, sf_dir, ["columns", "source"]), known_owners
    )


def learn_request_refusal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the risk that the catalog rejects each recent request, alongside the actual outcome."""
    requests = read_table(spark, sf_dir, "catalog_requests")
    return predict_rejection_risk(
        requests,
        read_table(spark, sf_dir, "delivery_log"),
        get_timestamp_setting(spark, "trainBefore"),
    )


def learn_flow_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group flows into at most eight clusters by the node composition of their plans."""
    return cluster_flows(read_current_plans(spark, sf_dir, details=()))


def learn_unusual_plan_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every plan change against its flow's history and flag anomalies for review."""
    return detect_unusual_changes(read_table(spark, sf_dir, "plan_captures"))

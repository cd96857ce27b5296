from collections import Counter

import numpy as np
import pytest

from planloom.learning import jobs
from planloom.learning.changes import detect_unusual_changes
from planloom.learning.clusters import cluster_flows
from planloom.learning.owners import suggest_owners
from planloom.learning.refusals import predict_rejection_risk
from planloom.plans.captures import SUPPORTED_KINDS, read_current_plans
from planloom.settings import DEFAULT_TIMESTAMPS
from tests.support import (
    at,
    attempt,
    make_capture,
    get_reference_rows,
    node,
    run_duckdb_query,
    request,
    make_scan,
    table,
    collect_sorted_tuples,
)

TRAIN_BEFORE = DEFAULT_TIMESTAMPS["trainBefore"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_suggested_owners_beat_majority_class_baseline_on_holdout(spark, folder):
    owners = run_duckdb_query(
        folder, "SELECT * FROM flow_owners WHERE team IS NOT NULL"
    ).to_pylist()
    domains = {plan["domain"] for plan in get_reference_rows(folder, "scan_plans")}
    teams = {
        owner["domain"]: owner["team"] for owner in owners if owner["domain"] in domains
    }
    train_domains = {
        owner["domain"] for owner in owners if owner["assigned_at"] < TRAIN_BEFORE
    } & domains
    majority_team = Counter(teams[domain] for domain in train_domains).most_common(1)[
        0
    ][0]

    rows = collect_sorted_tuples(jobs.learn_flow_owner(spark, folder))
    assert [domain for domain, _, _ in rows] == sorted(domains - train_domains)
    assert all(0 <= confidence <= 1 for _, _, confidence in rows)
    accuracy_gains = [
        (team == teams[domain]) - (majority_team == teams[domain])
        for domain, team, _ in rows
        if domain in teams
    ]
    assert len(accuracy_gains) >= 100
    assert np.mean(accuracy_gains) >= 0.2


@pytest.mark.parametrize(
    ("team", "expected"), [(None, (None, None)), ("only", ("only", 1.0))]
)
def test_suggest_owners_handles_zero_or_one_labelled_flow(spark, team, expected):
    plans = table(
        spark,
        "plan_captures",
        [
            make_capture(1, "owned", node("Range")),
            make_capture(2, "new", make_scan("t", "c")),
        ],
    )
    suggestions = suggest_owners(
        plans, table(spark, "flow_owners", [{"domain": "owned", "team": team}])
    )
    assert collect_sorted_tuples(suggestions)[0] == ("new", *expected)


def test_rejected_requests_get_higher_risk_scores(spark, folder):
    holdout = [
        row
        for row in get_reference_rows(folder, "request_verdicts")
        if row["queued_at"] >= TRAIN_BEFORE
    ]
    rows = collect_sorted_tuples(jobs.learn_request_refusal(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (row["request_id"], row["refused"]) for row in holdout
    )
    assert all(0 <= risk <= 1 for _, _, risk in rows)
    rejected_risks, accepted_risks = (
        np.array([risk for _, label, risk in rows if label is target])
        for target in (True, False)
    )
    roc_auc = (np.sign(rejected_risks[:, None] - accepted_risks).mean() + 1) / 2
    assert roc_auc >= 0.7


def test_single_class_training_data_gives_constant_risk(spark):
    requests = table(spark, "catalog_requests", [request(1, "{}"), request(9, None)])
    risks = predict_rejection_risk(
        requests, table(spark, "delivery_log", [attempt(1, 1, 200)]), at(minutes=5)
    )
    assert collect_sorted_tuples(risks) == [(9, None, 1 / 3)]


def test_clusters_are_compact_converged_and_deterministic(spark, folder):
    plans = sorted(
        get_reference_rows(folder, "current_plans"), key=lambda plan: plan["domain"]
    )
    kind_counts = [
        Counter(
            n["kind"] if n["kind"] in SUPPORTED_KINDS else None for n in plan["nodes"]
        )
        for plan in plans
    ]
    features = np.log1p(
        [[counts[kind] for kind in (*SUPPORTED_KINDS, None)] for counts in kind_counts]
    )

    rows = collect_sorted_tuples(jobs.learn_flow_clusters(spark, folder))
    assert [row[:2] for row in rows] == [
        (plan["domain"], len(plan["nodes"])) for plan in plans
    ]
    clusters = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    centroids = {
        cluster: features[clusters == cluster].mean(axis=0) for cluster in clusters
    }
    assert centroids.keys() <= set(range(8))
    assert distances == pytest.approx(
        np.linalg.norm(features - [centroids[c] for c in clusters], axis=1), abs=1e-8
    )
    assert (distances**2).sum() <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    min_squared_distances = np.min(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert min_squared_distances.sum() >= 0.98 * (distances**2).sum()
    assert (
        collect_sorted_tuples(
            cluster_flows(read_current_plans(spark, folder).repartition(5))
        )
        == rows
    )


@pytest.mark.parametrize("kinds", [["Range"] * 3, ["Range", "Range", "LocalRelation"]])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, kinds):
    plans = table(
        spark,
        "plan_captures",
        (make_capture(n, f"d{n}", node(kind)) for n, kind in enumerate(kinds)),
    )
    actual = collect_sorted_tuples(cluster_flows(plans), "cluster", "distance")
    assert [distance for _, distance in actual] == [0, 0, 0]
    assert len(set(actual)) == len(set(kinds))


def test_removed_filter_is_unusual_only_in_stable_flow(spark):
    def make_filtered_plan(day: int) -> list[dict]:
        return node("Filter", make_scan("t"), condition=f"day = {day}")

    stable_captures = [
        make_capture(n, "steady", make_filtered_plan(n) if n < 99 else make_scan("t"))
        for n in range(100)
    ]
    volatile_captures = [
        make_capture(
            100 + n, "restless", make_scan("t") if n % 2 else make_filtered_plan(0)
        )
        for n in range(20)
    ]
    changes = detect_unusual_changes(
        table(spark, "plan_captures", stable_captures + volatile_captures)
    )
    assert changes.count() == 99 + 19
    assert collect_sorted_tuples(
        changes.filter("unusual"), "capture_id", "changes"
    ) == [(99, "filter_removed")]

import random

import pytest

from planloom.definitions import definition
from planloom.flows import jobs, similarity
from planloom.flows.similarity import find_similar_flows
from planloom.flows.structure import assign_rebuild_waves
from planloom.flows.tables import extract_flow_tables
from tests.support import (
    assert_tables_equal,
    make_capture,
    get_reference_rows,
    node,
    run_duckdb_query,
    make_scan,
    table,
    collect_sorted_tuples,
    write_tables,
)


def extract_plan_features(plan: dict) -> set[str]:
    expressions = [
        text
        for n in plan["nodes"]
        if n["kind"] == "Project"
        for text in n["columns"] or []
    ]
    expressions += [n["condition"] for n in plan["nodes"] if n["kind"] == "Filter"]
    return {*expressions, *(n.get("source") for n in plan["nodes"])} - {None}


def assert_all_similar_pairs_found(result_df, plans: list[dict]) -> None:
    feature_sets = {
        plan["domain"]: features
        for plan in plans
        if len(features := extract_plan_features(plan)) >= 5
    }
    expected = {
        (a, b): len(feature_sets[a] & feature_sets[b])
        / len(feature_sets[a] | feature_sets[b])
        for a in feature_sets
        for b in feature_sets
        if a != b
        and 5 * len(feature_sets[a] & feature_sets[b])
        >= 4 * len(feature_sets[a] | feature_sets[b])
    }
    rows = collect_sorted_tuples(result_df)
    assert [domain for domain, _, _ in rows] == sorted({a for a, _ in expected}) != []
    assert all(expected[a, b] == jaccard for a, b, jaccard in rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write many small random flow graphs with frequent shared targets, cycles and self-loops."""
    rng = random.Random(11)
    captures = []
    source_tables = []
    for graph_id in range(60):
        names = [f"{graph_id}.{i}" for i in range(rng.randint(2, 14))]
        source_tables += [
            {"source_name": name, "restricted": rng.random() < 0.6}
            for name in names[:3]
        ]
        for _ in range(rng.randint(1, 10)):
            plan = node(
                "Union",
                *(make_scan(name) for name in rng.choices(names, k=rng.randint(1, 2))),
            )
            captures.append(
                make_capture(
                    len(captures),
                    f"{rng.random():.9f}",
                    plan,
                    rng.choice([None, *names]),
                )
            )
    owners = [
        {"domain": row["domain"], "team": rng.choice([None, *"abcd"])}
        for row in captures[::2]
    ]
    tables = {
        "plan_captures": captures,
        "source_tables": source_tables,
        "flow_owners": owners,
    }
    return write_tables(tmp_path_factory.mktemp("tangles"), tables)


@pytest.mark.parametrize(
    "job",
    [
        jobs.flow_upstream,
        jobs.source_impact,
        jobs.restricted_data_spread,
        jobs.flow_components,
        jobs.flow_cycles,
        jobs.flow_rebuild_waves,
    ],
)
def test_jobs_match_reference_sql_on_random_graphs(spark, folder, job):
    assert_tables_equal(
        job(spark, folder).toArrow(), run_duckdb_query(folder, definition(job.__name__))
    )


def test_criticality_equals_pagerank_over_all_pairs(spark, folder):
    producers = {
        plan["domain"]: [] for plan in get_reference_rows(folder, "scan_plans")
    }
    for link in get_reference_rows(folder, "flow_links"):
        if link["producer"] != link["consumer"]:
            producers[link["consumer"]].append(link["producer"])
    scores = dict.fromkeys(producers, 1 / len(producers))
    for _ in range(20):
        contributions = dict.fromkeys(producers, 0.0)
        for domain, score in scores.items():
            for target in producers[domain] or producers:
                contributions[target] += score / len(producers[domain] or producers)
        scores = {
            domain: 0.15 / len(producers) + 0.85 * total
            for domain, total in contributions.items()
        }
    assert dict(
        collect_sorted_tuples(jobs.flow_criticality(spark, folder))
    ) == pytest.approx(scores, rel=1e-10)


def test_rebuild_waves_handle_flows_that_read_their_own_target(spark):
    flows = {
        "loader": ("raw", "t"),
        "compactor": ("t", "t"),
        "report": ("t", None),
        "loner": ("u", "u"),
        "rival 1": ("v", "v"),
        "rival 2": ("v", "v"),
        "victim": ("v", None),
    }
    plans = table(
        spark,
        "plan_captures",
        (
            make_capture(0, name, make_scan(src), dst)
            for name, (src, dst) in flows.items()
        ),
    )
    assert collect_sorted_tuples(assign_rebuild_waves(extract_flow_tables(plans))) == [
        ("compactor", 1, 1),
        ("loader", 0, 0),
        ("loner", 0, 0),
        ("report", 2, 2),
        ("rival 1", 1, None),
        ("rival 2", 1, None),
        ("victim", 2, None),
    ]


def test_finds_near_duplicates_in_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_all_similar_pairs_found(
        jobs.approx_similar_flows(spark, str(data_dir)),
        get_reference_rows(data_dir, "current_plans"),
    )


def test_finds_near_duplicates_in_dense_clusters(spark):
    rng = random.Random(7)
    column_lists = [
        rng.sample("abcdefghijklmnopqr", rng.randint(3, 12)) for _ in range(300)
    ]
    column_lists += [[*"ABCDEFGH", f"own{i}"] for i in range(150)] + [[*"VWXYZ"]] * 50
    column_lists += [[*"KLMN", f"own{i}x"] for i in range(50)]
    plans = [
        make_capture(n, f"d{n}", node("Project", make_scan(), columns=names))
        for n, names in enumerate(column_lists)
    ]
    assert_all_similar_pairs_found(
        find_similar_flows(table(spark, "plan_captures", plans)), plans
    )


def make_flows_df(spark, count: int, columns_expr: str):
    node_expr = f"struct('Project' AS kind, {columns_expr} AS columns, '' AS condition, string(NULL) AS source)"
    return spark.range(count).selectExpr(
        "string(id) AS domain", f"array({node_expr}) AS nodes"
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs with different profiles each search stage verifies."""
    counts, original_verify = [], similarity._verified

    def count_and_verify(candidates, *args):
        counts.append(candidates.filter("profile <> other_profile").count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    return counts


def test_large_clusters_are_matched_in_first_stage(spark, compared):
    # Each flow has its cluster's columns plus one shared with each of its two neighbours, so none are deduplicated.
    columns_expr = "transform(sequence(1, 20), n -> concat(id div 5000, ':', n)) || array(string(id), string(id + 1))"
    assert (
        find_similar_flows(make_flows_df(spark, 15_000, columns_expr)).count() == 15_000
    )
    assert compared[0] <= similarity.BANDS * 15_000 and compared[1] == 0


def test_small_shared_column_pool_yields_few_candidate_pairs(spark, compared):
    sampled_columns_expr = "slice(sort_array(transform(sequence(1, 60), n -> struct(hash(id, n), string(n) AS c))), 1, 10).c"
    find_similar_flows(make_flows_df(spark, 8000, sampled_columns_expr))
    assert sum(compared) < 4 * 8000

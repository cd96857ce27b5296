import random
from collections import defaultdict
from itertools import groupby, pairwise

import pytest

from planloom.operators.components import connected_components, cyclic_components
from planloom.operators.paths import closure, distances, waves
from planloom.sources.tables import create_inline_table
from planloom.storage.scratch import Scratch
from tests.support import collect_sorted_tuples


def make_chain(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{i}" for i in range(length + 1)))


def make_disjoint_graphs() -> list[tuple[str, str]]:
    """Return the edges of disjoint graphs: sparse and dense random graphs, a ring, and a chain with small cycles."""
    rng = random.Random(5)
    edges = [*make_chain("ring", 10), ("ring10", "ring0"), *make_chain("row", 11)]
    edges += [(f"row{i + 1}", f"row{i}") for i in range(0, 12, 3)]
    for graph_id in range(60):
        vertices = [f"{graph_id}:{i}" for i in range(rng.randint(1, 12))]
        edges += [
            (rng.choice(vertices), rng.choice(vertices))
            for _ in range(rng.randint(1, 20))
        ]
    return edges


def reference_hop_counts(edges: list[tuple[str, str]]) -> dict[tuple[str, str], int]:
    successors, hops = defaultdict(set), {}
    for src, dst in edges:
        successors[src].add(dst)
    for start in list(successors):
        frontier, depth = {start}, 0
        while frontier:
            depth += 1
            frontier = {
                dst
                for src in frontier
                for dst in successors[src]
                if (start, dst) not in hops
            }
            hops |= {(start, dst): depth for dst in frontier}
    return hops


def groups(labels) -> set[frozenset[str]]:
    vertices_by_label = defaultdict(set)
    rows = collect_sorted_tuples(labels, "vertex", "label")
    assert len(rows) == len(dict(rows))
    for vertex, label in rows:
        vertices_by_label[label].add(vertex)
    return set(map(frozenset, vertices_by_label.values()))


EDGES = make_disjoint_graphs()
HOPS = reference_hop_counts(EDGES)


@pytest.fixture
def graph(spark):
    return lambda edges: create_inline_table(spark, edges, "src string, dst string")


@pytest.fixture
def tables_written(monkeypatch):
    saved_dfs, original_save = [], Scratch.save
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda scratch, df: saved_dfs.append(df) or original_save(scratch, df),
    )
    return saved_dfs


def test_closure(graph):
    assert collect_sorted_tuples(closure(graph(EDGES))) == sorted(
        (*pair, hops) for pair, hops in HOPS.items()
    )


@pytest.mark.parametrize("origins", [1, 2, None])
def test_distances(spark, graph, origins):
    seeds = sorted({src for src, _ in EDGES})[::2] + ["alone"]
    paths = [(seed, 0, seed) for seed in seeds]
    paths += [
        (dst, hops, src)
        for (src, dst), hops in HOPS.items()
        if src in seeds and src != dst
    ]
    expected = [
        path
        for _, vertex_paths in groupby(sorted(paths), lambda path: path[0])
        for path in list(vertex_paths)[:origins]
    ]
    seeds_df = create_inline_table(
        spark, [(seed, seed) for seed in seeds], "vertex string, origin string"
    )
    assert (
        collect_sorted_tuples(
            distances(graph(EDGES), seeds_df, origins), "vertex", "distance", "origin"
        )
        == expected
    )


def test_waves(graph):
    def compute_expected_wave(vertex: str) -> int | None:
        if any((src, src) in HOPS for src, dst in HOPS if dst == vertex):
            return None
        return max(
            (compute_expected_wave(src) + 1 for src, dst in EDGES if dst == vertex),
            default=0,
        )

    assert dict(collect_sorted_tuples(waves(graph(EDGES)))) == {
        dst: compute_expected_wave(dst) for _, dst in EDGES
    }


def test_connected_components(graph):
    undirected_hops = reference_hop_counts(EDGES + [(dst, src) for src, dst in EDGES])
    expected = {
        frozenset(dst for src, dst in undirected_hops if src == vertex)
        for vertex, _ in EDGES
    }
    assert groups(connected_components(graph(EDGES))) == expected


@pytest.mark.parametrize("landmarks", [1, 16])
def test_cyclic_components(graph, landmarks):
    mutually_reachable = [(src, dst) for src, dst in HOPS if (dst, src) in HOPS]
    expected = {
        frozenset(dst for src, dst in mutually_reachable if src == vertex)
        for vertex, _ in mutually_reachable
    }
    assert groups(cyclic_components(graph(EDGES), landmarks)) == expected


def test_long_chains_converge_in_few_iterations(spark, graph, tables_written):
    edges = graph(make_chain("v", 3000))
    seeds_df = create_inline_table(
        spark, [("v0", "v0")], "vertex string, origin string"
    )
    expected = {f"v{i}": i for i in range(1, 3001)}
    assert dict(
        collect_sorted_tuples(distances(edges, seeds_df), "vertex", "distance")
    ) == expected | {"v0": 0}
    assert dict(collect_sorted_tuples(waves(edges))) == expected
    assert len(tables_written) <= 2 * 15


def test_star_graph_is_contracted_in_one_iteration(graph, tables_written):
    assert (
        len(
            groups(
                connected_components(graph([("hub", f"leaf{i}") for i in range(1000)]))
            )
        )
        == 1
    )
    assert len(tables_written) == 3


def test_closure_uses_path_doubling_on_chains(graph, tables_written):
    assert closure(graph(make_chain("v", 200))).selectExpr(
        "count(*)", "max(hops)"
    ).first() == (200 * 201 // 2, 200)
    assert len(tables_written) <= 10


def test_converged_vertices_are_excluded_from_later_iterations(spark, monkeypatch):
    row_counts, original_replace = [], Scratch.replace

    def replace_and_count(scratch, df):
        row_counts.append((stored_df := original_replace(scratch, df)).count())
        return stored_df

    monkeypatch.setattr(Scratch, "replace", replace_and_count)
    leaf_edges = [("v0", f"leaf{n}") for n in range(2000)]
    chain_edges = [(f"v{n}", f"v{n + 1}") for n in range(12)]
    edges = create_inline_table(
        spark, leaf_edges + chain_edges, "src string, dst string"
    )
    result_df = distances(
        edges,
        create_inline_table(spark, [("v0", "start")], "vertex string, origin string"),
        origins=None,
    )
    expected = [(leaf, 1) for _, leaf in leaf_edges] + [(f"v{n}", n) for n in range(13)]
    assert collect_sorted_tuples(result_df, "vertex", "distance") == sorted(expected)
    assert len(row_counts) > 3 and max(row_counts[2:]) < 50

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from planloom.columns import jobs
from planloom.columns.lineage import count_join_key_pairs
from planloom.columns.origins import find_passthrough_columns
from planloom.columns.register import count_column_usage
from planloom.columns.resolved import direct_origins
from planloom.session import run_concurrently
from planloom.sources.live import capture_resolved_plan
from tests.awkward import EdgeCaseGenerator
from tests.support import (
    make_capture,
    node,
    run_duckdb_query,
    make_scan,
    table,
    collect_sorted_tuples,
    write_tables,
)


def test_traces_passthrough_columns_through_union_by_position_or_name(spark):
    def make_plan(by_name: bool | None) -> list[dict]:
        union = node(
            "Union",
            make_scan("t", "a", "b"),
            node("Filter", make_scan("u", "b", "a")),
            by_name=by_name,
        )
        return node("Project", union, columns=["a AS x", "upper(b) AS y"])

    plans = table(
        spark,
        "plan_captures",
        [
            make_capture(1, "name", make_plan(True)),
            make_capture(2, "position", make_plan(None)),
        ],
    )
    assert collect_sorted_tuples(
        find_passthrough_columns(plans),
        "domain",
        "output_name",
        "source",
        "origin_column",
    ) == [
        ("name", "x", "t", "a"),
        ("name", "x", "u", "a"),
        ("position", "x", "t", "a"),
        ("position", "x", "u", "b"),
    ]


def test_passthrough_tracing_scales_to_wide_plans(spark):
    names = [f"c{i}" for i in range(30_000)]
    plan = node(
        "Project",
        node("Filter", node("Project", make_scan("t", *names), columns=names[::-1])),
        columns=names,
    )
    result_df = find_passthrough_columns(
        table(spark, "plan_captures", [make_capture(1, "wide", plan)])
    )
    assert result_df.filter(
        "output_name = origin_column AND output_name = 'c' || output_idx"
    ).count() == len(names)


def test_column_usage_counts_only_references_in_scan_ancestors(spark):
    plan = node(
        "Union",
        node("Filter", make_scan("t", "a", "b"), condition="a = 'b'"),
        make_scan("u", "a"),
    )
    sources_df = table(
        spark,
        "source_tables",
        ({"source_name": name, "column_names": ["a", "b"]} for name in "tu"),
    )
    usage_df = count_column_usage(
        table(spark, "plan_captures", [make_capture(1, "d", plan)]), sources_df
    )
    assert collect_sorted_tuples(usage_df) == [
        ("t", "a", 1, 1, 0),
        ("t", "b", 1, 0, 0),
        ("u", "a", 1, 0, 0),
        ("u", "b", 0, 0, 0),
    ]


def test_traces_aggregates_joins_and_functions_in_live_plans(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    a, b = (
        spark.read.schema("k int, v int, d date, year int")
        .parquet(f"{tmp_path}/{n}")
        .alias(n)
        for n in "ab"
    )
    queries = {
        "grouped": a.groupBy("k").agg(F.sum("v").alias("total")),
        "joined": a.join(b, F.expr("a.k = b.year AND a.v < b.v")).select("a.v"),
        "made": a.select(F.year("d").alias("y"), F.lit(1).alias("one")).union(
            b.select("year", "k")
        ),
        "mapped": a.mapInArrow(lambda batches: batches, "k int"),
    }
    rows = (
        capture_resolved_plan(df, name).first().asDict(recursive=True)
        for name, df in queries.items()
    )
    plans = table(spark, "resolved_plans", rows)
    origins_df = direct_origins(plans).withColumn(
        "origin_table", F.expr("right(origin_table, 1)")
    )
    assert collect_sorted_tuples(origins_df.drop("target", "output_idx")) == [
        ("grouped", "k", "a", "k", "exact", False),
        ("grouped", "total", "a", "v", "exact", True),
        ("joined", "v", "a", "v", "exact", False),
        ("made", "one", None, None, "constant", True),
        ("made", "one", "b", "k", "exact", False),
        ("made", "y", "a", "d", "exact", True),
        ("made", "y", "b", "year", "exact", False),
        ("mapped", "k", None, None, "opaque", False),
    ]
    assert collect_sorted_tuples(count_join_key_pairs(plans)) == [
        (f"file:{tmp_path}/a", "k", f"file:{tmp_path}/b", "year", 1, 1)
    ]


class Plan:
    """Reference lineage tracer that walks a resolved plan path by path. Columns are ``(node, output)`` pairs."""

    def __init__(self, row: dict):
        self.domain = row["domain"]
        self.target = row["target"]
        self.nodes = row["nodes"]
        stack = []
        for op in reversed(self.nodes):
            op["outputs"] = [
                output or defaultdict(lambda: None) for output in op["outputs"] or []
            ]
            children = [stack.pop() for _ in range(op["num_children"])]
            op["inputs"] = [
                (child, output) for child in children for output in child["outputs"]
            ]
            stack.append(op)
        self.outputs = [(self.nodes[0], output) for output in self.nodes[0]["outputs"]]

    @staticmethod
    def inputs(op: dict, positions: list | None) -> list[tuple]:
        return [
            op["inputs"][index]
            for index in positions or []
            if index in range(len(op["inputs"]))
        ]

    def ends(self, columns: list[tuple], cautious: bool = False) -> set[tuple]:
        """Trace ``columns`` to their origins, returned as ``(table, column, resolution, computed)`` tuples."""
        origins = set()
        visited = set()
        stack = [(*column, False) for column in columns]
        while stack:
            op, output, computed = stack.pop()
            computed |= output["expression"] is not None
            if (id(output), computed) in visited:
                continue
            visited.add((id(output), computed))
            input_columns, origin = self.inputs(op, output["refs"]), (
                op["source"],
                output["name"],
            )
            if op["kind"] == "LogicalRelation":
                origins.add(
                    (None, None, "opaque", computed)
                    if None in origin
                    else (*origin, "exact", computed)
                )
                continue
            if output["refs"] is None or len(input_columns) < len(output["refs"]):
                origins.add((None, None, "opaque", computed))
                input_columns = op["inputs"] if cautious else input_columns
            elif not input_columns:
                origins.add((None, None, "constant", computed))
            stack += [(*column, computed) for column in input_columns]
        return origins

    def needs(self, columns: list[tuple]) -> set[tuple]:
        return {
            origin[:2]
            for origin in self.ends(columns, cautious=True)
            if origin[2] == "exact"
        }


def get_latest_plans(rows: list[dict]) -> list[Plan]:
    def is_valid_tree(nodes: list | None) -> bool:
        open_slots = 1
        for op in nodes or []:
            if (
                not open_slots
                or not op
                or op["kind"] is None
                or op["num_children"] not in range(len(nodes))
            ):
                return False
            open_slots += op["num_children"] - 1
        return not open_slots

    valid_rows = (
        row for row in rows if row["domain"] is not None and is_valid_tree(row["nodes"])
    )
    latest = {
        row["domain"]: row
        for row in sorted(
            valid_rows, key=lambda row: (row["captured_at"], row["capture_id"])
        )
    }
    return list(map(Plan, latest.values()))


def writers(plans: list[Plan]) -> dict[tuple, list]:
    producers = defaultdict(list)
    for plan in plans:
        for column in plan.outputs:
            if None not in (key := (plan.target, column[1]["name"])):
                producers[key].append((plan, column))
    return dict(producers)


def plain_lineage(plans: list[Plan]) -> list[tuple]:
    upstream = {
        key: [origin for p, c in columns for origin in p.ends([c])]
        for key, columns in writers(plans).items()
    }
    paths_by_key = defaultdict(list)
    for plan in plans:
        for index, column in enumerate(plan.outputs):
            frontier = plan.ends([column])
            visited = set()
            hops = 1
            while frontier := frontier - visited:
                visited |= frontier
                next_frontier = set()
                for *origin, resolution, computed in frontier:
                    sources = (
                        upstream.get(tuple(origin), []) if resolution == "exact" else []
                    )
                    if hops == 1 or not sources:
                        key = (
                            plan.domain,
                            index,
                            column[1]["name"],
                            *origin,
                            resolution,
                            not sources,
                        )
                        paths_by_key[key].append((hops, computed))
                    next_frontier |= {
                        (
                            *(s[:2] if s[2] == "exact" else origin),
                            s[2],
                            computed or s[3],
                        )
                        for s in sources
                    }
                frontier, hops = next_frontier, hops + 1
    return [(*key, *map(min, zip(*paths))) for key, paths in paths_by_key.items()]


def plain_liveness(plans: list[Plan]) -> list[tuple]:
    producers = writers(plans)
    consumers = defaultdict(set)
    for plan in plans:
        for op in plan.nodes:
            if op["kind"] == "LogicalRelation" and op["source"] is not None:
                consumers[op["source"]].add(plan.domain)
    upstream_plans = [plan for plan in plans if consumers[plan.target] - {plan.domain}]

    def get_upstream_closure(seeds: list[set]) -> set:
        visited, frontier = set(), set().union(*seeds)
        while frontier := frontier - visited:
            visited |= frontier
            frontier = {
                dep
                for key in frontier
                for plan, column in producers.get(key, [])
                for dep in plan.needs([column])
            }
        return visited

    control_deps = get_upstream_closure(
        [
            p.needs([c for op in p.nodes for c in p.inputs(op, op["uses"])])
            for p in plans
        ]
    )
    data_deps = get_upstream_closure(
        [plan.needs(plan.outputs) for plan in plans if plan not in upstream_plans]
    )
    states = dict.fromkeys(control_deps, "steering") | dict.fromkeys(
        data_deps, "carried"
    )
    return [
        (
            plan.domain,
            index,
            output["name"],
            plan.target,
            states.get((plan.target, output["name"]), "dead"),
        )
        for plan in upstream_plans
        for index, (_, output) in enumerate(plan.outputs)
    ]


def plain_join_pairs(plans: list[Plan]) -> list[tuple]:
    joins = defaultdict(set)
    for plan in plans:
        for pos, op in enumerate(plan.nodes):
            for join_key in filter(
                None, op["kind"] == "Join" and op["join_keys"] or []
            ):
                sides = (
                    plan.ends(plan.inputs(op, [index])) for index in join_key.values()
                )
                left, right = (
                    [origin[:2] for origin in side if origin[2:] == ("exact", False)]
                    for side in sides
                )
                for a in left:
                    for b in right:
                        joins[*min(a, b), *max(a, b)].add((plan.domain, pos))
    return [
        (*pair, len(join_nodes), len({domain for domain, _ in join_nodes}))
        for pair, join_nodes in joins.items()
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_resolved_plan_jobs_match_reference_implementations(
    spark, data_root, tmp_path, data
):
    data_dir = (
        str(data_root / "sf0.01")
        if data == "sample"
        else write_tables(tmp_path, EdgeCaseGenerator(seed=2).tables())
    )
    plans = get_latest_plans(
        run_duckdb_query(data_dir, "FROM resolved_plans").to_pylist()
    )
    reference_by_job = {
        jobs.column_lineage_full: plain_lineage,
        jobs.column_liveness: plain_liveness,
        jobs.column_join_pairs: plain_join_pairs,
    }
    results = run_concurrently(
        spark,
        *(lambda job=job: job(spark, data_dir).collect() for job in reference_by_job),
    )
    for rows, reference in zip(results, reference_by_job.values()):
        actual = Counter(map(tuple, rows))
        expected = Counter(reference(plans))
        assert expected and (
            list(actual - expected)[:3],
            list(expected - actual)[:3],
        ) == ([], []), reference.__name__
    assert {row[:2] for row in results[0]} == {
        (p.domain, index) for p in plans for index in range(len(p.outputs))
    }

from planloom.catalog import jobs
from planloom.lineage.export import build_plan_requests
from planloom.storage.tables import open_table
from tests.support import (
    make_capture,
    make_entity_body,
    node,
    pointer,
    request,
    table,
    collect_sorted_tuples,
    write_tables,
)

OUTPUT = "lin_spark_data_output@d"
INPUT = "lin_spark_data_input@d"


def process(outputs: list[str], *inputs: str) -> str:
    attributes = {
        "outputs": list(map(pointer, outputs)),
        "inputs": [{}, *map(pointer, inputs)],
    }
    return make_entity_body("any", "lin_spark_union_type", **attributes)


def test_recovers_exported_plans_and_quarantines_invalid_runs(spark, tmp_path):
    leaves = node("LogicalRelation", columns=["a", None]), node(
        "LocalRelation", columns=[]
    )
    plan = node(
        "Project",
        node("Union", *leaves, by_name=True, allow_missing=False),
        columns=['"a" AS b'],
    )
    for level in range(1200):
        plan = node("Filter", plan, condition=f"b > {level}")
    exported_bodies = [
        row.body
        for row in build_plan_requests(
            table(spark, "plan_captures", [make_capture(1, "d", plan)])
        ).collect()
    ]
    runs = {
        None: exported_bodies * 2,
        "no_processes": [make_entity_body("a dataset"), "{"],
        "unwritten_input": [process([OUTPUT], "x")],
        "ambiguous_input": [
            process([OUTPUT], "x"),
            process(["x"]),
            process(["x"], INPUT),
        ],
        "no_output": [process(["y"], "x"), process(["x", "x"])],
        "not_a_tree read twice": [process([OUTPUT], "x", "x"), process(["x"])],
        "not_a_tree two roots": [process([OUTPUT]), process(["x"])],
        "not_a_tree ring": [
            process([OUTPUT]),
            process(["x"], "y"),
            process(["y"], "x"),
        ],
    }
    bodies = [
        (run_id, body) for run_id, run in enumerate(runs.values()) for body in run
    ]
    requests = [
        request(request_id, body, run_id=run_id)
        for request_id, (run_id, body) in enumerate(bodies)
    ]
    session = spark.newSession()
    session.conf.set("spark.planloom.tables.dir", str(tmp_path))

    result_df = jobs.catalog_recover_plans(
        session, write_tables(tmp_path, {"catalog_requests": requests})
    )
    expected_shape = (
        "Filter:1," * 1200 + "Project:1,Union:2,LogicalRelation:0,LocalRelation:0"
    )
    expected_failures = [
        (run_id, count, False, None)
        for run_id, count in enumerate([0, 1, 3, 2, 2, 2, 3], start=1)
    ]
    assert collect_sorted_tuples(result_df) == [
        (0, 1204, True, expected_shape),
        *expected_failures,
    ]
    (recovered_plan,) = open_table(spark, f"{tmp_path}/recovered/plans").collect()
    assert [
        {k: v for k, v in plan_node.asDict().items() if v is not None}
        for plan_node in recovered_plan.nodes
    ] == plan
    reasons = collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/recovered/quarantine"), "run_id", "reason"
    )
    assert reasons == [
        (run_id, name.split()[0]) for run_id, name in enumerate(runs) if name
    ]

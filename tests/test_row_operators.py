import random

import pytest
from pyspark.sql import functions as F

from planloom.operators.rows import get_latest_by_key, skew_join
from planloom.operators.timeline import RunningAggregate, asof_join, with_running
from planloom.sources.tables import create_inline_table
from tests.support import at, collect_sorted_tuples

EVENT_SCHEMA = "key string, time timestamp_ntz, id int"


def generate_skewed_events(seed: int, count: int) -> list[tuple]:
    """Generate events skewed toward one key, with many duplicate timestamps."""
    rng = random.Random(seed)
    return [
        (rng.choice("aaabc"), at(days=8, minutes=20 * rng.randrange(25)), n)
        for n in range(count)
    ]


@pytest.fixture
def sliced(spark):
    """Return a session with AQE partition coalescing disabled, so small inputs still span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_get_latest_by_key_returns_entire_latest_row(spark):
    df = create_inline_table(
        spark,
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
        "key string, n int, v string",
    )
    assert collect_sorted_tuples(get_latest_by_key(df, ["key"], ["n"])) == [
        (None, 1, "x"),
        ("a", 2, None),
    ]


def test_running_aggregates_match_native_window_functions(sliced):
    events_df = create_inline_table(
        sliced, generate_skewed_events(1, 200), EVENT_SCHEMA
    )
    aggregates = {
        "top": RunningAggregate("max", "id"),
        "low": RunningAggregate("min", "id", "later"),
        "total": RunningAggregate("sum", "id"),
    }
    window = "PARTITION BY key ORDER BY time, id ROWS BETWEEN"
    expected_df = events_df.selectExpr(
        "*",
        f"max(id) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"min(id) OVER ({window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
        f"nvl(sum(id) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
    )
    assert collect_sorted_tuples(
        with_running(events_df, ["key"], ["time", "id"], aggregates)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("match", ["last_before", "first_from"])
def test_asof_join(sliced, match):
    probes = generate_skewed_events(2, 150)
    history = generate_skewed_events(3, 25)

    def find_expected_match(key, time):
        candidates = sorted(
            (event_time, event_id)
            for event_key, event_time, event_id in history
            if event_key == key
        )
        if match == "last_before":
            return next(
                (
                    event_id
                    for event_time, event_id in reversed(candidates)
                    if event_time < time
                ),
                None,
            )
        return next(
            (event_id for event_time, event_id in candidates if event_time >= time),
            None,
        )

    input_dfs = (
        create_inline_table(sliced, rows, EVENT_SCHEMA) for rows in (probes, history)
    )
    joined_df = asof_join(*input_dfs, ["key"], "time", ["time", "id"], match)
    assert dict(collect_sorted_tuples(joined_df, "id", "event.id")) == {
        probe_id: find_expected_match(key, time) for key, time, probe_id in probes
    }


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = (
        skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    assert len(joined_df.collect()) == 10_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

"""Window aggregates and as-of joins for keys whose history is too large for a single task.

Rows are range-partitioned by key and sort order into *slices* of roughly equal size, and windows run within each
slice. Only keys that span a boundary need data from other slices, which they get from per-slice partial aggregates.
No group is larger than a slice, regardless of key skew or how tightly timestamps are clustered.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.storage.scratch import saved

_COMBINE_TEMPLATES = {
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over a key's strictly preceding or following rows."""

    function: Literal["max", "min", "sum"]
    value: str
    over: Literal["earlier", "later"] = "earlier"

    def window(
        self, value: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> str:
        direction = "ASC" if self.over == "earlier" else "DESC"
        return (
            f"{self.function}({value}) OVER (PARTITION BY {', '.join(partition_cols)} "
            f"ORDER BY {', '.join(f'{name} {direction}' for name in order)} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    """Add one running aggregate column per measure. ``keys`` must be non-null."""
    hash_and_keys = ["_hash", *keys]
    partitioned = rows.withColumn("_hash", F.xxhash64(*keys)).repartitionByRange(
        *hash_and_keys, *order
    )
    sliced = saved(partitioned.withColumn("_slice", F.spark_partition_id()), "slices")

    # A key that spans a boundary is the last key of some slice, so only one hash per slice needs to be broadcast.
    boundary_keys = sliced.groupBy("_slice").agg(F.max("_hash").alias("_hash"))
    slice_keys = [*hash_and_keys, "_slice"]
    cross_slice_aggs = (
        sliced.join(F.broadcast(boundary_keys), "_hash", "left_semi")
        .groupBy(*slice_keys)
        .agg(
            *(
                F.expr(f"{m.function}({m.value}) AS _{name}")
                for name, m in measures.items()
            )
        )
        .selectExpr(
            *slice_keys,
            *(
                f"{m.window(f'_{n}', keys, ['_slice'])} AS _{n}"
                for n, m in measures.items()
            ),
        )
    )
    combined_exprs = (
        f"{_COMBINE_TEMPLATES[m.function].format(f'_{name}', m.window(m.value, slice_keys, order))} AS {name}"
        for name, m in measures.items()
    )
    return sliced.join(cross_slice_aggs, slice_keys, "left").selectExpr(
        *rows.columns, *combined_exprs
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``order`` and ``value_cols`` from the key's preceding row, or null if none."""
    previous = RunningAggregate("max", f"struct({', '.join([*order, *value_cols])})")
    return with_running(rows, keys, order, {"previous": previous})


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_order: Sequence[str],
    match: Literal["last_before", "first_from"],
) -> DataFrame:
    """Add ``event`` to each probe row: a struct of the nearest event with the same key, or null if there is none.

    ``last_before`` matches the last event strictly before the probe time; ``first_from`` matches the first event
    at or after it. ``event_order`` lists the event time column, followed by any tie-breakers.
    """
    fields = [
        *event_order,
        *(name for name in events.columns if name not in (*keys, *event_order)),
    ]
    timeline = probes.selectExpr(
        "*", f"{probe_time} AS _time", "false AS _is_event"
    ).unionByName(
        events.selectExpr(
            *keys,
            f"{event_order[0]} AS _time",
            "true AS _is_event",
            f"struct({', '.join(fields)}) AS _own",
        ),
        allowMissingColumns=True,
    )
    nearest = (
        RunningAggregate("max", "_own")
        if match == "last_before"
        else RunningAggregate("min", "_own", over="later")
    )
    matched = with_running(
        timeline.selectExpr("*", "hash(*) AS _tie"),
        keys,
        ["_time", "_is_event", "_tie"],
        {"event": nearest},
    )
    return matched.filter("NOT _is_event").select(*probes.columns, "event")

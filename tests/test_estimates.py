from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from planloom.catalog.jobs import approx_catalog_growth
from planloom.delivery.jobs import approx_latency_percentiles
from tests.awkward import EdgeCaseGenerator
from tests.support import get_reference_rows, collect_sorted_tuples, write_tables


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, data_root, tmp_path):
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else write_tables(tmp_path, EdgeCaseGenerator(3).tables())
    )


def test_catalog_growth_is_within_five_percent(spark, folder):
    names_by_day = defaultdict(list)
    seen_names = set()
    for post in get_reference_rows(folder, "entity_posts"):
        names_by_day[post["queued_at"].date()].append(post["qualified_name"])
    rows = collect_sorted_tuples(approx_catalog_growth(spark, folder))
    assert [row[0] for row in rows] == sorted(names_by_day)
    for day, posts, entities, entities_to_date in rows:
        seen_names |= set(names_by_day[day])
        assert posts == len(names_by_day[day])
        assert (entities, entities_to_date) == pytest.approx(
            (len(set(names_by_day[day])), len(seen_names)), rel=0.05
        )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = defaultdict(list)
    for attempt in get_reference_rows(folder, "logged_attempts"):
        if attempt["latency_ms"] is not None:
            groups[attempt["sent_at"].date(), attempt["endpoint"]].append(
                attempt["latency_ms"]
            )
    rows = collect_sorted_tuples(approx_latency_percentiles(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for day, endpoint, count, *estimates in rows:
        latencies = sorted(groups[day, endpoint])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )

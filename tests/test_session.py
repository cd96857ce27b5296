import pytest

from planloom.session import run_concurrently


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("caller", "test")
    assert run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("caller")
    ) == [3, "test"]


def test_run_concurrently_raises_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]

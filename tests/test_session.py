from threading import Barrier

import pytest

from musterroll.session import run_concurrently


def test_concurrent_steps_preserve_result_order_and_inherit_scheduler_pool(spark):
    start_barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def run_step(name):
        start_barrier.wait()
        return name, sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        results = run_concurrently(
            spark, [lambda: run_step("one"), lambda: run_step("other")]
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [("one", "nightly"), ("other", "nightly")]


def test_exception_propagates_only_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]

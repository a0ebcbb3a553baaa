import threading
import time
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from foldwright import runtime
from tests.helpers import assert_same_rows, collect_sorted_rows


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first, second = (runtime.new_scratch_path(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get(runtime.CHECKPOINT_DIR))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_with_metrics_returns_rows_and_metrics(spark):
    result_df, metrics = runtime.materialize_with_metrics(
        spark.range(5), n="count(*)", top="max(id)"
    )
    assert metrics == {"n": 5, "top": 4}
    assert collect_sorted_rows(result_df) == [(i,) for i in range(5)]


def test_materialize_with_count_returns_zero_for_empty_shuffle(spark):
    empty_df = spark.range(5).where("id * id < 0").groupBy("id").count()
    assert runtime.materialize_with_count(empty_df)[1] == 0


def test_collecting_metrics_leaves_session_usable_for_spark_ml(spark):
    runtime.materialize_with_count(spark.range(3))
    train_df = spark.range(2).select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


def test_map_concurrently_overlaps_calls_and_preserves_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def square(number: int) -> int:
        barrier.wait()
        return number * number

    assert runtime.map_concurrently(spark, square, [3, 1, 2]) == [9, 1, 4]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize(
    "other", [[(1, 2.001)], [(1, None)], [(1.0, 2.0)], [(1, 2.0)] * 2]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)


def test_release_driver_memory_frees_dataframes_in_unreachable_cycles(spark):
    cycle = [runtime.materialize(spark.range(10))]
    cycle.append(cycle)
    jdf_ref = spark._jvm.java.lang.ref.WeakReference(cycle[0]._jdf)
    runtime.release_driver_memory(spark)
    assert cycle[0].count() == 10
    del cycle
    # Poll because Py4J releases JVM references in a background thread.
    deadline = time.monotonic() + 30
    while not jdf_ref.refersTo(None) and time.monotonic() < deadline:
        runtime.release_driver_memory(spark)
    assert jdf_ref.refersTo(None)

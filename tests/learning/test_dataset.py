import time
from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from foldwright.learning.dataset import TrainingSet
from foldwright.learning.learners import Logistic, NeuralNetwork
from foldwright.learning.task import BINARY, Task
from foldwright.operators.schema import TableSpec
from foldwright.runtime import WeightedSemaphore, map_concurrently
from tests.learning.helpers import LAYOUT


@pytest.mark.training
@pytest.mark.parametrize("copies, expected", [(0.5, 1), (1.5, 1), (2.5, 2)])
def test_memory_budget_limits_concurrent_fits(
    spark, flags, monkeypatch, copies, expected
):
    model = Logistic(iterations=1).fit(flags).model
    active_fits = []
    active_counts = []
    barrier = Barrier(expected)

    def fake_fit(estimator, df):
        active_fits.append(estimator)
        barrier.wait(timeout=60)
        time.sleep(0.3)
        active_counts.append(len(active_fits))
        active_fits.remove(estimator)
        return model.copy()

    monkeypatch.setattr(LogisticRegression, "fit", fake_fit)
    memory_limited_data = replace(
        flags, fit_memory=WeightedSemaphore(int(copies * flags.cached_bytes))
    )
    map_concurrently(spark, Logistic().fit, [memory_limited_data] * 4)
    assert (len(active_counts), max(active_counts)) == (4, expected)


def test_subsets_share_memory_budget_based_on_heap_size(spark, flags):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    subset = flags.where(flags.rows.id < 600)
    assert 0.3 * heap_bytes < flags.fit_memory.total < 0.6 * heap_bytes
    assert subset.fit_memory is flags.fit_memory
    assert 2 * subset.cached_bytes == flags.cached_bytes


@pytest.mark.training
def test_skewed_partitions_are_split_without_changing_network_weights(
    spark, examples, monkeypatch
):
    partition_dfs = [
        examples.where(condition).coalesce(1)
        for condition in ("id < 1100", "id < 0", "id >= 1100")
    ]
    skewed_df = spark.createDataFrame(
        spark.sparkContext.union([df.rdd for df in partition_dfs])
    )
    task = Task.of(BINARY, ["no", "yes"])
    data = TrainingSet.build(skewed_df, TableSpec("flag"), LAYOUT, task, by_id=False)
    original_fit = MultilayerPerceptronClassifier.fit
    max_partition_sizes = []

    def fit_spy(estimator, df):
        sizes = df.groupBy(F.spark_partition_id()).count().collect()
        max_partition_sizes.append(max(size for _, size in sizes))
        return original_fit(estimator, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", fit_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    network = NeuralNetwork((4,), iterations=3)
    expected_weights = network.fit(data).model.weights.toArray()
    monkeypatch.setattr("foldwright.learning.dataset.MIN_PIECE_ROWS", 200)
    assert network.fit(data).model.weights.toArray() == pytest.approx(
        expected_weights, abs=1e-9
    )
    assert max_partition_sizes == [1_100, 256]

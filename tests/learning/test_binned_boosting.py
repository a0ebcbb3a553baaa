"""Tests that boosting on binned rows produces the same models as MLlib."""

from dataclasses import replace
from itertools import islice
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.learning import binned_boosting
from foldwright.learning.binned import Bins
from foldwright.learning.binned_boosting import MIN_BINNED_ROWS
from foldwright.learning.boosting import BoostedTrees
from foldwright.learning.dataset import LABEL, FeatureLayout, TrainingSet
from foldwright.learning.mllib_trees import sample_feature_subsets
from foldwright.learning.predictors import Predictor
from foldwright.learning.task import REGRESSION, Task, infer_task
from foldwright.operators.schema import TableSpec
from foldwright.runtime import map_concurrently
from tests.helpers import collect_sorted_rows

pytestmark = pytest.mark.training

TREES = BoostedTrees(trees=4, max_depth=3, learning_rate=0.3)
SUBSAMPLED_TREES = TREES.with_params(row_share=0.7, feature_share=0.6)
DIGITS = [f"digit_{i}" for i in range(10)]
LAYOUT = FeatureLayout(["x", "constant", "steps", *DIGITS, "noise"])


def training_set(df, target: str, layout: FeatureLayout = LAYOUT) -> TrainingSet:
    return TrainingSet.build(df, TableSpec(target), layout, infer_task(df, target)[0])


def collect_predictions(predictor: Predictor, data: TrainingSet) -> np.ndarray:
    return np.array(
        [
            p
            for _, p in collect_sorted_rows(
                predictor.predict(data.rows, "p").select("id", "p")
            )
        ]
    )


def assert_same_model(
    actual: Predictor, expected: Predictor, data: TrainingSet
) -> None:
    np.testing.assert_allclose(
        collect_predictions(actual, data), collect_predictions(expected, data), 0, 1e-9
    )
    np.testing.assert_allclose(actual.importances(), expected.importances(), 0, 1e-9)
    assert actual.tree_count == expected.tree_count


@pytest.fixture(scope="module")
def mixed(spark):
    """Numeric and binary features, with more rows than MLlib samples to find split thresholds."""
    digit_exprs = [
        f"int(rand({100 * i}) < 0.4) AS {name}" for i, name in enumerate(DIGITS, 1)
    ]
    return (
        spark.range(0, 15_000, 1, 2)
        .selectExpr(
            "*",
            "randn(1) x",
            "1 constant",
            "id % 7 - 3 steps",
            "randn(20) noise",
            *digit_exprs,
        )
        .selectExpr(
            "*", "x * digit_0 + steps / 3 + digit_4 - digit_9 + randn(30) / 2 AS amount"
        )
        .selectExpr(
            "*", "amount > 0 AS flag", "int(amount > -1) + int(amount > 1) AS grade"
        )
        .checkpoint()
    )


@pytest.fixture(scope="module")
def numbers(mixed):
    return training_set(mixed, "amount")


@pytest.fixture
def count_as_long(configure, monkeypatch):
    """Return a function that forces binned training at any row count and disables the MLlib trainer."""

    def force_binned_training() -> None:
        configure(MIN_BINNED_ROWS.key, 0)
        monkeypatch.setattr(binned_boosting, "MIN_TASK_ROWS", 4_000)
        monkeypatch.setattr(binned_boosting, "fit_estimator", None)

    return force_binned_training


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that records calls to a named ``binned_boosting`` function."""

    def spy_on(name: str) -> list:
        spy = Mock(wraps=getattr(binned_boosting, name))
        monkeypatch.setattr(binned_boosting, name, spy)
        return spy.call_args_list

    return spy_on


def test_l1_loss_uses_one_scan_per_depth_two_tree(
    numbers, count_as_long, watch, monkeypatch
):
    data = replace(numbers, task=Task.of(REGRESSION, loss="l1"))
    learner = BoostedTrees(trees=9, max_depth=2, learning_rate=0.25)
    expected = learner.fit(data)
    count_as_long()
    monkeypatch.setattr(binned_boosting, "TREES_PER_STRETCH", 6)
    scan_calls = watch("_scan")
    actual = learner.fit(data)
    assert_same_model(actual, expected, data)
    assert len(scan_calls) == learner.trees + 1
    assert "trees" not in vars(actual.model)
    assert [tree.depth for tree in actual.model.trees] == [2] * learner.trees


def test_l1_early_stopping_matches_mllib(numbers, count_as_long):
    data = replace(numbers, task=Task.of(REGRESSION, loss="l1"))
    train, validation = data.subsets([F.col("id") % 5 > 0, F.col("id") % 5 == 0])
    learner = BoostedTrees(trees=8, max_depth=2, learning_rate=1.0, patience=2)
    expected = learner.fit_until_stop(train, validation.rows)
    count_as_long()
    actual = learner.fit_until_stop(train, validation.rows)
    assert (actual.kept, actual.losses) == (
        expected.kept,
        pytest.approx(expected.losses, abs=1e-9),
    )
    assert_same_model(actual.predictor, expected.predictor, data)


def test_deep_subsampled_trees_match_mllib_across_tree_batches(
    numbers, count_as_long, monkeypatch
):
    learner = SUBSAMPLED_TREES.with_params(
        trees=5, max_depth=6, min_leaf_rows=60, min_gain=0.002
    )
    expected = learner.fit(numbers)
    count_as_long()
    monkeypatch.setattr(binned_boosting, "TREES_PER_STRETCH", 3)
    assert_same_model(learner.fit(numbers), expected, numbers)


@pytest.mark.parametrize("target", ["flag", "grade"])
def test_classifiers_match_mllib_after_save_and_load(
    spark, mixed, count_as_long, tmp_path, target
):
    data = training_set(mixed, target)
    expected = SUBSAMPLED_TREES.fit(data)
    count_as_long()
    SUBSAMPLED_TREES.fit(data).save(spark, str(tmp_path))
    assert_same_model(Predictor.load(spark, str(tmp_path)), expected, data)


def test_fits_reuse_thresholds_for_same_rows_and_seed(
    spark, numbers, count_as_long, watch
):
    data = replace(numbers)
    stump = SUBSAMPLED_TREES.with_params(trees=1, max_depth=1)
    trials = [
        stump,
        stump.with_params(max_depth=2, row_share=0.5),
        stump.with_params(seed=7),
    ]
    expected_models = map_concurrently(spark, lambda trial: trial.fit(data), trials)
    count_as_long()
    threshold_calls = watch("split_thresholds")
    for actual, expected in zip(
        map_concurrently(spark, lambda trial: trial.fit(data), trials), expected_models
    ):
        assert_same_model(actual, expected, data)
    assert len(threshold_calls) == 2
    stump.fit(data.where(F.col("id") % 2 == 0))
    assert len(threshold_calls) == 3


def test_one_vs_rest_reuses_binned_rows_even_with_missing_class(
    mixed, count_as_long, watch
):
    data = training_set(mixed, "grade").where(F.col(LABEL) != 1)
    learner = SUBSAMPLED_TREES.with_params(trees=2, max_depth=2)
    expected = learner.fit(data)
    count_as_long()
    threshold_calls = watch("split_thresholds")
    to_array_calls = watch("vector_to_array")
    assert_same_model(learner.fit(data), expected, data)
    assert (len(threshold_calls), len(to_array_calls)) == (1, 1)
    for binary_data in data.one_versus_rest():
        recomputed = binary_data.where(F.lit(True))
        assert (recomputed.summary, recomputed.contrast) == (binary_data.summary, None)


def test_early_stopping_trials_reuse_thresholds(spark, numbers, count_as_long, watch):
    data = replace(numbers)
    learner = SUBSAMPLED_TREES.with_params(trees=2, max_depth=1, patience=1)
    trials = [learner, learner.with_params(max_depth=2, row_share=0.5)]
    expected_models = map_concurrently(spark, lambda trial: trial.fit(data), trials)
    count_as_long()
    threshold_calls = watch("split_thresholds")
    for actual, expected in zip(
        map_concurrently(spark, lambda trial: trial.fit(data), trials), expected_models
    ):
        assert_same_model(actual, expected, data)
    assert len(threshold_calls) == 1


def test_feature_subsets_match_mllib_with_fewer_jvm_calls_than_nodes(
    spark, monkeypatch
):
    jvm = spark._jvm
    client = spark.sparkContext._gateway._gateway_client
    num_nodes = 400
    with monkeypatch.context() as patch:
        patch.setattr(
            client, "send_command", send_spy := Mock(wraps=client.send_command)
        )
        subsets = list(islice(sample_feature_subsets(spark, 12, "0.25", -5), num_nodes))
    assert (
        sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list)
        < num_nodes
    )
    sample = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    features = jvm.PythonUtils.toSeq(list(range(12)))
    seed_rng = jvm.java.util.Random(-5)
    class_tag = jvm.scala.reflect.ClassTag.Int()
    to_string = jvm.java.util.Arrays.toString
    for subset in subsets:
        expected = sample(features.iterator(), 3, seed_rng.nextLong(), class_tag)._1()
        assert str(subset.tolist()) == to_string(expected)


def test_multistage_aggregation_matches_mllib_without_leaking_cache(
    spark, numbers, count_as_long, monkeypatch
):
    stumps = TREES.with_params(trees=3, max_depth=1)
    expected = stumps.fit(numbers)
    count_as_long()
    for name, value in {
        "FAN_IN": 2,
        "MIN_TASK_ROWS": 1,
        "TREES_PER_STRETCH": 2,
    }.items():
        monkeypatch.setattr(binned_boosting, name, value)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert_same_model(stumps.fit(numbers), expected, numbers)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_trees_that_cannot_split_predict_the_mean(numbers, count_as_long):
    learner = SUBSAMPLED_TREES.with_params(trees=2, min_leaf_rows=10_000)
    expected = learner.fit(numbers)
    count_as_long()
    assert_same_model(learner.fit(numbers), expected, numbers)


def test_packing_features_into_bytes_preserves_split_directions():
    thresholds = [[0.5]] * 11 + [[], list(range(31)), list(range(255))]
    bins = Bins.of(thresholds)
    rows = (
        np.random.default_rng(1)
        .integers(-1, [2] * 12 + [33, 257], (2_000, 14))
        .astype(float)
    )
    codes, (byte_indices, goes_right) = bins.encode(rows), bins.sides()
    assert len(codes) == 3
    expected = rows.T[bins.cut_features] > bins.thresholds[:, None]
    assert (
        np.take_along_axis(goes_right, codes[byte_indices], axis=1) == expected
    ).all()

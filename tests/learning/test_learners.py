from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from foldwright.learning.boosting import BoostedTrees, find_stopping_point
from foldwright.learning.dataset import LABEL
from foldwright.learning.learners import (
    Logistic,
    NeuralNetwork,
    RandomForest,
    Standardized,
)
from foldwright.learning.predictors import Constant, Predictor, get_top_features
from foldwright.learning.task import BINARY, REGRESSION, Task, build_task_for_objective
from foldwright.learning.trained_model import TrainedModel
from foldwright.operators.preprocessing import Recipe
from foldwright.operators.schema import TableSpec
from tests.helpers import to_sorted_pandas, rmse, collect_sorted_rows
from tests.learning.helpers import training_set

TREES = BoostedTrees(trees=3, max_depth=2, learning_rate=0.3)
FOREST = RandomForest(trees=5, max_depth=3, split_features="all")


def collect_predictions(predictor: Predictor, data):
    return collect_sorted_rows(predictor.predict(data.rows, "p").select("id", "p"))


@pytest.mark.parametrize(
    "losses, expected",
    [
        ([3, 2, 1], (3, None)),
        ([3, 1, 1, 2, 0], (2, 4)),
        ([1, 2, 0.5, 2], (3, None)),
        ([1], (1, None)),
    ],
)
def test_patience_counts_from_first_minimum_loss(losses, expected):
    assert find_stopping_point(losses, patience=2) == expected


@pytest.mark.training
@pytest.mark.parametrize(
    "target, learner",
    [
        ("flag", TREES.with_params(patience=1)),
        ("flag", Logistic()),
        ("flag", Standardized(NeuralNetwork((4,), iterations=10))),
        ("grade", TREES),
        ("grade", FOREST),
        ("grade", Logistic(iterations=10)),
    ],
)
def test_classifiers_are_accurate_and_unchanged_by_save_and_load(
    spark, request, tmp_path, target, learner
):
    data = request.getfixturevalue(f"{target}s")
    train, held_out = data.subsets([F.col("id") < 900, F.col("id") >= 900])
    predictor = learner.fit(train)
    scored_df = predictor.predict(held_out.rows, "p")
    assert sorted(scored_df.columns) == sorted([*data.rows.columns, "p"])
    labels_pdf = to_sorted_pandas(
        scored_df.select(target, data.task.decide(F.col("p")).alias("answer"))
    )
    assert (labels_pdf[target] == labels_pdf["answer"]).mean() > 0.7
    predictor.save(spark, str(tmp_path))
    assert collect_predictions(
        Predictor.load(spark, str(tmp_path)), data
    ) == collect_predictions(predictor, data)


@pytest.mark.training
@pytest.mark.parametrize(
    "learner, loss", [(TREES, "l2"), (TREES, "l1"), (FOREST, "l2")]
)
def test_regressors_learn_signal_and_report_feature_importances(amounts, learner, loss):
    data = replace(amounts, task=Task.of(REGRESSION, loss=loss))
    predictor = learner.fit(data.where(F.col("id") < 900))
    scored_pdf = to_sorted_pandas(
        predictor.predict(data.rows.where("id >= 900"), "p").select(LABEL, "p")
    )
    assert rmse(scored_pdf[LABEL], scored_pdf["p"]) < 0.6 * scored_pdf[LABEL].std()
    importances = dict(get_top_features(predictor, data.layout))
    assert importances["x"] > 0.8
    assert "constant" not in importances


@pytest.mark.training
def test_boosting_stops_early_and_keeps_best_iteration(spark, amounts, tmp_path):
    learner = BoostedTrees(trees=10_000, max_depth=1, learning_rate=0.2, patience=1)
    train, held_out = amounts.subsets([F.col("id") < 100, F.col("id") >= 100])
    result = learner.fit_until_stop(train, held_out.rows)
    assert 4 < result.kept == len(result.losses) - 1
    assert result.losses[result.kept - 1] == min(result.losses)
    result.predictor.save(spark, str(tmp_path))
    loaded = Predictor.load(spark, str(tmp_path))
    scored_pdf = to_sorted_pandas(loaded.predict(held_out.rows, "p").select(LABEL, "p"))
    assert rmse(scored_pdf[LABEL], scored_pdf["p"]) ** 2 == pytest.approx(
        min(result.losses)
    )
    assert get_top_features(result.predictor, amounts.layout)[0][0] == "x"


@pytest.mark.training
def test_models_are_independent_of_row_order_and_partitioning(examples, amounts):
    learner = TREES.with_params(row_share=0.5, feature_share=0.6)
    reordered = training_set(examples.orderBy("noise").repartition(5), "amount")
    first, second = (
        collect_predictions(learner.fit(data), amounts) for data in (amounts, reordered)
    )
    assert first == second


@pytest.mark.training
@pytest.mark.parametrize("learner", [TREES, FOREST])
def test_trees_learn_rare_binary_feature(spark, learner):
    df = spark.range(60_000).selectExpr(
        "id", "int(id % 2000 = 0) AS flag", "flag * 1000D AS y"
    )
    recipe = Recipe(TableSpec("y"), scale="none")
    model = TrainedModel.fit(df, recipe, learner, Task.of(REGRESSION))
    assert collect_sorted_rows(model.score(df).drop("id").distinct()) == [
        (0, 0),
        (1000, 1000),
    ]


@pytest.mark.training
def test_sixty_equally_frequent_categories_get_distinct_predictions(spark):
    df = spark.range(3_000).selectExpr(
        "id", "md5(string(id % 60)) AS c", "id % 60 * 1D AS y"
    )
    recipe = Recipe(TableSpec("y"), text="categories")
    learner = BoostedTrees(trees=1, max_depth=7)
    model = TrainedModel.fit(df, recipe, learner, Task.of(REGRESSION))
    assert model.preprocessor.category_counts == {"c": 61}
    assert model.score(df).where("abs(prediction - y) > 1e-9").isEmpty()


@pytest.mark.training
def test_l1_boosting_reduces_loss_regardless_of_label_scale(amounts):
    loss_ratios = []
    for scale in (1, 1_000):
        scaled_df = amounts.rows.withColumn(LABEL, F.col(LABEL) * scale)
        data = replace(
            amounts.with_rows(scaled_df), task=Task.of(REGRESSION, loss="l1")
        )
        losses = (
            BoostedTrees(trees=20, max_depth=1).fit_until_stop(data, data.rows).losses
        )
        loss_ratios.append(losses[-1] / losses[0])
    assert loss_ratios[0] == pytest.approx(loss_ratios[1], abs=0.02)
    assert max(loss_ratios) < 0.85


@pytest.mark.training
def test_skips_validation_split_when_early_stopping_cannot_trigger(amounts):
    learner = TREES.with_params(patience=3)
    assert collect_predictions(learner.fit(amounts), amounts) == collect_predictions(
        TREES.fit(amounts), amounts
    )


@pytest.mark.training
def test_deep_trees_checkpoint_more_often_without_changing_predictions(
    amounts, monkeypatch
):
    deep_learner = BoostedTrees(
        trees=3, max_depth=12, min_leaf_rows=1, row_share=0.7, feature_share=0.6
    )
    predictor = deep_learner.fit(amounts)
    assert predictor.model.getCheckpointInterval() == 1
    assert TREES.fit(amounts).model.getCheckpointInterval() == 10
    monkeypatch.setattr(BoostedTrees, "_trees_per_checkpoint", lambda self, data: 10)
    assert collect_predictions(predictor, amounts) == collect_predictions(
        deep_learner.fit(amounts), amounts
    )


@pytest.mark.training
def test_deep_forest_caches_node_ids_without_changing_predictions(flags, monkeypatch):
    deep_forest = RandomForest(trees=4, max_depth=15)
    with_cache = deep_forest.fit(flags)
    assert with_cache.model.getCacheNodeIds()
    assert not FOREST.fit(flags).model.getCacheNodeIds()
    monkeypatch.setattr("foldwright.learning.learners.MAX_TREES_TO_REMEMBER_NODES", 3)
    without_cache = deep_forest.fit(flags)
    assert not without_cache.model.getCacheNodeIds()
    assert collect_predictions(with_cache, flags) == collect_predictions(
        without_cache, flags
    )


def test_tree_limit_still_allows_early_stopping():
    limited = BoostedTrees(trees=1_000, patience=50).limited_to(16)
    assert (limited.trees, limited.patience, limited.can_stop) == (16, 4, True)
    assert (TREES.limited_to(16), FOREST.limited_to(2).trees) == (TREES, 2)


def test_single_class_or_empty_data_yields_constant_predictor(amounts, flags, grades):
    assert Logistic().fit(flags.where(F.col("flag") == "no")) == Constant(0.0)
    assert TREES.fit(flags.where(F.col("flag") == "yes")) == Constant(1.0)
    assert FOREST.fit(grades.where(F.col("grade") == 20)) == Constant([0.0, 1.0, 0.0])
    assert TREES.fit(flags.where(F.lit(False))) == Constant(0.5)
    assert TREES.fit(amounts.where(F.lit(False))) == Constant(0.0)


def test_rejects_unknown_or_incompatible_objectives(examples):
    with pytest.raises(ValueError, match="Unknown objective"):
        build_task_for_objective(examples, "flag", "ranking")
    with pytest.raises(ValueError, match="two classes"):
        build_task_for_objective(examples, "grade", BINARY)

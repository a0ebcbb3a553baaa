"""Queries that train rain classifiers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.learning import families
from foldwright.learning.cross_validation import CrossValidation, mean_score
from foldwright.learning.dataset import TrainingSet
from foldwright.learning.learners import Learner, Logistic, NeuralNetwork, Standardized
from foldwright.learning.scoring import AUC
from foldwright.learning.search import Budget, Study, search
from foldwright.learning.task import BINARY, Task
from foldwright.learning.trained_model import TrainedModel
from foldwright.operators.imputing import ZERO_FILL
from foldwright.operators.predictions import PREDICTION
from foldwright.operators.preprocessing import Preprocessor, Recipe
from foldwright.operators.splits import assign_holdout
from foldwright.plans.source_choice import HOLDOUT, Candidates, choose_sources
from foldwright.queries import weather
from foldwright.queries.budgets import (
    BOOSTED_TREES,
    SEARCH_BUDGET,
    EXACT_LOGISTIC,
    FOREST,
)
from foldwright.queries.catalog import (
    RAIN,
    RAIN_FROM_MEASUREMENTS,
    union_train_test,
    table,
    load_train_test,
)
from foldwright.queries.training import predict_by_folds, predict_by_holdout
from foldwright.runtime import (
    map_concurrently,
    new_scratch_path,
    create_small_df,
    store,
    run_concurrently,
)
from foldwright.sources.runs import Run

RAIN_TASK = Task.of(BINARY)
UNSCALED_MEASUREMENTS_RECIPE = Recipe(RAIN_FROM_MEASUREMENTS, ZERO_FILL, scale="none")
SCALED_MEASUREMENTS_RECIPE = Recipe(RAIN_FROM_MEASUREMENTS, ZERO_FILL)

SEARCHED_FAMILIES = {
    "boost": families.SAMPLED_CLASSIFIER,
    "forest": families.FOREST_CLASSIFIER,
}


def rain_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rain probabilities for all readings with regularised logistic regression."""
    readings = union_train_test(*load_train_test(spark, data_dir, "weather"))
    predictions = fit_logistic_model(spark, data_dir).score(readings, "probability")
    return predictions.select("dataset", "id", "probability")


def rain_kfold_predict(
    spark: SparkSession, data_dir: str, learner: Learner = BOOSTED_TREES
) -> DataFrame:
    """Predict rain with boosted trees fitted on five stratified folds.

    Predictions are out-of-fold for training rows and averaged across folds for test rows.
    """
    train, test = load_train_test(spark, data_dir, "weather")
    predictions = predict_by_folds(
        train, test, UNSCALED_MEASUREMENTS_RECIPE, learner, RAIN_TASK
    )
    labelled = predictions.withColumn(
        "predicted_label", RAIN_TASK.decide(F.col(PREDICTION))
    )
    return labelled.withColumnRenamed(PREDICTION, "probability")


def rain_random_forest(
    spark: SparkSession, data_dir: str, learner: Learner = FOREST
) -> DataFrame:
    """Predict rain probabilities with a random forest on all weather features (20% holdout)."""
    recipe = Recipe(RAIN, ZERO_FILL, scale="none")
    return _predict_from_all_features(spark, data_dir, recipe, learner)


def rain_neural_network(
    spark: SparkSession, data_dir: str, learner: Learner = NeuralNetwork()
) -> DataFrame:
    """Predict rain probabilities with a small neural network on scaled features (20% holdout)."""
    return _predict_from_all_features(spark, data_dir, Recipe(RAIN, ZERO_FILL), learner)


def rain_parameter_search(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = SEARCH_BUDGET,
    output: str | None = None,
) -> DataFrame:
    """Tune boosted trees and a random forest by stratified five-fold AUC and return all trials.

    Each family's best model is refitted on all training readings and saved under ``output``.
    """
    preprocessor, training_set = _prepare_training_set(spark, data_dir)
    cv = CrossValidation.folds(training_set)
    output_dir = output or new_scratch_path(spark, "tuned")

    def tune(name: str) -> Study:
        family = SEARCHED_FAMILIES[name]
        scaled_family = replace(family, learner=Standardized(family.learner))
        study = search(scaled_family, cv, AUC, budget)
        best_model = TrainedModel(
            preprocessor, study.learner.fit(training_set), RAIN_TASK
        )
        best_model.save(spark, f"{output_dir}/{name}")
        return study

    reported_params = ("max_depth", "trees", "learning_rate")
    return create_small_df(
        spark,
        [
            (
                name,
                t.number,
                *map(t.params.get, reported_params),
                t.scores,
                t.mean,
                t is study.best,
            )
            for name, study in zip(
                SEARCHED_FAMILIES, map_concurrently(spark, tune, SEARCHED_FAMILIES)
            )
            for t in study.trials
        ],
        "family string, trial int, max_depth int, trees int, learning_rate double,"
        " fold_auc array<double>, mean_auc double, is_best boolean",
    )


def rain_purged_cross_validation(
    spark: SparkSession, data_dir: str, learner: Learner = BOOSTED_TREES
) -> DataFrame:
    """Report boosted-tree AUC on five expanding-window splits that train only on past data."""
    _, training_set = _prepare_training_set(spark, data_dir)
    cv = CrossValidation.folds(training_set, mode="purged")
    fold_models, val_sets = run_concurrently(
        spark,
        lambda: cv.fit(learner),
        lambda: training_set.subsets([split.is_val for split in cv.splits]),
    )
    (scores,) = cv.score_each([fold_models], AUC)
    split_results = zip(cv.splits, cv.fit_sets, val_sets, scores)
    return create_small_df(
        spark,
        [
            (
                split.number,
                fit_set.summary.rows,
                val_set.summary.rows,
                score,
                mean_score(scores),
            )
            for split, fit_set, val_set, score in split_results
        ],
        "split_no int, fit_rows bigint, val_rows bigint, auc double, mean_auc double",
    )


def rain_choose_training_set(
    spark: SparkSession,
    data_dir: str,
    learner: Logistic = Logistic(),
    output: str | None = None,
) -> DataFrame:
    """Compare holdout AUC with and without the second source.

    The better training set is written to ``output``.
    """
    selection = choose_sources(
        Candidates.of(weather.union_weather_sources(spark, data_dir)), learner
    )
    run = Run.start(spark, output or new_scratch_path(spark, "training_set"))
    run.write("readings", selection.training_set)
    run.finish({"holdout_auc": selection.auc, "training_set": selection.chosen})
    row_counts = selection.row_counts
    return create_small_df(
        spark,
        [
            (c, row_counts[c], row_counts[HOLDOUT], auc, c == selection.chosen)
            for c, auc in selection.auc.items()
        ],
        "candidate string, train_rows bigint, holdout_rows bigint, auc double, chosen boolean",
    )


def fit_logistic_model(spark: SparkSession, data_dir: str) -> TrainedModel:
    """Fit logistic regression for rain on standardised measurements from all training readings."""
    train = table(spark, data_dir, "weather_train")
    return TrainedModel.fit(
        train, SCALED_MEASUREMENTS_RECIPE, EXACT_LOGISTIC, RAIN_TASK
    )


def _prepare_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[Preprocessor, TrainingSet]:
    train = table(spark, data_dir, "weather_train")
    preprocessor = UNSCALED_MEASUREMENTS_RECIPE.fit(train)
    return preprocessor, TrainingSet.prepare(train, preprocessor, RAIN_TASK)


def _predict_from_all_features(
    spark: SparkSession, data_dir: str, recipe: Recipe, learner: Learner
) -> DataFrame:
    features, split = run_concurrently(
        spark,
        lambda: store(weather.weather_feature_table(spark, data_dir), "features"),
        lambda: assign_holdout(
            table(spark, data_dir, "weather_train"), stratify="rainfall"
        ),
    )
    train, test = (
        features.where(F.col("dataset") == name).drop("dataset")
        for name in ("train", "test")
    )
    predictions = predict_by_holdout(train, test, split, recipe, learner, RAIN_TASK)
    return predictions.withColumnRenamed(PREDICTION, "probability")

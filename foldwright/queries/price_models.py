"""Queries that train models to predict listing prices and grades."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.learning.boosting import BoostedTrees
from foldwright.learning.cross_validation import CrossValidation, mean_score
from foldwright.learning.dataset import TrainingSet
from foldwright.learning.families import SAMPLED_REGRESSOR
from foldwright.learning.learners import Learner
from foldwright.learning.predictors import get_top_features
from foldwright.learning.scoring import RMSE
from foldwright.learning.search import Budget, Study, Trial, search
from foldwright.learning.task import MULTICLASS, REGRESSION, Task
from foldwright.learning.trained_model import TrainedModel
from foldwright.operators.imputing import MISSING_MARKER_FILL
from foldwright.operators.predictions import PREDICTION, PROBABILITIES
from foldwright.operators.preprocessing import Preprocessor, Recipe
from foldwright.operators.splits import FIT, FOLD, VAL, assign_holdout
from foldwright.queries.budgets import BOOSTED_TREES, SEARCH_BUDGET, FOREST
from foldwright.queries.catalog import GRADE, GRADES, PRICE, table, load_train_test
from foldwright.queries.training import predict_by_folds, predict_by_holdout
from foldwright.runtime import new_scratch_path, create_small_df, run_concurrently
from foldwright.sources.runs import Run

TREE_RECIPE = Recipe(PRICE, scale="none")
_SEARCH_PARAM_TYPES = {
    "learning_rate": "double",
    "max_depth": "int",
    "row_share": "double",
    "feature_share": "double",
}


def price_oof_regression(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = BOOSTED_TREES,
    output: str | None = None,
) -> DataFrame:
    """Return out-of-fold price predictions from five-fold cross-validation.

    The models and the predictions are written as a run in ``output``.
    """
    preprocessor, training_set = _prepare_training_set(spark, data_dir)
    fold_models = CrossValidation.folds(training_set).fit(learner)
    model = TrainedModel(preprocessor, fold_models.mean, training_set.task)
    run = Run.start(spark, output or new_scratch_path(spark, "out_of_fold"))
    oof_predictions = fold_models.predict_held_out(training_set.rows, PREDICTION)
    saved_predictions, _ = run_concurrently(
        spark,
        lambda: run.write(
            "predictions", oof_predictions.select("id", "price", FOLD, PREDICTION)
        ),
        lambda: model.save(spark, run.location("model")),
    )
    rmse_by_fold = dict(
        RMSE.table(
            saved_predictions, training_set.task, "price", PREDICTION, [FOLD]
        ).collect()
    )
    scores = [rmse_by_fold.get(fold_no) for fold_no in fold_models.numbers]
    run.finish({"fold_rmse": scores})
    fold_rmse = F.element_at(F.lit(scores).cast("array<double>"), F.col(FOLD))
    mean_rmse = F.lit(mean_score(scores)).cast("double")
    return saved_predictions.withColumns(
        {"fold_rmse": fold_rmse, "mean_rmse": mean_rmse}
    )


def price_native_category_regression(
    spark: SparkSession, data_dir: str, learner: Learner = BOOSTED_TREES
) -> DataFrame:
    """Predict prices with boosted trees using categorical splits instead of binary encoding."""
    train, test = load_train_test(spark, data_dir, "price")
    recipe = Recipe(PRICE, MISSING_MARKER_FILL, text="categories", scale="none")
    return predict_by_holdout(
        train, test, assign_holdout(train), recipe, learner, Task.of(REGRESSION)
    )


def price_early_stopping(
    spark: SparkSession,
    data_dir: str,
    round_limit: int = 120,
    learner: BoostedTrees = BoostedTrees(max_depth=3, learning_rate=0.3, patience=50),
    output: str | None = None,
) -> DataFrame:
    """Report each boosting round's validation RMSE and whether its tree is retained.

    By default, training stops early after 50 consecutive rounds without improvement.
    The model with the retained trees is saved to ``output``.
    """
    preprocessor, training_set = _prepare_training_set(spark, data_dir)
    split = assign_holdout(table(spark, data_dir, "price_train"))
    fit_set, val_set = training_set.subsets([split == FIT, split == VAL])
    rows = []
    if fit_set.summary.rows:
        fit_result = learner.with_params(trees=round_limit).fit_until_stop(
            fit_set, val_set.rows
        )
        model = TrainedModel(preprocessor, fit_result.predictor, training_set.task)
        model.save(spark, output or new_scratch_path(spark, "stopped_model"))
        rows = [
            (
                round_no,
                val_set.summary.rows,
                round_limit,
                math.sqrt(loss),
                round_no <= fit_result.kept,
            )
            for round_no, loss in enumerate(fit_result.losses, 1)
        ]
    schema = (
        "round_no int, val_rows bigint, round_limit int, val_rmse double, kept boolean"
    )
    return create_small_df(spark, rows, schema)


def price_parameter_search(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = replace(SEARCH_BUDGET, trials=4),
) -> DataFrame:
    """Return all trials of a boosting hyperparameter search scored by three-fold RMSE."""
    study = _run_search(spark, data_dir, budget, prune=False)
    return _build_trial_table(spark, study).drop("status", "ended_after_seconds")


def time_limited_search(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = replace(SEARCH_BUDGET, trials=None, seconds=40),
) -> DataFrame:
    """Return the trials of a time-limited search that prunes unpromising trials after one fold."""
    return _build_trial_table(spark, _run_search(spark, data_dir, budget, prune=True))


def price_feature_importance(
    spark: SparkSession, data_dir: str, learner: Learner = BOOSTED_TREES
) -> DataFrame:
    """Return the top 30 features by gain in boosted trees fitted on all training listings."""
    _, training_set = _prepare_training_set(spark, data_dir)
    top_features = get_top_features(learner.fit(training_set), training_set.layout)
    rows = [(rank, *entry) for rank, entry in enumerate(top_features, 1)]
    return create_small_df(
        spark, rows, "rank_no int, feature string, importance double"
    )


def price_score_with_saved_model(
    spark: SparkSession, data_dir: str, learner: Learner = BOOSTED_TREES
) -> DataFrame:
    """Predict test prices before and after saving and reloading the model."""
    train, test = load_train_test(spark, data_dir, "price")
    model = TrainedModel.fit(train, TREE_RECIPE, learner, Task.of(REGRESSION))
    path = new_scratch_path(spark, "price_model")
    model.save(spark, path)
    original_predictions = model.score(test, "prediction_before_save")
    return TrainedModel.load(spark, path).score(test).join(original_predictions, "id")


def grade_kfold_predict(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = FOREST.with_params(split_features="all"),
) -> DataFrame:
    """Predict grade probabilities with random forests fitted on five stratified folds.

    Predictions are out-of-fold for training rows and averaged across folds for test rows.
    """
    train, test = load_train_test(spark, data_dir, "price")
    task = Task.of(MULTICLASS, GRADES)
    predictions = predict_by_folds(
        train, test, Recipe(GRADE, scale="none"), learner, task
    )
    labelled = predictions.withColumn("predicted_grade", task.decide(F.col(PREDICTION)))
    return labelled.withColumnRenamed(PREDICTION, PROBABILITIES)


def _prepare_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[Preprocessor, TrainingSet]:
    train = table(spark, data_dir, "price_train")
    preprocessor = TREE_RECIPE.fit(train)
    return preprocessor, TrainingSet.prepare(
        train, preprocessor, Task.of(REGRESSION), ["price"]
    )


def _run_search(
    spark: SparkSession, data_dir: str, budget: Budget, prune: bool
) -> Study:
    _, training_set = _prepare_training_set(spark, data_dir)
    return search(
        SAMPLED_REGRESSOR,
        CrossValidation.folds(training_set, 3),
        RMSE,
        budget,
        prune=prune,
    )


def _build_trial_table(spark: SparkSession, study: Study) -> DataFrame:
    def build_row(trial: Trial) -> tuple:
        trial_summary = (
            trial.status,
            trial.ended_after,
            trial.scores,
            trial.mean,
            trial is study.best,
        )
        return trial.number, *map(trial.params.get, _SEARCH_PARAM_TYPES), *trial_summary

    param_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SEARCH_PARAM_TYPES.items()
    )
    return create_small_df(
        spark,
        map(build_row, study.trials),
        f"trial int, {param_schema}, status string, ended_after_seconds double,"
        " fold_rmse array<double>, mean_rmse double, is_best boolean",
    )

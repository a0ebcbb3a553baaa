"""K-fold training of a boosted regressor with per-fold early stopping and no tuning."""

from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from foldwright import DEFAULT_SEED
from foldwright.functions.sql import quoted
from foldwright.learning.boosting import BoostedTrees
from foldwright.learning.cross_validation import CrossValidation, FoldModels, mean_score
from foldwright.learning.dataset import LABEL, TrainingSet
from foldwright.learning.predictors import Predictor
from foldwright.learning.scoring import METRIC_BY_LOSS
from foldwright.learning.task import REGRESSION, Task
from foldwright.learning.trained_model import TrainedModel
from foldwright.operators.predictions import PREDICTION
from foldwright.operators.preprocessing import Recipe
from foldwright.operators.schema import TableSpec
from foldwright.operators.splits import FOLD
from foldwright.plans.train_eval import OUT_OF_FOLD, TEST_PREDICTIONS
from foldwright.runtime import map_concurrently, run_concurrently
from foldwright.sources.runs import Run
from foldwright.sources.submissions import SubmissionFolder
from foldwright.sources.tables import read_train_and_test


def train_stopped_folds(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    spec: TableSpec,
    *,
    regression_loss: str = "l1",
    round_limit: int = 5_000,
    learner: BoostedTrees = BoostedTrees(max_depth=2, learning_rate=0.25, patience=100),
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train one model per fold with early stopping and submit their mean prediction.

    Early stopping uses each model's validation fold. The reported errors come from those same
    rows, so they are slightly optimistic. The run writes ``out_of_fold``, ``test_predictions``
    and ``model``.
    """
    task = Task.of(REGRESSION, loss=regression_loss)
    run = Run.start(spark, output)
    train_df, test_df = read_train_and_test(spark, train, test, spec, run)
    preprocessor = Recipe(spec, scale="none").fit(train_df)
    dataset = TrainingSet.prepare(train_df, preprocessor, task)
    cv = CrossValidation.folds(dataset, folds, seed=seed)
    capped_learner = learner.with_params(trees=round_limit)

    def fit_fold(fold_index: int) -> tuple[Predictor, int, int]:
        """Fit one fold and return its model, best round and number of rounds run.

        If the training data has no variation, all rounds tie and the first is reported as best.
        """
        fit_set = cv.fit_sets[fold_index]
        split = cv.splits[fold_index]
        if not fit_set.summary.varies:
            return (
                capped_learner.fit(fit_set),
                1,
                min(1 + (learner.patience or round_limit), round_limit),
            )
        result = capped_learner.fit_until_stop(
            fit_set, dataset.rows.where(split.is_val)
        )
        return result.predictor, result.kept, len(result.losses)

    predictors, best_rounds, rounds_run = zip(
        *map_concurrently(spark, fit_fold, range(folds))
    )
    models = FoldModels(task, cv.fold, cv.numbers, predictors)
    model = TrainedModel(preprocessor, models.mean, task)
    id_col = quoted(spec.id_column)
    oof_df = models.predict_held_out(dataset.rows, PREDICTION).select(
        id_col, FOLD, LABEL, PREDICTION
    )
    saved_oof_df, test_predictions_df, _ = run_concurrently(
        spark,
        lambda: run.write(OUT_OF_FOLD, oof_df.withColumnRenamed(LABEL, "truth")),
        lambda: run.write(
            TEST_PREDICTIONS, model.score(test_df).select(id_col, PREDICTION)
        ),
        lambda: model.save(spark, run.location("model")),
    )
    metric = METRIC_BY_LOSS[task.loss]
    error_by_fold = dict(
        metric.table(saved_oof_df, task, "truth", PREDICTION, [FOLD]).collect()
    )
    errors = [error_by_fold.get(number) for number in models.numbers]
    submission_df = test_predictions_df.select(
        id_col, F.col(PREDICTION).alias(spec.target)
    )
    return run.finish(
        {
            "best_rounds": list(best_rounds),
            "rounds_run": list(rounds_run),
            f"fold_{metric.name}": errors,
            f"mean_{metric.name}": mean_score(errors),
            "submission": asdict(
                SubmissionFolder(spark, f"{output}/submissions").write(submission_df)
            ),
        }
    )

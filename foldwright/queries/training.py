"""Cross-validation and holdout helpers that fit a model and score the train and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.learning.cross_validation import CrossValidation
from foldwright.learning.dataset import TrainingSet
from foldwright.learning.learners import Learner
from foldwright.learning.task import Task
from foldwright.learning.trained_model import TrainedModel, build_feature_vectors
from foldwright.operators.predictions import PREDICTION
from foldwright.operators.preprocessing import Recipe
from foldwright.operators.splits import FIT, FOLD, SPLIT, TEST
from foldwright.queries.catalog import union_train_test


def predict_by_folds(
    train: DataFrame, test: DataFrame, recipe: Recipe, learner: Learner, task: Task
) -> DataFrame:
    """Score ``train`` out of fold and ``test`` with the mean of the five fold models.

    Returns the columns ``dataset``, ``id``, ``fold`` and ``prediction``.
    """
    preprocessor = recipe.fit(train)
    training_set = TrainingSet.prepare(train, preprocessor, task)
    models = CrossValidation.folds(training_set).fit(learner)
    oof_preds = models.predict_held_out(training_set.rows, PREDICTION)
    test_preds = models.mean.predict(
        build_feature_vectors(preprocessor, test), PREDICTION
    )
    return union_train_test(
        oof_preds.select("id", FOLD, PREDICTION), test_preds.select("id", PREDICTION)
    )


def predict_by_holdout(
    train: DataFrame,
    test: DataFrame,
    split: Column,
    recipe: Recipe,
    learner: Learner,
    task: Task,
) -> DataFrame:
    """Fit the preprocessor and model on the 'fit' split, then score ``train`` and ``test``.

    Returns the columns ``dataset``, ``id``, ``split`` and ``prediction``.
    """
    model = TrainedModel.fit(train.where(split == FIT), recipe, learner, task)
    combined = union_train_test(
        train.withColumn(SPLIT, split), test.withColumn(SPLIT, F.lit(TEST))
    )
    return model.score(combined).select("dataset", "id", SPLIT, PREDICTION)

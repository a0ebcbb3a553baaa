"""A trained predictor bundled with its fitted preprocessor."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from foldwright.learning.dataset import FEATURES, FeatureLayout, TrainingSet
from foldwright.learning.learners import Learner
from foldwright.learning.predictors import Predictor
from foldwright.learning.task import Task
from foldwright.operators.predictions import PREDICTION
from foldwright.operators.preprocessing import FeatureHook, Preprocessor, Recipe
from foldwright.runtime import run_concurrently
from foldwright.sources import files


def build_feature_vectors(preprocessor: Preprocessor, raw_df: DataFrame) -> DataFrame:
    """Preprocess ``raw_df`` and replace its feature columns with a single feature vector."""
    layout = FeatureLayout.of(preprocessor)
    return layout.vectorize(preprocessor.transform(raw_df)).drop(*layout.names)


@dataclass(frozen=True)
class TrainedModel:
    """Scores raw batch or streaming DataFrames without needing the training data."""

    preprocessor: Preprocessor
    predictor: Predictor
    task: Task

    @classmethod
    def fit(
        cls, raw_df: DataFrame, recipe: Recipe, learner: Learner, task: Task
    ) -> Self:
        """Fit the preprocessor and then the model on all of ``raw_df``."""
        preprocessor = recipe.fit(raw_df)
        training_set = TrainingSet.prepare(
            raw_df, preprocessor, task, by_id=learner.samples_rows
        )
        return cls(preprocessor, learner.fit(training_set), task)

    def score(self, raw_df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Return the non-feature columns of ``raw_df`` with a prediction column added."""
        features_df = build_feature_vectors(self.preprocessor, raw_df)
        return self.predictor.predict(features_df, output_col).drop(FEATURES)

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            lambda: self.preprocessor.save(spark, f"{path}/preprocessor"),
            lambda: self.predictor.save(spark, f"{path}/predictor"),
        )
        files.write_json(spark, f"{path}/task.json", asdict(self.task))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, hook: FeatureHook | None = None
    ) -> Self:
        task = Task.of(**files.read_json(spark, f"{path}/task.json"))
        preprocessor = Preprocessor.load(spark, f"{path}/preprocessor", hook)
        return cls(preprocessor, Predictor.load(spark, f"{path}/predictor"), task)

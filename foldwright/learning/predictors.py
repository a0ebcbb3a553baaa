"""Common interface for trained models that map feature vectors to a prediction column."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.sql import join_identifiers
from foldwright.learning.dataset import FEATURES, SCALED, FeatureLayout
from foldwright.learning.task import BINARY, REGRESSION
from foldwright.runtime import map_concurrently
from foldwright.sources import files

# The column that MLlib models write their predictions to.
OUTPUT_COL = "_output"

_MLLIB_MODELS = {
    model.__name__: model
    for model in (
        GBTClassificationModel,
        GBTRegressionModel,
        LogisticRegressionModel,
        MultilayerPerceptronClassificationModel,
        RandomForestClassificationModel,
        RandomForestRegressionModel,
    )
}


class Predictor(ABC):
    """Base class for models that score feature vectors in the format defined by their ``Task``."""

    _kinds: ClassVar[dict[str, type["Predictor"]]] = {}

    def __init_subclass__(cls) -> None:
        Predictor._kinds[cls.__name__] = cls

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with predictions added as ``output_col``."""

    def importances(self) -> np.ndarray:
        """Return normalised feature importances, or an empty array for non-tree models."""
        return np.empty(0)

    @property
    def tree_count(self) -> int:
        """The number of forest trees or retained boosting rounds; 0 for non-tree models."""
        return 0

    def save(self, spark: SparkSession, path: str) -> None:
        state = self._save_state(spark, path)
        files.write_json(
            spark, f"{path}/predictor.json", {"kind": type(self).__name__, **state}
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Predictor":
        state = files.read_json(spark, f"{path}/predictor.json")
        return Predictor._kinds[state["kind"]]._load_state(spark, path, state)

    @abstractmethod
    def _save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write model artifacts under ``path`` and return the metadata needed to load them."""

    @classmethod
    @abstractmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore a predictor from the artifacts and metadata produced by ``_save_state``."""


@dataclass(frozen=True)
class Constant(Predictor):
    """Predicts a constant value, for training sets with no signal to learn from."""

    value: float | list[float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, F.lit(self.value))

    def _save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return {"value": self.value}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        return cls(state["value"])


@dataclass(frozen=True)
class MLlibPredictor(Predictor):
    """Wraps an MLlib model that writes its prediction or class probabilities to ``OUTPUT_COL``."""

    model: Model
    objective: str

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.model.transform(df)
        if self.objective == REGRESSION:
            return scored_df.withColumnRenamed(OUTPUT_COL, output_col)
        probabilities = vector_to_array(F.col(OUTPUT_COL))
        prediction = (
            F.get(probabilities, 1) if self.objective == BINARY else probabilities
        )
        return scored_df.withColumn(output_col, prediction).drop(OUTPUT_COL)

    def importances(self) -> np.ndarray:
        importances = getattr(self.model, "featureImportances", None)
        return super().importances() if importances is None else importances.toArray()

    @property
    def tree_count(self) -> int:
        return getattr(self.model, "getNumTrees", 0)

    def _save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.model.save(f"{path}/model")
        return {"model": type(self.model).__name__, "objective": self.objective}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        return cls(
            _MLLIB_MODELS[state["model"]].load(f"{path}/model"), state["objective"]
        )


@dataclass(frozen=True)
class ScaledPredictor(Predictor):
    """Standardises features with the scaler fitted on the training data before predicting."""

    scaler: StandardScalerModel
    inner: Predictor

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        scaled_df = scale_features(
            self.scaler, df.withColumn("_unscaled", F.col(FEATURES))
        )
        scored_df = self.inner.predict(scaled_df, output_col)
        return scored_df.drop(FEATURES).withColumnRenamed("_unscaled", FEATURES)

    def importances(self) -> np.ndarray:
        return self.inner.importances()

    @property
    def tree_count(self) -> int:
        return self.inner.tree_count

    def _save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.scaler.save(f"{path}/scaler")
        self.inner.save(spark, f"{path}/inner")
        return {}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        scaler = StandardScalerModel.load(f"{path}/scaler")
        return cls(scaler, Predictor.load(spark, f"{path}/inner"))


@dataclass(frozen=True)
class OneVersusRest(Predictor):
    """Combines one binary predictor per class, normalising their probabilities to sum to one."""

    members: Sequence[Predictor]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df, cols = predict_each(self.members, df, "_class")
        total = " + ".join(cols)
        uniform_prob = f"{1 / len(cols)}D"
        probs = [
            f"coalesce(try_divide({col}, {total}), {uniform_prob})" for col in cols
        ]
        return scored_df.withColumn(
            output_col, F.expr(f"array({', '.join(probs)})")
        ).drop(*cols)

    def importances(self) -> np.ndarray:
        vectors = [
            vector for member in self.members if (vector := member.importances()).any()
        ]
        return np.mean(vectors, axis=0) if vectors else super().importances()

    @property
    def tree_count(self) -> int:
        return max(member.tree_count for member in self.members)

    def _save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return {"members": _save_predictors(spark, self.members, f"{path}/class")}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        return cls(_load_predictors(spark, state["members"], f"{path}/class"))


@dataclass(frozen=True)
class FoldMean(Predictor):
    """Averages the fold models' predictions, element-wise for array predictions."""

    members: Sequence[Predictor]
    list_length: int | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df, cols = predict_each(self.members, df, "_fold")

        def build_mean_expr(subscript: str = "") -> str:
            return f"({' + '.join(col + subscript for col in cols)}) / {len(cols)}"

        element_exprs = [
            build_mean_expr(f"[{i}]") for i in range(self.list_length or 0)
        ]
        sql = (
            f"array({', '.join(element_exprs)})" if element_exprs else build_mean_expr()
        )
        return scored_df.withColumn(output_col, F.expr(sql)).drop(*cols)

    def _save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        num_members = _save_predictors(spark, self.members, f"{path}/fold")
        return {"members": num_members, "list_length": self.list_length}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        return cls(
            _load_predictors(spark, state["members"], f"{path}/fold"),
            state["list_length"],
        )


@dataclass(frozen=True)
class Stack(Predictor):
    """Stacks a final model on binary base model probabilities, with optional feature passthrough."""

    bases: Sequence[Predictor]
    final: Predictor
    passthrough: bool

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.predict_with_bases(df, output_col, "_bases").drop("_bases")

    def predict_with_bases(
        self, df: DataFrame, output_col: str, base_probs_col: str
    ) -> DataFrame:
        """Add the final prediction and an array of the base models' probabilities."""
        scored_df, cols = predict_each(self.bases, df, "_base")
        preserved_cols = {"_plain": F.col(FEATURES), base_probs_col: F.array(*cols)}
        stacked_df = stack_features(
            scored_df.withColumns(preserved_cols), cols, self.passthrough
        )
        predicted_df = self.final.predict(stacked_df, output_col)
        return predicted_df.drop(FEATURES).withColumnRenamed("_plain", FEATURES)

    def _save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        num_parts = _save_predictors(spark, [*self.bases, self.final], f"{path}/part")
        return {"parts": num_parts, "passthrough": self.passthrough}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        *bases, final = _load_predictors(spark, state["parts"], f"{path}/part")
        return cls(bases, final, state["passthrough"])


def predict_each(
    predictors: Sequence[Predictor], df: DataFrame, prefix: str
) -> tuple[DataFrame, list[str]]:
    """Add one prediction column per predictor and return the DataFrame and new column names."""
    cols = [f"{prefix}_{i}" for i in range(len(predictors))]
    for predictor, col in zip(predictors, cols):
        df = predictor.predict(df, col)
    return df, cols


def _save_predictors(
    spark: SparkSession, predictors: Sequence[Predictor], prefix: str
) -> int:
    """Save the predictors as ``<prefix>1``, ``<prefix>2``, ... and return the number saved."""
    indices = range(1, len(predictors) + 1)
    map_concurrently(
        spark, lambda n: predictors[n - 1].save(spark, f"{prefix}{n}"), indices
    )
    return len(predictors)


def _load_predictors(spark: SparkSession, count: int, prefix: str) -> list[Predictor]:
    """Load the predictors written by ``_save_predictors``."""
    return map_concurrently(
        spark, lambda n: Predictor.load(spark, f"{prefix}{n}"), range(1, count + 1)
    )


def scale_features(scaler: StandardScalerModel, df: DataFrame) -> DataFrame:
    """Standardise the feature vector column with a fitted scaler."""
    return scaler.transform(df).drop(FEATURES).withColumnRenamed(SCALED, FEATURES)


def stack_features(
    df: DataFrame, prediction_cols: Sequence[str], passthrough: bool
) -> DataFrame:
    """Replace the feature vector with the predictions, or prepend them if ``passthrough``."""
    values = F.expr(f"array({join_identifiers(prediction_cols)})")
    if passthrough:
        values = F.concat(values, vector_to_array(F.col(FEATURES)))
    return df.withColumn(FEATURES, array_to_vector(values)).drop(*prediction_cols)


def get_top_features(
    predictor: Predictor, layout: FeatureLayout, limit: int = 30
) -> list[tuple[str, float]]:
    """Return the top features with positive importance, highest first, breaking ties by name."""
    importances = zip(layout.names, predictor.importances().tolist())
    used_features = [
        (name, importance) for name, importance in importances if importance > 0
    ]
    return sorted(used_features, key=lambda entry: (-entry[1], entry[0]))[:limit]

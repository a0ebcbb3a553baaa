"""Learners that hold hyperparameters and fit MLlib estimators on a ``TrainingSet``."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar, Self

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import HasTrainingSummary
from pyspark.ml.wrapper import JavaEstimator, JavaModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright import DEFAULT_SEED
from foldwright.learning.dataset import FEATURES, LABEL, TrainingSet
from foldwright.learning.newton import logistic_weights
from foldwright.learning.predictors import (
    OUTPUT_COL,
    ScaledPredictor,
    Constant,
    MLlibPredictor,
    Predictor,
    scale_features,
)
from foldwright.learning.task import BINARY, REGRESSION, Task
from foldwright.runtime import IntSetting, map_concurrently

# Deep forests cache each row's node ids instead of traversing from the root at every level.
# The cache holds one id per row and tree and is copied on every pass, so it only suits few trees.
MIN_DEPTH_TO_CACHE_NODE_IDS = 12
MAX_TREES_TO_REMEMBER_NODES = 32
# Each scan of Newton's method needs Python workers and is quadratic in the feature count, so it is
# only used for tall, narrow tables.
MIN_NEWTON_ROWS = IntSetting("spark.foldwright.minNewtonRows", 250_000)
MAX_NEWTON_FEATURES = 256


class Learner(ABC):
    """Base class for a model family and its hyperparameters. Subclasses are frozen dataclasses."""

    # Whether the fitted model depends on how the rows are partitioned.
    samples_rows: ClassVar[bool] = True

    def fit(self, data: TrainingSet) -> Predictor:
        """Fit on all of ``data``. Return a constant predictor if it is empty or has one label."""
        return self._fit(data) if data.summary.varies else _fit_constant_predictor(data)

    def fit_subsets(
        self,
        data: TrainingSet,
        conditions: Sequence[Column],
        subsets: Sequence[TrainingSet],
    ) -> list[Predictor]:
        """Fit a model on each of the ``subsets`` that ``conditions`` select from ``data``."""
        return map_concurrently(data.rows.sparkSession, self.fit, subsets)

    @property
    def params(self) -> dict[str, Any]:
        """The tunable hyperparameters."""
        return dict(vars(self))

    def with_params(self, **params: Any) -> Self:
        return replace(self, **params)

    def limited_to(self, trees: int) -> Self:
        """Return a learner with its tree count capped at ``trees``; a no-op for non-tree models."""
        return self

    @property
    def gains_from_pilot(self) -> bool:
        """Whether running a pilot fit first speeds up later fits on similar data."""
        return False

    def after_pilot(self, pilot: Predictor) -> Self:
        """Return a learner that uses hints from the pilot fit to train the same models faster."""
        return self

    @abstractmethod
    def _fit(self, data: TrainingSet) -> Predictor:
        """Fit on data that has at least two distinct labels."""


def fit_estimator(estimator: JavaEstimator, data: TrainingSet) -> MLlibPredictor:
    """Fit an MLlib estimator and return a predictor that outputs only the required column."""
    estimator.setFeaturesCol(FEATURES).setLabelCol(LABEL)
    with data.fit_slots, data.fit_memory.claim(data.cached_bytes):
        model = estimator.fit(data.rows)
    if isinstance(model, HasTrainingSummary):
        # The summary references the training data and session, and would be serialized with every task.
        model._java_obj.setSummary(data.rows.sparkSession._jvm.scala.Option.empty())
    return as_predictor(model, data.task)


def as_predictor(model: JavaModel, task: Task) -> MLlibPredictor:
    """Wrap the model as a predictor that computes only the output column the task needs."""
    if task.has_classes:
        model.setProbabilityCol(OUTPUT_COL).setRawPredictionCol("").setPredictionCol("")
    else:
        model.setPredictionCol(OUTPUT_COL)
    return MLlibPredictor(model, task.objective)


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest. ``split_features`` is the feature subset strategy: sqrt, log2 or all."""

    trees: int = 100
    max_depth: int = 8
    min_leaf_rows: int = 1
    split_features: str = "sqrt"
    bins: int = 32
    seed: int = DEFAULT_SEED

    def limited_to(self, trees: int) -> Self:
        return replace(self, trees=min(self.trees, trees))

    def _fit(self, data: TrainingSet) -> Predictor:
        estimator_cls = (
            RandomForestClassifier if data.task.has_classes else RandomForestRegressor
        )
        is_deep = self.max_depth >= MIN_DEPTH_TO_CACHE_NODE_IDS
        estimator = estimator_cls(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=self.split_features,
            maxBins=data.layout.bins_for(self.bins),
            cacheNodeIds=is_deep and self.trees <= MAX_TREES_TO_REMEMBER_NODES,
            seed=self.seed,
        )
        return fit_estimator(estimator, data)


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression minimizing total log loss plus ``penalty`` / 2 times the squared L2 norm.

    Training stops when the loss changes by less than ``tolerance``; ``iterations`` is a safety cap.

    On correlated features, MLlib's solver takes hundreds of passes over a cached copy of the rows.
    Large binary datasets therefore minimize the same loss with Newton's method, in a few scans
    shared by all subsets. It warm-starts from ``likely_weights`` (coefficients, then intercept).
    """

    samples_rows = False

    penalty: float = 1.0
    iterations: int = 1_000
    tolerance: float = 1e-4
    likely_weights: tuple[float, ...] = ()

    def after_pilot(self, pilot: Predictor) -> Self:
        model = getattr(pilot, "model", None)
        if not isinstance(model, LogisticRegressionModel) or model.numClasses != 2:
            return self
        return replace(
            self, likely_weights=(*model.coefficients.tolist(), model.intercept)
        )

    def fit_subsets(
        self,
        data: TrainingSet,
        conditions: Sequence[Column],
        subsets: Sequence[TrainingSet],
    ) -> list[Predictor]:
        trainable_conditions = [
            c for c, subset in zip(conditions, subsets) if subset.summary.varies
        ]
        if not (trainable_conditions and _should_use_newton(data)):
            return super().fit_subsets(data, conditions, subsets)
        fitted = iter(self._fit_by_newton(data, trainable_conditions))
        return [
            next(fitted) if subset.summary.varies else _fit_constant_predictor(subset)
            for subset in subsets
        ]

    def _fit_by_newton(
        self, data: TrainingSet, conditions: Sequence[Column]
    ) -> list[Predictor]:
        subset_weights = logistic_weights(
            data.rows,
            conditions,
            self.likely_weights or [0.0] * (len(data.layout.names) + 1),
            penalty=self.penalty,
            iterations=self.iterations,
            tolerance=self.tolerance,
        )
        return [
            as_predictor(_build_logistic_model(weights.tolist()), data.task)
            for weights in subset_weights
        ]

    def _fit(self, data: TrainingSet) -> Predictor:
        if _should_use_newton(data):
            return self._fit_by_newton(data, [F.lit(True)])[0]
        # MLlib averages the loss and by default penalizes the coefficients of standardized features.
        estimator = LogisticRegression(
            regParam=self.penalty / data.summary.rows,
            standardization=False,
            maxIter=self.iterations,
            tol=self.tolerance,
        )
        return fit_estimator(estimator, data)


@dataclass(frozen=True)
class NeuralNetwork(Learner):
    """Multilayer perceptron classifier with sigmoid activations. Requires standardized features."""

    samples_rows = False

    hidden_units: tuple[int, ...] = (32, 96)
    iterations: int = 30
    seed: int = DEFAULT_SEED

    def _fit(self, data: TrainingSet) -> Predictor:
        layers = [len(data.layout.names), *self.hidden_units, len(data.task.classes)]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, maxIter=self.iterations, seed=self.seed
        )
        return fit_estimator(estimator, data.in_even_pieces(estimator.getBlockSize()))


@dataclass(frozen=True)
class Standardized(Learner):
    """Wraps ``inner`` with a standard scaler fitted on the same training rows.

    In cross-validation, this prevents the held-out fold from leaking into the scaling statistics.
    """

    inner: Learner

    @property
    def params(self) -> dict[str, Any]:
        return self.inner.params

    def with_params(self, **params: Any) -> Self:
        return replace(self, inner=self.inner.with_params(**params))

    def limited_to(self, trees: int) -> Self:
        return replace(self, inner=self.inner.limited_to(trees))

    def _fit(self, data: TrainingSet) -> Predictor:
        scaler = data.scaler()
        scaled_data = replace(data, rows=scale_features(scaler, data.rows))
        return ScaledPredictor(scaler, self.inner.fit(scaled_data))


def _should_use_newton(data: TrainingSet) -> bool:
    return (
        data.task.objective == BINARY
        and len(data.layout.names) <= MAX_NEWTON_FEATURES
        and data.summary.rows >= MIN_NEWTON_ROWS.get(data.rows.sparkSession)
    )


def _build_logistic_model(weights: Sequence[float]) -> LogisticRegressionModel:
    """Build an MLlib model from coefficients and an intercept, using a JVM-only constructor."""
    class_name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    uid = LogisticRegressionModel._randomUID()
    coefficients = Vectors.dense(weights[:-1])
    model = LogisticRegressionModel(
        JavaModel._new_java_obj(class_name, uid, coefficients, weights[-1])
    )
    return model.setFeaturesCol(FEATURES)


def _fit_constant_predictor(data: TrainingSet) -> Constant:
    """Return a predictor of the only label, or of 0 or uniform probabilities for empty data."""
    label = data.summary.low
    num_classes = len(data.task.classes)
    if data.task.objective == REGRESSION:
        return Constant(label or 0.0)
    probabilities = [
        1 / num_classes if label is None else float(label == k)
        for k in range(num_classes)
    ]
    return Constant(
        probabilities[1] if data.task.objective == BINARY else probabilities
    )

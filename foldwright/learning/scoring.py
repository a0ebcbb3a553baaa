"""Evaluation metrics for comparing trained models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.learning.task import BINARY, MULTICLASS, REGRESSION, Task
from foldwright.operators import metrics

Scorer = Callable[[DataFrame, str, str, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Metric:
    """An evaluation metric, defined by its output column ``name`` and a scorer per objective."""

    name: str
    scorers: Mapping[str, Scorer]
    higher_is_better: bool = False
    ranks: bool = False

    def table(
        self,
        df: DataFrame,
        task: Task,
        label_col: str,
        prediction_col: str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute the metric per group and return it with the ``by`` columns."""
        if task.objective not in self.scorers:
            raise ValueError(f"{self.name} can't score a {task.objective} task.")
        return self.scorers[task.objective](df, label_col, prediction_col, by).select(
            *by, self.name
        )

    def loss(self, score: float | None) -> float:
        """Convert a score to a loss, where lower is better. A missing score maps to infinity."""
        if score is None:
            return float("inf")
        return -score if self.higher_is_better else score


_REGRESSION_SCORERS = {REGRESSION: metrics.regression_scores}
_CLASSIFICATION_SCORERS = {
    BINARY: metrics.binary_scores,
    MULTICLASS: metrics.multiclass_scores,
}

RMSE = Metric("rmse", _REGRESSION_SCORERS)
MSE = Metric("mse", _REGRESSION_SCORERS)
MAE = Metric("mae", _REGRESSION_SCORERS)
LOG_LOSS = Metric("mean_loss", _CLASSIFICATION_SCORERS)
ACCURACY = Metric("accuracy", _CLASSIFICATION_SCORERS, higher_is_better=True)
AUC = Metric("auc", {BINARY: metrics.roc_auc}, higher_is_better=True, ranks=True)
APPROX_AUC = Metric(
    "auc", {BINARY: metrics.approx_roc_auc}, higher_is_better=True, ranks=True
)

METRIC_BY_LOSS = {
    "l2": RMSE,
    "l1": MAE,
    "binary_logloss": LOG_LOSS,
    "multi_logloss": LOG_LOSS,
}

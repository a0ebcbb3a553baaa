"""Define prediction tasks and infer them from a target column."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from foldwright.functions.numeric import argmax, rounded_label, threshold_label
from foldwright.functions.sql import named, present_double, quoted
from foldwright.operators.missing import drop_incomplete

REGRESSION = "regression"
BINARY = "binary"
MULTICLASS = "multiclass"

# Supported loss functions per objective; the first is the default.
LOSSES = {
    REGRESSION: ("l2", "l1"),
    BINARY: ("binary_logloss",),
    MULTICLASS: ("multi_logloss",),
}

MAX_CLASSES = 10_000


@dataclass(frozen=True)
class Task:
    """A prediction task: its objective, loss function and class values in ascending order.

    A prediction is a number for regression, the probability of the second class for a binary task,
    and an array of class probabilities for a multiclass task.
    """

    objective: str
    loss: str
    classes: Sequence[Any] = ()

    @classmethod
    def of(
        cls, objective: str, classes: Sequence[Any] = (), loss: str | None = None
    ) -> Self:
        if objective not in LOSSES:
            raise ValueError(
                f"Unknown objective {objective!r}; choose from {list(LOSSES)}."
            )
        if loss not in (None, *LOSSES[objective]):
            raise ValueError(f"Unknown loss {loss!r}; choose from {LOSSES[objective]}.")
        if objective == BINARY and set(classes) <= {0, 1} and len(classes) < 2:
            classes = (0, 1)
        if objective == BINARY and len(classes) != 2:
            raise ValueError(f"A binary target needs two classes, not {len(classes)}.")
        return cls(objective, loss or LOSSES[objective][0], tuple(classes))

    @property
    def has_classes(self) -> bool:
        return self.objective != REGRESSION

    def label(self, target_col: str) -> Column:
        """Encode the target as a label: its value for regression, otherwise its class index."""
        if not self.has_classes:
            return F.expr(present_double(target_col))
        position = F.array_position(F.lit(list(self.classes)), named(target_col))
        return (F.nullifzero(position) - 1).cast("double")

    def decide(self, prediction: Column, threshold: float | None = None) -> Column:
        """Decode a prediction to a target value. Binary tasks round if no threshold is given."""
        if not self.has_classes:
            return prediction
        if self.objective == MULTICLASS:
            class_index = argmax(prediction)
        elif threshold is None:
            class_index = rounded_label(prediction)
        else:
            class_index = threshold_label(prediction, threshold)
        return F.get(F.lit(list(self.classes)), class_index)


def count_rows_by_class(df: DataFrame, target_col: str) -> dict[Any, int]:
    """Return the row count per class, in ascending order of class value."""
    counts_df = drop_incomplete(df, [target_col]).groupBy(quoted(target_col)).count()
    class_counts = dict(counts_df.orderBy(quoted(target_col)).take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{target_col} has over {MAX_CLASSES} values; as a double it is regressed."
        )
    return class_counts


def infer_task(
    df: DataFrame, target_col: str, regression_loss: str = "l2"
) -> tuple[Task, dict[Any, int]]:
    """Infer the task and return it with the row count per class.

    Fractional target types imply regression; all other types imply classification.
    """
    if isinstance(df.schema[target_col].dataType, FractionalType):
        return Task.of(REGRESSION, loss=regression_loss), {}
    class_counts = count_rows_by_class(df, target_col)
    return (
        Task.of(BINARY if len(class_counts) == 2 else MULTICLASS, list(class_counts)),
        class_counts,
    )


def build_task_for_objective(df: DataFrame, target_col: str, objective: str) -> Task:
    """Build the task for an explicit objective, failing fast if the objective is unknown."""
    task = Task.of(objective)
    return (
        Task.of(objective, list(count_rows_by_class(df, target_col)))
        if task.has_classes
        else task
    )

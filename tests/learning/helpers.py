"""Helpers for building a training set from the example data."""

from foldwright.learning.dataset import FeatureLayout, TrainingSet
from foldwright.learning.task import infer_task
from foldwright.operators.schema import TableSpec

LAYOUT = FeatureLayout(["x", "noise", "constant"])


def training_set(df, target: str) -> TrainingSet:
    task, _ = infer_task(df, target)
    return TrainingSet.build(df, TableSpec(target), LAYOUT, task, keep=[target])

"""Operations on prediction tables with ``id``, ``model``, ``fold`` and a value column.

Predictions may be delivered more than once; duplicates are counted once. Predictions are joined to
each other and to the ground truth by id, never by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.numeric import has_no_gaps
from foldwright.functions.sql import present_double, quoted
from foldwright.operators.lookup import Lookup
from foldwright.operators.missing import drop_incomplete
from foldwright.operators.moments import exact_mean
from foldwright.operators.schema import union_tagged
from foldwright.runtime import materialize

PREDICTION = "prediction"
PROBABILITIES = "probabilities"
# The target value that a prediction maps to.
ANSWER = "answer"

_FOLD_VALUES = f"collect_set(struct(fold, {PREDICTION}))"


def prediction_columns(model_count: int) -> list[str]:
    """Return the pivoted prediction column names for ``model_count`` models."""
    return [f"pred_{i}" for i in range(model_count)]


def deduplicate(
    df: DataFrame, keys: Sequence[str], value_col: str = PREDICTION
) -> DataFrame:
    """Return distinct rows of the key and value columns, converting NaN values to null."""
    value_expr = f"{present_double(value_col)} AS {quoted(value_col)}"
    return df.selectExpr(*map(quoted, keys), value_expr).distinct()


def get_valid_predictions(
    df: DataFrame, keys: Sequence[str], value_col: str = PREDICTION
) -> DataFrame:
    """Return distinct rows of the key and value columns, excluding null and NaN values."""
    valid_df = df.where(
        f"{quoted(value_col)} IS NOT NULL AND NOT isnan({quoted(value_col)})"
    )
    return valid_df.select(*map(quoted, [*keys, value_col])).distinct()


def get_valid_class_probabilities(df: DataFrame, class_count: int) -> DataFrame:
    """Return distinct (id, fold, probabilities) rows that have a probability for every class."""
    probabilities = F.col(PROBABILITIES)
    valid_df = df.where(
        (F.size(probabilities) == class_count) & has_no_gaps(probabilities)
    )
    return valid_df.select("id", "fold", PROBABILITIES).distinct()


def join_ground_truth(
    predictions_df: DataFrame, labels_df: DataFrame, target_col: str
) -> DataFrame:
    """Inner join predictions to their ground-truth target values on id."""
    return predictions_df.join(labels_df.select("id", quoted(target_col)), "id")


def fold_means(predictions_df: DataFrame) -> DataFrame:
    """Average ``prediction`` per model and id over the ``fold_count`` folds with a valid value.

    Each id has few values, so ``collect_set`` deduplicates them without an extra shuffle.
    """
    is_valid = f"{present_double(PREDICTION)} IS NOT NULL"
    return (
        predictions_df.groupBy("model", "id")
        .agg(F.expr(f"{_FOLD_VALUES} FILTER (WHERE {is_valid}) AS folds"))
        .selectExpr(
            "model",
            "id",
            "size(folds) AS fold_count",
            f"{_fold_mean_sql('folds')} AS {PREDICTION}",
        )
    )


def fold_mean_probabilities(df: DataFrame, class_count: int) -> DataFrame:
    """Average the class probabilities per id over the ``fold_count`` valid folds."""
    mean_exprs = ", ".join(f"avg({PROBABILITIES}[{i}])" for i in range(class_count))
    return (
        get_valid_class_probabilities(df, class_count)
        .groupBy("id")
        .agg(
            F.expr("CAST(count(*) AS INT) AS fold_count"),
            F.expr(f"array({mean_exprs}) AS {PROBABILITIES}"),
        )
    )


def pivot_by_model(
    df: DataFrame, models: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per id with each model's prediction as ``pred_<i>``, plus ``extra_aggs``.

    Expects one value per model and id. Duplicates don't affect ``max``, so need no extra shuffle.
    """
    value_expr = present_double(PREDICTION)
    model_aggs = [
        F.expr(f"max(if(_place = {model_index}, {value_expr}, NULL)) AS {name}")
        for model_index, name in enumerate(prediction_columns(len(models)), 1)
    ]
    return _with_model_index(df, models).groupBy("id").agg(*extra_aggs, *model_aggs)


def pivot_fold_means(
    df: DataFrame, models: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per id with ``prediction_count`` and each model's fold mean as ``pred_<i>``.

    ``collect_set`` removes duplicates, leaving each id at most one value per model and fold. This
    takes a single aggregation, which can include ``extra_aggs`` and also supports streaming.
    """
    names = prediction_columns(len(models))
    fold_aggs = [
        F.expr(f"{_FOLD_VALUES} FILTER (WHERE _place = {model_index}) AS {name}")
        for model_index, name in enumerate(names, 1)
    ]
    return (
        _with_model_index(drop_incomplete(df, [PREDICTION]), models)
        .groupBy("id")
        .agg(*extra_aggs, *fold_aggs)
        .selectExpr(
            f"* EXCEPT ({', '.join(names)})",
            f"{' + '.join(f'size({name})' for name in names)} AS prediction_count",
            *[f"{_fold_mean_sql(name)} AS {name}" for name in names],
        )
    )


def standardize_by_model(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Standardize each model's predictions using both per-dataset and training set statistics.

    Both inputs must have one non-missing prediction per model and id. The output columns are
    ``dataset``, ``model``, ``id``, ``scaled_own`` and ``scaled_by_train``.
    """
    keys = ["dataset", "model"]
    predictions_df = union_tagged({"train": train_df, "test": test_df}, "dataset")
    predictions_df = materialize(predictions_df.select(*keys, "id", PREDICTION))
    train_stat_sql = (
        "max(if(dataset = 'train', {0}, NULL)) OVER (PARTITION BY model) AS train_{0}"
    )
    stats_df = (
        predictions_df.groupBy(*keys)
        .agg(
            F.expr(f"{exact_mean(PREDICTION)} AS mean"),
            F.expr(f"coalesce(nullif(stddev_pop({PREDICTION}), 0), 1) AS deviation"),
        )
        .selectExpr(
            "*", train_stat_sql.format("mean"), train_stat_sql.format("deviation")
        )
    )
    return (
        Lookup.measure(stats_df, keys)
        .attach(predictions_df, spread_by=["id"])
        .selectExpr(
            *keys,
            "id",
            f"({PREDICTION} - mean) / deviation AS scaled_own",
            f"({PREDICTION} - train_mean) / train_deviation AS scaled_by_train",
        )
    )


def _with_model_index(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Filter to the given models and add each model's 1-based index as ``_place``."""
    model = F.col("model")
    return df.where(model.isin(*models)).withColumn(
        "_place", F.array_position(F.lit(list(models)), model)
    )


def _fold_mean_sql(folds_col: str) -> str:
    """Build SQL for the mean of a set of fold predictions, summed in fold order."""
    sum_expr = f"aggregate(sort_array({folds_col}).{PREDICTION}, 0D, (total, value) -> total + value)"
    return f"try_divide({sum_expr}, size({folds_col}))"

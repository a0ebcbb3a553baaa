"""Model evaluation metrics, computed over a whole DataFrame or per group.

All functions assume that labels and predictions have no missing values. Groups are partially
aggregated before the shuffle, so low-cardinality or skewed grouping keys are not a problem.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.numeric import log_loss, argmax, threshold_label
from foldwright.functions.sql import double, join_identifiers, named, quoted
from foldwright.operators.ordering import OrderSpec, with_exclusive_prefix_sum
from foldwright.runtime import materialize_with_count

_CLASS_METRICS = ("class_precision", "class_recall", "f1")


def regression_errors(truth: str, prediction: str) -> list[Column]:
    """Build the ``row_count``, ``mse``, ``rmse``, ``mae`` and ``mean_prediction`` aggregates."""
    error = f"(CAST({quoted(prediction)} AS DOUBLE) - {quoted(truth)})"
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"avg({error} * {error}) AS mse"),
        F.expr(f"sqrt(avg({error} * {error})) AS rmse"),
        F.expr(f"avg(abs({error})) AS mae"),
        F.expr(f"avg({quoted(prediction)}) AS mean_prediction"),
    ]


def pooled_errors() -> list[Column]:
    """Build aggregates that combine ``regression_errors`` results, weighted by row count."""

    def weighted_mean(name: str) -> str:
        return f"sum({name} * row_count) / sum(row_count)"

    return [
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"{weighted_mean('mse')} AS mse"),
        F.expr(f"sqrt({weighted_mean('mse')}) AS rmse"),
        F.expr(f"{weighted_mean('mae')} AS mae"),
        F.expr(f"{weighted_mean('mean_prediction')} AS mean_prediction"),
    ]


def regression_scores(
    df: DataFrame, truth: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``regression_errors`` for each group."""
    return df.groupBy(*map(quoted, by)).agg(*regression_errors(truth, prediction))


def binary_scores(
    df: DataFrame, truth: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``mean_loss`` (log loss) and ``accuracy`` at 0.5 for 0/1 labels."""
    label, prob = named(truth), named(probability)
    true_class_prob = F.when(label == 1, prob).otherwise(1 - prob)
    return _aggregate_classification_metrics(
        df, true_class_prob, threshold_label(prob) == label, by
    )


def multiclass_scores(
    df: DataFrame, truth: str, probabilities: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``mean_loss`` and ``accuracy``; labels index ``probabilities``."""
    label = named(truth).cast("int")
    probs = named(probabilities)
    true_class_prob = F.coalesce(F.get(probs, label), F.lit(0.0))
    return _aggregate_classification_metrics(
        df, true_class_prob, argmax(probs) == label, by
    )


def roc_auc(df: DataFrame, truth: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc``.

    Tied pairs count as half, and the AUC is null if only one class is present. Rows are first
    aggregated by score. A prefix sum then counts the negatives below each distinct score; it is
    computed in slices to avoid processing a whole group in one task.
    """
    counts_df, num_scores = materialize_with_count(
        df.groupBy(*map(quoted, by), F.expr(f"{quoted(score)} AS _score")).agg(
            *_class_count_aggregates(truth)
        )
    )
    order = OrderSpec(["_score"], groups=by)
    ranked_df = with_exclusive_prefix_sum(
        counts_df, "_below", "negatives", order, row_count=num_scores
    )
    u_statistic = "sum(positives * (_below + negatives / 2))"
    return ranked_df.groupBy(*map(quoted, by)).agg(
        F.expr("coalesce(sum(positives), 0) AS positives"),
        F.expr("coalesce(sum(negatives), 0) AS negatives"),
        F.expr(
            f"try_divide({u_statistic}, CAST(sum(positives) AS DOUBLE) * sum(negatives)) AS auc"
        ),
    )


def approx_roc_auc(
    df: DataFrame,
    truth: str,
    score: str,
    by: Sequence[str] = (),
    max_error: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error`` in one pass that shuffles only sketches.

    Each class is represented by k evenly spaced quantiles of its scores. For any score
    distribution, this shifts the CDF by at most 1/(2k), and the sketch adds at most another 1/(2k).
    The AUC is then derived from the rank-sum statistic of the two sets of quantiles.
    """
    k = round(2 / max_error)
    percentiles = "array(" + ", ".join(f"{(i + 0.5) / k}D" for i in range(k)) + ")"
    sketch_sql = f"percentile_approx({quoted(score)}, {percentiles}, {2 * k})"
    quantiles_df = df.groupBy(*map(quoted, by)).agg(
        *_class_count_aggregates(truth),
        F.expr(f"{sketch_sql} FILTER (WHERE {quoted(truth)} = 1) AS _high"),
        F.expr(f"{sketch_sql} FILTER (WHERE {quoted(truth)} = 0) AS _low"),
    )

    def rank_sum(tie_breaker: int) -> str:
        """Build SQL summing the positives' ranks, sorted before (-1) or after (1) tied negatives."""
        merged = f"""sort_array(concat(
            transform(_high, q -> struct(q AS score, {tie_breaker} AS side)),
            transform(_low, q -> struct(q AS score, 0 AS side))))"""
        return f"aggregate(transform({merged}, (q, i) -> i * abs(q.side)), 0L, (a, b) -> a + b)"

    u_statistic = f"({rank_sum(-1)} + {rank_sum(1)}) / 2 - {k * (k - 1) // 2}"
    return quantiles_df.selectExpr(
        *map(quoted, by), "positives", "negatives", f"({u_statistic}) / {k * k} AS auc"
    )


def confusion_counts(
    df: DataFrame,
    truth: str,
    prediction: str,
    classes: Sequence[Any],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a confusion matrix with a row per ``actual`` class and ``predicted_<class>`` counts."""
    class_indices = range(len(classes))
    pair_counts_df = _count_class_pairs(df, truth, prediction, classes, by)
    count_sql = (
        "coalesce(try_element_at(cells, struct(_row AS actual, {} AS predicted)), 0L)"
    )
    return (
        pair_counts_df.groupBy(*map(quoted, by))
        .agg(
            F.expr(
                "map_from_entries(collect_list(((actual, predicted), count))) AS cells"
            )
        )
        .select("*", F.posexplode(F.lit(list(classes))).alias("_row", "actual"))
        .selectExpr(
            *map(quoted, by),
            "actual",
            *[
                f"{count_sql.format(i)} AS {quoted(f'predicted_{classes[i]}')}"
                for i in class_indices
            ],
        )
    )


def class_report(
    df: DataFrame,
    truth: str,
    prediction: str,
    classes: Sequence[Any],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, recall, F1 and support for each class, plus three summary rows.

    The summary rows are 'accuracy' (reported in ``f1``), 'macro avg' and 'weighted avg'. Undefined
    ratios (0/0) are reported as 0.
    """

    def build_summary(entry: str, exprs: Sequence[str]) -> str:
        metrics_sql = ", ".join(
            f"{sql} AS {name}" for sql, name in zip(exprs, _CLASS_METRICS)
        )
        return f"struct('{entry}' AS entry, {metrics_sql}, sum(support) AS support)"

    weighted_avgs = [
        _safe_divide(f"sum({name} * support)", "sum(support)")
        for name in _CLASS_METRICS
    ]
    summaries = [
        build_summary(
            "accuracy",
            [double(None), double(None), _safe_divide("sum(hits)", "sum(support)")],
        ),
        build_summary("macro avg", [f"avg({name})" for name in _CLASS_METRICS]),
        build_summary("weighted avg", weighted_avgs),
    ]
    class_rows = f"sort_array(collect_list(struct(entry, {join_identifiers(_CLASS_METRICS)}, support)))"
    return (
        _compute_per_class_metrics(
            _count_class_pairs(df, truth, prediction, classes, by), classes, by
        )
        .groupBy(*map(quoted, by))
        .agg(F.expr(f"concat({class_rows}, array({', '.join(summaries)})) AS entries"))
        .selectExpr(*map(quoted, by), "inline(entries)")
    )


def with_mean_over_folds(
    fold_scores: DataFrame, score: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's unweighted mean of non-null scores to a DataFrame with one row per fold."""
    fold_columns = join_identifiers(
        column for column in fold_scores.columns if column not in by
    )
    return (
        fold_scores.groupBy(*map(quoted, by))
        .agg(
            F.expr(f"collect_list(struct({fold_columns})) AS _folds"),
            F.expr(f"avg({quoted(score)}) AS {quoted(output_col)}"),
        )
        .selectExpr(*map(quoted, by), "inline(_folds)", quoted(output_col))
    )


def _aggregate_classification_metrics(
    df: DataFrame, true_class_prob: Column, is_correct: Column, by: Sequence[str]
) -> DataFrame:
    return df.groupBy(*map(quoted, by)).agg(
        F.expr("count(*) AS row_count"),
        F.avg(log_loss(true_class_prob)).alias("mean_loss"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _class_count_aggregates(truth: str) -> list[Column]:
    return [
        F.expr(f"count_if({quoted(truth)} = 1) AS positives"),
        F.expr(f"count_if({quoted(truth)} = 0) AS negatives"),
    ]


def _count_class_pairs(
    df: DataFrame,
    truth: str,
    prediction: str,
    classes: Sequence[Any],
    by: Sequence[str],
) -> DataFrame:
    """Count rows for each pair of ``actual`` and ``predicted`` indices into ``classes``."""
    class_array = F.lit(list(classes))
    class_indices = [
        (F.array_position(class_array, named(column)) - 1).cast("int").alias(name)
        for name, column in (("actual", truth), ("predicted", prediction))
    ]
    return df.groupBy(*map(quoted, by), *class_indices).count()


def _compute_per_class_metrics(
    pair_counts_df: DataFrame, classes: Sequence[Any], by: Sequence[str]
) -> DataFrame:
    """Compute counts and metrics from ``_count_class_pairs`` output, one ``entry`` per class."""

    def sum_counts_if(condition: str, name: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0)) AS {name}")

    class_entries = F.posexplode(F.lit([str(name) for name in classes])).alias(
        "place", "entry"
    )
    return (
        pair_counts_df.select("*", class_entries)
        .groupBy(*map(quoted, by), "entry")
        .agg(
            sum_counts_if("actual = place", "support"),
            sum_counts_if("predicted = place", "guesses"),
            sum_counts_if("actual = place AND predicted = place", "hits"),
        )
        .selectExpr(
            "*",
            f"{_safe_divide('hits', 'guesses')} AS class_precision",
            f"{_safe_divide('hits', 'support')} AS class_recall",
            f"{_safe_divide('2 * hits', 'guesses + support')} AS f1",
        )
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

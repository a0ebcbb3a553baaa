"""Queries that evaluate predictions from external models.

Predictions are deduplicated and scored only if they are not missing and have a ground truth value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import rounded_label, threshold_label
from foldwright.operators import metrics, predictions, trials
from foldwright.operators.predictions import PREDICTION, PROBABILITIES
from foldwright.queries.catalog import GRADES, table
from foldwright.runtime import new_scratch_path
from foldwright.sources.rejects import quarantine_rejects

RAIN_CLASSES = (0, 1)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regressor's out-of-fold MSE, RMSE and MAE."""
    return metrics.regression_scores(
        _load_price_predictions(spark, data_dir), "price", PREDICTION, ["model"]
    )


def fold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regressor's RMSE per fold and the mean across folds."""
    group_cols = ["model", "fold"]
    scores_df = metrics.regression_scores(
        _load_price_predictions(spark, data_dir, "fold"),
        "price",
        PREDICTION,
        group_cols,
    )
    fold_scores_df = scores_df.select(*group_cols, "row_count", "rmse")
    return metrics.with_mean_over_folds(fold_scores_df, "rmse", "mean_rmse", ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact area under the ROC curve."""
    return metrics.roc_auc(
        _load_rain_predictions(spark, data_dir), "rainfall", "probability", ["model"]
    )


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC per fold and the mean across folds."""
    group_cols = ["model", "fold"]
    scores_df = metrics.roc_auc(
        _load_rain_predictions(spark, data_dir, "fold"),
        "rainfall",
        "probability",
        group_cols,
    )
    fold_scores_df = scores_df.selectExpr(
        *group_cols, "positives + negatives AS row_count", "auc"
    )
    return metrics.with_mean_over_folds(fold_scores_df, "auc", "mean_auc", ["model"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each classifier's ROC AUC from quantile sketches, without sorting the scores."""
    return metrics.approx_roc_auc(
        _load_rain_predictions(spark, data_dir), "rainfall", "probability", ["model"]
    )


def binary_loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's log loss and its accuracy at a threshold of 0.5."""
    return metrics.binary_scores(
        _load_rain_predictions(spark, data_dir), "rainfall", "probability", ["model"]
    )


def multiclass_loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy for each fold model of the grade classifier."""
    scores_df = table(spark, data_dir, "grade_scores")
    valid_df = predictions.get_valid_class_probabilities(scores_df, len(GRADES))
    labelled_df = predictions.join_ground_truth(
        valid_df, table(spark, data_dir, "price_train"), "grade"
    )
    return metrics.multiclass_scores(labelled_df, "grade", PROBABILITIES, ["fold"])


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix."""
    labels_df = _load_predicted_rain_labels(spark, data_dir)
    return metrics.confusion_counts(
        labels_df, "rainfall", "label", RAIN_CLASSES, ["model"]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision, recall and F1 per class, plus accuracy and averages."""
    labels_df = _load_predicted_rain_labels(spark, data_dir)
    return metrics.class_report(labels_df, "rainfall", "label", RAIN_CLASSES, ["model"])


def probability_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rain probabilities to thresholded and rounded labels, which differ only at 0.5."""
    scores_df = table(spark, data_dir, "rain_scores")
    probability = F.col("probability")
    return predictions.deduplicate(scores_df, ["model", "id"], "probability").select(
        "model",
        "id",
        threshold_label(probability).alias("threshold_label"),
        rounded_label(probability).alias("rounded_label"),
    )


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best parameters, quarantining studies with an unknown objective."""
    trials_df = table(spark, data_dir, "tuning_trials")
    rejected_df = trials.rejected_studies(trials_df)
    quarantine_rejects(
        rejected_df, new_scratch_path(spark, "rejected_studies"), "Rejected studies"
    )
    return trials.best_trials(trials_df).select("*", "params.*").drop("params")


def _load_price_predictions(
    spark: SparkSession, data_dir: str, *extra_keys: str
) -> DataFrame:
    valid_df = predictions.get_valid_predictions(
        table(spark, data_dir, "price_oof"), ["model", "id", *extra_keys]
    )
    return predictions.join_ground_truth(
        valid_df, table(spark, data_dir, "price_train"), "price"
    )


def _load_rain_predictions(
    spark: SparkSession, data_dir: str, *extra_keys: str
) -> DataFrame:
    scores_df = table(spark, data_dir, "rain_scores")
    valid_df = predictions.get_valid_predictions(
        scores_df, ["model", "id", *extra_keys], "probability"
    )
    return predictions.join_ground_truth(
        valid_df, table(spark, data_dir, "weather_train"), "rainfall"
    )


def _load_predicted_rain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_rain_predictions(spark, data_dir).withColumn(
        "label", threshold_label(F.col("probability"))
    )

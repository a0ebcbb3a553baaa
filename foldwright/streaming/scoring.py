"""Preprocess and score streams using previously fitted and saved preprocessors and models."""

from pyspark.sql import DataFrame

from foldwright.learning.trained_model import TrainedModel
from foldwright.operators.predictions import ANSWER, PREDICTION
from foldwright.operators.preprocessing import FeatureHook, Preprocessor
from foldwright.runtime import create_small_df
from foldwright.streaming.batch_table import BatchTable, LiveTable
from foldwright.streaming.runner import start_foreach_batch


def preprocess_stream(
    stream: DataFrame,
    preprocessor_path: str,
    output: str,
    interval: str | None = None,
    hook: FeatureHook | None = None,
) -> LiveTable:
    """Transform incoming rows with the saved preprocessor and append them to the output table."""
    preprocessor = Preprocessor.load(stream.sparkSession, preprocessor_path, hook)
    return _start_append_query(stream, preprocessor.transform, output, interval)


def score_stream(
    stream: DataFrame,
    model_path: str,
    output: str,
    interval: str | None = None,
    hook: FeatureHook | None = None,
) -> LiveTable:
    """Score incoming rows with the saved model and append their ``prediction`` and ``answer``."""
    model = TrainedModel.load(stream.sparkSession, model_path, hook)

    def score(df: DataFrame) -> DataFrame:
        scored_df = model.score(df)
        return scored_df.withColumn(
            ANSWER, model.task.decide(scored_df[PREDICTION], threshold=0.5)
        )

    return _start_append_query(stream, score, output, interval)


def _start_append_query(
    stream: DataFrame, transform: FeatureHook, output: str, interval: str | None
) -> LiveTable:
    """Start a query that transforms and appends each micro-batch.

    Transforming per batch lets joins with large encoding tables spread hot keys across tasks.
    """
    spark = stream.sparkSession
    schema = transform(create_small_df(spark, [], stream.schema)).schema
    table = BatchTable(spark, f"{output}/table", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write_batch(transform(batch_df), batch_id)

    return LiveTable(
        start_foreach_batch(stream, process_batch, output, interval), table
    )

"""Streaming aggregations that update incrementally as rows arrive.

No watermark is set, so late rows are never dropped and the results don't depend on arrival order
or micro-batch boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.numeric import weighted_sum
from foldwright.functions.sql import quoted
from foldwright.operators import predictions
from foldwright.operators.lookup import broadcast_if_small
from foldwright.operators.metrics import pooled_errors, regression_errors
from foldwright.operators.missing import drop_incomplete, missing_summary
from foldwright.operators.predictions import PREDICTION
from foldwright.sources.range_table import RangeTable
from foldwright.streaming.batch_table import BATCH_COLUMN, BatchTable, LiveTable
from foldwright.streaming.runner import start_foreach_batch

FOLD_SLOTS = 10


def track_missing_values(
    stream: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain a running ``missing_summary`` of the stream. The state is a single row of counts."""
    summary_df = missing_summary(stream).where("row_count > 0")
    return _start_upsert_query(summary_df, ["column_name"], output, interval)


def track_regression_errors(
    stream: DataFrame,
    labels_df: DataFrame,
    target: str,
    output: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain error metrics against static ground truth, counting each id once per model.

    On first start, the ground truth is copied to ``output``, range-partitioned by integer id.
    Each batch reads only the ranges that contain its ids.
    """
    truth_table = RangeTable.of(
        labels_df.select("id", quoted(target)), "id", f"{output}/truth"
    )

    def compute_errors(predictions_df: DataFrame, truth_df: DataFrame) -> DataFrame:
        last_written_at = F.max("written_at").alias("last_written_at")
        joined_df = predictions.join_ground_truth(predictions_df, truth_df, target)
        return joined_df.groupBy("model").agg(
            *regression_errors(target, PREDICTION), last_written_at
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every batch stores running totals for all models, so only the previous one is needed.
        totals_df = table.changes(batches=[batch_id - 1]).drop(BATCH_COLUMN)
        batch_df = broadcast_if_small(batch_df)
        partials_df = compute_errors(batch_df, truth_table.around(batch_df)).union(
            totals_df
        )
        last_written_at = F.max("last_written_at").alias("last_written_at")
        table.write_batch(
            partials_df.groupBy("model").agg(*pooled_errors(), last_written_at),
            batch_id,
        )

    schema = compute_errors(stream, labels_df).schema
    table = BatchTable(stream.sparkSession, f"{output}/table", schema, ["model"])
    valid_df = drop_incomplete(stream, [PREDICTION]).select(
        "model", "id", PREDICTION, "written_at"
    )
    deduplicated_df = deduplicate_stream(valid_df, ["model", "id"])
    return LiveTable(
        start_foreach_batch(deduplicated_df, process_batch, output, interval, "update"),
        table,
    )


def track_blend(
    stream: DataFrame,
    weights: Mapping[str, float],
    blend_column: str,
    output: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain, per id, each model's running mean across folds and their blend in ``blend_column``."""
    # Skip rewriting ids that receive only duplicates in a batch. To detect this, each id's state
    # has a fixed number of slots holding the first-seen time of each (model, fold). If folds
    # collide in a slot, the id is rewritten to be safe.
    model_index = F.array_position(F.lit(list(weights)), F.col("model")) - 1
    slot = model_index * FOLD_SLOTS + F.pmod("fold", F.lit(FOLD_SLOTS))
    batch_time = F.col("_batch_time")
    first_seen = [
        F.min(F.when(slot == index, batch_time))
        for index in range(len(weights) * FOLD_SLOTS)
    ]
    time_aggs = F.array_compact(F.array(*first_seen)).alias("_firsts"), F.max(
        batch_time
    ).alias("_latest")
    changed_df = (
        predictions.pivot_fold_means(
            _with_batch_time(stream), list(weights), *time_aggs
        )
        .where("array_max(_firsts) = _latest OR size(_firsts) < prediction_count")
        .drop("_firsts", "_latest")
    )
    blend = weighted_sum(
        predictions.prediction_columns(len(weights)), list(weights.values())
    )
    return _start_upsert_query(
        changed_df.withColumn(blend_column, blend), ["id"], output, interval
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. Requires update mode.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so
    a heavily duplicated row doesn't cause task skew.
    """
    value_aggs = [
        F.max(quoted(name)).alias(name) for name in stream.columns if name not in keys
    ]
    return (
        _with_batch_time(stream)
        .groupBy(*map(quoted, keys))
        .agg(*value_aggs, F.expr("min(_batch_time) = max(_batch_time) AS _is_first"))
        .where("_is_first")
        .drop("_is_first")
    )


def _with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a timestamp that is constant within a micro-batch and stable across replays."""
    return stream.withColumn("_batch_time", F.current_timestamp())


def _start_upsert_query(
    updates_df: DataFrame, keys: Sequence[str], output: str, interval: str | None
) -> LiveTable:
    table = BatchTable(
        updates_df.sparkSession, f"{output}/table", updates_df.schema, keys
    )
    return LiveTable(
        start_foreach_batch(updates_df, table.write_batch, output, interval, "update"),
        table,
    )

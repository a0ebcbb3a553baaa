"""Read tables as streams and start queries that resume from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from foldwright.sources import files

# Use RocksDB because deduplicating without a watermark needs more state than fits on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    max_batch_bytes: int = 2**38,
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file, in size-limited micro-batches."""
    # The file source requires a directory or a glob, so turn the last path segment into a glob.
    parent, slash, name = files.escape_glob(location.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``output``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its id.

    Any ``STATE_SETTINGS`` not already set on the session are applied to this query only.
    """
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, STATE_SETTINGS[key])
    try:
        return start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            output,
            interval,
        )
    finally:
        for key in unset_keys:
            conf.unset(key)

"""Helpers for processing text in size-bounded Arrow chunks and staging results in shared storage."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.llm.arrays import slice_by_size
from foldwright.runtime import configured, new_scratch_path
from foldwright.workers import ship_library

Columns = Mapping[str, Any]

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that empty rows also count toward the chunk limit.
ROW_BYTES = 64
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(8 * CHUNK_BYTES))
    ship_library(spark)


@lru_cache(maxsize=1)
def kept_by_worker(make: Callable[..., Any], *arguments: Any) -> Any:
    """Return ``make(*arguments)``, cached on the worker across tasks that set ``keep_state``."""
    return make(*arguments)


def release_worker_memory() -> None:
    """Release cached state and unused memory, since worker processes outlive their jobs."""
    kept_by_worker.cache_clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``limit`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    keep_state: bool = False,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing the columns in ``schema``."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, output_schema)
            for columns in func(batches)
        )
        if not keep_state:
            release_worker_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    limit: int = CHUNK_BYTES,
    keep_state: bool = False,
) -> DataFrame:
    """Apply ``func`` to each chunk produced by ``iter_chunks``, without a shuffle."""
    return map_partitions(
        df,
        lambda batches: map(func, iter_chunks(batches, column, limit)),
        schema,
        keep_state,
    )


def write_table(df: DataFrame, path: str, **options: Any) -> DataFrame:
    """Write ``df`` as Parquet, clean up its shuffle files, and return the stored table."""
    with configured(df.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in shared storage. Unlike a checkpoint, this supports column pruning."""
    # Rows can be large, so the writer must check its buffer sizes frequently.
    parquet_options = {
        "parquet.block.size": 16 * CHUNK_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    return write_table(
        df,
        new_scratch_path(df.sparkSession, name),
        compression="zstd",
        **parquet_options,
    )

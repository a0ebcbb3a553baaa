"""A streaming sink that stores each micro-batch's changes as one committed run."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldwright.functions.sql import join_identifiers
from foldwright.sources.runs import Report, Run, list_finished_runs

ROWS_DIR = "rows"
BATCH_COLUMN = "batch_no"

_BATCH_NUMBER_PATTERN = r".*-([0-9]+)/run-"


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table that upserts each batch by ``keys``, or appends it if there are none.

    Writes are idempotent: replayed batches are skipped and partially written ones are ignored.
    Write cost scales with the size of the batch, not the table.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()

    def has_batch(self, batch_id: int) -> bool:
        return bool(list_finished_runs(self.spark, self._batch_folder(batch_id)))

    def start_batch(self, batch_id: int) -> Run:
        """Start a run for a batch, which can write additional tables alongside ``ROWS_DIR``."""
        return Run.start(self.spark, self._batch_folder(batch_id))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            # Spark commits a batch's state only after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        run = self.start_batch(batch_id)
        run.write(ROWS_DIR, batch_df)
        run.finish()

    def report(self, batch_id: int) -> Report:
        """Return the run report of a committed batch."""
        return Run.require(self.spark, self._batch_folder(batch_id)).report

    def changes(
        self,
        table_name: str = ROWS_DIR,
        schema: StructType | None = None,
        *,
        batches: Collection[int],
    ) -> DataFrame:
        """Read ``table_name`` from each committed batch in ``batches``, adding ``batch_no``."""
        folders = map(self._batch_folder, batches)
        run_paths = [
            path
            for folder in folders
            for path in list_finished_runs(self.spark, folder)[-1:]
        ]
        return self._scan(run_paths, table_name, schema or self.schema)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream runs."""
        return self._merged(self._runs("batch"))

    def compact(self) -> None:
        """Write a snapshot of the table so that later reads need not merge the existing batches."""
        batch_paths = self._runs("batch")
        if batch_paths:
            run = Run.start(
                self.spark, f"{self.folder}/snapshot-{max(batch_paths):09d}"
            )
            run.write(ROWS_DIR, self._merged(batch_paths))
            run.finish()

    def _merged(self, batch_paths: Mapping[int, str]) -> DataFrame:
        snapshot_batch_id, snapshot_path = max(
            self._runs("snapshot").items(), default=(-1, None)
        )
        run_paths = [
            path
            for batch_id, path in batch_paths.items()
            if batch_id > snapshot_batch_id
        ]
        run_paths += [snapshot_path] if snapshot_path else []
        df = self._scan(run_paths, ROWS_DIR, self.schema)
        if self.keys and len(run_paths) > 1:
            rank_expr = f"row_number() OVER (PARTITION BY {join_identifiers(self.keys)} ORDER BY {BATCH_COLUMN} DESC)"
            df = df.withColumn("_age", F.expr(rank_expr)).where("_age = 1")
        return df.drop(BATCH_COLUMN, "_age")

    def _runs(self, prefix: str) -> dict[int, str]:
        """Return the committed run path of each batch or snapshot, keyed by batch id."""
        paths = list_finished_runs(self.spark, self.folder, within=f"{prefix}-*")
        return {int(re.match(_BATCH_NUMBER_PATTERN, path)[1]): path for path in paths}

    def _scan(
        self, run_paths: Sequence[str], table_name: str, schema: StructType
    ) -> DataFrame:
        batch_id = F.regexp_extract(
            "_metadata.file_path", _BATCH_NUMBER_PATTERN, 1
        ).cast("bigint")
        df = self.spark.read.schema(schema).parquet(
            *[f"{path}/{table_name}" for path in run_paths]
        )
        return df.withColumn(BATCH_COLUMN, batch_id)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id:09d}"


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: BatchTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.table.read()

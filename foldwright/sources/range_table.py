"""A table range-partitioned by key, so that lookups read only the relevant files."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import quoted
from foldwright.operators.ordering import with_range_bucket
from foldwright.runtime import IntSetting
from foldwright.sources.runs import Report, Run, run_stage

ROWS_PER_RANGE = IntSetting("spark.foldwright.rowsPerRange", 500_000)
# Caps the size of the in-memory range index. Larger tables get more rows per range.
MAX_RANGES = 50_000

_ROWS_DIR = "rows"


@dataclass(frozen=True)
class RangeTable:
    """A finished run whose report indexes its files, sorted by their minimum integer key."""

    run: Run
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str, output_dir: str) -> Self:
        """Write rows with a non-null key to ``output_dir``, or reuse a matching finished run."""
        spark, key_col = df.sparkSession, quoted(key)

        def write_ranges(run: Run) -> Report:
            non_null_df = df.where(f"{key_col} IS NOT NULL")
            num_ranges = min(
                MAX_RANGES,
                math.ceil(max(1, non_null_df.count()) / ROWS_PER_RANGE.get(spark)),
            )
            written_df = run.write(
                _ROWS_DIR, non_null_df.repartitionByRange(num_ranges, key_col)
            )
            min_keys = (
                written_df.groupBy("_metadata.file_name").agg(F.min(key_col)).collect()
            )
            return {
                "ranges": sorted(
                    (min_key, file_name) for file_name, min_key in min_keys
                )
            }

        inputs = {"schema": df.schema.simpleString(), "key": key}
        return cls(
            run_stage(spark, output_dir, write_ranges, inputs=inputs, resume=True), key
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows from the range partitions that cover any key in ``keys_df``."""
        ranges = self.run.report["ranges"]
        min_keys = F.from_json(
            F.lit(str([min_key for min_key, _ in ranges])), "array<bigint>"
        )
        keys_with_bounds = keys_df.select(
            F.expr(quoted(self.key)).alias("_key"), min_keys.alias("_splits")
        )
        buckets = (
            with_range_bucket(keys_with_bounds, len(ranges))
            .select("_zone")
            .distinct()
            .collect()
        )
        paths = [
            f"{self.run.location(_ROWS_DIR)}/{ranges[bucket - 1][1]}"
            for (bucket,) in buckets
            if bucket
        ]
        return keys_df.sparkSession.read.schema(self.run.schema(_ROWS_DIR)).parquet(
            *paths
        )

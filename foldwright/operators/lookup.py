"""Join lookup tables of unknown size to DataFrames whose join keys may be skewed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import join_identifiers
from foldwright.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_KEY,
    IntSetting,
    materialize_with_metrics,
)

# Per-row memory overhead in a hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 48
# Maximum entries in the broadcast hot key table. Above this limit, hot keys share hash buckets.
HOT_KEY_ENTRIES = IntSetting("spark.foldwright.hotKeyEntries", 1_000_000)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, and its measured size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize the table and measure its size in the same pass."""
        materialized_df, size_bytes = _materialize_with_size(table)
        return cls(materialized_df, keys, size_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.size_bytes <= BROADCAST_BYTES.get(self.table.sparkSession)

    def attach(
        self,
        left_df: DataFrame,
        spread_by: Sequence[str],
        *,
        how: str = "left",
        row_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to ``left_df``, using a broadcast join if it is small, else a salted join.

        Rows with a hot key are distributed across tasks by hashing the ``spread_by`` columns.
        ``row_keys`` is an optional cheaper source of ``left_df``'s join keys for hot key detection.
        """
        join_keys = list(self.keys)
        spark = left_df.sparkSession
        if self.is_small:
            return left_df.join(F.broadcast(self.table), join_keys, how)

        key_hash_sql = f"xxhash64({join_identifiers(join_keys)}) AS _key_hash"
        key_salts_df, metrics = materialize_with_metrics(
            (left_df if row_keys is None else row_keys)
            .groupBy(F.expr(key_hash_sql))
            .agg(F.expr(f"ceil(count(*) / {ROWS_PER_KEY.get(spark)}) AS _salts")),
            key_count="count(*)",
            hot_count="count_if(_salts > 1)",
        )
        lookup_df = self.table.selectExpr("*", key_hash_sql)
        if metrics["key_count"] * ROW_OVERHEAD_BYTES <= BROADCAST_BYTES.get(spark):
            # With few distinct keys (e.g. a streaming micro-batch), shuffle only the matching rows.
            lookup_df = lookup_df.join(F.broadcast(key_salts_df), "_key_hash", "semi")
        # Keys that share a bucket all use the salt count of its hottest key.
        max_buckets = HOT_KEY_ENTRIES.get(spark)
        bucket_sql = (
            "_key_hash"
            if metrics["hot_count"] <= max_buckets
            else f"pmod(_key_hash, {max_buckets})"
        )
        hot_keys_df = (
            key_salts_df.where("_salts > 1")
            .groupBy(F.expr(f"{bucket_sql} AS _entry"))
            .agg(F.expr("max(_salts) AS _salts"))
        )

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            joined_df = df.withColumn("_entry", F.expr(bucket_sql)).join(
                F.broadcast(hot_keys_df), "_entry", "left"
            )
            return joined_df.selectExpr("*", f"{salt_sql} AS _salt").drop(
                "_key_hash", "_entry", "_salts"
            )

        row_salt_sql = (
            f"pmod(xxhash64({join_identifiers(spread_by)}), coalesce(_salts, 1))"
        )
        salted_df = add_salt(left_df.selectExpr("*", key_hash_sql), row_salt_sql)
        replicated_df = add_salt(
            lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, "_salt"], how
        ).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits the size threshold."""
    materialized_df, size_bytes = _materialize_with_size(df)
    return (
        F.broadcast(materialized_df)
        if size_bytes <= BROADCAST_BYTES.get(df.sparkSession)
        else materialized_df
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    row_bytes = f"octet_length(to_json(struct({join_identifiers(df.columns)}))) + {ROW_OVERHEAD_BYTES}"
    materialized_df, metrics = materialize_with_metrics(
        df, size=f"coalesce(sum({row_bytes}), 0)"
    )
    return materialized_df, metrics["size"]

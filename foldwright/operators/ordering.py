"""Scalable row numbers, prefix sums and lookback windows.

A standard window processes each partition in a single task, or the whole table if unpartitioned.
This module range-partitions rows by sort key (group keys first) into similarly sized slices, using
split keys from a bounded sample, so a skewed group gets tasks in proportion to its row count. Split
keys are embedded in the plan as literals, so a task retried after executor loss sees the same rows.

Sort keys must be unique within each group.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldwright import DEFAULT_SEED
from foldwright.functions.sql import join_identifiers, quoted
from foldwright.runtime import ROWS_PER_TASK

MIN_SLICE_ROWS = 5_000
MAX_SAMPLED_KEYS = 2_000_000
SAMPLED_KEYS_PER_SLICE = 64
# Approximate ratio of a slice's size to the overlap replicated into the next slice.
SLICE_TO_OVERLAP_RATIO = 32

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class OrderSpec:
    """Ascending sort order by ``keys`` within each group, or globally if ``groups`` is empty."""

    keys: Sequence[str]
    groups: Sequence[str] = ()

    @property
    def slice_window(self) -> str:
        return f"PARTITION BY {join_identifiers(['_slice', *self.groups])} ORDER BY {join_identifiers(self.keys)}"

    @property
    def sort_key(self) -> str:
        names = [*self.groups, *self.keys]
        return (
            "struct("
            + ", ".join(f"{quoted(n)} AS k{i}" for i, n in enumerate(names))
            + ")"
        )

    def shares_group_with(self, sort_key: str) -> str:
        conditions = [
            f"{quoted(name)} <=> {sort_key}.k{i}" for i, name in enumerate(self.groups)
        ]
        return " AND ".join(conditions) or "true"


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: OrderSpec,
    *,
    start: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Number the rows of each group consecutively from ``start``."""
    window_expr = f"row_number() OVER ({order.slice_window}) + ({start - 1}L)"
    return _add_slice_offsets(df, output_col, order, "1", window_expr, row_count)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: OrderSpec,
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Add the sum of the integer column ``value_col`` over the preceding rows in each group."""
    window_spec = (
        f"{order.slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    window_expr = f"coalesce(sum({quoted(value_col)}) OVER ({window_spec}), 0)"
    return _add_slice_offsets(
        df, output_col, order, quoted(value_col), window_expr, row_count
    )


def with_lookback(
    df: DataFrame,
    order: OrderSpec,
    lookback: int,
    build_exprs: Callable[[str], Mapping[str, str]],
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Add window columns over at most ``lookback`` preceding rows, using a single shuffle.

    ``build_exprs`` takes the SQL window spec and returns SQL expressions keyed by output column.
    Each slice's tail is replicated into the next slice as window history and dropped afterwards.
    """
    bucketed_df, split_count = _assign_range_buckets(
        df, order, max(lookback, 1), row_count
    )
    # Each slice spans two buckets: its body (even) and the tail shared with the next slice (odd).
    primary_slice = "shiftright(_zone, 1)"
    slice_expr = f"explode(if((_zone & 1) = 0, array({primary_slice}), array({primary_slice}, {primary_slice} + 1))) AS _slice"
    window_exprs = build_exprs(order.slice_window)
    return (
        bucketed_df.selectExpr(*map(quoted, df.columns), "_zone", slice_expr)
        .repartitionById(split_count // 2 + 1, "_slice")
        .selectExpr(
            "*", *[f"{sql} AS {quoted(name)}" for name, sql in window_exprs.items()]
        )
        .where(f"_slice = {primary_slice}")
        .drop("_zone", "_slice")
    )


def with_range_bucket(df: DataFrame, split_count: int) -> DataFrame:
    """Add the bucket index ``_zone``: the number of ascending ``_splits`` that are <= ``_key``."""
    # Spark would treat a window partitioned by a constant bucket as unpartitioned and warn.
    bucketed_df = df.withColumn(
        "_zone", F.expr("0" if split_count else "hash(_key) & 0")
    )
    # Unroll the binary search so that it stays within generated code.
    for bit in reversed(range(split_count.bit_length())):
        at_or_above_split = f"_key >= get(_splits, _zone + {2**bit - 1})"
        bucketed_df = bucketed_df.withColumn(
            "_zone", F.expr(f"_zone + if({at_or_above_split}, {2**bit}, 0)")
        )
    return bucketed_df


def _add_slice_offsets(
    df: DataFrame,
    output_col: str,
    order: OrderSpec,
    value_expr: str,
    window_expr: str,
    row_count: int | None,
) -> DataFrame:
    """Offset each per-slice running total by the group's total from preceding slices.

    Only the group containing a split key can span that boundary, so one offset per slice is
    enough regardless of the number of groups.
    """
    bucketed_df, split_count = _assign_range_buckets(df, order, 0, row_count)
    sliced_df = bucketed_df.withColumnRenamed("_zone", "_slice")
    in_lower_split_group = order.shares_group_with("get(_splits, _slice - 1)")
    in_upper_split_group = order.shares_group_with("get(_splits, _slice)")
    subtotals_df = sliced_df.groupBy("_slice").agg(
        F.expr(f"coalesce(sum({value_expr}) FILTER (WHERE {in_upper_split_group}), 0)"),
        F.expr(f"bool_or({in_lower_split_group} AND {in_upper_split_group})"),
    )
    offsets = [0] * (split_count + 2)
    for slice_id, subtotal, spans_slice in (
        sorted(subtotals_df.collect()) if split_count else ()
    ):
        offsets[slice_id + 1] = subtotal + (offsets[slice_id] if spans_slice else 0)
    return (
        sliced_df.withColumn(
            "_carried", F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
        )
        .selectExpr(
            *map(quoted, df.columns),
            "_slice",
            f"if({in_lower_split_group}, _carried[_slice], 0) _base",
        )
        .repartitionById(split_count + 1, "_slice")
        .selectExpr(
            *map(quoted, df.columns), f"_base + {window_expr} AS {quoted(output_col)}"
        )
    )


def _assign_range_buckets(
    df: DataFrame, order: OrderSpec, overlap: int, row_count: int | None
) -> tuple[DataFrame, int]:
    """Add split keys (``_splits``) and a bucket index (``_zone``); also return the split count."""
    keyed_df = df.selectExpr("*", f"{order.sort_key} AS _key")
    total_rows = df.count() if row_count is None else row_count
    splits_json, split_count = _sample_split_keys(
        keyed_df.select("_key"), total_rows, overlap
    )
    split_type = ArrayType(keyed_df.schema["_key"].dataType)
    with_splits_df = keyed_df.withColumn(
        "_splits", F.from_json(F.lit(splits_json), split_type, _LOSSLESS_JSON_OPTIONS)
    )
    return with_range_bucket(with_splits_df, split_count), split_count


def _sample_split_keys(
    keys_df: DataFrame, row_count: int, overlap: int
) -> tuple[str, int]:
    """Return evenly spaced split keys from a sample as JSON, along with their count.

    With an overlap, each split is preceded by the sampled key ``overlap`` positions earlier. Sampled
    keys come from actual rows, so the range from that key to the split has at least that many rows.
    """
    stride = max(SAMPLED_KEYS_PER_SLICE, SLICE_TO_OVERLAP_RATIO * overlap)
    if row_count <= stride:
        return "[]", 0
    slice_count = _slice_count(keys_df.sparkSession, row_count)
    fraction = min(1.0, min(slice_count * stride, MAX_SAMPLED_KEYS) / row_count)
    spacing = f"greatest({stride // 2}, ceil(size(sampled) / {slice_count}))"
    is_split = f"i > 0 AND i % {spacing} = 0"
    starts_overlap = (
        f"i > 0 AND (i + {overlap}) % {spacing} = 0 AND i + {overlap} < size(sampled)"
    )
    return tuple(
        keys_df.sample(fraction, DEFAULT_SEED)
        .selectExpr("sort_array(collect_list(_key)) AS sampled")
        .selectExpr(
            f"filter(sampled, (key, i) -> {is_split} OR {starts_overlap}) AS splits"
        )
        .select(F.to_json("splits", _LOSSLESS_JSON_OPTIONS), F.size("splits"))
        .first()
    )


def _slice_count(spark: SparkSession, row_count: int) -> int:
    """Choose the slice count: one per core given enough rows, or more to limit rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_SLICE_ROWS
    )
    return max(2, parallelism, math.ceil(row_count / ROWS_PER_TASK.get(spark)))

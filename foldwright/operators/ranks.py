"""Exact selection of keys by rank without a global sort.

A histogram over the leading key bits identifies the bucket containing each rank, and only those
buckets are subdivided on the next pass. Three passes over the key column resolve about 10^10 rows,
and only aggregated counts are shuffled.
"""

from bisect import bisect_right
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import accumulate, chain, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.runtime import create_small_df

KEY_BITS = 64
BITS_PER_PASS = 10
# Buckets with at most this many rows are resolved to individual keys in one pass.
LISTED_CELL_ROWS = 2**14
# Approximate limit on buckets collected per pass; with many groups, a pass resolves fewer bits.
CELLS_PER_PASS = 2**18
# The maximum number of target classes, plus one group for unlabelled rows.
MAX_GROUPS = 10_001


class _Bucket(NamedTuple):
    group: int
    low: int
    high: int
    rows: int


class RankFinder:
    """Select distinct 64-bit keys by rank per group. Key and group are integer SQL expressions."""

    def __init__(self, df: DataFrame, key: str, group: str = "0"):
        self._keys = df.selectExpr(
            f"CAST({group} AS BIGINT) AS grp", f"CAST({key} AS BIGINT) key"
        )
        # Fall back to one bucket per group if there are too many groups for full histograms.
        for bucket_expr in (f"shiftright(key, {KEY_BITS - BITS_PER_PASS})", "true"):
            buckets = (
                _histogram(self._keys, bucket_expr)
                .orderBy("grp")
                .take(CELLS_PER_PASS + 1)
            )
            if len(buckets) <= CELLS_PER_PASS:
                break
        self._cells = _group_buckets(buckets)
        self.sizes = {
            group: sum(b.rows for b in buckets)
            for group, buckets in self._cells.items()
        }
        if len(self.sizes) > MAX_GROUPS:
            raise ValueError(f"Rows can be ranked within at most {MAX_GROUPS} classes.")

    def keys_at(
        self, ranks: Mapping[int, Sequence[int]]
    ) -> dict[int, list[int | None]]:
        """Return the keys at the given 0-based ranks per group, or None for ranks past the end."""
        while True:
            locations_by_group = {
                group: self._locate(group, group_ranks)
                for group, group_ranks in ranks.items()
            }
            to_refine = {
                bucket
                for locations in locations_by_group.values()
                for bucket, offset in locations
                if offset and bucket.low < bucket.high
            }
            if not to_refine:
                return {
                    group: [bucket and bucket.low for bucket, _ in locations]
                    for group, locations in locations_by_group.items()
                }
            unchanged = (
                bucket
                for bucket in chain(*self._cells.values())
                if bucket not in to_refine
            )
            self._cells = _group_buckets([*unchanged, *self._parts_of(to_refine)])

    def _locate(
        self, group: int, ranks: Sequence[int]
    ) -> list[tuple[_Bucket | None, int]]:
        """Return the bucket containing each rank and the rank's offset within it."""
        buckets = self._cells.get(group, [])
        start_ranks = list(accumulate((bucket.rows for bucket in buckets), initial=0))
        indices = [bisect_right(start_ranks, rank) - 1 for rank in ranks]
        return [
            (
                (buckets[index], rank - start_ranks[index])
                if index < len(buckets)
                else (None, 0)
            )
            for index, rank in zip(indices, ranks)
        ]

    def _parts_of(self, buckets: Collection[_Bucket]) -> list[Sequence[int]]:
        max_sub_buckets = max(2, CELLS_PER_PASS // len(buckets))
        buckets_df = create_small_df(
            self._keys.sparkSession,
            [
                (b.group, b.low, b.high, _refinement_mask(b, max_sub_buckets))
                for b in buckets
            ],
            "grp bigint, low bigint, high bigint, mask bigint",
        )
        in_range_df = self._keys.join(F.broadcast(buckets_df), "grp").where(
            "key BETWEEN low AND high"
        )
        return _histogram(in_range_df, "key & mask").collect()


def _group_buckets(buckets: Iterable[Sequence[int]]) -> dict[int, list[_Bucket]]:
    sorted_buckets = sorted(_Bucket(*bucket) for bucket in buckets)
    return {
        group: list(members)
        for group, members in groupby(sorted_buckets, lambda b: b.group)
    }


def _refinement_mask(bucket: _Bucket, max_sub_buckets: int) -> int:
    """Return the key bitmask that splits the bucket into sub-buckets."""
    if bucket.rows <= min(LISTED_CELL_ROWS, max_sub_buckets):
        return -1
    bits = min(BITS_PER_PASS, max_sub_buckets.bit_length() - 1)
    return -1 << max(0, (bucket.high - bucket.low).bit_length() - bits)


def _histogram(keys_df: DataFrame, bucket_expr: str) -> DataFrame:
    return (
        keys_df.groupBy("grp", F.expr(f"{bucket_expr} AS cell"))
        .agg(F.min("key"), F.max("key"), F.count("key"))
        .drop("cell")
    )

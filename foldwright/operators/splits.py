"""Holdout, k-fold and time-series splits with exact sizes.

Rows are ordered randomly by a seeded hash of the id, and a split is a set of boundaries in that
order. Computing the boundaries reads only the id and class columns. Applying them is a column
expression, so the table is never shuffled and the result doesn't depend on its physical layout.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldwright import DEFAULT_SEED
from foldwright.functions.sql import quoted, build_lookup_sql
from foldwright.operators.ranks import RankFinder

SPLIT, FOLD = "split", "fold"
FIT, VAL, TEST = "fit", "val", "test"

_MAX_SORT_KEY = 2**63 - 1

ClassSizes = Mapping[int, int]
PartSizes = dict[int, list[int]]


def assign_holdout(
    df: DataFrame,
    fraction: float = 0.2,
    *,
    stratify: str | None = None,
    id_column: str = "id",
    seed: int = DEFAULT_SEED,
) -> Column:
    """Label a random ``fraction`` of the rows (rounded up) as 'val' and the rest as 'fit'.

    With ``stratify``, the fraction applies per class, with counts rounded to match the total.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, not {fraction}."
        )
    # Treat 0.1 as exactly 1/10: the double is slightly larger and would hold out 2 of 10 rows.
    exact_fraction = Fraction(fraction).limit_denominator(10**9)
    labels = [f"'{VAL}'", f"'{FIT}'"]
    return _assign_random_parts(
        df,
        labels,
        lambda sizes: _holdout_sizes(sizes, exact_fraction),
        stratify,
        id_column,
        seed,
    )


def assign_folds(
    df: DataFrame,
    folds: int = 5,
    *,
    stratify: str | None = None,
    id_column: str = "id",
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each row a random fold from 1 to ``folds``.

    Fold sizes differ by at most one, both overall and per class.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}.")
    labels = [str(number) for number in range(1, folds + 1)]
    return _assign_random_parts(
        df, labels, lambda sizes: _fold_sizes(sizes, folds), stratify, id_column, seed
    )


@dataclass(frozen=True)
class Split:
    """Predicates that select the training and validation rows for one model."""

    number: int
    is_fit: Column
    is_val: Column


def fold_splits(fold: Column, folds: int) -> list[Split]:
    """Return one split per fold, using that fold for validation."""
    return [
        Split(number, fold != number, fold == number) for number in range(1, folds + 1)
    ]


def holdout_splits(holdout: Column) -> list[Split]:
    """Return the single split defined by a holdout column."""
    return [Split(1, holdout == FIT, holdout == VAL)]


def purged_time_splits(
    df: DataFrame, num_splits: int = 5, purge: int = 1, *, order_by: str = "id"
) -> list[Split]:
    """Build expanding-window splits ordered by a unique integer column.

    The last rows form ``num_splits`` equal validation blocks. Each split trains on the rows before
    its block, leaving a gap of ``purge`` rows. The predicates are range filters on ``order_by``,
    so they are pushed down to the scan.
    """
    if num_splits < 1 or purge < 0:
        raise ValueError(
            "There must be at least one split, and the purge can't be negative."
        )
    key = quoted(order_by)
    finder = RankFinder(df, key)
    row_count = sum(finder.sizes.values())
    val_size = row_count // (num_splits + 1)
    if val_size == 0:
        return []
    val_starts = range(row_count - num_splits * val_size, row_count, val_size)
    ranks = [
        rank for s in val_starts for rank in (max(s - purge, 0), s, s + val_size - 1)
    ]
    keys = finder.keys_at({0: ranks})[0]
    return [
        Split(
            number,
            F.expr(f"{key} < {cutoff}L"),
            F.expr(f"{key} BETWEEN {first}L AND {last}L"),
        )
        for number, (cutoff, first, last) in enumerate(
            zip(keys[::3], keys[1::3], keys[2::3]), 1
        )
    ]


def with_split_roles(df: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Repeat each row once per split it belongs to, adding ``split_no`` and ``split_role``."""
    split_numbers = F.lit([split.number for split in splits]).cast("array<int>")
    role_exprs = [
        F.when(
            F.col("split_no") == split.number,
            F.when(split.is_fit, FIT).when(split.is_val, VAL),
        )
        for split in splits
    ]
    return (
        df.withColumn("split_no", F.explode(split_numbers))
        .withColumn("split_role", F.coalesce(*role_exprs, F.lit(None).cast("string")))
        .where("split_role IS NOT NULL")
    )


def _assign_random_parts(
    df: DataFrame,
    labels: Sequence[str],
    get_part_sizes: Callable[[ClassSizes], PartSizes],
    stratify: str | None,
    id_column: str,
    seed: int,
) -> Column:
    """Split each class into consecutive hash ranges and label each row by its range."""
    row_id = quoted(id_column)
    if isinstance(df.schema[id_column].dataType, IntegralType):
        # Hashing a 64-bit integer is collision-free, so no two rows tie at a boundary.
        row_id = f"CAST({row_id} AS BIGINT)"
    sort_key = f"xxhash64({seed}L, {row_id})"
    stratum = f"xxhash64({quoted(stratify)})" if stratify else "0"
    finder = RankFinder(df, sort_key, stratum)
    end_ranks = {
        group: list(accumulate(sizes))
        for group, sizes in get_part_sizes(finder.sizes).items()
    }
    boundaries = finder.keys_at(end_ranks)

    def build_upper_bound(part: int) -> str:
        """Return SQL for a part's inclusive upper sort key bound within the row's class."""
        max_keys = {
            g: _MAX_SORT_KEY if keys[part] is None else keys[part] - 1
            for g, keys in boundaries.items()
        }
        return build_lookup_sql(stratum, max_keys)

    if not boundaries:
        return F.expr(labels[-1])
    clauses = (
        f"WHEN {sort_key} <= {build_upper_bound(i)} THEN {label}"
        for i, label in enumerate(labels[:-1])
    )
    return F.expr(f"CASE {' '.join(clauses)} ELSE {labels[-1]} END")


def _holdout_sizes(sizes: ClassSizes, fraction: Fraction) -> PartSizes:
    """Compute validation and training sizes per class using the largest remainder method."""
    val_sizes = {group: math.floor(fraction * size) for group, size in sizes.items()}
    shortfall = math.ceil(fraction * sum(sizes.values())) - sum(val_sizes.values())
    for group in sorted(sizes, key=lambda g: (val_sizes[g] - fraction * sizes[g], g))[
        :shortfall
    ]:
        val_sizes[group] += 1
    return {
        group: [val_sizes[group], size - val_sizes[group]]
        for group, size in sizes.items()
    }


def _fold_sizes(sizes: ClassSizes, folds: int) -> PartSizes:
    """Compute fold sizes per class, assigning remainders round-robin from the first fold."""
    fold_sizes, offset = {}, 0
    for group, size in sorted(sizes.items()):
        base_size, remainder = divmod(size, folds)
        fold_sizes[group] = [
            base_size + ((fold - offset) % folds < remainder) for fold in range(folds)
        ]
        offset += remainder
    return fold_sizes

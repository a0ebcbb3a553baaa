"""Training sets of labeled feature vectors in the format MLlib expects."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import accumulate
from threading import Lock, Semaphore
from typing import NamedTuple, Self

from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.sql import quoted
from foldwright.learning.task import BINARY, Task
from foldwright.operators.preprocessing import Preprocessor
from foldwright.operators.schema import TableSpec
from foldwright.runtime import (
    CONCURRENT_JOBS,
    ROWS_PER_TASK,
    WeightedSemaphore,
    ThreadSafeCache,
    IntSetting,
    get_cache_capacity_bytes,
    materialize_with_metrics,
)

FEATURES = "_features"
LABEL = "_label"
SCALED = "_scaled"
# Flags the rows that boosting holds out from training for early stopping.
IS_VALIDATION_COL = "_watched"
VALIDATION_FRACTION = 0.1

# Launching a task costs about as much as one training pass over this many rows.
TASK_OVERHEAD_ROWS = 5_000
# Run enough concurrent fits to reach this many tasks per core, hiding idle time between passes.
TASKS_PER_CORE = 5
# Fraction of the executors' cache available to fits, leaving headroom for uneven block placement.
CACHE_FRACTION = 0.8
# Raise this to the core count on large clusters. It affects models that subsample rows.
MIN_PARTITIONS = IntSetting("spark.foldwright.minTrainingPartitions", 2)
# For deep trees, exceed FEW_PARTITIONS only if each partition gets about DEEP_TREE_TASK_ROWS rows.
DEEP_TREE_TASK_ROWS, FEW_PARTITIONS = 400_000, 6
# Splitting a partition into chunks smaller than this isn't worth the overhead.
MIN_PIECE_ROWS = 20_000


@dataclass(frozen=True)
class FeatureLayout:
    """The feature columns in vector order, and the cardinality of each categorical feature."""

    names: Sequence[str]
    category_counts: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, preprocessor: Preprocessor) -> Self:
        return cls(preprocessor.features, preprocessor.category_counts)

    def bins_for(self, min_bins: int) -> int:
        """Return the bin count a tree needs: at least ``min_bins``, and one per category."""
        return max([min_bins, *self.category_counts.values()])

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column, with metadata marking categorical features for trees."""
        attributes = defaultdict(list)
        for idx, name in enumerate(self.names):
            num_categories = self.category_counts.get(name, 0)
            if num_categories > 1:
                attributes["nominal"].append({"idx": idx, "num_vals": num_categories})
            else:
                attributes["numeric"].append({"idx": idx})
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(self.names)}}
        values_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in self.names)
        vector = array_to_vector(F.expr(f"array({values_sql})"))
        return df.select("*", vector.alias(FEATURES, metadata=metadata))


class LabelSummary(NamedTuple):
    """The row count, validation row count and label range of a training set."""

    rows: int
    watched: int
    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct labels, which training requires."""
        return self.low != self.high


_SUMMARY_AGGREGATES = {
    "rows": "count(*)",
    "watched": f"count_if({IS_VALIDATION_COL})",
    "low": f"min({LABEL})",
    "high": f"max({LABEL})",
}


class OneVsRestContext(NamedTuple):
    """A one-vs-rest set's multiclass parent, positive class index and cache shared by all classes."""

    whole: "TrainingSet"
    place: int
    memo: ThreadSafeCache


@dataclass(frozen=True)
class TrainingSet:
    """Labeled feature vectors, materialized once and reused across model fits.

    Each running fit caches its own copy of the rows, so ``fit_slots`` limits concurrency to what
    is needed to saturate the cluster. ``fit_memory`` limits cache usage, because a copy that spills
    to disk is deserialized again on every pass. All subsets share both semaphores.
    ``memo`` caches results computed from these exact rows; derived sets don't inherit it.
    """

    rows: DataFrame
    id_column: str
    layout: FeatureLayout
    task: Task
    summary: LabelSummary
    fit_slots: Semaphore
    fit_memory: WeightedSemaphore
    deep_trees: bool = False
    by_id: bool = True
    memo: ThreadSafeCache = field(
        default_factory=ThreadSafeCache, init=False, repr=False
    )
    contrast: OneVsRestContext | None = field(default=None, init=False, repr=False)
    _scaler_lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def prepare(
        cls,
        raw_df: DataFrame,
        preprocessor: Preprocessor,
        task: Task,
        keep: Sequence[str] = (),
        *,
        by_id: bool = True,
        deep_trees: bool = False,
    ) -> Self:
        """Build a training set from raw rows and a fitted preprocessor whose spec has a target."""
        prepared_df = preprocessor.transform(raw_df)
        layout = FeatureLayout.of(preprocessor)
        spec = preprocessor.spec
        row_count = raw_df.count() if by_id else None
        return cls.build(
            prepared_df,
            spec,
            layout,
            task,
            keep,
            row_count,
            by_id=by_id,
            deep_trees=deep_trees,
        )

    @classmethod
    def build(
        cls,
        prepared_df: DataFrame,
        spec: TableSpec,
        layout: FeatureLayout,
        task: Task,
        keep: Sequence[str] = (),
        row_count: int | None = None,
        *,
        by_id: bool = True,
        deep_trees: bool = False,
    ) -> Self:
        """Build from preprocessed rows with a non-null target, keeping the id and ``keep`` columns.

        MLlib samples per partition, so rows are repartitioned and sorted by id to make models
        reproducible regardless of input layout. For learners that don't sample, disable ``by_id``
        to skip the count, shuffle and sort.

        Each task builds and shuffles a histogram for every node in a level, regardless of its row
        count. So ``deep_trees`` selects fewer, larger partitions for training many deep trees at once.
        """
        id_col = quoted(spec.id_column)
        spark = prepared_df.sparkSession
        class_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(task.classes)}}
        label = task.label(spec.target).alias(
            LABEL, metadata=class_metadata if task.has_classes else {}
        )
        hash_threshold = round((VALIDATION_FRACTION - 0.5) * 2**64)
        is_validation_sql = f"xxhash64(CAST({id_col} AS STRING), '{IS_VALIDATION_COL}') < {hash_threshold}L AS {IS_VALIDATION_COL}"
        passthrough_cols = [id_col, *map(quoted, keep)]
        columns = dict.fromkeys([*passthrough_cols, *map(quoted, layout.names)])
        labeled_df = prepared_df.select(*columns, label).where(f"{LABEL} IS NOT NULL")
        if by_id:
            row_count = prepared_df.count() if row_count is None else row_count
            num_partitions = _choose_num_partitions(spark, row_count, deep_trees)
            labeled_df = labeled_df.repartition(
                num_partitions, id_col
            ).sortWithinPartitions(id_col)
        vectors_df = layout.vectorize(labeled_df).selectExpr(
            *passthrough_cols, LABEL, FEATURES, is_validation_sql
        )
        df, summary = _materialize_with_summary(vectors_df)
        fit_slots = _create_fit_semaphore(
            spark, _choose_num_partitions(spark, summary.rows, deep_trees)
        )
        fit_memory = WeightedSemaphore(
            max(int(CACHE_FRACTION * get_cache_capacity_bytes(spark)), 1)
        )
        return cls(
            df,
            spec.id_column,
            layout,
            task,
            summary,
            fit_slots,
            fit_memory,
            deep_trees,
            by_id,
        )

    @property
    def partitions(self) -> int:
        """The approximate number of tasks in one pass over these rows."""
        return _choose_num_partitions(
            self.rows.sparkSession, self.summary.rows, self.deep_trees
        )

    @property
    def cached_bytes(self) -> int:
        """The estimated memory footprint of one fit on these rows.

        Tree models cache an integer per feature, plus objects for the label and running
        predictions. Other models cache blocks of doubles.
        """
        num_features = len(self.layout.names)
        return self.summary.rows * max(4 * num_features + 220, 8 * num_features + 16)

    def scaler(self) -> StandardScalerModel:
        """Return the standard scaler for these rows, fitted once and shared by all learners."""
        with self._scaler_lock:
            return self._scaler

    @cached_property
    def _scaler(self) -> StandardScalerModel:
        return StandardScaler(withMean=True, inputCol=FEATURES, outputCol=SCALED).fit(
            self.rows
        )

    def with_rows(self, vectors_df: DataFrame) -> Self:
        """Return a copy backed by ``vectors_df``, which must be derived from this set's rows."""
        df, summary = _materialize_with_summary(vectors_df)
        return replace(self, rows=df, summary=summary)

    def in_even_pieces(self, block_size: int) -> Self:
        """Split skewed partitions if the largest would leave other cores idle.

        Chunks are aligned to multiples of ``block_size`` rows, so a block-based learner sees the
        same blocks as before. Sets partitioned by id are already balanced.
        """
        if self.by_id or self.summary.rows <= 2 * MIN_PIECE_ROWS:
            return self
        rows_per_core = (
            self.summary.rows / self.rows.sparkSession.sparkContext.defaultParallelism
        )
        chunk_size = block_size * math.ceil(
            max(rows_per_core / TASKS_PER_CORE, MIN_PIECE_ROWS) / block_size
        )
        tagged_df = self.rows.withColumn("_part", F.spark_partition_id())
        partition_sizes = dict(tagged_df.groupBy("_part").count().collect())
        if max(partition_sizes.values()) <= max(rows_per_core, chunk_size) + chunk_size:
            return self
        chunk_counts = [
            math.ceil(partition_sizes.get(idx, 0) / chunk_size)
            for idx in range(max(partition_sizes) + 1)
        ]
        offsets_sql = f"from_json('{json.dumps(list(accumulate(chunk_counts, initial=0)))}', 'array<int>')"
        # The lower 33 bits of the generated id are the row's index within its partition.
        chunk_id = F.expr(
            f"CAST({offsets_sql}[_part] + _place % {2**33}L DIV {chunk_size} AS INT)"
        )
        indexed_df = tagged_df.withColumn("_place", F.monotonically_increasing_id())
        rebalanced_df = indexed_df.repartitionById(
            sum(chunk_counts), chunk_id
        ).sortWithinPartitions("_place")
        return replace(self, rows=rebalanced_df.drop("_part", "_place"))

    def subsets(self, conditions: Sequence[Column]) -> list[Self]:
        """Return one filtered subset per condition, computing all summaries in a single pass."""
        if not conditions:
            return []
        flags = {f"_in_{idx}": condition for idx, condition in enumerate(conditions)}
        summaries = (
            self.rows.withColumns(flags)
            .selectExpr(*map(_build_filtered_summary_sql, flags))
            .first()
        )
        return [
            replace(
                self, rows=self.rows.where(condition), summary=LabelSummary(*summary)
            )
            for condition, summary in zip(conditions, summaries)
        ]

    def where(self, condition: Column) -> Self:
        return self.subsets([condition])[0]

    def unwatched(self) -> Self:
        """Return this set without its early-stopping validation rows, memoized across fits."""
        train_df = self.rows.where(f"NOT {IS_VALIDATION_COL}")
        return self.memo.once("unwatched", lambda: replace(self, rows=train_df))

    def one_versus_rest(self) -> list[Self]:
        """Return a binary one-vs-rest training set for each class."""
        class_counts = self.memo.once(
            "classes", lambda: dict(self.rows.groupBy(LABEL).count().collect())
        )
        shared_cache = ThreadSafeCache()

        def build_binary_set(class_idx: int) -> Self:
            df = self.rows.withColumn(
                LABEL, F.expr(f"CAST({LABEL} = {class_idx} AS DOUBLE)")
            )
            labels = [float(label == class_idx) for label in class_counts] or [None]
            summary = self.summary._replace(low=min(labels), high=max(labels))
            binary_set = replace(self, rows=df, task=Task.of(BINARY), summary=summary)
            # Set after construction because subsets must not inherit it.
            object.__setattr__(
                binary_set, "contrast", OneVsRestContext(self, class_idx, shared_cache)
            )
            return binary_set

        return [
            build_binary_set(class_idx) for class_idx in range(len(self.task.classes))
        ]


def _materialize_with_summary(vectors_df: DataFrame) -> tuple[DataFrame, LabelSummary]:
    df, metrics = materialize_with_metrics(vectors_df, **_SUMMARY_AGGREGATES)
    return df, LabelSummary(**metrics)


def _build_filtered_summary_sql(condition: str) -> str:
    return f"struct({', '.join(f'{sql} FILTER (WHERE {condition})' for sql in _SUMMARY_AGGREGATES.values())})"


def _choose_num_partitions(
    spark: SparkSession, num_rows: int, deep_trees: bool = False
) -> int:
    """Choose the partition count for training.

    Training takes hundreds of passes; the square root balances task overhead against work per task.
    """
    num_partitions = math.ceil(math.sqrt(num_rows / TASK_OVERHEAD_ROWS))
    if deep_trees:
        num_partitions = min(
            num_partitions, max(FEW_PARTITIONS, num_rows // DEEP_TREE_TASK_ROWS)
        )
    return max(
        MIN_PARTITIONS.get(spark),
        num_partitions,
        math.ceil(num_rows / ROWS_PER_TASK.get(spark)),
    )


def _create_fit_semaphore(spark: SparkSession, num_partitions: int) -> Semaphore:
    concurrency = math.ceil(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism / num_partitions
    )
    return Semaphore(min(max(concurrency, 2), CONCURRENT_JOBS.get(spark)))

"""Histogram-based training of MLlib gradient-boosted trees for tables with many rows.

MLlib caches several objects per row and reads every feature on every pass. This module packs each
row into a few bytes of a block. Each tree level takes one Spark aggregation over all blocks, and
the driver receives only the statistics per node and threshold. Thresholds, row subsamples and
feature subsets match MLlib's, so the trees do too, except where rounding breaks a tie in gain.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from foldwright.learning.binned import (
    NUM_BYTE_CODES,
    Bins,
    Block,
    Tree,
    add_trees,
    level_sums,
    pack,
)
from foldwright.learning.cut_pairs import MAX_PAIRED_CUTS, pair_changes, paired_sums
from foldwright.learning.dataset import FEATURES, LABEL, TrainingSet
from foldwright.learning.learners import as_predictor, fit_estimator
from foldwright.learning.mllib_trees import (
    Booster,
    build_boosted_model,
    sample_feature_subsets,
    split_thresholds,
)
from foldwright.learning.predictors import MLlibPredictor
from foldwright.runtime import CONCURRENT_JOBS, ROWS_PER_TASK, IntSetting
from foldwright.workers import ship_library

BlockAggregator = Callable[[Iterable[Block], Bins], np.ndarray]

# Below this row count, Python task startup costs outweigh the speedup from binning.
MIN_BINNED_ROWS = IntSetting("spark.foldwright.minBinnedRows", 150_000)
# Limit on nodes * thresholds at the widest level. Larger trees use MLlib, which shuffles histograms.
MAX_HISTOGRAM_ENTRIES_PER_LEVEL = 2**21
# At this many binned rows, startup accounts for about a quarter of a Python task's runtime.
MIN_TASK_ROWS = 750_000
# Maximum number of partial aggregates merged by a single task or the driver.
FAN_IN = 64
# Trees per batch, limited by the width of the subsample bitmask. Each batch also resets lineage.
TREES_PER_STRETCH = 63
# Persist updated margins once the total depth of the pending trees reaches this value.
LEVELS_PER_CHECKPOINT = 6

_PACKING_PARAMS = "maxBins", "maxIter", "seed", "subsamplingRate"
# Last-level leaves are never scanned, so their sum of squares stays NaN. Prediction doesn't use it.
_NODE_DTYPE = [
    ("cut", "i4"),
    ("child", "i4"),
    *[(n, "f8") for n in ("size", "total", "squares", "gain")],
]
_LEAF_NODE = np.array((-1, -1, 0, 0, np.nan, -1), _NODE_DTYPE)
# Relative tolerance for treating split gains as equal.
_ROUNDING_TOLERANCE = 1e-11


def fit_boosting(estimator: Booster, data: TrainingSet) -> MLlibPredictor:
    """Fit boosted trees on binned rows when beneficial, otherwise fall back to MLlib."""
    if not _should_use_binning(estimator, data):
        return fit_estimator(estimator, data)
    spark = data.rows.sparkSession
    estimator.setFeaturesCol(FEATURES).setLabelCol(LABEL)
    cache_key = "bins", estimator.getMaxBins(), estimator.getSeed()
    base_data = data.contrast.whole if data.contrast else data
    bins = base_data.memo.once(
        cache_key, lambda: Bins.of(split_thresholds(estimator, data.rows))
    )
    if not bins.cut_counts.any():
        return fit_estimator(estimator, data)
    ship_library(spark)
    trainer = _BinnedTrainer(estimator, data, base_data, bins)
    min_reserved_bytes = data.fit_memory.total // CONCURRENT_JOBS.get(spark)
    with data.fit_memory.claim(max(trainer.cached_bytes, min_reserved_bytes)):
        trees = trainer.trees()
    return as_predictor(build_boosted_model(spark, estimator, bins, trees), data.task)


def _should_use_binning(estimator: Booster, data: TrainingSet) -> bool:
    peak_entries = (
        2 ** (estimator.getMaxDepth() - 1)
        * len(data.layout.names)
        * estimator.getMaxBins()
    )
    return (
        data.summary.rows >= MIN_BINNED_ROWS.get(data.rows.sparkSession)
        and max(data.layout.category_counts.values(), default=0) <= 1
        and estimator.getMaxBins() <= NUM_BYTE_CODES
        and estimator.getMaxDepth() > 0
        and peak_entries <= MAX_HISTOGRAM_ENTRIES_PER_LEVEL
    )


@dataclass(frozen=True)
class _BinnedTrainer:
    """Trains one estimator on ``data``, which shares its rows with the base dataset ``whole``."""

    estimator: Booster
    data: TrainingSet
    whole: TrainingSet
    bins: Bins

    @property
    def samples(self) -> bool:
        return self.estimator.getSubsamplingRate() < 1

    @property
    def counts_pairs(self) -> bool:
        """Whether cut-pair statistics allow each tree after the first to be built in one scan."""
        return (
            self.estimator.getLossType() == "absolute"
            and self.estimator.getMaxDepth() == 2
            and not self.samples
            and len(self.bins.thresholds) <= MAX_PAIRED_CUTS
        )

    @property
    def types(self) -> dict[str, np.dtype]:
        """The smallest dtypes that can hold a row's label and subsample bitmask."""
        num_bits = (
            min(self.estimator.getMaxIter(), TREES_PER_STRETCH) if self.samples else 0
        )
        num_classes = len(self.whole.task.classes)
        label_type = (
            np.min_scalar_type(num_classes)
            if self.data.task.has_classes
            else np.dtype(float)
        )
        return {
            "label_type": label_type,
            "draw_type": np.min_scalar_type(2**num_bits - 1),
        }

    @property
    def cached_bytes(self) -> int:
        """Estimated peak cache size. Blocks are held twice while updated margins are persisted."""
        row_bytes = (
            self.bins.width + sum(dtype.itemsize for dtype in self.types.values()) + 8
        )
        return 2 * self.data.summary.rows * row_bytes

    def trees(self) -> list[np.ndarray]:
        """Train the ensemble and return one node array per tree."""
        trees = []
        blocks = None
        size = len(self.bins.thresholds) + 1
        pair_stats = np.zeros((size, size), complex) if self.counts_pairs else None
        for numbers in batched(range(self.estimator.getMaxIter()), TREES_PER_STRETCH):
            if blocks is None or self.samples:
                blocks = self._blocks(numbers)
            trees += self._stretch(blocks, numbers, trees, pair_stats)
        return trees

    def _blocks(self, numbers: Sequence[int]) -> RDD:
        """Return all rows as blocks, with subsample masks for the tree indices in ``numbers``."""
        one_vs_rest = self.data.contrast
        pack_blocks = partial(self._packed, numbers)
        cache_key = numbers, *map(self.estimator.getOrDefault, _PACKING_PARAMS)
        blocks = (
            one_vs_rest.memo.once(cache_key, pack_blocks)
            if one_vs_rest
            else pack_blocks()
        )
        if not self.data.task.has_classes:
            return blocks
        return blocks.map(
            partial(Block.versus, place=one_vs_rest.place if one_vs_rest else 1)
        )

    def _packed(self, numbers: Sequence[int]) -> RDD:
        """Pack blocks with the base dataset's labels so that all classes can reuse one shuffle."""
        spark = self.data.rows.sparkSession
        num_rows = self.data.summary.rows
        seed = self.estimator.getSeed()
        sample_rate = self.estimator.getSubsamplingRate()
        bit_exprs = [
            f"if(rand({seed + tree_index + 1}L) < {sample_rate!r}D, {1 << sample_bit}L, 0L)"
            for sample_bit, tree_index in enumerate(numbers)
        ]
        vector = F.unwrap_udt(FEATURES)
        dense_values = F.when(vector["indices"].isNull(), vector["values"])
        train_df = self.whole.rows.select(
            dense_values.otherwise(vector_to_array(F.col(FEATURES))).alias(FEATURES),
            LABEL,
            F.expr(" | ".join(bit_exprs) if self.samples else "0L").alias("draws"),
        )
        schema = "codes binary, labels binary, draws binary"
        packed_df = train_df.mapInArrow(
            partial(pack, bins=self.bins, **self.types), schema
        )
        num_cores = spark.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(num_rows / num_cores / ROWS_PER_TASK.get(spark))
        num_tasks = min(num_cores * tasks_per_core, math.ceil(num_rows / MIN_TASK_ROWS))
        # A deterministic block order makes floating-point sums exactly reproducible.
        order_cols = {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        partitioned_df = packed_df.withColumns(order_cols).repartitionById(
            num_tasks, F.col("part") % num_tasks
        )
        sorted_df = partitioned_df.sortWithinPartitions("place").drop(*order_cols)
        return sorted_df.rdd.map(partial(Block.unpack, **self.types))

    def _stretch(
        self,
        blocks: RDD,
        numbers: Sequence[int],
        previous_trees: Sequence[np.ndarray],
        pair_stats: np.ndarray | None,
    ) -> list[np.ndarray]:
        """Train the batch of trees indexed by ``numbers``, continuing from ``previous_trees``.

        Updates ``pair_stats`` in place.
        """
        pending_trees = [
            self._weighted(nodes, i) for i, nodes in enumerate(previous_trees)
        ]
        trees, cached_rdds = [], []

        def scan(sample_bit: int | None, aggregator: BlockAggregator) -> np.ndarray:
            stats = _scan(
                cached_rdds[-1], self.bins, tuple(pending_trees), sample_bit, aggregator
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            return stats

        def scan_level(
            loss: str | None, sample_bit: int | None, tree: Tree, first: int
        ) -> np.ndarray:
            return scan(
                sample_bit, partial(level_sums, tree=tree, first=first, loss=loss)
            )

        try:
            for sample_bit, tree_index in enumerate(numbers):
                # Updating cut-pair statistics needs the margins before and after the latest tree.
                latest_tree = (
                    pending_trees.pop()
                    if tree_index and pair_stats is not None
                    else None
                )
                if (
                    not cached_rdds
                    or sum(tree.depth or 1 for tree in pending_trees)
                    >= LEVELS_PER_CHECKPOINT
                ):
                    update_margins = partial(
                        add_trees, bins=self.bins, trees=tuple(pending_trees)
                    )
                    blocks = blocks.mapPartitions(update_margins).persist(
                        StorageLevel.MEMORY_AND_DISK
                    )
                    cached_rdds.append(blocks)
                    pending_trees.clear()
                if latest_tree is None:
                    loss = self.estimator.getLossType() if tree_index else None
                    get_stats = partial(
                        scan_level, loss, sample_bit if self.samples else None
                    )
                else:
                    pair_stats += scan(
                        None,
                        partial(
                            pair_changes, newest=latest_tree, is_first=tree_index == 1
                        ),
                    )
                    pending_trees.append(latest_tree)
                    get_stats = partial(paired_sums, pair_stats)
                trees.append(self._tree(get_stats, tree_index))
                pending_trees.append(self._weighted(trees[-1], tree_index))
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return trees

    def _weighted(self, nodes: np.ndarray, tree_index: int) -> Tree:
        return _as_tree(nodes, self.estimator.getStepSize() if tree_index else 1.0)

    def _tree(
        self, get_stats: Callable[[Tree, int], np.ndarray], tree_index: int
    ) -> np.ndarray:
        """Grow one tree level by level from aggregated statistics and return its nodes."""
        feature_subsets = sample_feature_subsets(
            self.data.rows.sparkSession,
            len(self.data.layout.names),
            self.estimator.getFeatureSubsetStrategy(),
            self.estimator.getSeed() + tree_index,
        )
        nodes, level_start = np.repeat(_LEAF_NODE, 1), 0
        for _ in range(self.estimator.getMaxDepth()):
            # Feature subsets are assigned to nodes in reverse creation order.
            stats = get_stats(_as_tree(nodes), level_start)[::-1]
            level = nodes[level_start:][::-1]
            left_stats = stats[:, :-2]
            node_stats = stats[:, -2]
            level["size"], level["total"] = node_stats.real, node_stats.imag
            level["squares"] = stats[:, -1].real
            parents, cuts, gains = self._best_cuts(level, left_stats, feature_subsets)
            level["cut"][parents], level["gain"][parents] = cuts, gains
            level["child"][parents] = len(nodes) + 2 * np.arange(len(parents))
            child_stats = np.column_stack(
                [
                    left_stats[parents, cuts],
                    node_stats[parents] - left_stats[parents, cuts],
                ]
            )
            children = np.repeat(_LEAF_NODE, child_stats.size)
            children["size"], children["total"] = (
                child_stats.real.ravel(),
                child_stats.imag.ravel(),
            )
            nodes, level_start = np.concatenate([nodes, children]), len(nodes)
            if not len(children):
                break
        return nodes

    def _best_cuts(
        self,
        level: np.ndarray,
        left_stats: np.ndarray,
        feature_subsets: Iterator[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of nodes to split, their best cuts and gains (variance reduction).

        Ties are broken by feature sampling order, then by lowest threshold.
        """
        variances = (level["squares"] - level["total"] * _node_means(level)) / level[
            "size"
        ].clip(1)
        impure_nodes = np.flatnonzero(np.abs(variances) >= np.finfo(float).eps)
        ranks = np.full((len(impure_nodes), len(self.bins.cut_counts)), np.inf)
        for node_ranks, subset in zip(ranks, feature_subsets):
            node_ranks[subset] = np.arange(len(subset))
        ranks = ranks[:, self.bins.cut_features]
        left = left_stats[impure_nodes]
        counts = level["size"][impure_nodes, None]
        sums = level["total"][impure_nodes, None]
        right = counts + 1j * sums - left
        mean_diffs = left.imag / left.real.clip(1) - right.imag / right.real.clip(1)
        gains = left.real * right.real * (mean_diffs / counts) ** 2
        has_min_rows = (
            np.minimum(left.real, right.real) >= self.estimator.getMinInstancesPerNode()
        )
        gains *= (
            has_min_rows
            & np.isfinite(ranks)
            & (gains >= self.estimator.getMinInfoGain())
        )
        best_gains = gains.max(axis=1)
        cuts = np.where(
            gains >= best_gains[:, None] * (1 - _ROUNDING_TOLERANCE), ranks, np.inf
        ).argmin(axis=1)
        return (
            impure_nodes[best_gains > 0],
            cuts[best_gains > 0],
            best_gains[best_gains > 0],
        )


def _node_means(nodes: np.ndarray) -> np.ndarray:
    return nodes["total"] / nodes["size"].clip(1)


def _as_tree(nodes: np.ndarray, weight: float = 1.0) -> Tree:
    """Convert a node array to a weighted ``Tree`` with only the fields that executors need."""
    depth, level_end = 0, 1
    while level_end < len(nodes):
        depth = depth + 1
        level_end = nodes["child"][:level_end].max() + 2
    return Tree(
        nodes["cut"].copy(), nodes["child"].copy(), _node_means(nodes) * weight, depth
    )


def _scan(
    blocks: RDD,
    bins: Bins,
    pending_trees: Sequence[Tree],
    sample_bit: int | None,
    aggregator: BlockAggregator,
) -> np.ndarray:
    """Aggregate all rows, or one subsample, after adding ``pending_trees`` to the margins."""

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[np.ndarray]:
        sampled = (
            partition
            if sample_bit is None
            else (block.sample(sample_bit) for block in partition)
        )
        yield aggregator(add_trees(sampled, bins, pending_trees), bins)

    partial_stats = blocks.mapPartitions(aggregate_partition)
    num_tasks = blocks.getNumPartitions()
    if num_tasks <= FAN_IN:
        return partial_stats.reduce(np.add)
    return partial_stats.treeReduce(np.add, math.ceil(math.log(num_tasks, FAN_IN)))

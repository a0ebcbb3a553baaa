"""Compact blocks of binned training rows and per-partition histogram aggregation."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

NUM_BYTE_CODES = 256
# A few Arrow batches per block amortise NumPy call overhead and still fit in the CPU cache.
BATCHES_PER_BLOCK = 3


class Bins(NamedTuple):
    """Each feature's split thresholds and the location of its bin index in a packed row.

    Features with few bins share a byte using mixed-radix encoding and are aggregated together.
    A cut is a candidate split (a feature and a threshold), indexed globally across all features.
    """

    thresholds: np.ndarray
    cut_counts: np.ndarray
    bytes: np.ndarray
    strides: np.ndarray

    @classmethod
    def of(cls, thresholds: Sequence[Sequence[float]]) -> Self:
        counts = np.array(
            [len(feature_thresholds) for feature_thresholds in thresholds]
        )
        offsets = np.zeros_like(counts)
        strides = np.ones_like(counts)
        used_codes = np.ones_like(counts)
        for feature in np.argsort(-counts, kind="stable"):
            offset = np.argmax(used_codes * (counts[feature] + 1) <= NUM_BYTE_CODES)
            offsets[feature], strides[feature] = offset, used_codes[offset]
            used_codes[offset] *= counts[feature] + 1
        return cls(np.concatenate(thresholds), counts, offsets, strides)

    @property
    def width(self) -> int:
        return int(self.bytes.max()) + 1

    @property
    def cut_features(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.cut_counts)), self.cut_counts)

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Encode a feature matrix as packed bin codes of shape ``(width, num_rows)``."""
        codes = np.zeros((self.width, len(features)), np.uint8)
        thresholds = np.split(self.thresholds, np.cumsum(self.cut_counts))
        for feature in np.flatnonzero(self.cut_counts):
            is_above = (
                np.ascontiguousarray(features[:, feature])
                > thresholds[feature][:, None]
            )
            codes[self.bytes[feature]] += is_above.sum(0, np.uint8) * int(
                self.strides[feature]
            )
        return codes

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each cut's byte offset and a mask of the codes routed to the right child."""
        features = self.cut_features
        bins = (
            np.arange(NUM_BYTE_CODES)
            // self.strides[:, None]
            % (self.cut_counts[:, None] + 1)
        )
        threshold_indices = np.arange(len(features)) - np.searchsorted(
            features, features
        )
        return self.bytes[features], bins[features] > threshold_indices[:, None]


class Tree(NamedTuple):
    """Tree nodes in level order. A right child follows its left sibling; leaves have cut -1."""

    cuts: np.ndarray
    lefts: np.ndarray
    values: np.ndarray
    depth: int


class Block(NamedTuple):
    """Binned rows and their margins (cumulative raw predictions).

    ``draws`` holds a bitmask per row, with bit n set if the row belongs to the nth subsample.
    """

    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    margins: np.ndarray

    @classmethod
    def unpack(
        cls, packed: Sequence[bytes], label_type: np.dtype, draw_type: np.dtype
    ) -> Self:
        codes, labels, sample_masks = map(
            np.frombuffer, packed, (np.uint8, label_type, draw_type)
        )
        return cls(
            codes.reshape(-1, len(labels)), labels, sample_masks, np.zeros(len(labels))
        )

    def versus(self, place: int) -> Self:
        """Return a copy with one-vs-rest labels: 1 for class index ``place``, otherwise -1."""
        return self._replace(
            labels=np.where(self.labels == place, 1, -1).astype(np.int8)
        )

    def sample(self, sample_bit: int) -> Self:
        row_indices = np.flatnonzero((self.draws & (1 << sample_bit)) != 0)
        return self._make(array.take(row_indices, axis=-1) for array in self)


def pack(
    batches: Iterable[pa.RecordBatch],
    bins: Bins,
    label_type: np.dtype,
    draw_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Pack features, labels and subsample masks into one row of three binary columns per block."""

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        features, labels, masks = batch.columns
        codes = bins.encode(features.flatten().to_numpy().reshape(len(batch), -1))
        return (
            codes,
            labels.to_numpy().astype(label_type),
            masks.to_numpy().astype(draw_type),
        )

    for group in batched(map(encode_batch, filter(len, batches)), BATCHES_PER_BLOCK):
        columns = [
            [np.concatenate(chunks, axis=-1).tobytes()] for chunks in zip(*group)
        ]
        yield pa.record_batch(columns, names=["codes", "labels", "draws"])


class TransitionTable:
    """Lookup table for tree traversal that maps a node and byte code to the next node."""

    def __init__(self, tree: Tree, cut_offsets: np.ndarray, goes_right: np.ndarray):
        self._depth = tree.depth
        self._bytes = cut_offsets[tree.cuts]
        child_ids = tree.lefts[:, None] + goes_right[tree.cuts]
        node_ids = np.arange(len(tree.cuts))
        self._next = np.where(
            tree.cuts[:, None] < 0, node_ids[:, None], child_ids
        ).ravel()

    def ends(self, codes: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each row reaches."""
        rows = np.arange(codes.shape[1])
        offsets = self._bytes * codes.shape[1]
        nodes = self._next.take(codes[self._bytes[0]])
        for _ in range(1, self._depth):
            nodes = self._next.take(
                nodes * NUM_BYTE_CODES + codes.take(offsets.take(nodes) + rows)
            )
        return nodes


def add_trees(
    blocks: Iterable[Block], bins: Bins, trees: Sequence[Tree]
) -> Iterator[Block]:
    """Yield each block with the trees' predictions added to its margins."""
    routing = bins.sides()
    transition_tables = [TransitionTable(tree, *routing) for tree in trees]
    for block in blocks:
        margins = block.margins
        for tree, transitions in zip(trees, transition_tables):
            margins = margins + tree.values.take(transitions.ends(block.codes))
        yield block._replace(margins=margins)


def level_sums(
    blocks: Iterable[Block], bins: Bins, tree: Tree, first: int, loss: str | None
) -> np.ndarray:
    """Aggregate residual statistics under ``loss`` for each node from index ``first`` onward.

    Each output row holds the left-child statistics for every cut, then the node totals, then the
    sum of squared residuals. Statistics are complex numbers (real: row count, imaginary: residual
    sum), so NumPy can accumulate both in a single pass.
    """
    cut_offsets, goes_right = bins.sides()
    transitions = TransitionTable(tree, cut_offsets, goes_right)
    num_slots = len(tree.cuts) - first + 1
    histograms = np.zeros((bins.width, num_slots * NUM_BYTE_CODES), complex)
    sum_squares = np.zeros(num_slots)
    for block in blocks:
        residuals = _compute_residuals(block, loss)
        # Slot 0 collects rows that reached a leaf at an earlier level.
        slots = np.maximum(transitions.ends(block.codes) - (first - 1), 0)
        sum_squares += np.bincount(slots, residuals * residuals, num_slots)
        weights = np.ones(len(slots), complex)
        slot_offsets = slots * NUM_BYTE_CODES
        weights.imag = residuals
        for histogram, codes in zip(histograms, block.codes):
            np.add.at(histogram, np.add(slot_offsets, codes, out=slots), weights)
    histograms = histograms.reshape(bins.width, num_slots, NUM_BYTE_CODES)
    stats = np.empty((num_slots, len(cut_offsets) + 2), complex)
    for byte_offset, histogram in enumerate(histograms):
        cuts = np.flatnonzero(cut_offsets == byte_offset)
        stats[:, cuts] = histogram @ (~goes_right[cuts]).T.astype(complex)
    stats[:, -2], stats[:, -1] = histograms[0].sum(axis=1), sum_squares
    return stats[1:]


def _compute_residuals(block: Block, loss: str | None) -> np.ndarray:
    """Return the pseudo-residuals (negative loss gradient), or the labels if ``loss`` is None."""
    labels = block.labels.astype(float, copy=False)
    if loss == "squared":
        return 2 * (labels - block.margins)
    if loss == "absolute":
        return 1 - 2.0 * (labels < block.margins)
    if loss == "logistic":
        with np.errstate(over="ignore"):
            return 4 * labels / (1 + np.exp(2 * labels * block.margins))
    return labels

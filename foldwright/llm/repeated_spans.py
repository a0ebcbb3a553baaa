"""Exact byte-level substring deduplication: remove spans that occur in an earlier document.

A *window* is a suffix truncated to the minimum match length. Windows are sorted by a depth-limited
radix sort, and the groups that are still equal at full depth are exactly the duplicates.

The sort is partitioned by each window's *anchor*, or minimizer: of its substrings of about half
its length, the one with the smallest hash. Equal windows have equal anchors, so they land in the
same partition. Adjacent windows usually share an anchor, so they are shuffled as one *run* of
bytes instead of one copy each. There are two stages:

1. Count the anchors. A run with a unique anchor has no duplicates and is never shuffled.
2. Sort the windows of all other runs. To avoid skew, windows with a very frequent anchor are
   partitioned individually by a hash of all their bytes.

Hashes are used only for partitioning. Duplicates are detected by comparing bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from foldwright.llm import arrays
from foldwright.llm.blocks import Block, PartitionedCorpus, LookupExchange
from foldwright.llm.suffix_sort import read_uint64_windows, find_repeated_prefixes
from foldwright.llm.tasks import Columns

RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"

UNIQUE, SHARED, CROWDED = range(3)
# Width of a run's duplicate bitmask, which has one bit per window.
MAX_RUN_WINDOWS = 32
# Batch size for hashing windows and copying runs.
STEP = 2**16
MAX_DOC_ID = np.iinfo(np.int64).max
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, runs_per_anchor: int = 50_000
) -> DataFrame:
    """Remove spans of at least ``min_bytes`` bytes that also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal removed
    ``spans`` as end-exclusive byte offsets, and the ``kept`` bytes. A span boundary may split a
    multi-byte character; use ``make_valid_utf8`` to convert the bytes to text.

    Matches are computed on the original input and never cross document boundaries. Texts shorter
    than ``min_bytes``, including null and empty ones, have nothing removed. Duplicates within a
    text, or among rows with the same id, are kept. Null ids sort last. ``runs_per_anchor`` is the
    skew threshold above which an anchor is split across tasks; it doesn't affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    finder = _RepeatedSpanFinder(min_bytes, runs_per_anchor)
    count_exchange = LookupExchange(
        finder.list_anchors, (np.uint32, np.uint32), finder.rate_anchors, np.uint8
    )
    sort_exchange = LookupExchange(
        finder.list_runs, (f"V{finder.width}", np.int64), finder.sort_runs, "<u4"
    )
    return (
        PartitionedCorpus.deal(docs)
        .after(count_exchange)
        .after(sort_exchange)
        .map(finder.cut, RESULT_SCHEMA)
    )


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows in a block, ordered by byte offset."""

    starts: np.ndarray
    windows: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


class _DistinctRuns(NamedTuple):
    """A block's deduplicated runs, sorted by hash, and each original run's index into them."""

    hashes: np.ndarray
    records: np.ndarray
    first_ids: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    depth: int
    runs_per_anchor: int

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions per window, and thus the maximum windows per run."""
        return min(MAX_RUN_WINDOWS, self.depth // 2 + 1)

    @property
    def width(self) -> int:
        """Size of a run record: its zero-padded bytes, followed by one byte for its window count."""
        return self.depth + self.reach

    def list_anchors(self, block: Block) -> tuple[np.ndarray, ...]:
        # 32 hash bits are enough within a bucket: a collision only shuffles a run unnecessarily.
        hashes, counts = np.unique(self._runs(block).hashes, return_counts=True)
        return hashes, hashes & LOW_32_BITS_MASK, counts

    def rate_anchors(self, anchors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        codes, _ = arrays.factorize(anchors)
        totals = np.bincount(codes, counts)[codes]
        return np.select(
            [totals == 1, totals <= self.runs_per_anchor], [UNIQUE, SHARED], CROWDED
        )

    def list_runs(self, block: Block) -> tuple[np.ndarray, ...]:
        distinct_runs = self._parcel(block, self._shared_runs(block))
        return distinct_runs.hashes, distinct_runs.records, distinct_runs.first_ids

    def sort_runs(self, records: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a bitmask per run marking the windows found in a document with a smaller id."""
        data = records.view(np.uint8)
        window_counts = data[self.width - 1 :: self.width]
        starts = arrays.concat_ranges(
            np.arange(len(records)) * self.width, window_counts
        )
        starts, is_group_start = find_repeated_prefixes(data, starts, self.depth)
        run_idx, window_idx = np.divmod(starts, self.width)
        min_doc_ids = np.minimum.reduceat(
            doc_ids[run_idx], np.flatnonzero(is_group_start)
        )
        is_duplicate = np.zeros((len(records), MAX_RUN_WINDOWS), bool)
        is_duplicate[run_idx, window_idx] = (
            doc_ids[run_idx] > min_doc_ids[np.cumsum(is_group_start) - 1]
        )
        return np.packbits(is_duplicate, bitorder="little").view("<u4")

    def cut(self, block: Block) -> Columns:
        data, offsets = arrays.get_bytes_and_offsets(block.texts)
        windows, rows = self._repeated_windows(block)
        is_span_start = arrays.mark_run_starts(rows)
        is_span_start[1:] |= np.diff(windows) > self.depth
        starts = windows[is_span_start]
        stops = windows[np.roll(is_span_start, -1)] + self.depth
        rows = rows[is_span_start]
        retained_bytes = np.delete(data, arrays.concat_ranges(starts, stops - starts))
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        removed_before = arrays.lengths_to_offsets(stops - starts)[span_offsets]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        return {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": arrays.to_binary_array(retained_bytes, offsets - removed_before),
        }

    def _runs(self, block: Block) -> _WindowRuns:
        """Group all windows in the block into runs, each with its anchor hash."""
        data, offsets = arrays.get_bytes_and_offsets(block.texts)
        window_count = max(0, len(data) - self.depth + 1)
        run_batches = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for batch_start in range(0, window_count, STEP):
            batch_bytes = data[batch_start : batch_start + STEP + self.depth - 1]
            hashes = _hash_substrings(batch_bytes, self.depth - self.reach + 1)
            anchors = _find_minimizer_positions(hashes, self.reach)
            run_starts = np.flatnonzero(arrays.mark_run_starts(anchors))
            run_batches.append(
                (
                    batch_start + run_starts,
                    batch_start + anchors[run_starts],
                    hashes[anchors[run_starts]],
                )
            )
        starts, anchors, hashes = map(np.concatenate, zip(*run_batches))
        # The texts were scanned as one buffer, so clip each run to the text containing its anchor.
        rows = np.searchsorted(offsets, anchors, "right") - 1
        stops = np.minimum(
            np.append(starts, window_count)[1:], offsets[rows + 1] - self.depth + 1
        )
        starts = np.maximum(starts, offsets[rows])
        runs = _WindowRuns(starts, stops - starts, rows, arrays.mix64(hashes))
        return _WindowRuns(*(column[starts < stops] for column in runs))

    def _shared_runs(self, block: Block) -> _WindowRuns:
        """Return runs with non-unique anchors, split into single windows for skewed anchors."""
        runs = self._runs(block)
        anchor_classes = block.answers[0][
            np.unique(runs.hashes, return_inverse=True)[1]
        ]
        split_counts = np.select(
            [anchor_classes == UNIQUE, anchor_classes == SHARED], [0, 1], runs.windows
        )
        starts = arrays.concat_ranges(runs.starts, split_counts)
        run_idx = arrays.lengths_to_parent_indices(split_counts)
        is_skewed = anchor_classes[run_idx] == CROWDED
        hashes = runs.hashes[run_idx]
        words = read_uint64_windows(arrays.get_bytes_and_offsets(block.texts)[0])
        for offset, unused_bits in _get_word_offsets(self.depth):
            word = words[starts[is_skewed] + offset] >> unused_bits
            hashes[is_skewed] = arrays.mix64(hashes[is_skewed] ^ word)
        return _WindowRuns(
            starts,
            np.where(is_skewed, 1, runs.windows[run_idx]),
            runs.rows[run_idx],
            hashes,
        )

    def _parcel(self, block: Block, runs: _WindowRuns) -> _DistinctRuns:
        """Deduplicate runs within each batch, keeping the smallest document id per record."""
        padded = np.append(
            arrays.get_bytes_and_offsets(block.texts)[0], np.zeros(self.width, np.uint8)
        )
        distinct = [np.empty(0, f"V{self.width}")]
        codes = np.empty(len(runs.starts), np.int64)
        for batch_start in range(0, len(codes), STEP):
            batch_slice = slice(batch_start, batch_start + STEP)
            records = sliding_window_view(padded, self.width)[runs.starts[batch_slice]]
            records *= (
                np.arange(self.width) < runs.windows[batch_slice, None] + self.depth - 1
            )
            records[:, -1] = runs.windows[batch_slice]
            records, inverse = np.unique(
                records.view(distinct[0].dtype), return_inverse=True
            )
            codes[batch_slice] = inverse.ravel() + sum(map(len, distinct))
            distinct.append(records)
        records = np.concatenate(distinct)
        hashes = np.empty(len(records), np.uint64)
        min_doc_ids = np.full(len(records), MAX_DOC_ID)
        hashes[codes] = runs.hashes
        np.minimum.at(min_doc_ids, codes, _get_doc_ids(block)[runs.rows])
        order = np.argsort(hashes, kind="stable")
        return _DistinctRuns(
            hashes[order], records[order], min_doc_ids[order], np.argsort(order)[codes]
        )

    def _repeated_windows(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start offsets and the row indices of the windows to remove."""
        runs = self._shared_runs(block)
        distinct_runs = self._parcel(block, runs)
        is_duplicate = (
            _get_doc_ids(block)[runs.rows]
            > distinct_runs.first_ids[distinct_runs.places]
        )
        bitmasks = np.where(
            is_duplicate,
            (1 << runs.windows) - 1,
            block.answers[1][distinct_runs.places],
        )
        bits = np.unpackbits(bitmasks.astype("<u4").view(np.uint8), bitorder="little")
        run_idx, window_idx = np.nonzero(bits.reshape(-1, MAX_RUN_WINDOWS))
        return runs.starts[run_idx] + window_idx, runs.rows[run_idx]


def _get_doc_ids(block: Block) -> np.ndarray:
    return block.doc_ids.fill_null(MAX_DOC_ID).to_numpy()


def _get_word_offsets(length: int) -> list[tuple[int, np.uint64]]:
    """Return the offset and unused bit count of each 64-bit word covering ``length`` bytes."""
    return [
        (offset, np.uint64(8 * max(0, offset + 8 - length)))
        for offset in range(0, length, 8)
    ]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    words = read_uint64_windows(data).astype(np.uint64)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset, unused_bits in _get_word_offsets(length):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + len(hashes)] >> unused_bits
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the upper 32 bits."""
    minima = hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & LOW_32_BITS_MASK).view(np.int64)

"""Depth-limited radix sort of suffixes."""

import numpy as np

from foldwright.llm.arrays import mark_run_starts


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def find_repeated_prefixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and keep only the ties.

    Returns their start offsets in sorted order and a mask marking the first of each group of equal
    prefixes. Each pass sorts the current groups by their next digit, most significant first. A
    digit is as many bytes as fit in a 64-bit key alongside the group id. Singleton groups can't
    contain duplicates and are dropped from later passes.
    """
    words, sorted_bytes = read_uint64_windows(data), 0
    is_group_start = np.arange(len(starts)) == 0
    while sorted_bytes < depth and len(starts):
        group_ids = np.cumsum(is_group_start, dtype=np.uint64) - np.uint64(1)
        digit_bytes = min(
            depth - sorted_bytes, (64 - int(group_ids[-1]).bit_length()) // 8
        )
        keys = words[starts + sorted_bytes] >> np.uint64(64 - 8 * digit_bytes)
        keys |= group_ids << np.uint64(8 * digit_bytes)
        order = np.argsort(keys, kind="stable")
        is_group_start = mark_run_starts(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[order[is_tied]]
        is_group_start = is_group_start[is_tied]
        sorted_bytes += digit_bytes
    return starts, is_group_start

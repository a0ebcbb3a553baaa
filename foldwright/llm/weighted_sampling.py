"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from foldwright import DEFAULT_SEED
from foldwright.llm.arrays import (
    lengths_to_parent_indices,
    slice_by_size,
    mark_run_starts,
    mix64,
)

# Number of elements sampled per batch, sized to keep the working set in the CPU cache.
ELEMENT_BATCH_SIZE = 2**14


def weighted_minhashes(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of length ``num_hashes`` for each set.

    Two signatures match at each position with probability equal to the sets' weighted Jaccard
    similarity. Sets are passed as concatenated 64-bit hashes with positive weights, and must be
    non-empty.
    """
    seeds = mix64(np.arange(num_hashes, dtype=np.uint64) + np.uint64(DEFAULT_SEED))
    sizes = np.diff(offsets)
    log_weights = np.log(weights).astype(np.float32)
    signatures = np.empty((len(sizes), num_hashes), np.uint64)
    for batch in slice_by_size(sizes, ELEMENT_BATCH_SIZE):
        span = slice(offsets[batch.start], offsets[batch.stop])
        starts = offsets[batch] - span.start
        set_ids = lengths_to_parent_indices(sizes[batch])
        for i, seed in enumerate(seeds):
            keys = mix64(elements[span] ^ seed)
            levels, log_ranks = _draw(keys, log_weights[span])
            min_idx = np.flatnonzero(
                log_ranks == np.minimum.reduceat(log_ranks, starts)[set_ids]
            )
            argmin = min_idx[mark_run_starts(set_ids[min_idx])]
            signatures[batch, i] = keys[argmin] + levels[argmin].astype(np.int64).view(
                np.uint64
            )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive signature values into a single key."""
    keys = np.zeros((len(signatures), num_bands), np.uint64)
    rows_per_band = signatures.shape[1] // num_bands
    for row in range(rows_per_band):
        keys = mix64(keys ^ signatures[:, row::rows_per_band])
    return keys


def _draw(keys: np.ndarray, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's quantized weight and log rank (t and ln a in the paper)."""
    rehashed_keys = mix64(keys)
    r, c = _gamma_2(keys), _gamma_2(rehashed_keys)
    beta = _uniform((mix64(rehashed_keys) >> np.uint64(32)).astype(np.uint32))
    levels = np.floor(log_weights / r + beta)
    return levels, np.log(c) - r * (levels - beta + 1)


def _gamma_2(keys: np.ndarray) -> np.ndarray:
    """Derive a Gamma(2, 1) variate from the two 32-bit halves of each key."""
    uniforms = _uniform(keys.view(np.uint32))
    return -np.log(uniforms[::2] * uniforms[1::2])


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Map 32-bit integers to uniform floats in the open interval (0, 1)."""
    return ((bits >> np.uint32(9)).astype(np.float32) + np.float32(0.5)) * np.float32(
        2.0**-23
    )

"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

Each symbol is 16 bits, so an n-gram of up to four symbols packs into one 64-bit integer with the
predicted symbol in the low bits. A right shift gives its context, and a bitmask gives the n-gram
of the next lower order.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from foldwright.llm import arrays

NGRAM_ORDER = 4
SYMBOL_BITS = np.uint64(16)
SPACE = ord(" ")
# Code points wider than 16 bits are mapped into the surrogate range, which valid text never uses.
FIRST_SURROGATE, SURROGATES = 0xD800, 0x800


class NGrams(NamedTuple):
    """Packed n-grams for a batch of texts, one ending at each symbol. Texts with no letters have none."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Extract n-grams, lowercasing letters and collapsing runs of other characters to one space.

        Combining marks are preserved.
        """
        symbol_table, is_letter = _build_symbol_table()
        terminated_texts = [f"{text} " for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in terminated_texts], np.int64)
        code_points = np.frombuffer(
            "".join(terminated_texts).encode("utf-32-le"), "<u4"
        )
        symbols = symbol_table.take(code_points)
        offsets = arrays.lengths_to_offsets(lengths)
        keep_mask = symbols != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask &= np.repeat(
            arrays.list_sums(is_letter.take(code_points), offsets) > 0, lengths
        )
        counts = arrays.list_sums(keep_mask, offsets)
        symbols = symbols[keep_mask]
        offsets = arrays.lengths_to_offsets(counts)

        padded = np.append(np.zeros(NGRAM_ORDER - 1, np.uint16), symbols).astype(">u2")
        values = np.ndarray(len(symbols), ">u8", padded, strides=2).astype(np.uint64)
        # Pad the initial context with spaces so n-grams don't cross text boundaries.
        for position in range(NGRAM_ORDER - 1):
            bitmask = _symbol_mask(position + 1)
            indices = offsets[:-1][counts > position] + position
            values[indices] = (
                values[indices] & bitmask
                | np.uint64(SPACE * 0x0001_0001_0001_0001) & ~bitmask
            )
        return cls(values, offsets)


class SortedHashMap(NamedTuple):
    """A map stored as parallel arrays sorted by hash. The hash is bijective, so lookups are exact."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        hashes = arrays.mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``remainders``).

    Each field holds one map per n-gram order, lowest order first.
    """

    shares: Sequence[SortedHashMap]
    remainders: Sequence[SortedHashMap]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Estimate a model from counts of distinct highest-order n-grams. Requires at least one."""
        discounted_probs, backoff_weights = [], []
        for order in range(NGRAM_ORDER, 0, -1):
            num_singletons = np.sum(counts == 1)
            num_doubletons = np.sum(counts == 2)
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            contexts, context_indices = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            distinct_successors = np.bincount(context_indices)
            discounted_probs.insert(
                0,
                SortedHashMap.of(ngrams, (counts - discount) / totals[context_indices]),
            )
            backoff_weights.insert(
                0, SortedHashMap.of(contexts, discount * distinct_successors / totals)
            )
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(
                ngrams & _symbol_mask(order - 1), return_counts=True
            )
        return cls(discounted_probs, backoff_weights)


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of each n-gram's last symbol given its context."""
    levels = []
    for order in range(NGRAM_ORDER, 0, -1):
        ngrams = ngrams & _symbol_mask(order)
        hashes = arrays.mix64(ngrams)
        hashes, first_indices, inverse_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_indices]
        contexts = np.unique(arrays.mix64(ngrams >> SYMBOL_BITS), return_inverse=True)
        levels.insert(0, (hashes, *contexts, inverse_indices))
    for model in models:
        probability = np.float64(2.0 ** -int(SYMBOL_BITS))
        for level, discounted_probs, backoff_weights in zip(
            levels, model.shares, model.remainders
        ):
            hashes, contexts, context_indices, inverse_indices = level
            backoff_probs = (
                backoff_weights.get(contexts, 1)[context_indices] * probability
            )
            probability = (discounted_probs.get(hashes, 0) + backoff_probs)[
                inverse_indices
            ]
        yield -np.log2(probability)


def get_lookup_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys that ``compute_surprisals`` looks up in each map.

    Keys for the ``shares`` maps come first, followed by those for ``remainders``.
    """
    ngram_keys, context_keys = [], []
    for order in range(NGRAM_ORDER, 0, -1):
        ngrams = pa.array(ngrams & _symbol_mask(order)).unique().to_numpy()
        ngram_keys.insert(0, ngrams)
        context_keys.insert(0, pa.array(ngrams >> SYMBOL_BITS).unique().to_numpy())
    return ngram_keys + context_keys


def _symbol_mask(num_symbols: int) -> np.uint64:
    return np.uint64(2 ** (int(SYMBOL_BITS) * num_symbols) - 1)


@cache
def _build_symbol_table() -> tuple[np.ndarray, np.ndarray]:
    """Build symbol and is-letter lookup arrays indexed by code point. Combining marks are symbols too."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = np.fromiter(
        (unicodedata.category(chr(p))[0] for p in range(len(code_points))), "U1"
    )
    for code_point in np.flatnonzero(np.char.isupper(code_points.view("U1"))):
        code_points[code_point] = ord(chr(code_point).lower()[0])
    symbols = np.where(
        code_points < 2**16, code_points, FIRST_SURROGATE + code_points % SURROGATES
    )
    return (
        np.where(np.isin(categories, ["L", "M"]), symbols, SPACE).astype(np.uint16),
        categories == "L",
    )

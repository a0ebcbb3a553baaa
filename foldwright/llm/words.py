"""Split batches of text into dictionary-encoded words or lines."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from foldwright.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
)


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines, in their original order.

    ``codes`` indexes into ``distinct``, and ``counts`` holds the number of segments per text.
    """

    codes: np.ndarray
    counts: np.ndarray
    distinct: pa.Array

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        return cls._without_blanks(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """Split texts on newlines, dropping blank lines."""
        return cls._without_blanks(pc.split_pattern(texts, "\n"))

    @classmethod
    def _without_blanks(cls, segments: pa.ListArray) -> Self:
        encoded = segments.flatten().dictionary_encode()
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        codes = np.where(non_blank, np.cumsum(non_blank) - 1, -1).take(
            encoded.indices.to_numpy()
        )
        counts = list_sums(codes >= 0, segments.offsets.to_numpy())
        return cls(codes[codes >= 0], counts, encoded.dictionary.filter(non_blank))

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each segment's parent text."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment, deterministic across tasks."""
        distinct = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(distinct, categorize=False)[self.codes]

    def each(self, values_by_code: pa.Array) -> np.ndarray:
        """Expand one value per distinct segment to one value per occurrence."""
        return values_by_code.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-segment values within each text."""
        return list_sums(values, self.offsets)

"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus."""

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldwright.llm import arrays
from foldwright.llm.blocks import Block, PartitionedCorpus, LookupExchange
from foldwright.llm.documents import select_id_and_text
from foldwright.llm.tasks import Columns
from foldwright.llm.weighted_sampling import band_keys, weighted_minhashes
from foldwright.llm.words import TextSegments

VECTOR_SCHEMA = (
    "row_id long, doc_id long, row_hash long, node long, shared array<double>, own array<double>,"
    " size long, shingles binary, weights binary, buckets array<long>"
)
# Each shingle has two weights: one with the standard IDF and one with the capped IDF.
NUM_WEIGHTINGS = 2
DIGEST_DTYPE = np.dtype("V16")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and LSH candidate generation.

    A shingle is ``shingle_words`` consecutive lowercased words; a shorter text is one shingle.
    Its weight is tf * (1 + ln((1 + n) / (1 + df))), where n and df count distinct texts, so that
    exact duplicates don't make a text look like boilerplate.

    Near-duplicates still count as distinct texts: the more there are, the lower the weight of their
    shared content relative to their edits. Shingles therefore also get a capped-IDF weight, with df
    floored at ``boilerplate_share`` * n. Texts are near-duplicates if their similarity reaches the
    threshold under either weighting.

    With the default bands, a pair exactly at the threshold becomes a candidate with probability at
    least 99.96%, and a pair at 0.9 almost always does.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows_per_band: int = 5
    boilerplate_share: float = 0.25

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("Shingles, bands and rows must number at least 1.")
        if not 0 <= self.boilerplate_share <= 1:
            raise ValueError("The boilerplate share must lie between 0 and 1.")

    @property
    def cutoff(self) -> float:
        """The threshold minus a small tolerance, so rounding errors don't drop borderline pairs."""
        return self.threshold * (1 - 1e-9)


def build_shingle_vectors(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per input row, with a unique ``row_id`` and its text's canonical ``node`` id.

    Only the canonical row (``row_id == node``) stores the vector. Shingles unique to one text can't
    contribute to an intersection, so they are merged into one element of weight ``own`` without
    affecting similarity. The other ``size`` shingles have total weight ``shared``. If the shared
    fraction of the weight is below the threshold, the text can't match and gets no LSH ``buckets``.
    This applies to each of the ``NUM_WEIGHTINGS`` weightings, whose values are stored adjacently.
    """
    text_count = (
        select_id_and_text(docs).selectExpr("count(DISTINCT xxhash64(text))").first()[0]
    )
    vectorizer = _ShingleVectorizer(config, text_count)
    dedup_exchange = LookupExchange(
        _get_distinct_digests,
        (DIGEST_DTYPE, np.int64),
        _get_canonical_row_ids,
        np.int64,
    )
    doc_freq_exchange = LookupExchange(
        vectorizer.list_shingles, (np.uint64, np.uint32), _sum_by_key, np.float32
    )
    return (
        PartitionedCorpus.deal(docs)
        .after(dedup_exchange)
        .after(doc_freq_exchange)
        .map(vectorizer.vectors, VECTOR_SCHEMA)
    )


class _ShingleCounts(NamedTuple):
    """Term frequency of each shingle in each text, sorted by shingle and then by row."""

    shingles: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _ShingleVectorizer:
    similarity: SimilarityConfig
    text_count: int

    def list_shingles(self, block: Block) -> tuple[np.ndarray, ...]:
        shingles = self._terms(block).shingles
        group_starts = np.flatnonzero(arrays.mark_run_starts(shingles))
        return (
            shingles[group_starts],
            shingles[group_starts],
            np.diff(group_starts, append=len(shingles)),
        )

    def vectors(self, block: Block) -> Columns:
        terms = self._terms(block)
        row_count = len(block.texts)
        doc_freq = block.answers[1][
            np.cumsum(arrays.mark_run_starts(terms.shingles)) - 1
        ].astype(float)
        floored_doc_freq = np.maximum(
            doc_freq, self.similarity.boilerplate_share * self.text_count
        )
        weights = [
            terms.counts * (1 + np.log((1 + self.text_count) / (1 + freq)))
            for freq in (doc_freq, floored_doc_freq)
        ]
        shared_weight, unique_weight = (
            np.array(
                [np.bincount(terms.rows, w * mask, row_count) for w in weights], float
            )
            for mask in (doc_freq > 1, doc_freq == 1)
        )
        can_match = (shared_weight > 0) & (
            shared_weight >= self.similarity.cutoff * (shared_weight + unique_weight)
        )

        term_idx = np.flatnonzero((doc_freq > 1) & can_match.any(axis=0)[terms.rows])
        term_idx = term_idx[np.argsort(terms.rows[term_idx], kind="stable")]
        shingles, weights = terms.shingles[term_idx], np.array(
            [w[term_idx] for w in weights]
        )
        sizes = np.bincount(terms.rows[term_idx], minlength=row_count)
        offsets = arrays.lengths_to_offsets(sizes)
        unique_elements = _get_digest_prefixes(_compute_digests(block))

        bands = self.similarity.bands
        buckets = np.zeros((row_count, NUM_WEIGHTINGS, bands), np.int64)
        for k, row_mask in enumerate(can_match):
            term_mask = np.repeat(row_mask, sizes)
            buckets[row_mask, k] = self._buckets(
                shingles[term_mask],
                weights[k, term_mask],
                sizes[row_mask],
                unique_elements[row_mask],
                unique_weight[k, row_mask],
            )
        weighting_offsets = np.arange(row_count + 1) * NUM_WEIGHTINGS
        return {
            "row_id": _generate_row_ids(block),
            "doc_id": block.doc_ids,
            "row_hash": block.row_hashes,
            "node": _get_node_ids(block),
            "shared": pa.ListArray.from_arrays(
                weighting_offsets, shared_weight.T.ravel()
            ),
            "own": pa.ListArray.from_arrays(weighting_offsets, unique_weight.T.ravel()),
            "size": sizes,
            "shingles": arrays.to_binary_array(shingles, offsets),
            "weights": arrays.to_binary_array(
                weights.T.ravel(), offsets * NUM_WEIGHTINGS
            ),
            "buckets": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(can_match.sum(axis=0) * bands),
                buckets[can_match.T].ravel(),
            ),
        }

    def _buckets(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        unique_elements: np.ndarray,
        unique_weight: np.ndarray,
    ) -> np.ndarray:
        """Compute one row of LSH band keys per text for a single weighting."""
        has_unique = unique_weight > 0
        bands = self.similarity.bands
        ends = np.cumsum(sizes)[has_unique]
        signatures = weighted_minhashes(
            np.insert(shingles, ends, unique_elements[has_unique]),
            np.insert(weights, ends, unique_weight[has_unique]),
            arrays.lengths_to_offsets(sizes + has_unique),
            bands * self.similarity.rows_per_band,
        )
        return band_keys(signatures, bands).view(np.int64)

    def _terms(self, block: Block) -> _ShingleCounts:
        """Count the shingles in the block's canonical rows."""
        canonical_rows = np.flatnonzero(
            _get_node_ids(block) == _generate_row_ids(block)
        )
        words = TextSegments.words(pc.utf8_lower(block.texts.take(canonical_rows)))
        shingles, text_idx = _hash_shingles(words, self.similarity.shingle_words)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_idx = text_idx[order]
        group_starts = np.flatnonzero(
            arrays.mark_run_starts(shingles) | arrays.mark_run_starts(text_idx)
        )
        return _ShingleCounts(
            shingles[group_starts],
            canonical_rows[text_idx[group_starts]],
            np.diff(group_starts, append=len(order)),
        )


def _hash_shingles(words: TextSegments, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle."""
    # Zero-pad each text so that a short one still produces a single shingle.
    offsets = arrays.lengths_to_offsets(words.counts + length - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for word_idx in range(length):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += padded[word_idx:][starts]
    return arrays.mix64(hashes), arrays.lengths_to_parent_indices(counts)


def _generate_row_ids(block: Block) -> np.ndarray:
    return (block.number << 32) + np.arange(len(block.texts))


def _compute_digests(block: Block) -> np.ndarray:
    digests = (hashlib.sha256(text.as_buffer()).digest() for text in block.texts)
    return np.frombuffer(
        b"".join(digest[: DIGEST_DTYPE.itemsize] for digest in digests), DIGEST_DTYPE
    )


def _get_digest_prefixes(digests: np.ndarray) -> np.ndarray:
    return digests.view(">u8")[::2].astype(np.uint64)


def _get_distinct_digests(block: Block) -> tuple[np.ndarray, ...]:
    digests, first_rows = np.unique(_compute_digests(block), return_index=True)
    return _get_digest_prefixes(digests), digests, _generate_row_ids(block)[first_rows]


def _get_canonical_row_ids(digests: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    _, first_rows, codes = np.unique(digests, return_index=True, return_inverse=True)
    min_row_ids = row_ids[first_rows]
    np.minimum.at(min_row_ids, codes, row_ids)
    return min_row_ids[codes]


def _get_node_ids(block: Block) -> np.ndarray:
    return block.answers[0][np.unique(_compute_digests(block), return_inverse=True)[1]]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    codes, _ = arrays.factorize(keys)
    return np.bincount(codes, counts)[codes]

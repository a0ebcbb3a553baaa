"""Document quality scoring with a k-nearest-neighbour classifier in a latent semantic space.

Each text has three groups of terms: words, word shapes (first and last character class and length),
and the gap since each word's previous occurrence. Their TF-IDF weights are projected onto the top
singular vectors of the training examples. The example vectors are broadcast, and documents are
compared with all of them one block at a time, so scoring needs no shuffle.
"""

import string
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright import DEFAULT_SEED
from foldwright.llm import arrays
from foldwright.llm.documents import DOC_ID_EXPR, TEXT_EXPR, select_id_and_text
from foldwright.llm.tasks import Columns, iter_chunks, map_chunks, prepare_workers
from foldwright.llm.words import TextSegments

WORD_TERMS, SHAPE_TERMS, GAP_TERMS = TERM_KINDS = 512, 480, 32
NUM_TERMS = sum(TERM_KINDS)
# Limits the broadcast size to this many vectors of at most NUM_TERMS values each.
MAX_EXAMPLES = 100_000
# Number of cosine similarities computed per block.
BLOCK_PRODUCTS = 2**20

# Maps each byte to "a", "A" or "0". ASCII punctuation maps to itself.
CHARACTER_CLASSES = np.full(256, ord("a"), np.uint64)
CHARACTER_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
CHARACTER_CLASSES[list(string.digits.encode())] = ord("0")
CHARACTER_CLASSES[list(string.punctuation.encode())] = list(string.punctuation.encode())


@dataclass(frozen=True, eq=False)
class NeighbourClassifier:
    """A k-NN model holding the latent space projection and the embedded training examples.

    A score is the mean label of the nearest ``neighbours``, including ties for last place,
    weighted by cosine similarity raised to the power of ``sharpness``.
    """

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int = 15
    sharpness: float = 8

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 8192,
        dimensions: int = 64,
    ) -> Self:
        """Fit on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

        ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1; other rows are ignored, and multiple
        labels for one id are averaged. Texts with no words are excluded.
        """
        if not 0 < max_examples <= MAX_EXAMPLES:
            raise ValueError(f"max_examples must be between 1 and {MAX_EXAMPLES}.")
        sample = _sample_examples(docs, labels, max_examples)
        weights = arrays.lists_of(sample["terms"], np.float16)[0].reshape(-1, NUM_TERMS)
        idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
        blocks = np.array_split(weights, 1 + weights.size // BLOCK_PRODUCTS)
        gram = sum(rows.T @ rows for rows in (_tf_idf(block, idf) for block in blocks))
        components = (
            np.linalg.eigh(gram)
            .eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]
            .copy()
        )
        embeddings = np.concatenate(
            [_l2_normalize(_tf_idf(block, idf) @ components) for block in blocks]
        )
        return cls(idf, components, embeddings, sample["label"].to_numpy())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its text.

        Null or blank texts score 0. A text with no similar example falls back to the mean label,
        or to 1 if the model has no examples, since there is then no evidence of low quality.
        """
        return docs.select(
            F.expr(f"{DOC_ID_EXPR} AS doc_id"), self._scorer(docs).alias("score")
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self._scorer(docs) >= threshold)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts."""
        block_size = max(1, BLOCK_PRODUCTS // max(NUM_TERMS, len(self.examples)))
        weights = compute_term_weights(texts)
        block_scores = [
            self._vote(weights[start : start + block_size])
            for start in range(0, len(texts), block_size)
        ]
        # Round off floating-point differences that depend on which block a text falls in.
        return np.concatenate(block_scores).round(9) * weights.any(axis=1)

    def _scorer(self, docs: DataFrame) -> Column:
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [broadcast_model.value.scores(chunk["text"]) for chunk in chunks]
                )
            )

        return score_quality(F.expr(TEXT_EXPR))

    def _vote(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.examples):
            return np.ones(len(weights))
        similarities = (
            _l2_normalize(_tf_idf(weights, self.idf) @ self.axes) @ self.examples.T
        )
        kth = -min(self.neighbours, len(self.examples))
        cutoff = np.partition(similarities, kth, axis=1)[:, kth, None] - 1e-12
        text_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(self.examples)
        )
        vote_weights = (
            np.maximum(similarities[text_idx, example_idx], 0) ** self.sharpness
        )
        total_weight, positive_weight = (
            np.bincount(text_idx, v)
            for v in (vote_weights, vote_weights * self.labels[example_idx])
        )
        return np.divide(
            positive_weight,
            total_weight,
            np.full(len(total_weight), self.labels.mean()),
            where=total_weight > 0,
        )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's count."""
    words = TextSegments.words(texts)
    data, offsets = arrays.get_bytes_and_offsets(words.distinct)
    first_class = CHARACTER_CLASSES[data[offsets[:-1]]]
    last_class = CHARACTER_CLASSES[data[offsets[1:] - 1]]
    length_bucket = _bit_length(pc.utf8_length(words.distinct).to_numpy()).astype(
        np.uint64
    )
    shapes = arrays.mix64((length_bucket * 256 + first_class) * 256 + last_class)[
        words.codes
    ]

    # Sort by word, then by position, so that consecutive occurrences of a word are adjacent.
    codes, positions = np.divmod(
        np.sort(words.codes << 32 | np.arange(len(words.codes))), 2**32
    )
    is_first = arrays.mark_run_starts(codes) | arrays.mark_run_starts(
        words.owners[positions]
    )
    gaps = np.empty(len(positions), np.int64)
    gaps[positions] = np.where(is_first, 0, np.diff(positions, prepend=0))

    counts = [
        np.bincount(
            words.owners * size + (terms % size).astype(np.int64),
            None,
            len(texts) * size,
        )
        for terms, size in zip((words.hashes(), shapes, _bit_length(gaps)), TERM_KINDS)
    ]
    return np.hstack(
        [np.sqrt(group).astype(np.float16).reshape(len(texts), -1) for group in counts]
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    """Return the number of binary digits in each value."""
    return np.frexp(values)[1]


def _tf_idf(weights: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply IDF weights and L2-normalize each term group so that all groups contribute equally."""
    group_bounds = pairwise([0, *accumulate(TERM_KINDS)])
    return np.hstack(
        [
            _l2_normalize(weights[:, start:stop] * idf[start:stop])
            for start, stop in group_bounds
        ]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30)


def _sample_examples(docs: DataFrame, labels: DataFrame, sample_size: int) -> pa.Table:
    """Collect term weights and labels for a training sample. Text is never shuffled or collected."""
    texts_df = select_id_and_text(docs)
    sample_key = F.xxhash64("doc_id", F.lit(DEFAULT_SEED))
    sampled_labels_df = (
        labels.where("quality IN (0, 1)")
        .groupBy(F.expr(f"{DOC_ID_EXPR} AS doc_id"))
        .agg(F.avg("quality").cast("double").alias("label"))
        .join(texts_df.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(sample_size)
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        weights = compute_term_weights(chunk["text"])
        has_words = weights.any(axis=1)
        terms = arrays.to_binary_array(
            weights[has_words], np.arange(has_words.sum() + 1) * NUM_TERMS
        )
        chunk = chunk.filter(has_words)
        return {"doc_id": chunk["doc_id"], "label": chunk["label"], "terms": terms}

    labelled_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
    features_df = map_chunks(
        labelled_df, extract_features, "doc_id long, label double, terms binary"
    )
    return (
        features_df.distinct().orderBy(sample_key, "terms").limit(sample_size).toArrow()
    )

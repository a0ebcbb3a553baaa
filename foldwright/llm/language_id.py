"""Language identification by minimum cross-entropy over character n-gram models.

Spark counts the n-grams of all labelled texts. Models trained on 90% of the texts are evaluated on
the held-out 10% to calibrate the inverse temperature, which converts cross-entropies to
probabilities, and the rejection threshold. The final models are then trained on all the counts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.llm import arrays
from foldwright.llm.documents import TEXT_EXPR, select_id_and_text
from foldwright.llm.kneser_ney import CharacterModel, NGrams, compute_surprisals
from foldwright.llm.stored_models import StoredModels
from foldwright.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
)
from foldwright.runtime import materialize_with_count

UNDETERMINED = "und"
RESULT_SCHEMA = (
    "doc_id long, closest string, bits double, score double, rejected boolean"
)

CALIBRATION_SPLIT_MODULUS = 10
# With fewer held-out texts, calibration is skipped and no text is rejected for excess entropy.
MIN_CALIBRATION_TEXTS = 20
INVERSE_TEMPERATURE_GRID = 2.0 ** np.arange(-3, 3.5, 0.5)
EXCESS_ENTROPY_STEP = 0.01
# At this length, per-symbol cross-entropy varies twice as much as it does for a very long text.
SHORT_TEXT_LENGTH = 100


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Per-language models with their baseline cross-entropies and calibration parameters.

    Models that are too large to broadcast are referenced by ``stored`` instead of ``models``.
    """

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    usual_bits: np.ndarray
    sharpness: float = 1.0
    max_misfit: float = math.inf
    min_score: float = 0.6
    stored: StoredModels | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        rejection_rate: float = 0.005,
        max_ngrams: int = 2_000_000,
    ) -> Self:
        """Train on the full ``text`` of every row with a ``lang`` and at least one letter.

        About ``rejection_rate`` of the texts in a known language will exceed the excess entropy
        threshold. No n-grams are pruned. Models with up to ``max_ngrams`` distinct n-grams in total
        are broadcast; larger ones are stored in a table in the shared folder, with the same results.
        """
        labelled = docs.where("lang IS NOT NULL").selectExpr(
            "CAST(lang AS STRING) AS lang",
            f"{TEXT_EXPR} AS text",
            f"pmod(xxhash64({TEXT_EXPR}), {CALIBRATION_SPLIT_MODULUS}) = 0 AS calibrates",
        )
        counts, num_ngrams = materialize_with_count(_count_ngrams(labelled))
        fit_fn = cls._fit_stored if num_ngrams > max_ngrams else cls._fit_in_memory
        return fit_fn(counts, labelled.where("calibrates"), rejection_rate)

    @classmethod
    def _fit_in_memory(
        cls, ngrams: DataFrame, holdout: DataFrame, rejection_rate: float
    ) -> Self:
        counts = (
            ngrams.select("gram", "lang", "total", "held").toArrow().sort_by("gram")
        )
        counts = counts.set_column(
            0, "gram", pa.array(counts["gram"].to_numpy().view(np.uint64))
        )
        languages = sorted(pc.unique(counts["lang"]).to_pylist())
        final_models = []
        calibration_models = []
        baseline_bits = np.full(len(languages), math.inf)
        for index, language in enumerate(languages):
            lang_counts = counts.filter(pc.field("lang") == language)
            grams, total, held_out = (
                lang_counts[name].to_numpy() for name in ("gram", "total", "held")
            )
            model = CharacterModel.from_counts(grams, total)
            in_train = total > held_out
            final_models.append(model)
            # A language missing from either the training or the holdout split stays uncalibrated.
            if in_train.any() and held_out.any():
                model = CharacterModel.from_counts(
                    grams[in_train], (total - held_out)[in_train]
                )
                baseline_bits[index] = np.average(
                    next(compute_surprisals([model], grams)), weights=held_out
                )
            calibration_models.append(model)
        identifier = cls(languages, calibration_models, baseline_bits)
        return replace(
            identifier._calibrated(
                _index_by_language(holdout, languages), rejection_rate
            ),
            models=final_models,
        )

    @classmethod
    def _fit_stored(
        cls, ngrams: DataFrame, holdout: DataFrame, rejection_rate: float
    ) -> Self:
        has_train_data = dict(
            ngrams.groupBy("lang").agg(F.expr("any(total > held)")).collect()
        )
        languages = sorted(has_train_data)
        counts = ngrams.withColumn("model", _language_index(languages))
        # A language missing from either the training or the holdout split stays uncalibrated.
        holdout_only = counts.lang.isin(
            [name for name in languages if not has_train_data[name]]
        )
        train_counts = counts.withColumn(
            "n", counts.total - F.when(holdout_only, 0).otherwise(counts.held)
        )
        calibration_models = StoredModels.from_counts(
            train_counts.where("n > 0"), len(languages)
        )
        final_models = StoredModels.from_counts(
            counts.withColumn("n", counts.total), len(languages)
        )

        holdout = _index_by_language(holdout, languages)
        baseline_bits = np.full(len(languages), math.inf)
        identifier = cls(languages, (), baseline_bits.copy(), stored=calibration_models)
        costs = identifier._map_chunks(
            holdout, cls._own_costs, "own long, bits double, symbols long"
        )
        for index, bits in (
            costs.groupBy("own").agg(F.expr("sum(bits) / sum(symbols)")).collect()
        ):
            if has_train_data[languages[index]]:
                baseline_bits[index] = bits
        identifier = replace(identifier, usual_bits=baseline_bits)
        return replace(
            identifier._calibrated(holdout, rejection_rate), stored=final_models
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each row from its full text alone, without a shuffle unless models are stored.

        Returns ``doc_id``, the ``closest`` language (ties are broken by name), its cross-entropy in
        ``bits`` per symbol, and its posterior probability ``score``. A text that is ambiguous or
        exceeds the excess entropy threshold is ``rejected``, and its ``language`` is "und".
        If a text is null or has no letters, or if no language was trained, ``closest`` is also
        "und", with null bits and a score of 0.
        """
        predictions = self._map_chunks(docs, LanguageIdentifier._judge, RESULT_SCHEMA)
        return predictions.selectExpr(
            "*", f"if(rejected, '{UNDETERMINED}', closest) AS language"
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per symbol under each model, and its length in symbols."""
        grams = NGrams.of(texts)
        codes, unique_grams = arrays.factorize(grams.values)
        bits = np.empty((len(texts), len(self.models)))
        lengths = np.diff(grams.offsets)
        for index, surprisals in enumerate(
            compute_surprisals(self.models, unique_grams)
        ):
            bits[:, index] = arrays.list_sums(
                surprisals.take(codes), grams.offsets, np.float64
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _map_chunks(
        self,
        docs: DataFrame,
        func: Callable[[Self, pa.RecordBatch], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each chunk of ids and texts with an identifier whose models cover it."""
        if self.stored:
            base_identifier = replace(self, stored=None)
            return self.stored.map_chunks(
                docs,
                lambda models, chunk: func(
                    replace(base_identifier, models=models), chunk
                ),
                schema,
            )
        broadcast = docs.sparkSession.sparkContext.broadcast(self)
        return map_chunks(
            select_id_and_text(docs), lambda chunk: func(broadcast.value, chunk), schema
        )

    def _judge(self, chunk: pa.RecordBatch) -> Columns:
        bits, lengths = self.cross_entropies(chunk["text"])
        if not self.languages:
            bits = np.zeros((len(chunk), 1))
            lengths = np.zeros(len(chunk))
        best_index = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_unknown = lengths == 0
        score = (
            np.exp(_compute_log_posteriors(bits, lengths, self.sharpness).max(axis=1))
            * ~is_unknown
        )
        excess_entropy = _compute_excess_entropy(
            min_bits, np.append(self.usual_bits, math.inf)[best_index], lengths
        )
        names = np.array([*self.languages, UNDETERMINED], object)
        return {
            "doc_id": chunk["doc_id"],
            "closest": names[np.where(is_unknown, -1, best_index)],
            "bits": pa.array(min_bits, mask=is_unknown),
            "score": score,
            "rejected": (score < self.min_score) | (excess_entropy > self.max_misfit),
        }

    def _calibrated(self, indexed_texts: DataFrame, rejection_rate: float) -> Self:
        schema = "step long, losses array<double>"
        metrics = self._map_chunks(indexed_texts, LanguageIdentifier._try, schema)
        losses = [
            F.sum(F.col("losses")[i]) for i in range(len(INVERSE_TEMPERATURE_GRID))
        ]
        # Surprisal is at most a few hundred bits per symbol, which bounds the histogram's size.
        histogram = np.array(
            sorted(metrics.groupBy("step").agg(F.count("*"), *losses).collect())
        )
        if not len(histogram) or histogram[:, 1].sum() < MIN_CALIBRATION_TEXTS:
            return self
        reaches_quantile = (
            np.cumsum(histogram[:, 1]) >= (1 - rejection_rate) * histogram[:, 1].sum()
        )
        return replace(
            self,
            sharpness=INVERSE_TEMPERATURE_GRID[
                histogram[:, 2:].sum(axis=0).round(3).argmin()
            ],
            max_misfit=histogram[reaches_quantile.argmax(), 0] * EXCESS_ENTROPY_STEP,
        )

    def _own_costs(self, chunk: pa.RecordBatch) -> Columns:
        """Return length and total bits under the labelled language for each text with symbols."""
        bits, lengths = self.cross_entropies(chunk["text"])
        rows = np.flatnonzero(lengths)
        labels = chunk["doc_id"].to_numpy()[rows]
        return {
            "own": labels,
            "bits": bits[rows, labels] * lengths[rows],
            "symbols": lengths[rows],
        }

    def _try(self, chunk: pa.RecordBatch) -> Columns:
        """Score texts against their labels: excess entropy bin, log loss per inverse temperature."""
        labels = chunk["doc_id"].to_numpy()
        bits, lengths = self.cross_entropies(chunk["text"])
        valid = (lengths > 0) & np.isfinite(
            np.append(self.usual_bits, math.inf)[labels]
        )
        bits, lengths, label_index = (
            bits[valid],
            lengths[valid],
            (np.arange(valid.sum()), labels[valid]),
        )
        excess_entropy = _compute_excess_entropy(
            bits[label_index], self.usual_bits[labels[valid]], lengths
        )
        losses = [
            -_compute_log_posteriors(bits, lengths, beta)[label_index]
            for beta in INVERSE_TEMPERATURE_GRID
        ]
        return {
            "step": np.ceil(excess_entropy / EXCESS_ENTROPY_STEP),
            "losses": list(np.transpose(losses)),
        }


def _compute_excess_entropy(
    bits: np.ndarray, baseline_bits: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the bits per symbol above the baseline, discounted for the noise in short texts."""
    return (bits - baseline_bits) / (
        1 + np.sqrt(SHORT_TEXT_LENGTH / np.maximum(lengths, 1))
    )


def _compute_log_posteriors(
    bits: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    # Symbols are far from independent, so scale the evidence by the square root of the length.
    logits = -inverse_temperature * np.sqrt(lengths)[:, None] * bits
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _language_index(languages: Sequence[str]) -> Column:
    """Return the zero-based index of ``lang`` in ``languages``, or -1 if it is absent."""
    names = F.lit(list(languages)).cast("array<string>")
    return (F.array_position(names, F.col("lang")) - 1).cast("int")


def _index_by_language(labelled: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return the texts with their language index as ``doc_id``."""
    return labelled.select(_language_index(languages).alias("doc_id"), "text")


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count each n-gram per language, overall (``total``) and in the holdout split (``held``)."""
    partial_counts = map_partitions(
        labelled, _compute_partial_counts, "lang string, gram long, n long, held long"
    )
    totals = F.expr("sum(n) AS total"), F.expr("sum(held) AS held")
    return partial_counts.groupBy("lang", "gram").agg(*totals)


def _compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, limit=4 * CHUNK_BYTES):
        groups = pa.table(chunk).group_by(["lang", "calibrates"], use_threads=False)
        for language, is_holdout, texts in zip(
            *groups.aggregate([("text", "list")]).columns
        ):
            grams, counts = pc.value_counts(
                NGrams.of(texts.values).values.view(np.int64)
            ).flatten()
            yield {
                "lang": pa.repeat(language, len(grams)),
                "gram": grams,
                "n": counts,
                "held": counts.to_numpy() * is_holdout.as_py(),
            }

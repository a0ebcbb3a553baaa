"""Tests that the models match the Kneser-Ney formula, identify known languages and reject unknown ones."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldwright.llm import queries
from foldwright.llm.blocks import BLOCK_BYTES
from foldwright.llm.kneser_ney import (
    NGRAM_ORDER,
    CharacterModel,
    NGrams,
    compute_surprisals,
)
from foldwright.llm.language_id import LanguageIdentifier
from foldwright.runtime import create_small_df
from tests.llm.corpus import (
    awkward_documents,
    sorted_tuples,
    documents,
    generate_text,
    with_clashing_columns,
)

# Three synthetic languages, plus one that is excluded from training.
SYLLABLES = {
    "aa": "ka lo mi ren tu sha vel or".split(),
    "bb": "ka lo zu pf ach ung sch ö".split(),
    "cc": "на по ст ов ре ко".split(),
}
UNSEEN_SYLLABLES = "qu wy xi ght ough je".split()


def create_labelled_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string, lang string")
    )


def samples(doc_ids):
    languages = {n: list(SYLLABLES)[n % 3] for n in doc_ids}
    return [
        (n, generate_text(n, 10 + n % 70, SYLLABLES[lang]), lang)
        for n, lang in languages.items()
    ]


def fit_character_model(texts):
    ngrams = NGrams.of(pa.array(texts)).values
    return CharacterModel.from_counts(*np.unique(ngrams, return_counts=True))


def reference_ngrams(text):
    padded = (
        " " * (NGRAM_ORDER - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    )
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(create_labelled_df(spark, samples(range(3000))))


def test_surprisals_match_reference_implementation():
    train_texts = [generate_text(1, 60), "A", "Ka-LO, 12 mi!"]
    test_texts = [generate_text(2, 9), "é", "7 Xy… ka", "mi ren"]
    counts = Counter(ngram for text in train_texts for ngram in reference_ngrams(text))
    expected = [
        -math.log2(reference_probability(counts, g))
        for t in test_texts
        for g in reference_ngrams(t)
    ]
    (actual,) = compute_surprisals(
        [fit_character_model(train_texts)], NGrams.of(pa.array(test_texts)).values
    )
    assert actual.tolist() == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("context", ["sha", "xka", "xyz"])
def test_conditional_probabilities_sum_to_one(context):
    prefix = int.from_bytes(context.encode("utf-16-be")) << 16
    (surprisals,) = compute_surprisals(
        [fit_character_model([generate_text(1, 300)])],
        prefix + np.arange(2**16, dtype=np.uint64),
    )
    assert np.exp2(-surprisals).sum() == pytest.approx(1, abs=1e-5)


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    known_rows = samples(range(5000, 5600))
    unknown_rows = [
        (n, generate_text(n, 30, UNSEEN_SYLLABLES), None) for n in range(50)
    ]
    predictions = {
        r.doc_id: r
        for r in identifier.identify(
            create_labelled_df(spark, known_rows + unknown_rows)
        ).collect()
    }
    assert all(
        predictions[n].closest == lang and predictions[n].score > 0.9
        for n, _, lang in known_rows
    )
    assert sum(
        predictions[n].language == lang for n, _, lang in known_rows
    ) > 0.97 * len(known_rows)
    assert all(
        predictions[n].language == "und" and predictions[n].closest != "und"
        for n, _, _ in unknown_rows
    )


def test_models_respect_max_ngrams_and_keep_low_resource_languages(spark):
    train_rows = samples(range(0, 900, 3)) + samples([31, 32])
    capped_identifier = LanguageIdentifier.fit(
        create_labelled_df(spark, train_rows), max_ngrams=300
    )
    assert (
        sum(len(model.shares[-1].hashes) for model in capped_identifier.models) <= 300
    )
    test_rows = samples(range(1000, 1030))
    predictions = (
        capped_identifier.identify(create_labelled_df(spark, test_rows))
        .select("doc_id", "closest")
        .collect()
    )
    assert dict(predictions) == {n: lang for n, _, lang in test_rows}


def test_models_too_large_to_broadcast_keep_all_ngrams(spark, configure):
    configure(BLOCK_BYTES.key, 20_000)
    # Synthetic texts whose characters occur only once. The first text's characters set an n-gram's highest bit.
    rare_rows = [
        (8001, "鱼鸟龙马", "aa"),
        (8002, "αβγ", "bb"),
        (8003, "ŋ", "dd"),
        (8004, "1", "ee"),
    ]
    train_df = create_labelled_df(spark, samples(range(600)) + rare_rows)
    broadcast = LanguageIdentifier.fit(train_df)
    distributed = LanguageIdentifier.fit(train_df, max_ngrams=300)

    rows = [
        row[:2] for row in samples(range(1000, 1200)) + rare_rows
    ] + awkward_documents()
    test_df = documents(
        spark, rows + [(7000, generate_text(1, 30, UNSEEN_SYLLABLES))] * 200
    )
    assert sorted_tuples(distributed.identify(test_df).collect()) == sorted_tuples(
        broadcast.identify(test_df).collect()
    )
    assert distributed.usual_bits == pytest.approx(broadcast.usual_bits, abs=1e-9)
    assert (
        distributed.sharpness == broadcast.sharpness
        and distributed.max_misfit == broadcast.max_misfit < math.inf
    )
    assert not distributed.models
    for rows in ([], [(1, None), (2, "12")], [(3, "ששש")]):
        test_df = documents(spark, rows)
        assert sorted_tuples(distributed.identify(test_df).collect()) == sorted_tuples(
            broadcast.identify(test_df).collect()
        )


def test_handles_edge_case_documents(spark):
    rows = [
        (*row, ["aa", "bb", None][n % 3]) for n, row in enumerate(awkward_documents())
    ]
    df = create_labelled_df(spark, [*rows, (9500, "𝒜", None), (9501, "\u0301", "cc")])
    fitted_identifier = LanguageIdentifier.fit(df)
    predictions = fitted_identifier.identify(df).collect()
    assert (
        fitted_identifier.languages == ["aa", "bb"]
        and len(predictions) == len(rows) + 2
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert sorted_tuples(row for row in predictions if row.closest == "und") == [
        (n, "und", None, 0, True, "und") for n in (9001, 9002, 9003, 9005, 9501, None)
    ]


def test_ties_are_broken_alphabetically_and_rejected(spark):
    df = create_labelled_df(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    predictions = LanguageIdentifier.fit(df).identify(df).collect()
    assert {(r.closest, round(r.score, 9), r.rejected) for r in predictions} == {
        ("yy", 0.5, True)
    }


def test_handles_empty_input(spark, identifier):
    assert identifier.identify(documents(spark, [])).collect() == []
    empty_identifier = LanguageIdentifier.fit(create_labelled_df(spark, []))
    assert (
        empty_identifier.identify(documents(spark, [(1, "word")])).first().closest
        == "und"
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(
        queries.table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, data_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels) and 0.2 < len(held_out) / len(labels) < 0.3
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy > 0.95
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)

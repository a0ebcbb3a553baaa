"""Tests for text metrics and quality policies against plain Python reference implementations."""

import re
from collections import Counter
from dataclasses import replace

import pytest

from foldwright.llm import queries
from foldwright.llm.quality_rules import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    RuleResults,
    Policy,
    Rule,
)
from foldwright.llm.text_measures import measure
from tests.llm.corpus import awkward_documents, sorted_tuples, documents, generate_text

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def lines(template):
    return "\n".join(template.format(generate_text(n, 10)) for n in range(10))


# Synthetic texts paired with the rules they are expected to fail.
SAMPLES = [
    (lines("{}."), set()),
    (generate_text(1, 49) + ".", {"too_short"}),
    (generate_text(1, 50) + ".", set()),
    (" ".join([generate_text(1, 30)] * 2) + ".", {"repeated_phrases"}),
    (lines("{}.").replace(" ", "verylongword "), {"odd_word_length"}),
    (lines("##{}."), {"many_symbols"}),
    (" ".join(map(str, range(1000, 1060))) + ".", {"few_letters"}),
    (lines("{}.").upper(), {"shouting"}),
    (" spam ".join(f"word{n}" for n in range(40)) + ".", {"one_word_dominates"}),
    (lines("\ufffd{}."), {"broken_encoding"}),
    (generate_text(1, 200) + "." + "\nMenu." * 3, {"repeated_lines"}),
    (
        generate_text(1, 110) + f".\n{generate_text(2, 50)}" * 2 + ".",
        {"repeated_lines", "repeated_line_text"},
    ),
    (lines("• {}."), {"mostly_bullets"}),
    (lines("• {}..."), {"mostly_bullets", "trailing_off"}),
    (lines("{}"), {"few_sentences"}),
    (generate_text(1, 100_001) + ".", {"too_long"}),
]


def reference_counts(doc_id, text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    words = split_words(text)
    nonblank_lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(
        nonblank_lines
    ) - len(set(nonblank_lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def passes_policy(policy, failed):
    return (
        not failed & set(policy.hard)
        and len(failed & set(policy.soft)) <= policy.tolerance
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger"))
    RuleResults.record(
        documents(spark, [(n, text) for n, (text, _) in enumerate(SAMPLES)]), path
    )
    return RuleResults.open(spark, path)


def test_counts_match_reference_for_edge_case_rows(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b",
        "c a b",
        "c",
        "x\n \n \nx\nx\r\n x\n\n",
        "a\x1cb\x85c\xa0d",
    ]
    rows = [*awkward_documents(), *enumerate(texts * 3)]
    actual = measure(documents(spark, rows)).select(COUNT_COLUMNS).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_counts(*row) for row in rows
    )


def test_each_failed_rule_sets_its_own_bit(ledger):
    failures = dict(ledger.rows.select("doc_id", "failures").collect())
    assert failures == {n: ledger.mask(failed) for n, (_, failed) in enumerate(SAMPLES)}


@pytest.mark.parametrize(
    "policy", [MINIMAL, STANDARD, STRICT, replace(STANDARD, tolerance=2)]
)
def test_evaluates_policies_from_stored_bitmasks(ledger, policy):
    actual = ledger.verdicts(policy).select("doc_id", "kept", "policy").collect()
    expected = [
        (n, passes_policy(policy, failed), policy.version)
        for n, (_, failed) in enumerate(SAMPLES)
    ]
    assert sorted(actual) == expected


def test_ablations_match_leave_one_out_evaluation(ledger):
    expected = []
    for rule in RULES:
        recovered_word_counts = [
            len(text.split())
            for text, failed in SAMPLES
            if passes_policy(STANDARD, failed - {rule.name})
            and not passes_policy(STANDARD, failed)
        ]
        failure_count = sum(rule.name in failed for _, failed in SAMPLES)
        expected.append(
            (
                rule.name,
                failure_count,
                len(recovered_word_counts),
                sum(recovered_word_counts),
            )
        )
    assert sorted_tuples(ledger.ablations(STANDARD).collect()) == sorted_tuples(
        expected
    )


def test_policy_comparison_counts_documents_by_outcome(ledger):
    changes = {
        row[:2]: row.documents for row in ledger.changes(MINIMAL, STRICT).collect()
    }
    assert changes == Counter(
        (passes_policy(MINIMAL, failed), passes_policy(STRICT, failed))
        for _, failed in SAMPLES
    )


def test_rejects_unknown_rules_and_duplicate_bits(ledger, tmp_path):
    with pytest.raises(ValueError, match="rude"):
        ledger.verdicts(Policy("v9", hard=["rude"]))
    with pytest.raises(ValueError, match="distinct"):
        RuleResults.record(
            ledger.rows, str(tmp_path), [*RULES, Rule(0, "rude", "false")]
        )


def test_empty_table_produces_empty_results(spark, tmp_path):
    results = RuleResults.record(documents(spark, []), str(tmp_path))
    assert results.verdicts().collect() == results.ablations().collect() == []


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, data_dir):
    results = queries.quality_rule_verdicts(spark, data_dir).collect()
    docs = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        queries.table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    assert sorted_tuples(row[: len(COUNT_COLUMNS)] for row in results) == sorted_tuples(
        reference_counts(*row) for row in docs
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) > 0.98 * len(
        eval_rows
    )
    ablations = {
        row.rule: row
        for row in queries.quality_rule_ablations(spark, data_dir).collect()
    }
    assert ablations["too_short"].documents_failing == sum(
        row.n_words < 50 for row in results
    )

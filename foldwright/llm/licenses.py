"""License text detection by diagonal voting, implemented entirely in Spark SQL.

Each word n-gram in a document is hashed and joined to an index of template n-grams. Each hit votes
for a diagonal: its position in the document minus its position in the template. An exact copy puts
all hits on one diagonal, and each inserted or deleted word shifts later hits to an adjacent one.
Nearby diagonals are merged, and the resulting candidate span is verified by its word-level edit
distance from the template.

Full texts are read once and never shuffled: each diagonal carries only the words it covers.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm.documents import ROW_KEY_EXPR, TEXT_EXPR
from foldwright.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of lowercase ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3

# For edit distance, each distinct template word is encoded as one character from this code point up.
FIRST_LETTER = 0x100
MAX_TEMPLATE_WORDS = 20_000
# Limits the broadcast size of the templates and their n-grams.
MAX_TOTAL_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, in text order, for each row.

    A match has zero-based word offsets ``start`` and ``stop`` (exclusive), the ``template`` index in
    ``templates``, its ``label``, and a ``similarity``, which is 1 for an exact copy. It is ``best``
    unless an overlapping match accounts for more words: "Lesser General Public License" outranks
    "General Public License". A null or empty text has no words and no matches. Each row is matched
    on its own text, regardless of its id.
    """
    templates_df, lengths = _build_template_table(docs.sparkSession, templates)
    words_expr = (
        f"regexp_extract_all(lower({TEXT_EXPR}), r'{WORD_PATTERN}', 0) AS words"
    )
    ngram_sizes = sorted({min(length, NGRAM_SIZE) for length in lengths})
    hits = _count_diagonal_hits(
        docs.selectExpr(f"{ROW_KEY_EXPR} AS key", words_expr), templates_df, ngram_sizes
    )
    spans = _merge_diagonals(hits).join(F.broadcast(templates_df), "template", "left")

    encoded_span_expr = "array_join(transform(span, word -> letters[word]), '', '?')"
    match_expr = """struct(start, start + size(span) AS stop, template, label,
        1 - edits / length AS similarity, length - 2 * edits AS merit)"""
    return (
        spans.selectExpr(
            "*",
            f"levenshtein({encoded_span_expr}, spelling, coalesce(max_edits, 0)) AS edits",
        )
        .groupBy("key")
        .agg(
            F.expr("CAST(max(n_words) AS BIGINT) AS n_words"),
            F.expr("max(copies) AS copies"),
            F.expr(
                f"array_sort(collect_list(if(edits >= 0, {match_expr}, NULL))) AS found"
            ),
        )
        .selectExpr(
            "key.doc_id",
            "n_words",
            f"{_build_best_match_sql(max(lengths))} AS matches",
            "copies",
        )
        .selectExpr(
            "doc_id", "n_words", "matches", "explode(sequence(1, copies)) AS copy"
        )
        .drop("copy")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, list[int]]:
    """Return the templates as a DataFrame, along with their word counts."""
    tokenized = [
        re.findall(WORD_PATTERN, template.text.lower()) for template in templates
    ]
    lengths = [len(words) for words in tokenized]
    if not lengths or min(lengths) == 0:
        raise ValueError("There must be templates, and each needs a word.")
    if max(lengths) > MAX_TEMPLATE_WORDS or sum(lengths) > MAX_TOTAL_WORDS:
        raise ValueError(
            "The templates are too long to broadcast; scan for them in parts."
        )
    rows = []
    for index, (template, words) in enumerate(zip(templates, tokenized)):
        word_to_char = {
            word: chr(FIRST_LETTER + position) for position, word in enumerate(words)
        }
        rows.append(
            {
                "template": index,
                "label": template.label,
                "words": words,
                "length": len(words),
                "max_edits": int(template.tolerance * len(words)),
                "letters": word_to_char,
                "spelling": "".join(map(word_to_char.get, words)),
            }
        )
    schema = """array<struct<template: int, label: string, words: array<string>, length: int,
        max_edits: int, letters: map<string, string>, spelling: string>>"""
    templates_col = F.from_json(F.lit(json.dumps(rows)), schema)
    return spark.range(1, numPartitions=1).select(F.inline(templates_col)), lengths


def _hash_ngrams(texts: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Emit the ``k``-gram hashes at each word offset ``place``, including the end offset."""
    stack_args = []
    for size in ngram_sizes:
        hash_args = ", ".join(f"hashes[place + {offset}]" for offset in range(size))
        stack_args.append(
            f"{size}, if(place + {size} <= size(hashes), xxhash64({hash_args}), NULL)"
        )
    return (
        texts.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr("*", "explode(sequence(0, size(hashes))) AS place")
        .selectExpr(
            *texts.columns,
            "place",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) (k, gram)",
        )
    )


def _count_diagonal_hits(
    texts: DataFrame, templates_df: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Count n-gram hits per document, template and diagonal, keeping the words each one covers.

    Each text also emits a sentinel row with a null template, so documents without hits are retained.
    """
    # An edit changes at most k of the k-grams, so a match within tolerance has at least this many.
    min_hits_expr = "greatest(1, length - k + 1 - k * max_edits) AS needed"
    ngram_index = (
        _hash_ngrams(templates_df, ngram_sizes)
        .where(f"k = least(length, {NGRAM_SIZE})")
        .selectExpr(
            "template",
            "length",
            "max_edits",
            min_hits_expr,
            "gram",
            "place AS template_place",
        )
    )
    is_end = f"place = size(words) AND k = {ngram_sizes[0]}"
    covered_expr = "slice(words, greatest(diagonal, 0) + 1, least(diagonal, 0) + length + max_edits)"
    return (
        _hash_ngrams(texts, ngram_sizes)
        .join(F.broadcast(ngram_index), "gram", "left")
        .where(f"template IS NOT NULL OR {is_end}")
        .selectExpr("*", "place - template_place AS diagonal", "size(words) AS n_words")
        .selectExpr("*", f"{covered_expr} AS covered")
        .groupBy("key", "template", "length", "max_edits", "needed", "diagonal")
        .agg(
            F.expr("size(collect_set(template_place)) AS votes"),
            F.expr("min(template_place) AS first_hit"),
            F.expr("max(template_place) AS last_hit"),
            F.expr("first(covered) AS covered"),
            F.expr("max(n_words) AS n_words"),
            F.expr("count_if(template IS NULL) AS copies"),
        )
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into bands and return their candidate spans."""
    window_clause = "OVER (PARTITION BY key, template ORDER BY diagonal)"
    span_expr = "slice(opening.covered, 1, greatest(stop - start, 0)) AS span"
    return (
        hits.repartition("key")
        .selectExpr(
            "*", f"diagonal - lag(diagonal) {window_clause} > max_edits AS opens_band"
        )
        .selectExpr("*", f"count_if(opens_band) {window_clause} AS band")
        .groupBy("key", "template", "band")
        .agg(
            F.expr("sum(votes) >= max(needed) AS is_elected"),
            F.expr("min(struct(first_hit, -votes, diagonal, covered)) AS opening"),
            F.expr(
                "max(struct(last_hit, votes, diagonal)).diagonal + max(length) AS stop"
            ),
            F.expr("max(n_words) AS n_words"),
            F.expr("max(copies) AS copies"),
        )
        .where("is_elected OR template IS NULL")
        .selectExpr("*", "greatest(opening.diagonal, 0) AS start")
        .selectExpr("key", "n_words", "copies", "template", "start", span_expr)
    )


def _build_best_match_sql(radius: int) -> str:
    """Build SQL that flags the best matches in ``found``.

    Overlapping matches are close in the sorted array, so only ``radius`` entries on either side
    are checked.
    """
    return f"""
        transform(found, (span, at) -> named_struct(
            'start', span.start,
            'stop', span.stop,
            'template', span.template,
            'label', span.label,
            'similarity', span.similarity,
            'best', NOT exists(
                slice(found, greatest(at - {radius}, 0) + 1, {2 * radius + 1}),
                other -> other.merit > span.merit
                    AND other.start < span.stop AND span.start < other.stop)))
    """

"""Queries that run each operator with default settings on a full table in a corpus directory.

documents   doc_id, text, lang, source
labels      doc_id, quality (0 or 1), for a subset of the documents
benchmark   item_id, text
pages       page_id, url, html
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from foldwright.llm import mixing
from foldwright.llm.decontamination import find_contamination
from foldwright.llm.html_text import extract_text
from foldwright.llm.language_id import LanguageIdentifier
from foldwright.llm.license_templates import FAMILY_NAMES, TEMPLATES
from foldwright.llm.licenses import scan_licenses
from foldwright.llm.near_duplicates import find_duplicate_clusters
from foldwright.llm.quality_classifier import NeighbourClassifier
from foldwright.llm.quality_rules import MINIMAL, STANDARD, RuleResults
from foldwright.llm.repeated_spans import remove_repeated_spans
from foldwright.llm.token_store import TokenStore
from foldwright.llm.tokenizing import Vocabulary
from foldwright.queries.catalog import location
from foldwright.runtime import new_scratch_path

# Selects the 25% of documents held out from training. Rows with a null id are never held out.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"
MIN_QUALITY_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(location(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(table(spark, data_dir, "pages"), keep=["page_id", "url"])


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and minimal and standard policy outcomes."""
    rule_results = _evaluate_quality_rules(spark, data_dir)
    return rule_results.verdicts(STANDARD).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"(failures & {rule_results.mask(MINIMAL.hard)}) != 0 AS base_failed",
        "kept",
        "failures",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's failures, and the documents the standard policy would regain without it."""
    return _evaluate_quality_rules(spark, data_dir).ablations(STANDARD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark overlap per document, with the item count and longest overlap in words."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(overlaps) > 0 AS contaminated",
        "size(array_distinct(overlaps.item_id)) AS n_items",
        "coalesce(array_max(overlaps.equal_words), 0) AS longest_overlap",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document segment a slot in a mixture that downweights large sources."""
    return mixing.schedule(table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of common license families in each document and list its matched licenses."""
    family_ids = ", ".join(str(TEMPLATES.index(name)) for name in FAMILY_NAMES)
    labels_template = "array_join(array_sort(array_distinct({}.label)), ',')"
    return (
        scan_licenses(table(spark, data_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_words",
            f"filter(matches, m -> m.template IN ({family_ids})) AS named",
            f"filter(matches, m -> m.template IN ({family_ids}) OR m.best) AS reported",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(named) AS BIGINT) AS n_base",
            "CAST(array_min(named.start) AS BIGINT) AS first_word",
            "CAST(array_max(named.start) AS BIGINT) AS last_word",
            f"{labels_template.format('named')} AS base_labels",
            f"{labels_template.format('reported')} AS labels",
            "coalesce(array_max(reported.similarity), 0) AS score",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and whether it meets the threshold."""
    scores_df = fit_quality_classifier(spark, data_dir).score(
        table(spark, data_dir, "documents")
    )
    return scores_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep from each cluster."""
    return find_duplicate_clusters(table(spark, data_dir, "documents"))


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as encoded token ids, then read the files back and list the contents."""
    return write_and_list_tokens(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence score and rejection flag."""
    docs = table(spark, data_dir, "documents")
    identifier = LanguageIdentifier.fit(docs.where(f"NOT ({HOLDOUT_CONDITION})"))
    return identifier.identify(docs).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "closest AS lang_pred",
        "score",
        "bits",
        "rejected",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents; report counts and a hash of the rest."""
    return remove_repeated_spans(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> NeighbourClassifier:
    """Fit a classifier on the labelled documents outside the holdout set."""
    labels = table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_CONDITION})")
    return NeighbourClassifier.fit(table(spark, data_dir, "documents"), labels)


def write_and_list_tokens(
    docs: DataFrame, path: str | None = None, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Write a token store, by default to shared scratch storage, and list its decoded documents."""
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "tokens")
    TokenStore.write(
        docs,
        path,
        Vocabulary.from_file(TOKENIZER_FILE, EOS_TOKEN_ID),
        order_by=order_by,
    )
    decoded_df = TokenStore.open(spark, path).read()
    return decoded_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _evaluate_quality_rules(spark: SparkSession, data_dir: str) -> RuleResults:
    return RuleResults.record(
        table(spark, data_dir, "documents"), new_scratch_path(spark, "ledger")
    )

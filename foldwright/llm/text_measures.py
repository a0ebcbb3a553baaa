"""Text metrics used by quality rules, computed in a single pass over each text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldwright.llm.arrays import factorize
from foldwright.llm.documents import select_id_and_text
from foldwright.llm.tasks import Columns, map_chunks
from foldwright.llm.words import TextSegments

SYMBOL_PATTERN = "[#*$%&|<>]"
TEXT_METRICS = {
    "n_words": "stretches between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOL_PATTERN}",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in a three-word phrase that the text has more than once",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words of several characters whose letters are all capitals",
    "n_broken_words": "words with a control or replacement character",
    "top_word_count": "occurrences of the most frequent word",
    "n_lines": "stretches between line feeds that have a word",
    "line_chars": "code points in lines",
    "dup_line_chars": "code points in lines that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_sentence_lines": "lines that end like a sentence",
}


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and all ``TEXT_METRICS`` per row. Metrics are 0 for null or blank text."""
    schema = ", ".join(f"{name} long" for name in ["doc_id", *TEXT_METRICS])
    return map_chunks(select_id_and_text(docs), _compute_chunk_metrics, schema)


def _compute_chunk_metrics(chunk: pa.RecordBatch) -> Columns:
    words = TextSegments.words(chunk["text"])
    lines = TextSegments.lines(chunk["text"])
    word_lengths, line_lengths = (
        seg.each(pc.utf8_length(seg.distinct)) for seg in (words, lines)
    )
    doc_word_codes, doc_line_codes = (
        _pair_codes(seg.owners, seg.codes) for seg in (words, lines)
    )

    top_word_count = np.zeros(len(chunk), np.int64)
    np.maximum.at(
        top_word_count, words.owners, np.bincount(doc_word_codes)[doc_word_codes]
    )
    is_duplicate = np.ones(len(doc_line_codes), bool)
    is_duplicate[np.unique(doc_line_codes, return_index=True)[1]] = False
    is_upper = words.each(pc.utf8_is_upper(words.distinct)) & (word_lengths > 1)
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(
            words.each(pc.count_substring_regex(words.distinct, SYMBOL_PATTERN))
        ),
        "n_dup_lines": lines.total(is_duplicate),
        "n_repeat_words": words.total(_repeated_phrase_mask(doc_word_codes)),
        "n_letter_words": _count_matching(words, r"\pL"),
        "n_upper_words": words.total(is_upper),
        "n_broken_words": _count_matching(words, r"[\p{Cc}\x{FFFD}]"),
        "top_word_count": top_word_count,
        "n_lines": lines.counts,
        "line_chars": lines.total(line_lengths),
        "dup_line_chars": lines.total(line_lengths * is_duplicate),
        "n_bullet_lines": _count_matching(lines, r"^\s*([-*]\s|[•‣◦▪])"),
        "n_ellipsis_lines": _count_matching(lines, r"(\.\.\.|…)\s*$"),
        "n_sentence_lines": _count_matching(lines, r"""[.!?。！？؟।]["'”’»)]*\s*$"""),
    }


def _count_matching(segments: TextSegments, pattern: str) -> np.ndarray:
    return segments.total(
        segments.each(pc.match_substring_regex(segments.distinct, pattern))
    )


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a code to each distinct pair of codes. No hashing is used, so none can collide."""
    return factorize(first << 32 | second)[0]


def _repeated_phrase_mask(word_codes: np.ndarray) -> np.ndarray:
    # Documents never share codes, so a trigram crossing a document boundary occurs only once.
    trigrams = _pair_codes(
        _pair_codes(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(word_codes), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask

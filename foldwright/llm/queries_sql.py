"""DuckDB equivalents of the queries that can be expressed in SQL, over a ``documents`` view."""

from collections.abc import Collection

from foldwright.llm.quality_rules import MINIMAL, RULES, STANDARD


def _count_failures_sql(rule_names: Collection[str]) -> str:
    """Build a SQL expression that counts how many of the named rules a document fails."""
    return " + ".join(
        f"({rule.fails_when})::INT" for rule in RULES if rule.name in rule_names
    )


def _count_matches_sql(list_expr: str, pattern: str) -> str:
    return f"len(list_filter({list_expr}, lambda piece: regexp_matches(piece, '{pattern}')))"


def _count_characters_sql(list_expr: str) -> str:
    return f"length(array_to_string({list_expr}, ''))"


_FAILURE_BITMASK_SQL = " + ".join(
    f"if({rule.fails_when}, {2**rule.bit}, 0)" for rule in RULES
)
_SENTENCE_END_PATTERN = r"""[.!?。！？؟।]["''”’»)]*\s*$"""

RULE_RESULTS_SQL = rf"""
WITH pieces AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT *, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, word) AS word_count,
        count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats
    FROM placed
), repetition AS (
    SELECT doc_id, max(word_count) AS top_count,
        list_unique(flatten(list([place, place + 1, place + 2]) FILTER (repeats))) AS repeated
    FROM counted GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, {_count_characters_sql("words")} AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0)::BIGINT AS n_repeat_words,
        {_count_matches_sql("words", r"\pL")} AS n_letter_words,
        len(list_filter(words, lambda w: length(w) > 1 AND w = upper(w) AND w != lower(w)))
            AS n_upper_words,
        {_count_matches_sql("words", r"[\p{Cc}\x{FFFD}]")} AS n_broken_words,
        coalesce(top_count, 0) AS top_word_count,
        len(lines) AS n_lines, {_count_characters_sql("lines")} AS line_chars,
        line_chars - {_count_characters_sql("list_distinct(lines)")} AS dup_line_chars,
        {_count_matches_sql("lines", r"^\s*([-*]\s|[•‣◦▪])")} AS n_bullet_lines,
        {_count_matches_sql("lines", r"(\.\.\.|…)\s*$")} AS n_ellipsis_lines,
        {_count_matches_sql("lines", _SENTENCE_END_PATTERN)} AS n_sentence_lines
    FROM pieces LEFT JOIN repetition USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    {_count_failures_sql(MINIMAL.hard)} > 0 AS base_failed,
    {_count_failures_sql(STANDARD.hard)} = 0 AND {_count_failures_sql(STANDARD.soft)} <= {STANDARD.tolerance} AS kept,
    ({_FAILURE_BITMASK_SQL})::BIGINT AS failures,
    '{STANDARD.version}' AS policy
FROM measures
"""

REPEATED_SPAN_REMOVAL_SQL = """
WITH bytes AS (
    SELECT doc_id, unnest(digits) AS byte, generate_subscripts(digits, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM bytes
), judged AS (
    SELECT doc_id, place, byte,
        length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
), marked AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A mask such as 110111 hashes the words at its ones and ignores those at its zeros, so a seed
tolerates substitutions that would break a plain n-gram. Every position of every document is hashed
with every mask and joined to the benchmark seeds. Each hit defines an alignment between a document
and a benchmark item, which is verified by comparing the surrounding words.

Everything runs in Spark SQL, and each hit carries only its context window. If the benchmark seeds
are small enough to broadcast, only verified hits are shuffled. Otherwise, a fixed-size Bloom filter
discards nearly all non-matching seeds before the join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm.documents import ROW_KEY_EXPR, TEXT_EXPR
from foldwright.operators.lookup import Lookup, broadcast_if_small
from foldwright.operators.schema import with_column_no_pushdown
from foldwright.runtime import materialize

# Kana and Han characters, each of which counts as a word.
_IDEOGRAPHS = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[a-z0-9\p{{L}}\p{{M}}\p{{N}}&&[^{_IDEOGRAPHS}]]+|[{_IDEOGRAPHS}]"
WORDS_EXPR = f"regexp_extract_all(lower({TEXT_EXPR}), r'{_WORD_PATTERN}', 0)"

# The bitmap has at most 2 ** BITMAP_INDEX_BITS rows of 64 bits, which bounds its broadcast size.
BITMAP_INDEX_BITS = 21


@dataclass(frozen=True)
class SeedScheme:
    """Thresholds and spaced-seed masks for overlap detection.

    An overlap requires ``matches`` equal words among ``window`` aligned words, ignoring case and
    punctuation. Items shorter than the window need the same match ratio, and items with fewer than
    ``min_item_words`` words are skipped as too generic. The default masks detect every overlap.
    """

    masks: Sequence[str] = ("110111", "11001011")
    window: int = 16
    matches: int = 13
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not self.masks or any(set(mask) - {"0"} != {"1"} for mask in self.masks):
            raise ValueError("Masks consist of ones and zeros, and each needs a one.")
        if not 0 < self.matches <= self.window:
            raise ValueError("The matches must be between 1 and the window.")

    def is_lossless(self) -> bool:
        """Return whether the masks detect every overlap, regardless of mismatch positions."""
        for length in range(min(self.min_item_words, self.window), self.window + 1):
            seeds = [
                {start + offset for offset, bit in enumerate(mask) if bit == "1"}
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ]
            max_mismatches = length - math.ceil(self.matches * length / self.window)
            for mismatch_positions in combinations(range(length), max_mismatches):
                if not any(seed.isdisjoint(mismatch_positions) for seed in seeds):
                    return False
        return True


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``overlaps`` with benchmark items ``(item_id, text)``.

    Each overlap holds the item id, the zero-based positions of the document's first and last
    matching words, and the match count. The array is sorted, and is empty for clean, null or empty
    text. Each row is checked on its own text, even if its id is null or duplicated. Duplicate items
    count once, and null items never match.
    """
    keys = docs.selectExpr(f"{ROW_KEY_EXPR} AS key")
    joined_df = Lookup.measure(_find_overlaps(docs, benchmark, scheme), ["key"]).attach(
        keys, ["key"]
    )
    return joined_df.selectExpr("key.doc_id", "coalesce(overlaps, array()) AS overlaps")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_overlaps(docs, benchmark, scheme).select("key")
    )
    keyed_df = docs.selectExpr("struct(*) AS row", f"{ROW_KEY_EXPR} AS key")
    return keyed_df.join(contaminated_keys, "key", "anti").select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Return the ``key`` and ``overlaps`` of each contaminated row."""
    items = Lookup.measure(
        benchmark.selectExpr("item_id", f"{WORDS_EXPR} AS item_words")
        .where(f"size(item_words) >= {scheme.min_item_words}")
        .distinct()
        .selectExpr("*", "xxhash64(item_id, item_words) AS item"),
        ["item"],
    )
    hits = _find_seed_hits(
        docs.selectExpr(f"{ROW_KEY_EXPR} AS key", f"{WORDS_EXPR} AS words"),
        items.table,
        scheme,
    )
    window, matches = scheme.window, scheme.matches
    match_positions = """filter(sequence(start, start + size(around) - 1), (place, at) ->
        around[at] = get(item_words, place - diagonal))"""
    min_matches = f"int(ceil({matches} * least(size(item_words), {window}) / {window}))"
    match_spans = (
        f"transform(equal, (place, at) -> get(equal, at + {min_matches} - 1) - place)"
    )
    overlap = """struct(item_id, array_min(equal) AS first_word, array_max(equal) AS last_word,
        size(equal) AS equal_words)"""
    return (
        with_column_no_pushdown(
            items.attach(hits, ["key"], how="inner"), "equal", F.expr(match_positions)
        )
        .where(f"array_min({match_spans}) < {window}")
        .selectExpr("key", "item", "item_id", "diagonal", "explode(equal) AS place")
        .groupBy("key", "item", "item_id", "diagonal")
        .agg(F.expr("collect_set(place) AS equal"))
        .groupBy("key")
        .agg(F.expr(f"array_sort(collect_list({overlap})) AS overlaps"))
    )


def _find_seed_hits(docs: DataFrame, items: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Join document and item seeds, returning each hit's alignment offset and context words."""
    item_seeds = _generate_seeds(
        items.selectExpr("item", "item_words AS words"), scheme
    )
    index = Lookup.measure(
        item_seeds.selectExpr("item", "place AS item_place", "seed"), ["seed"]
    )
    start = f"greatest(place - {scheme.window}, 0)"
    context = (
        f"{start} AS start",
        f"slice(words, {start} + 1, {2 * scheme.window}) AS around",
    )
    doc_seeds = _generate_seeds(docs, scheme)
    if index.is_small:
        hits = index.attach(doc_seeds, [], how="inner").selectExpr("*", *context)
    else:
        candidates = _apply_bloom_filter(index.table, doc_seeds).selectExpr(
            "key", "place", "seed", *context
        )
        hits = index.attach(materialize(candidates), ["key", "place"], how="inner")
    return hits.selectExpr(
        "key", "item", "place - item_place AS diagonal", "start", "around"
    )


def _generate_seeds(words_df: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Explode ``words`` into one ``seed`` per position (``place``) and mask that fits there."""
    seeds = []
    for mask_id, mask in enumerate(scheme.masks):
        hash_args = ", ".join(
            f"hashes[place + {i}]" for i, bit in enumerate(mask) if bit == "1"
        )
        seeds.append(
            f"if(place + {len(mask)} <= size(hashes), xxhash64({mask_id}, {hash_args}), NULL)"
        )
    return (
        words_df.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr("*", "explode(sequence(0, size(hashes))) AS place")
        .selectExpr(
            *words_df.columns,
            "place",
            f"stack({len(seeds)}, {', '.join(seeds)}) AS seed",
        )
        .where("seed IS NOT NULL")
    )


def _apply_bloom_filter(item_seeds: DataFrame, doc_seeds: DataFrame) -> DataFrame:
    """Filter ``doc_seeds`` with a blocked Bloom filter of ``item_seeds`` (three bits per seed)."""
    row_expr = f"shiftrightunsigned(seed, {64 - BITMAP_INDEX_BITS}) AS bitmap_row"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))" for n in range(3)
    )
    bitmap = item_seeds.groupBy(F.expr(row_expr)).agg(
        F.expr(f"bit_or({bitmask}) AS bitmap")
    )
    joined_df = doc_seeds.selectExpr("*", row_expr).join(
        F.broadcast(bitmap), "bitmap_row"
    )
    return joined_df.where(f"(({bitmask}) & ~bitmap) = 0")

"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.runtime import create_small_df

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ren tu sha vel or pin da é ñu".split()
# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row key row_hash block words score kept node size slot doc.text".split()
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "x") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{tag}w{position}"
    return " ".join(words)


def awkward_documents() -> list[Document]:
    """Return edge cases: nulls, blank and very long texts, duplicate rows, and duplicate and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c \n"),
        (9004, "x"),
        (9005, "12 + 34 = 46 …"),
        (9006, "𝒜𝓁𝓅𝒽𝒶 😀 日本語のテキスト\u00a0İstanbul\u3000\u212aelvin\x00nul\ufffd"),
        (9007, generate_text(9007, 80)),
        (9007, generate_text(9007, 80)),
        (9008, generate_text(9008, 70)),
        (9008, generate_text(8009, 70)),
        (None, generate_text(9009, 60)),
        (None, generate_text(9008, 70)),
        (None, None),
        (-(2**63), generate_text(9010, 60)),
        (2**63 - 2, generate_text(9010, 60)),
        (9011, generate_text(9011, 200_000)),
        (9012, "a" * 300_000),
        (9013, "ab " * 50_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).select(
        "*", *[F.lit(name).alias(name) for name in CLASHING_NAMES]
    )


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)

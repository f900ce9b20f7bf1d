"""Helpers for building small document DataFrames in tests. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row key size score shard slot words levels chunk spans seed start block epoch number place
    contents target component kept toxic quality a.b
""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> list[str]:
    return tokenize((text or "").translate(_TO_LOWER))


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return words


def documents(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Build a multi-partition DataFrame with one document per text or word list and IDs from 0."""
    texts = [
        text if text is None or isinstance(text, str) else " ".join(text)
        for text in texts
    ]
    return table(
        spark, SCHEMA, [(*row, "en", "web") for row in enumerate(texts)]
    ).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and huge texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text, null_id_text, long_text = (
        " ".join(random_words(rng, length)) for length in (80, 70, 120_000)
    )
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, duplicate_text, "en", "web"),
        (4, duplicate_text, "en", "web"),
        (5, long_text, "de", "books"),
        (6, "x" * 300_000, "en", "books"),
        (7, duplicate_text, None, None),
        (8, "Ünï cödé 😀 \x00 二", "zh", "web"),
        (8, "the same id again", "en", "web"),
        (None, null_id_text, "en", "web"),
        (None, None, None, None),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build the edge-case DataFrame, adding columns with conflicting names and a map column."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    extra_columns["tags"] = F.create_map(F.lit("a"), F.lit(1))
    return table(spark, SCHEMA, edge_case_rows()).withColumns(extra_columns)


def empty_documents(spark: SparkSession) -> DataFrame:
    return table(spark, SCHEMA, [])


def make_labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, quality int, toxic int", rows)

"""Small synthetic text corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "count",
    "size",
    "hash",
    "score",
    "kept",
    "held_out",
    "weight",
    "a.b",
]


def documents(spark: SparkSession, rows: list, extra_columns: str = "") -> DataFrame:
    """Create a multi-partition DataFrame of ID, text, ``extra_columns`` and conflicting columns."""
    docs = create_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id long, text string", extra_columns])),
    )
    return docs.repartition(3).select(
        *[F.lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES], "*"
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [
            f"e{rng.randrange(999)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Return null, blank, irregularly spaced, non-ASCII and very long texts."""
    whitespace_cases = [
        "",
        " \t\r\n\x0b\x0c",
        "one",
        " One\t\ttwo\n",
        "no\xa0break here\x1c\0",
    ]
    return [
        None,
        *whitespace_cases,
        "É é 語 🙂",
        "x" * 20_000,
        generate_text(rng, 30_000),
    ]

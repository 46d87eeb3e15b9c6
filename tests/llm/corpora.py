"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_dataframe

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "tö", "ve", "zé", "an", "th"]
COMMON_WORDS = ["the", "of", "and", "to", "in"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two\u00a0words\u2003stay joined",
    "École ÉCOLE e\u0301cole İstanbul ΟΔΟΣ 😀😀 漢字\x00null",
    "\n\nleading and trailing\n\n",
    "x" * 5_000,
    "again " * 300,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate words deterministically from `seed`, about a quarter of them from `COMMON_WORDS`."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def sentences(words: Sequence[str], length: int = 10) -> str:
    """Join words into capitalised sentences, with a line break after every third sentence."""
    parts = (" ".join(words[i : i + length]) for i in range(0, len(words), length))
    punctuated = (
        part.capitalize() + (".\n" if n % 3 == 2 else ". ")
        for n, part in enumerate(parts)
    )
    return "".join(punctuated).rstrip()


def changed(
    words: Sequence[str], positions: Sequence[int], edit_id: object
) -> list[str]:
    """Replace the words at `positions` with tokens unique to `edit_id` and the position."""
    return [
        f"new{edit_id}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace (reference implementation)."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def documents(
    spark: SparkSession, texts: Sequence[str | Sequence[str] | None]
) -> DataFrame:
    """Build a DataFrame from texts or word lists, with IDs from 0 and up to three partitions."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    return make_dataframe(
        spark, "doc_id long, text string", enumerate(joined_texts)
    ).coalesce(3)


def index_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect the rows into a dictionary keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}

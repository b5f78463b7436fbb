"""Synthetic texts, small test DataFrames and pure-Python reference implementations."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from lotline.sources.literals import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "one",
    "two  WORDS\n",
    "Émile émile\u00a0ÉMILE İ ß 漢字 🙂",
    "nul\x00inside 12345678 123456789 1234567890123456 12345678901234567",
    "x" * 70_000,
    "again " * 3_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nu", "pe", "ra"),
) -> str:
    """Generate nonsense words of one to four syllables. Shorter words repeat more often."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random words replaced, deleted or inserted."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(len(words) == 1, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts, using each text's index as its ``doc_id``."""
    return literal_rows(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    default_names = (
        "key",
        "count",
        "size",
        "row",
        "rank",
        "score",
        "block",
        "label",
        "ticket",
        "weight",
        "_slice",
    )
    return df.withColumns({name: lit("clash") for name in (*default_names, *names)})


def collect_by_doc_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}

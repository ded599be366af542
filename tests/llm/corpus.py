"""Synthetic texts for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no break\x1cspace",
    " ñ𝒳  \0 İ\n\n",
    "same " * 60,
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghilmnoprstu", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_prose(word_count: int, seed) -> str:
    separators = random.Random(seed).choices(
        [" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=word_count
    )
    return "".join(
        word + separator
        for word, separator in zip(generate_words(word_count, seed), separators)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column to ``df`` for each name, using the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))

"""Synthetic text data for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345",
    "Two words",
    "it's  we'll\n\nthey've'd ''s  \n a ",
    "a<|endoftext|> <|startoftext|><|endoftext|>b <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ẹ́ 각 ﬁ Ⅷ ²",
    "日本語 😀👩‍👩‍👧 𝒜𝟗 \U00031350Ᲊ",
    "nul\x00 \x1c\x1f\x85\xa0 ​﻿ end",
]
SYLLABLES = {
    "north": ["sk", "or", "vin", "ta", "ek", "hu", "rø", "ny"],
    "south": ["ma", "li", "zo", "ne", "ca", "bi", "lla", "ón"],
    "east": ["жи", "ва", "ко", "ст", "ры", "ну", "да", "ще"],
}


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with IDs from 0 unless ``doc_id`` is given."""
    texts = pyarrow.array(texts, pyarrow.string())
    ids = pyarrow.array(columns.pop("doc_id", range(len(texts))), pyarrow.int64())
    table = pyarrow.table({"doc_id": ids, "text": texts, **columns})
    return spark.createDataFrame(table).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect all rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def words_of(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()

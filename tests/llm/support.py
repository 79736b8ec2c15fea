"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ß".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(count)
    ]


def make_prose(rng: random.Random, n_sentences: int) -> str:
    return " ".join(make_sentences(rng, n_sentences))


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, unspaced, non-Latin, control-char, duplicate and long texts."""
    long_text = make_prose(random.Random(0), 6000)
    short_texts = [
        "x",
        "...",
        "İstanbul 世界 🙂 Привет",
        "a\0b\x0bc\xa0d\x1fe",
        "same text",
        "same text",
    ]
    return [None, "", " \t\n", *short_texts, "y" * 50_000, long_text]


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string", partitions)


def table(
    spark: SparkSession, rows: Iterable, schema: str, partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(partitions)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}

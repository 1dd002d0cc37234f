"""Helpers for generating small synthetic test corpora from random words."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Intermediate column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc key digest content claim winner salt size piece bucket node identity shard bins part site".split()


def vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(size)
    ]


WORDS = vocabulary(3000)


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = rng.choice(WORDS)
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(7)
    long_text = prose(rng, 40_000)
    return [
        None,
        "",
        " \t\n\v\f\r",
        "One",
        "one ",
        "a\xa0b",
        "É é",
        "שלום 😀 \x00",
        long_text,
        long_text,
        apply_random_edits(rng, long_text, 9),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, "with.dot"]
            if name not in df.columns
        }
    )

"""Small corpora for the tests. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.runtime import create_literal_df
from clientele.schemas import LONG, STRING, struct

DOCUMENTS = struct(doc_id=LONG, text=STRING)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key key owner row line start end size seed tokens position root kept score toxic "
    "item_id trains _slice _bucket a.b"
).split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghjklmnpqrstvwyz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a corpus from ``doc_id, text`` rows, with extra columns to test for name collisions."""
    return add_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS))


def make_edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Return rows with null, empty, blank, duplicate, very long and non-BMP texts, and null ids."""
    duplicate_row = first_id + 3, " ".join(generate_words(30, seed=901))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n"),
        duplicate_row,
        duplicate_row,
        (first_id + 4, " ".join(generate_words(60_000, seed=902))),
        (first_id + 5, "😀 Ünï\u00a0CODE\x0bİ\x00"),
        (None, " ".join(generate_words(12, seed=903))),
        (None, None),
    ]

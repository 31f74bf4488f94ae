"""Synthetic documents for the corpus tests, including edge cases."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "𠮷 é́ ß İ ΟΔΟΣ\x00﻿  漢字かな",
    "x" * 20_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row record hash bucket node identity verdict spans keys count rank start found given a.b".split()

_SYLLABLES = "ka lo mi ne pu ra si to vu we an el is or um".split()


def generate_words(
    seed: int, num_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 120) -> str:
    return " ".join(generate_words(seed, num_words))


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def odd_rows(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering ``EDGE_CASE_TEXTS``, a duplicate row, an ID with two texts, and a null ID."""
    duplicate_row = (first_id - 1, generate_text(-1001))
    shared_id = first_id - 2
    extra_rows = [
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text(-1002)),
        (shared_id, generate_text(-1003)),
        (None, generate_text(-1004)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *extra_rows]


def word_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    width = min(width, max(len(words), 1))
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]

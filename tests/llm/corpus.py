"""Helpers for building small synthetic text corpora in tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = """row cut spans copy key source_key size count group cell head epochs fingerprint node
id found labels family fold digest counts distance kept start end part escaped turns""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Ünï  cödé\u00a0joined\x0bwords \U0001f600 é\x0cend",
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate seeded random words, split into sentences and lines."""
    rng = random.Random(str(seed))
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0]
        words.append((word.title() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(words).rstrip()


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a multi-partition documents DataFrame, numbered from 0 unless ``ids`` are given."""
    columns = {
        "text": texts,
        "lang": ["xx"] * len(texts),
        "source": ["web"] * len(texts),
    } | columns
    arrays = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, plus one whose name needs quoting."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b")]
    )


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that a filter passed the extra columns through unchanged, and return its rows."""
    rows = result_df.collect()
    assert result_df.dtypes[: len(input_df.dtypes)] == input_df.dtypes
    assert all(
        row[name] == name for row in rows for name in (*CONFLICTING_COLUMNS, "a.b")
    )
    return rows

"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output. Results are written as Parquet and read back, so
losing an executor recomputes at most part of one stage.

All stages process texts of any length without truncation, pass through extra columns of any name,
and return empty output for empty input. Null and empty texts are neither toxic nor contaminated,
and have zero weight in the mix. A null source is treated as a regular source. Duplicate rows are
classified identically, and ``near_dedup`` keeps one of them. Rows with a null id are scored and
mixed, but not deduplicated. Ties are broken by keeping the smallest id.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm import queries
from casecast.llm.decontamination import drop_contaminated
from casecast.llm.mixing import mix_sources
from casecast.llm.simhash import drop_near_duplicates
from casecast.llm.substrings import remove_repeated_spans
from casecast.session import build_session
from casecast.sources.store import save_table
from casecast.workspace import new_scratch_path, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labels in ``sf_dir``."""
    return queries.fit_toxicity_chain(spark, sf_dir).drop_toxic(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop documents this leaves empty."""
    return _recompute_n_chars(remove_repeated_spans(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, returning one row per document and ``epoch``."""
    return _recompute_n_chars(mix_sources(docs, queries.SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", decontamination),
    ("source_mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, saving one table per stage in ``out_dir``."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = save_table(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, since the text may have been shortened."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--out", required=True, help="the folder for each stage's table"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)

"""Queries that run the corpus operators with default settings on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm.chat import ChatTemplate, extract_trained_text
from casecast.llm.decontamination import build_contamination_report
from casecast.llm.licenses import scan_licenses
from casecast.llm.mixing import make_round_robin_weights, plan_mix
from casecast.llm.quality import assess_quality
from casecast.llm.simhash import find_near_duplicate_groups
from casecast.llm.substrings import build_repeated_span_report
from casecast.llm.toxicity import ClassifierChain
from casecast.sources.tables import get_table_path

SOURCE_WEIGHTS = make_round_robin_weights((1, 2, 3))

# Reference implementation of ``repeated_passages`` in DuckDB SQL. Not designed to scale.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words QUALIFY place + 13 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table from the data directory with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is kept or is a peer group outlier."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return assess_quality(read(spark, data_dir)).select(
        "doc_id", *base_columns, "kept", "distance", "peers"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licence texts and notices detected in each document."""
    return scan_licenses(read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, verbatim or with substituted values."""
    return build_contamination_report(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on ``labels``, predicting ``junk`` (low quality) and then ``toxic``."""
    labels = read(spark, data_dir, "labels").withColumn("junk", F.col("quality") == 0)
    return ClassifierChain.fit(read(spark, data_dir), labels, ["junk", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    return fit_toxicity_chain(spark, data_dir).score(read(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicate_groups(read(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return build_repeated_span_report(read(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with round-robin source weights 1, 2, 3."""
    plan = plan_mix(read(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of each conversation's turns and trained text, parsed from the formatted text.

    Each digest covers a whole conversation, so its parts are collected into a single row.
    """
    parts = formatted.select(
        "conv_id",
        "part",
        template.parse(F.col("text")).alias("turns"),
        extract_trained_text(F.col("text"), F.col("loss_spans"), template).alias(
            "trained"
        ),
        F.length("text").alias("n_chars"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "turns", "trained"))).alias(
            "parts"
        ),
        F.sum("n_chars").alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    trained_text = F.array_join("parts.trained", "")
    serialized_turns = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length(trained_text).cast("long").alias("loss_chars"),
        F.sha2(trained_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids with a separator id after each document. Files are
split into blocks, which tasks scan for separators independently. A document may span many blocks,
so a prefix scan over one summary row per block then propagates the previous separator offset and
the cumulative document count to each block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm.files import list_byte_ranges, open_file
from casecast.operators.scan import scan_groups
from casecast.workspace import materialize

BLOCK_TOKENS = 2**22

_BLOCK_SCHEMA = (
    "file string, number long, ends array<long>, file_tokens long, stray_bytes int"
)


def read_document_lengths(
    spark: SparkSession,
    directory: str,
    separators: Sequence[int],
    token_dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files under ``directory``.

    Columns are ``file``, ``ordinal`` (zero-based index within the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated`` (whether a separator follows).
    ``token_dtype`` is a NumPy integer dtype such as ``<u2`` or ``<u4``. The block size does not
    affect the result.

    Consecutive separators delimit a document of 0 tokens, and there is no limit on document length.
    Data after a file's last separator is an unterminated document, whose ``stray_bytes`` column
    counts the bytes of a truncated final token. Documents never span files. An empty file or a
    missing directory yields no documents.
    """
    bytes_per_token = np.dtype(token_dtype).itemsize
    separator_ids = np.array(list(separators), token_dtype)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _find_document_boundaries(block, separator_ids, block_tokens)

    byte_ranges = list_byte_ranges(
        spark, directory, pattern, block_tokens * bytes_per_token
    )
    boundaries = byte_ranges.mapInArrow(scan_blocks, _BLOCK_SCHEMA).filter(
        F.size("ends") > 0
    )
    summary_columns = {
        "n_ends": F.size("ends").cast("long"),
        "last_end": F.element_at("ends", -1),
    }
    blocks = materialize(boundaries.withColumns(summary_columns), "blocks")

    prefix_scan = scan_groups(
        blocks.select("file", "number", "n_ends", "last_end"),
        ["file"],
        ["number"],
        previous={"end_before": "last_end"},
        running={"n_so_far": F.col("n_ends")},
    )
    joined = blocks.join(prefix_scan.drop("n_ends", "last_end"), ["file", "number"])
    previous_end = F.coalesce("end_before", F.lit(-1))
    spans = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.col("n_so_far") - F.col("n_ends") + index).alias("ordinal"),
            (F.coalesce(F.get("ends", index - 1), previous_end) + 1).alias("start"),
            end.alias("end"),
        ),
    )
    terminated = F.col("end") < F.col("file_tokens")
    documents = joined.select(
        "file", "file_tokens", "stray_bytes", F.inline(spans)
    ).select(
        "file",
        "ordinal",
        "start",
        (F.col("end") - F.col("start")).alias("n_tokens"),
        terminated.alias("terminated"),
        F.when(terminated, 0).otherwise(F.col("stray_bytes")).alias("stray_bytes"),
    )
    return documents.filter("terminated OR n_tokens > 0 OR stray_bytes > 0")


def summarize_token_files(documents: DataFrame) -> DataFrame:
    """Aggregate ``read_document_lengths`` output into per-file counts and a completeness flag."""
    return documents.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.bool_and("terminated").alias("complete"),
    )


def _find_document_boundaries(
    block: dict, separators: np.ndarray, block_tokens: int
) -> pa.RecordBatch:
    """Find the document end offsets in one block. The end of the file also counts as a boundary."""
    bytes_per_token = separators.itemsize
    block_start = block["number"] * block_tokens
    file_tokens, trailing_bytes = divmod(block["file_bytes"], bytes_per_token)
    with open_file(block["uri"]) as file:
        content = file.read_at(
            min(block_tokens, file_tokens - block_start) * bytes_per_token,
            block_start * bytes_per_token,
        )
    tokens = np.frombuffer(content, separators.dtype)
    ends = block_start + np.flatnonzero(np.isin(tokens, separators, kind="sort"))
    if (block_start + block_tokens) * bytes_per_token >= block["file_bytes"]:
        ends = np.append(ends, file_tokens)
    return pa.record_batch(
        {
            "file": [block["file"]],
            "number": [block["number"]],
            "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
            "file_tokens": [file_tokens],
            "stray_bytes": pa.array([trailing_bytes], pa.int32()),
        }
    )

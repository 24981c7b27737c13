"""Reader for CSV exports with multiline quoted fields and per-file column order.

Spark's multiline reader assigns a whole file to one task and rewrites line breaks inside fields.
This reader keeps files splittable by reading them as lines. A line starts a record if an even
number of quotes precedes it in its file, which is computed with a running sum over runs of
consecutive lines. Each task merges its own lines, so only records that span runs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.errors import SchemaError
from casecast.functions.sequences import collect_ordered_list
from casecast.operators.scan import scan_groups
from casecast.operators.skew import lookup_join
from casecast.sources.csv_log import (
    FIELD_PATTERN,
    number_lines,
    read_lines,
    parse_typed_value,
)
from casecast.sources.event_log import parse_rejection_reason
from casecast.workspace import (
    materialize,
    materialize_and_release,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

REQUIRED_COLUMNS = ("trace_id", "activity", "start_ts", "end_ts")

_TEXT_WRITE_OPTIONS = {"compression": "zstd"}


def read_exports(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read all records under ``folder``, resolving ``columns`` by name against each file's header.

    Each record also has its ``file_name``, starting ``line_no`` and a global ``record_order``.
    Invalid records have a rejection ``reason`` and retain their raw ``record_text``. Optional
    columns missing from a file are null; a missing required column raises ``SchemaError``.
    """
    records = _read_csv_records(spark, folder)
    headers = records.filter(F.col("line_no") == 1).select(
        "file", "file_name", _parse_fields().alias("header")
    )
    headers = materialize(headers, "headers")
    missing_columns = F.array_except(
        F.lit(list(REQUIRED_COLUMNS)), F.coalesce("header", F.array())
    )
    if (
        invalid_header := headers.select("file_name", missing_columns)
        .filter(F.size(missing_columns) > 0)
        .first()
    ):
        raise SchemaError(
            f"the header of {invalid_header[0]} lacks {', '.join(invalid_header[1])}"
        )

    positions = F.transform(
        F.lit(list(columns)), lambda name: F.array_position("header", name) - 1
    )
    layouts = headers.select(
        "file",
        F.size("header").alias("width"),
        positions.cast("array<int>").alias("places"),
    )
    data_records = records.filter((F.col("line_no") > 1) & (F.col("record_text") != ""))
    # Use a generator (explode) so each record is split once, not again by every field filter.
    split_records = lookup_join(
        data_records, layouts, ["file"], ["line_no"]
    ).withColumn("fields", F.explode(F.array(_parse_fields())))
    typed_columns = {
        name: parse_typed_value(F.get("fields", F.col("places")[index]), data_type)
        for index, (name, data_type) in enumerate(columns.items())
    }
    field_count_matches = F.size("fields").eqNullSafe(F.col("width"))
    typed_records = split_records.withColumns(typed_columns).withColumn(
        "reason",
        F.when(field_count_matches, parse_rejection_reason()).otherwise("malformed"),
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("record_text")).alias(
        "record_text"
    )
    return typed_records.select(
        "file_name", "line_no", "record_order", *columns, "reason", rejected_text
    )


def _read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    fragments = materialize_and_release(
        spark,
        lambda: _read_record_fragments(spark, folder),
        "pieces",
        **_TEXT_WRITE_OPTIONS,
    )
    is_full_record = F.col("opens") & F.col("closes")
    start_flag = F.col("opens").cast("int")
    numbered_fragments = scan_groups(
        fragments.filter(~is_full_record),
        ["file"],
        ["line_no"],
        running={"record": start_flag},
    )
    merged_records = numbered_fragments.groupBy("file", "file_name", "record").agg(
        F.min("line_no").alias("line_no"),
        F.array_join(collect_ordered_list("line_text", "line_no"), "\n").alias(
            "line_text"
        ),
    )
    merged_records = materialize(merged_records.drop("record"), "records")
    return merged_records.union(
        fragments.filter(is_full_record).select(merged_records.columns)
    ).select(
        "file",
        "file_name",
        "line_no",
        (F.col("file") + F.col("line_no")).alias("record_order"),
        F.regexp_replace("line_text", r"\r\z", "").alias("record_text"),
    )


def _read_record_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive lines into fragments, flagging whether each opens or closes a record."""
    quote_parity_udf = F.arrow_udf(
        _compute_quote_parity, "run long, odd boolean, flips boolean"
    ).asNondeterministic()
    lines = read_lines(spark, folder, line_break="\n")
    quote_parity = quote_parity_udf(
        "line_id", F.xxhash64("file_part", "split_start"), "line_text"
    )
    lines_with_parity = lines.withColumn("marks", quote_parity).select(
        *lines.columns, "marks.*"
    )
    lines = number_lines(materialize(lines_with_parity, "lines", **_TEXT_WRITE_OPTIONS))
    lines = lines.withColumn("file", F.col("event_order") - F.col("line_no"))

    runs = lines.groupBy("file", "run").agg(
        F.min("line_no").alias("line_no"), F.count_if("flips").alias("flips")
    )
    runs = scan_groups(
        materialize(runs, "runs"),
        ["file"],
        ["line_no"],
        running={"sum": F.col("flips")},
    )
    runs = materialize(
        runs.selectExpr("run", "(sum - flips) % 2 = 1 AS starts_quoted"), "runs"
    )
    starts_record = F.col("odd") == F.col("starts_quoted")
    boundary_flags = [
        starts_record.alias("opens"),
        (starts_record != F.col("flips")).alias("closes"),
    ]
    lines = lookup_join(lines, runs, ["run"], ["line_no"], "inner")
    lines = lines.select("file", "file_name", "line_no", "line_text", *boundary_flags)
    return lines.mapInArrow(_merge_continuation_lines, lines.schema)


def _compute_quote_parity(
    line_ids: pa.Array, splits: pa.Array, texts: pa.Array
) -> pa.Array:
    """Compute quote parity within each run (consecutive lines of one file split in this batch).

    ``run`` is the ID of the run's first line. ``odd`` is true if an odd number of quotes precedes
    the line in its run, and ``flips`` is true if the line itself has an odd number of quotes.
    """
    ids = line_ids.to_numpy()
    line_parity = pc.count_substring(texts, '"').to_numpy() % 2
    is_run_start = np.append(
        True, (np.diff(ids) != 1) | (np.diff(splits.to_numpy()) != 0)
    )
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    prefix_sum = np.cumsum(line_parity) - line_parity
    columns = [
        ids[run_starts],
        (prefix_sum - prefix_sum[run_starts]) % 2 == 1,
        line_parity == 1,
    ]
    return pa.StructArray.from_arrays(columns, ["run", "odd", "flips"])


def _merge_continuation_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of the same record within each batch."""
    for batch in batches:
        line_order = batch["file"].to_numpy() + batch["line_no"].to_numpy()
        texts = batch["line_text"]
        is_fragment_start = np.array(batch["opens"]) | np.append(
            True, np.diff(line_order) != 1
        )
        offsets = np.flatnonzero(np.append(is_fragment_start, True))
        fragment_lines = pa.ListArray.from_arrays(offsets, texts)
        columns = dict(zip(batch.schema.names, batch.take(offsets[:-1]).columns))
        columns["line_text"] = pc.binary_join(
            fragment_lines, pa.scalar("\n", texts.type)
        )
        columns["closes"] = batch["closes"].take(offsets[1:] - 1)
        yield pa.record_batch(columns)


def _parse_fields() -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    text = F.concat(F.lit(","), "record_text")

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.transform(
        F.regexp_extract_all(text, F.lit(f",({FIELD_PATTERN})"), 1), unquote
    )
    return F.when(text.rlike(rf"\A(?:,{FIELD_PATTERN})++\z"), fields)

"""Export encoded cases, training sets and request bodies for use outside this library.

Output is partitioned by split, and each partition's files hold consecutive ``trace_id`` ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.evaluation.points import encode_cases_at_points
from casecast.operators.encoder import Encoder
from casecast.operators.examples import build_encoded_traces, build_padded_examples
from casecast.operators.sampling import assign_split
from casecast.operators.scan import with_row_number
from casecast.operators.timeline import CLOCK, step_time
from casecast.sources.requests import build_request_body
from casecast.sources.store import VersionedFolder, save_table
from casecast.workspace import materialize, releases_scratch


@releases_scratch
def store_encoded_cases(events: DataFrame, out_dir: str) -> DataFrame:
    """Write one row of codes and durations per case to ``cases``, and save the ``encoder``."""
    encoder = Encoder.fit(events)
    encoder.save(f"{out_dir}/encoder")
    cases = encoder.encode_attributes(build_encoded_traces(events, encoder)).select(
        "trace_id",
        F.col("activities").alias("sequence_tokenized"),
        "activity_durations",
        "transition_durations",
        "total_duration",
        *encoder.attributes,
    )
    return save_table(cases, f"{out_dir}/cases")


@releases_scratch
def store_case_splits(events: DataFrame, out_dir: str) -> DataFrame:
    """Assign cases to splits, number them from 1 per split by ``trace_id``, and write ``cases``."""
    cases = materialize(
        events.groupBy("trace_id").agg(F.count("*").alias("n")), "cases"
    )
    numbered = with_row_number(assign_split(cases), ["split"], ["trace_id"], "row_no")
    return save_table(
        numbered.orderBy("split", "trace_id"), f"{out_dir}/cases", ["split"]
    )


@releases_scratch
def store_training_set(
    events: DataFrame, columns: Sequence[str], out_dir: str, time_basis: str = CLOCK
) -> DataFrame:
    """Write the given columns of the padded examples to ``examples``, and save the ``encoder``."""
    encoder = Encoder.fit(events)
    encoder.save(f"{out_dir}/encoder")
    step = step_time(events, time_basis)
    with_suffix = "remaining_tokenized" in columns
    examples = build_padded_examples(
        events, encoder, step, with_suffix=with_suffix
    ).select(*columns)
    return save_table(examples, f"{out_dir}/examples", ["split"])


def export_requests(
    points: DataFrame, events: DataFrame, encoder: Encoder, out_dir: str
) -> DataFrame:
    """Write a request body for each point within a case as JSON Lines, and read them back."""
    spark = events.sparkSession
    payloads = encode_cases_at_points(points, events, encoder).select(
        "trace_id",
        "prefix_len",
        build_request_body("codes_before", "features").alias("payload"),
    )
    path = VersionedFolder(spark, f"{out_dir}/requests").begin().path
    payloads.write.json(path)
    return spark.read.schema(payloads.schema).json(path, mode="FAILFAST")

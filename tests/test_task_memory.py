"""Test the query plans that limit per-task memory when encoding an event log into cases."""

from dataclasses import replace

from pyspark.sql import functions as F

from casecast.models import inputs
from casecast.operators.encoder import UNKNOWN, Encoder
from casecast.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests.builders import (
    make_dataframe,
    explain_plan,
    make_regular_case,
    settings,
    stored_tables,
)


def create_channel_encoder(spark, labels):
    entries = [("channel", label, code, 1) for code, label in enumerate(labels, 1)]
    vocabulary_df = spark.createDataFrame(
        entries, "field string, label binary, code int, frequency long"
    )
    return Encoder(
        vocabulary_df.withColumn("label", F.col("label").cast("string")),
        ("channel",),
        1,
    )


def encode_channels(spark, encoder, labels):
    df = spark.createDataFrame(list(enumerate(labels)), "trace_id long, channel binary")
    return encoder.encode_attributes(
        df.withColumn("channel", F.col("channel").cast("string"))
    )


def collect_codes(df):
    return [code for _, code in sorted(df.collect())]


def test_small_vocabulary_is_encoded_without_join(spark):
    # The two invalid UTF-8 labels are synthetic test data.
    known_labels = [b"web", b"Web ", b"", b"nan", "Ω".encode(), b"\xff"]
    encoder = create_channel_encoder(spark, known_labels)
    labels = [*known_labels, None, b"\xfe", b"shop"]
    inline_df = encode_channels(spark, encoder, labels)
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: "0"}):
        joined_df = encode_channels(spark, replace(encoder), labels)
    assert "Join" not in explain_plan(inline_df) and "Join" in explain_plan(joined_df)
    assert inline_df.schema == joined_df.schema
    assert (
        collect_codes(inline_df)
        == collect_codes(joined_df)
        == [1, 2, 3, 4, 5, 6, 4, UNKNOWN, UNKNOWN]
    )


def test_large_vocabulary_or_duplicate_labels_fall_back_to_join(spark):
    encoded_df = encode_channels(
        spark, create_channel_encoder(spark, [b"%d" % i for i in range(500)]), [b"499"]
    )
    assert "Join" in explain_plan(encoded_df) and collect_codes(encoded_df) == [500]
    assert collect_codes(
        encode_channels(
            spark, create_channel_encoder(spark, [b"web", b"web"]), [b"web"]
        )
    ) == [1, 2]


def test_shuffle_partitions_scale_with_event_count(spark, monkeypatch):
    monkeypatch.setattr(inputs, "_EVENTS_PER_SORTING_TASK", 10, raising=False)
    events = [
        event for trace_id in range(30) for event in make_regular_case(trace_id, "abc")
    ]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with stored_tables() as tables:
        inputs.TrainingSet.from_events(make_dataframe(spark, "event_log", events))
    ((plan, n_cases),) = (rest for name, *rest in tables if name == "examples")
    (shuffle_node,) = (
        line for line in plan.splitlines() if "hashpartitioning(trace_id" in line
    )
    assert ", 9)" in shuffle_node and n_cases == 30
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions

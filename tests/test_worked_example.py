"""Test a five-case log from CSV to training examples against manually computed results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casecast.analytics.sla import assign_risk_tiers
from casecast.errors import DataQualityError, SchemaError
from casecast.jobs.intake import read_csv_events
from casecast.operators.encoder import Encoder
from casecast.operators.examples import (
    cut_cases,
    encoded_events,
    build_encoded_traces,
    build_padded_examples,
    require_consistent_durations,
)
from casecast.operators.prefixes import build_running_prefixes
from casecast.operators.timeline import compute_case_totals
from casecast.sources.event_log import ColumnMapping, get_attribute_columns

EVENT_LOG_CSV = """\
index,traceId,activity,start,end,channel,vip,cost,VariantId
0,T1,Open,2024-01-01 00:00:00.0,2024-01-01 00:00:10.0,web,True,1.5,v1
1,T2,Open,2024-01-01 00:01:00.0,2024-01-01 00:01:20.0,phone,False,2.0,v2
2,T1,Check,2024-01-01 00:00:30.0,2024-01-01 00:01:00.0,phone,True,1.0,v1
3,T1,Close,2024-01-01 00:02:00.0,2024-01-01 00:02:30.0,phone,True,0.5,v1
4,T2,Close,2024-01-01 00:02:00.0,2024-01-01 00:02:40.0,phone,False,0.5,v2
5,T3,Open,2024-01-01 00:03:00.0,2024-01-01 00:03:30.0,,False,3.0,v3
6,T4,Open,2024-01-01 00:04:00.0,2024-01-01 00:05:00.0,web,True,1.5,v4
7,T4,Check,2024-01-01 00:04:50.0,2024-01-01 00:05:20.0,web,True,1.0,v4
8,T4,Check,2024-01-01 00:06:00.0,2024-01-01 00:06:30.0,web,True,1.0,v4
9,T4,Close,2024-01-01 00:08:00.0,2024-01-01 00:08:10.0,shop,False,0.5,v4
10,T5,Open,2024-01-01 00:09:00.0,2024-01-01 00:09:10.9,shop,False,1.5,v5
11,T5,Abort,2024-01-01 00:09:30.5,2024-01-01 00:10:02.4,shop,False,0.0,v5
"""
EXPECTED_TRACE_TOTALS = {"T1": 150, "T2": 100, "T3": 30, "T4": 250, "T5": 60}


@pytest.fixture(scope="module")
def csv_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "log.csv"
    path.write_text(EVENT_LOG_CSV)
    return path


@pytest.fixture(scope="module")
def events(spark, csv_file):
    return read_csv_events(spark, str(csv_file), str(csv_file.parent / "out"))


@pytest.fixture(scope="module")
def encoder(events):
    return Encoder.fit(events)


def collect_code_mapping(encoder, field):
    return dict(encoder.entries(field).collect())


def test_encoder_vocabularies(encoder):
    assert (encoder.attributes, encoder.n_classes, encoder.max_length) == (
        ("channel", "vip"),
        5,
        4,
    )
    assert encoder.activity_names == [None, "Open", "Check", "Close", "Abort"]
    assert collect_code_mapping(encoder, "channel") == {
        "web": 1,
        "phone": 2,
        "shop": 3,
        "nan": 4,
    }
    assert collect_code_mapping(encoder, "vip") == {"True": 1, "False": 2}


def test_transition_labels(events, encoder):
    case_df = (
        encoded_events(events, encoder).filter("trace_id = 'T4'").orderBy("event_order")
    )
    assert [row.transition for row in case_df.collect()] == [
        "1->2",
        "2->2",
        "2->3",
        "3->-1",
    ]


def test_encoded_traces(events, encoder):
    traces_df = build_encoded_traces(events, encoder).orderBy("trace_id")
    assert traces_df.select(
        "activities", "activity_durations", "transition_durations"
    ).collect() == [
        ([1, 2, 3], [10, 30, 30], [20, 60, 0]),
        ([1, 3], [20, 40], [40, 0]),
        ([1], [30], [0]),
        ([1, 2, 2, 3], [60, 30, 30, 10], [-10, 40, 90, 0]),
        ([1, 4], [10, 31], [19, 0]),
    ]


def test_padded_examples(events, encoder):
    examples_df = build_padded_examples(events, encoder).orderBy("trace_id")
    columns = [
        "features",
        "truncated_tokenized",
        "remaining_tokenized",
        "elapsed",
        "remaining",
    ]
    # T3 is in the test split because md5("split:42:T3") is the lowest of the five hashes.
    assert examples_df.select(*columns, "split").collect() == [
        ([1, 1], [1, 2, 0, 0], [3, 0, 0, 0], 60, 90, "train"),
        ([2, 2], [1, 0, 0, 0], [3, 0, 0, 0], 20, 80, "train"),
        ([4, 2], [1, 0, 0, 0], [0, 0, 0, 0], 30, 0, "test"),
        ([1, 1], [1, 2, 2, 0], [3, 0, 0, 0], 150, 100, "train"),
        ([3, 2], [1, 0, 0, 0], [4, 0, 0, 0], 10, 50, "train"),
    ]


def test_risk_tiers(events):
    risk_rows = (
        assign_risk_tiers(compute_case_totals(events)).orderBy("trace_id").collect()
    )
    assert {
        row.trace_id: row.total_duration for row in risk_rows
    } == EXPECTED_TRACE_TOTALS
    assert {row.sla for row in risk_rows} == {100}
    assert [row.risk for row in risk_rows] == [0, 0, 0, 3, 0]
    assert [row.risk_closed for row in risk_rows] == [1, 0, 0, 3, 0]


def test_inconsistent_durations_fail_the_job(events, encoder):
    inconsistent_df = cut_cases(events, encoder).withColumn("total_duration", F.lit(30))
    with pytest.raises(PySparkException, match="do not add up"):
        require_consistent_durations(inconsistent_df).select("trace_id").collect()


def test_extending_encoder_preserves_codes_and_previous_version(
    spark, events, encoder, tmp_path
):
    new_events_df = events.replace({"Check": "Review", "web": "chat"})
    first_version = encoder.save(str(tmp_path))
    encoder.extend(new_events_df).save(str(tmp_path))

    original = Encoder.load(spark, str(tmp_path), first_version)
    extended = Encoder.load(spark, str(tmp_path))
    assert sorted(original.vocabulary.collect()) == sorted(encoder.vocabulary.collect())
    assert (extended.attributes, extended.max_length) == (
        encoder.attributes,
        encoder.max_length,
    )
    assert extended.activity_names == [*encoder.activity_names, "Review"]
    assert collect_code_mapping(extended, "channel") == collect_code_mapping(
        encoder, "channel"
    ) | {"chat": 5}
    assert extended.extend(new_events_df).vocabulary.filter("is_new").isEmpty()


def test_unknown_labels_are_dropped_or_flagged_unless_strict(events, encoder):
    new_events_df = events.filter("trace_id = 'T1'").replace(
        {"Check": "Review", "web": "chat"}
    )
    prefix = build_running_prefixes(new_events_df, encoder).first()
    assert (prefix.input_1, prefix.input_2, prefix.unknown_activities) == (
        [1, 3, 0, 0],
        [-1, 1],
        1,
    )
    with pytest.raises(DataQualityError, match="Review"):
        build_running_prefixes(new_events_df, encoder, strict=True)


@pytest.mark.parametrize("zoned", [False, True])
def test_column_mapping_preserves_case_totals(spark, csv_file, zoned):
    source_df = spark.read.csv(str(csv_file), header=True).withColumnRenamed(
        "channel", "org.unit"
    )
    source_df = source_df.withColumn(
        "index", F.col("index").cast("int")
    ).withColumnRenamed("vip", "split")
    if zoned:
        source_df = source_df.withColumn(
            "end", F.concat("end", F.lit("Z")).cast("timestamp")
        )
    events_df = ColumnMapping(attributes=("org.unit", "split")).apply(source_df)
    assert get_attribute_columns(events_df) == ["org_unit", "case_split"]
    assert (
        dict(
            compute_case_totals(events_df)
            .select("trace_id", "total_duration")
            .collect()
        )
        == EXPECTED_TRACE_TOTALS
    )


def test_column_mapping_reports_missing_columns(spark):
    with pytest.raises(SchemaError, match="lacks ticket, activity, start, end"):
        ColumnMapping(case=("ticket",), order=("id",)).apply(spark.range(1))

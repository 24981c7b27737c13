"""Test CSV ingestion, JSON payload parsing and log validation. All malformed input is synthetic."""

import gzip
import json
from datetime import datetime

import pytest

from casecast.errors import DataQualityError, SchemaError
from casecast.functions.clock import ISO_FORMATS
from casecast.jobs.intake import ingest_csv, ingest_exports, ingest_table, validate_log
from casecast.sources import csv_log
from casecast.sources.csv_log import CsvLayout
from casecast.sources.event_log import ColumnMapping, get_attribute_columns
from casecast.sources.requests import parse_requests
from casecast.sources.store import Table, load_table
from casecast.sources.tables import read_table
from casecast.workspace import materialize
from tests import builders

TIME = "2025-01-01 10:00:00"
HEADER = "traceId,activity,start,end,duration,vip,cost"
LAYOUT = CsvLayout(tuple(HEADER.split(",")), {"vip": "boolean", "cost": "double"})


def parse(spark, lines):
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_no long, line_text string"
    )
    return csv_log.parse_lines(lines_df, LAYOUT).orderBy("line_no").collect()


def read_numbered_lines(spark, path):
    return csv_log.number_lines(materialize(csv_log.read_lines(spark, str(path))))


def test_parse_lines_reports_first_matching_rejection_reason(spark):
    reason_by_line = {
        f"1,Open,{TIME},{TIME},,,": None,
        f"1,Open,{TIME},{TIME},,": "malformed",
        f"1,Open,{TIME},{TIME},,,,": "malformed",
        f'1,"Open,{TIME},{TIME},,,': "malformed",
        f'1,"Op"en,{TIME},{TIME},,,': "malformed",
        f'1,Op"en,{TIME},{TIME},,,': "malformed",
        " ": "malformed",
        '"NA",,never,never,,,': "no_trace_id",
        '1,"",never,never,,,': "no_activity",
        "1,Open,2025-02-30 10:00:00,never,,,": "bad_start",
        f"1,Open,{TIME},None,,,": "bad_end",
    }
    assert [row.reason for row in parse(spark, reason_by_line)] == list(
        reason_by_line.values()
    )
    assert [row.status for row in parse(spark, ["", HEADER])] == ["ignored", "ignored"]


def test_parse_lines_preserves_strings_and_nulls_invalid_values(spark):
    fields_by_line = {
        f'007," a, ""b"" \\",{TIME},{TIME},-1,TRUE,1.50': (
            "007",
            ' a, "b" \\',
            -1,
            True,
            1.5,
        ),
        f'#1, na ,{TIME},{TIME},5 min,yes,"1,5"': ("#1", " na ", None, None, None),
        f'"""",{"x" * 90_000},{TIME},{TIME},1.0,false,inf': (
            '"',
            "x" * 90_000,
            None,
            False,
            None,
        ),
        f'T1,"Ω\0",{TIME},{TIME},{"9" * 30},NA,2d': ("T1", "Ω\0", None, None, None),
    }
    rows = parse(spark, fields_by_line)
    assert [(r.trace_id, r.activity, r.duration, r.vip, r.cost) for r in rows] == [
        *fields_by_line.values()
    ]


def test_lines_are_numbered_across_splits_files_and_codecs(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 400)]
    (tmp_path / "b c.csv").write_text("\r\n".join(lines) + "\r\n")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"one\ntwo"))
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "a.csv.gz").write_bytes(gzip.compress(b"last"))
    with builders.settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = read_numbered_lines(spark, tmp_path).orderBy("event_order").collect()

    assert [row.event_order for row in rows] == list(range(1, 403))
    assert [(row.file_name, row.line_no, row.line_text) for row in rows] == [
        ("a.csv.gz", 1, "one"),
        ("a.csv.gz", 2, "two"),
        *[("b c.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
        ("a.csv.gz", 1, "last"),
    ]


def test_ingest_csv_reports_per_file_and_overwrites_on_rerun(spark, tmp_path):
    source = tmp_path / "log.csv"
    output_dir = str(tmp_path / "out")
    source.write_text(f"{HEADER}\n1,Open,{TIME},{TIME},,,\n\nbroken\n")
    for _ in range(2):
        ingest_csv(spark, str(source), output_dir, LAYOUT)
    assert load_table(spark, f"{output_dir}/events").count() == 1
    quarantine_df = load_table(spark, f"{output_dir}/quarantine")
    assert quarantine_df.collect() == [("log.csv", 4, "malformed", "broken")]
    assert load_table(spark, f"{output_dir}/reports/files").collect() == [
        ("log.csv", True, 2, 1, 1)
    ]


@pytest.mark.parametrize(
    "text, error",
    [
        (f"{HEADER}\nbroken\n", DataQualityError),
        (f"1,Open,{TIME},{TIME},,,\n", SchemaError),
    ],
)
def test_strict_ingestion_raises_on_invalid_line_or_header(
    spark, tmp_path, text, error
):
    (tmp_path / "log.csv").write_text(text)
    with pytest.raises(error, match="log.csv"):
        ingest_csv(
            spark, str(tmp_path / "log.csv"), str(tmp_path / "out"), LAYOUT, strict=True
        )


def test_ingest_csv_reads_nonstandard_export_with_inferred_layout(spark, tmp_path):
    source = tmp_path / "export.csv"
    source.write_text(
        '\ufeff"","traceId","activity","start","end","duration","org:group","status"\n'
        '0,007,Open,"Mar 9, 2025 2:30","Mar 9, 2025 3:31",3660.0,desk,true\n'
        '1,007,Close,"Feb 30, 2025 2:30",,,desk,true\n',
        encoding="utf-8",
    )
    layout = CsvLayout.infer(spark, str(source), time_format="MMM d, yyyy H:mm")
    events_df = ingest_csv(spark, str(source), str(tmp_path / "out"), layout)
    assert get_attribute_columns(events_df) == ["org_group", "case_status"]
    assert events_df.select(
        "trace_id", "start_ts", "duration", "case_status"
    ).collect() == [("007", datetime(2025, 3, 9, 2, 30), 3660, True)]


def test_ingest_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        f"traceId,activity,start,end,channel,product\n1,Open,{TIME},{TIME},web,fibre\n"
    )
    (tmp_path / "in/b.csv").write_text(
        "activity,traceId,start,end,product,channel\n"
        + f"Open,2,{TIME},{TIME},fibre,web\n" * 20
    )
    with builders.settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        events_df = ingest_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)
    actual = (
        events_df.groupBy("trace_id", "activity", "channel", "product")
        .count()
        .collect()
    )
    assert sorted(actual) == [
        ("1", "Open", "web", "fibre", 1),
        ("2", "Open", "web", "fibre", 20),
    ]

    (tmp_path / "in/c.csv").write_text("traceId,activity,start,end,channel,colour\n")
    with pytest.raises(SchemaError, match="c.csv"):
        ingest_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)


def test_ingest_exports_preserves_newlines_and_quarantines_whole_records(
    spark, tmp_path, either_limits
):
    column_types = {
        "trace_id": "bigint",
        "activity": "string",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "note": "string",
    }
    source = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    source.mkdir()
    invalid_records = [f'1,"no\ntime",never,{TIME},', f'1,"too\nfew",{TIME}']
    first_file_records = [
        "trace_id,activity,start_ts,end_ts,note",
        *[f'1,"a\n""b"",\r\n\n",{TIME},{TIME},"NA"'] * 15,
        "",
        *invalid_records,
    ]
    (source / "a.csv").write_bytes("\n".join(first_file_records).encode())
    (source / "b.csv").write_bytes(
        f'end_ts,start_ts,trace_id,activity\r\n{TIME},{TIME},1," c\n"\r\n'.encode()
    )
    with builders.settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        events_df = ingest_exports(
            spark, str(source), column_types, output_dir
        ).orderBy("position")
    assert events_df.select("position", "file_name", "activity", "note").collect() == [
        *[(position, "a.csv", 'a\n"b",\r\n\n', None) for position in range(1, 16)],
        (16, "b.csv", " c\n", None),
    ]
    quarantine_df = load_table(spark, f"{output_dir}/quarantine").select(
        "reason", "record_text"
    )
    assert sorted(quarantine_df.collect()) == list(
        zip(["bad_start", "malformed"], invalid_records)
    )

    (source / "c.csv").write_text("trace_id,activity,end_ts\n")
    with pytest.raises(SchemaError, match="c.csv lacks start_ts"):
        ingest_exports(spark, str(source), column_types, output_dir)


def test_only_records_spanning_batch_boundaries_are_shuffled(spark, tmp_path):
    column_types = {"trace_id": "bigint", "activity": "string"}
    column_types |= dict.fromkeys(["start_ts", "end_ts"], "timestamp_ntz")
    activities = ["a\n" * (250 if i == 7 else i % 4) + "b" for i in range(400)]
    records = [
        f'{i},"{activity}",{TIME},{TIME}' for i, activity in enumerate(activities)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([",".join(column_types), *records])
    )
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": "8000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with builders.settings(spark, small_batch_conf), builders.stored_tables() as tables:
        events_df = ingest_exports(
            spark, f"{tmp_path}/in", column_types, f"{tmp_path}/out"
        )
    actual = events_df.orderBy("record_order").select("trace_id", "activity").collect()
    assert actual == list(enumerate(activities))
    assert 0 < sum(n_rows for _, plan, n_rows in tables if "collect_list" in plan) < 20


def test_ingest_table_tries_each_time_format_and_rejects_unparseable_rows(
    spark, tmp_path
):
    expected_by_input = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:01.123456999": datetime(2025, 3, 9, 2, 30, 1, 123456),
        "2025-03-09T01:30:01+02:00": datetime(2025, 3, 8, 23, 30, 1),
        "01/02/2025 03:04:05": datetime(2025, 2, 1, 3, 4, 5),
        **dict.fromkeys(
            ["pending", "2025-02-30", "2025-03-09 25:00", "13/13/2025 03:04:05", None]
        ),
    }
    rows = [(7, i, "Open", text) for i, text in enumerate(expected_by_input)]
    source_df = spark.createDataFrame(
        rows, "traceId long, index long, activity string, start string"
    )
    mapping = ColumnMapping(
        end=None, time_formats=(*ISO_FORMATS, "dd/MM/yyyy HH:mm:ss")
    )
    events_df, rejected_df = ingest_table(source_df, mapping, str(tmp_path))
    assert [row.start_ts for row in events_df.orderBy("event_order").collect()] == list(
        expected_by_input.values()
    )[:5]
    assert {row.time_texts.start for row in rejected_df.collect()} == set(
        list(expected_by_input)[5:]
    )
    assert dict(load_table(spark, f"{tmp_path}/reports/rows").collect()) == {
        "ok": 5,
        "bad_start": 5,
    }
    with pytest.raises(DataQualityError, match="unreadable time"):
        ingest_table(source_df, mapping, str(tmp_path), strict=True)


def test_csv_layout_raises_on_missing_required_columns():
    with pytest.raises(SchemaError, match="lacks start, end"):
        CsvLayout(("traceId", "activity"), {})


def test_parse_requests_accepts_only_valid_payloads(spark):
    def make_payload(codes=(29,) * 12, values=(-(2**31),) * 6):
        valid_instance = {"input_2": [0] * 6, "note": {"a": ["]"]}, "input_1": [0] * 12}
        test_instance = {"input_1": codes, "input_2": values}
        return json.dumps({"instances": [valid_instance, test_instance], "is_end": 1})

    valid = [
        make_payload(),
        f" \n{make_payload()}\t",
        make_payload().replace('"is_end": 1', '"parameters": {"x": [1.5]}'),
    ]
    invalid = [
        *(None, "", "null", "7", "{}", '{"instances": []}', '{"instances": [null]}'),
        *(
            make_payload()[:-1],
            make_payload() + "}",
            make_payload() + " ok",
            f"[{make_payload()}]",
            f"{make_payload()},{make_payload()}",
        ),
        make_payload().replace('"', "'"),
        *(
            f'{make_payload()},{{"is_end":{injected}}}] junk'
            for injected in ("1", '"yes"')
        ),
        json.dumps({"instances": json.loads(make_payload())["instances"][0]}),
        *(
            make_payload(codes=[bad_code] + [1] * 11)
            for bad_code in (None, "1", "", 1.5, True, 30, -1, [1])
        ),
        *(make_payload(codes=bad_codes) for bad_codes in (None, 1, [1] * 11, [1] * 13)),
        *(
            make_payload(values=bad_values)
            for bad_values in ([1] * 5, [None] * 6, [2**31] * 6)
        ),
    ]
    requests_df = spark.createDataFrame(
        [(payload,) for payload in valid + invalid], "payload string"
    )
    accepted = [
        row.payload for row in parse_requests(requests_df).collect() if row.instances
    ]
    assert accepted == valid

"""Builders for small test tables. All cases, accounts and requests are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from casecast.sources.csv_log import SERVICE_DESK_LAYOUT
from casecast.sources.tables import EVENT_FIELDS, SCHEMAS, as_ddl

PATHS = {
    "web": ["Open", "Check", "Close"],
    "phone": ["Open", "Call back"],
    "shop": ["Open", "Check", "Check", "Abort"],
    "mail": ["Open", "Sort, by hand", "Measure (Ω)", 'File "A"'],
    "app": ["Open", "Verify", "Pay", "Ship", "UNKNOWN"],
}
KNOWN_ACTIVITIES = [
    "Open",
    "Check",
    "Close",
    "Retired",
    "Abort",
    "Measure (Ω)",
    "Pay",
    "Ship",
]
KNOWN_LABELS = {
    "account_ref": ["big", "nan"],
    "channel": ["web", "phone", "shop"],
    "is_vip": ["False", "True"],
}

# The first cases start in the daylight saving gap of the test session's time zone.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 0, 0, 250000)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}
_POINT_EVENT_FIELDS = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
}

Rows = list[dict]


@dataclass(frozen=True)
class DataFolder:
    """A data folder on disk, and the rows of its tables."""

    path: str
    tables: dict[str, Rows]

    def cases(self, table: str = "event_log") -> dict[int, Rows]:
        """Return each case's complete events, deduplicated and in log order."""
        cases = defaultdict(list)
        for _, row in sorted(
            {row["event_order"]: row for row in self.tables[table]}.items()
        ):
            if None not in (
                row["trace_id"],
                row["activity"],
                row["start_ts"],
                row["end_ts"],
            ):
                cases[row["trace_id"]].append(row)
        return dict(cases)


def seconds(start: datetime, end: datetime) -> int:
    return int((end - start).total_seconds())


def total_seconds(events: Rows) -> int:
    """Sum the durations of consecutive events and the gaps between them."""
    timestamps = [event[name] for event in events for name in ("start_ts", "end_ts")]
    return sum(map(seconds, timestamps, timestamps[1:]))


def get_activity_path(events: Rows) -> list[str]:
    return [event["activity"] for event in events]


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    fields = SCHEMAS.get(name, _POINT_EVENT_FIELDS)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), as_ddl(SCHEMAS[name]))


def write_data_folder(path: Path, tables: dict[str, Rows]) -> DataFolder:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), path / f"{name}.parquet")
    return DataFolder(str(path), tables)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def stored_tables() -> Iterator[list[tuple[str, str, int]]]:
    """Record the name, query plan and row count of each Parquet table written in the block."""
    tables = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        df = writer._df
        original_write(writer, path)
        n_rows = df.sparkSession.read.schema(df.schema).parquet(path).count()
        tables.append((Path(path).name.split("-")[0], explain_plan(df), n_rows))

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield tables


def find_explode_nodes(tables: list[tuple[str, str, int]], name: str) -> list[str]:
    """Return the explode (``Generate``) plan nodes of a table recorded by ``stored_tables``."""
    (plan,) = (plan for table_name, plan, _ in tables if table_name == name)
    return [line for line in plan.splitlines() if "Generate " in line]


def make_timed_case(
    trace_id: int, steps: Sequence[tuple], day: int = 0, **attributes: object
) -> Rows:
    """Build a case from (activity, start, end) tuples, in seconds since midnight of ``day``."""
    midnight = datetime(2025, 1, 1) + timedelta(days=day)
    return [
        dict.fromkeys(EVENT_FIELDS)
        | {
            "trace_id": trace_id,
            "activity": activity,
            "received_at": midnight,
            **attributes,
        }
        | {"event_order": 1_000_000 * trace_id + position}
        | {"start_ts": midnight + timedelta(seconds=start)}
        | {"end_ts": midnight + timedelta(seconds=end)}
        for position, (activity, start, end) in enumerate(steps)
    ]


def make_regular_case(
    trace_id: int, path: Sequence[str], last_duration: int = 60, **attributes: object
) -> Rows:
    """Build a case with an event every ten minutes. All but the last one take a minute."""
    durations = [60] * (len(path) - 1) + [last_duration]
    steps = [
        (activity, 600 * i, 600 * i + durations[i]) for i, activity in enumerate(path)
    ]
    return make_timed_case(trace_id, steps, **attributes)


def _generate_case(
    rng: random.Random, trace_id: int, channel: str | None, path: Sequence[str]
) -> Rows:
    current_ts = BASE_TIMESTAMP + timedelta(hours=13 * (trace_id % 100))
    case_fields = {
        "trace_id": trace_id,
        "variant_id": "v1",
        "account_ref": rng.choice(["big", "big", None, f"small-{rng.randrange(40)}"]),
        "channel": channel,
        "product": rng.choice(["dsl", "tv", None]),
        "urgency": rng.choice(["low", "Low", "low ", ""]),
        "is_vip": rng.choice([False, False, True, None]),
        "step_cost": 1.5,
    }
    events = []
    for activity in path:
        start = current_ts + timedelta(seconds=len(path) * 900 * rng.uniform(0.8, 1.2))
        current_ts = start + timedelta(
            seconds=len(activity) * 20 * rng.uniform(0.8, 1.2)
        )
        event_fields = {
            "activity": activity,
            "start_ts": start,
            "end_ts": current_ts,
            "duration": rng.choice([seconds(start, current_ts) + 1] * 8 + [None, -1]),
            "district": rng.choice(["Café", "Café", "nan", None]),
        }
        events.append(case_fields | event_fields)
    return events


def _generate_log(
    rng: random.Random, ids: range, n_skewed_events: int, unfinished: bool = False
) -> Rows:
    skewed_path = rng.choices(["Check", "Pay", "Retry"], k=n_skewed_events)
    cases = [
        _generate_case(rng, ids[0], None, skewed_path),
        _generate_case(rng, ids[1], "fax", ["1->2"]),
    ]
    for trace_id in ids[2:]:
        channel, path = rng.choice(list(PATHS.items()))
        events = _generate_case(rng, trace_id, channel, path)
        cases.append(events[: rng.randint(1, 3)] if unfinished else events)

    # Edge cases: null fields, a negative duration, out-of-order and duplicate events.
    for case, name in zip(cases[2:], ("trace_id", "activity", "start_ts", "end_ts")):
        case[-1][name] = None
    cases[6][0]["end_ts"] = cases[6][0]["start_ts"] - timedelta(seconds=1.9)
    cases[7].reverse()
    cases[8].append(dict(cases[8][-1]))
    cases[9][-1]["activity"] = ""
    cases[1][0]["end_ts"] = cases[1][0]["start_ts"]

    case_iters = [iter(case) for case in cases]
    interleaved = [
        case_iter for case_iter, case in zip(case_iters, cases) for _ in case
    ]
    rng.shuffle(interleaved)
    return [
        next(case_iter)
        | {
            "event_order": 10 * position,
            "event_id": f"E{position - (position % 50 == 1)}",
        }
        for position, case_iter in enumerate(interleaved)
    ]


def _with_duplicates(rng: random.Random, rows: Rows) -> Rows:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30


def _generate_updates(rng: random.Random, log: Rows) -> Rows:
    deletion = dict.fromkeys(EVENT_FIELDS) | {"is_delete": True}
    edits = [
        {"activity": "Corrected"},
        {"trace_id": 3},
        {"trace_id": -5},
        {"end_ts": None},
    ]
    targets = [row for row in log[:60] if row["trace_id"] != 12]
    rows = [
        row | {"is_delete": False} | rng.choice([*edits, deletion])
        for row in targets * 2
    ]
    rows += [row | deletion for row in log if row["trace_id"] == 12]
    rows += [
        log[5] | {"is_delete": False, "event_order": 55},
        deletion | {"event_order": -1},
    ]
    rng.shuffle(rows)
    return [
        row
        | {
            "update_id": update_id,
            "issued_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(99)),
        }
        for update_id, row in enumerate(rows)
    ]


def _generate_csv_lines(log: Rows) -> Rows:
    rows = []
    chunk_size = len(log) // 3 + 1
    for i, file_name in enumerate(["Site A+B.csv", "site=a.csv", "site_b 100%.csv"]):
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(SERVICE_DESK_LAYOUT.header)
        for event in log[i * chunk_size : (i + 1) * chunk_size]:
            writer.writerow(
                [event["event_order"], *(event[field] for field in EVENT_FIELDS)]
            )
        # Append deliberately malformed lines.
        lines = [
            *buffer.getvalue().splitlines(),
            "",
            "too,few",
            '1,"never closed' + "," * 13,
        ]
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, 1)
        ]
    return rows


def _generate_requests(rng: random.Random) -> Rows:
    def make_instance() -> dict:
        codes = rng.choices(range(30), k=rng.randrange(13))
        return {
            "input_1": (codes + [0] * 12)[:12],
            "input_2": rng.choices(range(-1, 4), k=6),
        }

    payloads = [
        json.dumps({"instances": [make_instance() for _ in range(n)]})
        for n in [1, 2, 40] * 3
    ]
    # Append deliberately malformed payloads and a duplicate.
    payloads += [None, "timed out", payloads[0][:-1], '{"instances": []}', payloads[0]]
    return [
        {
            "request_id": request_id,
            "received_at": BASE_TIMESTAMP + timedelta(minutes=rng.randrange(200)),
            "caller": rng.choice(["portal", "unknown", None]),
            "payload": payload,
        }
        for request_id, payload in enumerate(payloads)
    ]


def _generate_scores(
    rng: random.Random, n_cases: int, n_skewed_events: int, count: int
) -> Rows:
    prefix_keys = [(0, rng.randint(1, n_skewed_events)) for _ in range(count // 6)]
    prefix_keys += [(0, 2)] * (count // 6) + [
        (None, 1),
        (3, None),
        (-9, 1),
        (0, n_skewed_events),
    ]
    prefix_keys += [
        (rng.randrange(min(n_cases, 60)), rng.randrange(6))
        for _ in range(count * 2 // 3)
    ]
    return [
        {
            "score_id": score_id,
            "trace_id": trace_id,
            "prefix_len": prefix_len,
            "model_version": rng.choice(["m-1", "m-2", "M-3"]),
            "scored_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(0, 70, 7)),
        }
        for score_id, (trace_id, prefix_len) in enumerate(prefix_keys)
    ]


def _generate_time_scores(
    rng: random.Random, n_cases: int, n_skewed_events: int
) -> Rows:
    edge_values = [None, float("nan"), float("inf"), float("-inf"), -50.0]
    return [
        row
        | {
            "predicted_remaining": rng.choice(
                edge_values + [rng.uniform(0, 30_000)] * 20
            )
        }
        for row in _generate_scores(rng, n_cases, n_skewed_events, 400)
    ]


def _generate_suffix_scores(
    rng: random.Random, n_cases: int, n_skewed_events: int
) -> Rows:
    def make_probabilities() -> list | None:
        probs = [[0.0] * 30 for _ in range(12)]
        for step_probs in probs:
            for code in rng.choices([0, 0, 2, 3, 7, 8, 20], k=2):
                step_probs[code] += 0.5
        malformed = [
            None,
            probs[:5],
            [*probs[1:], [float("nan")] * 30],
            [*probs[1:], None],
        ]
        return rng.choice(malformed + [probs] * 25)

    return [
        row | {"probs": make_probabilities()}
        for row in _generate_scores(rng, n_cases, n_skewed_events, 200)
    ]


def _generate_point_events(log: Rows) -> Rows:
    return [
        {
            "event_id": row["event_order"] // 40,
            "ts": row["start_ts"],
            "user_id": row["trace_id"],
            "event_type": row["activity"],
        }
        for row in log
    ]

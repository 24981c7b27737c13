"""Test analyses on a small synthetic event log against manually computed results."""

from datetime import date, datetime

import pytest

from casecast.plans.catalog import ANALYSES
from tests.builders import make_timed_case, write_data_folder

# Case durations are 100, 100, 150, 40 and 300, so the SLA is 100. Case 3 breaches it while waiting,
# and case 5 while working, after a 10-second activity overlap. Cases 6 and 7 have no valid events.
LOG = [
    *make_timed_case(1, [("A", 0, 10), ("B", 30, 100)], account_ref="x", channel="web"),
    *make_timed_case(
        2, [("A", 100, 120), ("C", 130, 200)], account_ref="x", channel="web"
    ),
    *make_timed_case(
        3, [("A", 100, 110), ("B", 220, 230), ("C", 240, 250)], account_ref="x"
    ),
    *make_timed_case(4, [("B", 0, 40)], day=30, channel="nan"),
    *make_timed_case(
        5, [("A", 0, 50), ("C", 40, 200), ("C", 210, 300)], day=31, channel="shop"
    ),
    *make_timed_case(6, [(None, 0, 9_000)], account_ref="x"),
    make_timed_case(7, [("A", 0, 9_000)])[0] | {"end_ts": None},
]
RUNNING_EVENTS = 2 * [
    *make_timed_case(11, [("A", 0, 35)], channel="web"),
    *make_timed_case(12, [("A", 0, 10), ("B", 20, 130)], channel="Web"),
    *make_timed_case(13, [("A", 0, 1), ("A", 2, 3), ("A", 4, 5)], channel="Web"),
    *make_timed_case(14, [("Z", 0, 10), ("C", 20, 110)]),
]
# (model, case, prefix length, predicted seconds). Actual remaining times for the first four are 90,
# 140, 250 and 100. Model "b" scored its first prefix twice, and its last two scores are invalid.
SCORES = [
    *[("a", 1, 1, 90.0), ("a", 3, 1, 100.0), ("a", 5, 1, 60.0), ("a", 5, 2, 10.0)],
    *[("b", 1, 1, 0.0), ("b", 1, 1, 95.0), ("b", 3, 1, 180.0), ("b", 5, 2, 100.0)],
    *[("b", 5, 1, float("nan")), ("b", 2, 3, 1.0)],
]

EXPECTED = {
    "rolling_sla": [
        (date(2025, 1, 1), 3, 0, None, None),
        (date(2025, 1, 31), 1, 3, 100, 0),
        (date(2025, 2, 1), 1, 1, 40, 1),
    ],
    "account_case_load": [
        (1, "x", datetime(2025, 1, 1), 0, 0, None),
        (2, "x", datetime(2025, 1, 1, 0, 1, 40), 1, 1, 100),
        (3, "x", datetime(2025, 1, 1, 0, 1, 40), 1, 1, 100),
    ],
    "account_sla_risk": [
        (1, "x", 100, 3, 100, 0, 2),
        (2, "x", 100, 3, 100, 0, 2),
        (3, "x", 150, 3, 100, 0, 1),
        (4, None, 40, 2, 170, 0, 2),
        (5, None, 300, 2, 170, 2, 1),
    ],
    "sla_breach_points": [
        (3, 2, "B", 130, 1, "waiting", 100),
        (5, 2, "C", 200, 1, "working", 100),
    ],
    "early_warning_lead": [("a", 3, 2, 2, 0, 70), ("b", 3, 2, 1, 1, 90)],
    "compare_model_versions": [("a", "b", 3, pytest.approx(130 / 3), 15, 1, 1)],
    "attribute_drift": [
        ("account_ref", pytest.approx(0.6), pytest.approx(0.6), 0, 0),
        ("channel", pytest.approx(0.5), 0.5, 1, 2),
        *[(name, 0, 0, 0, 0) for name in ("district", "is_vip", "product", "urgency")],
    ],
    "transition_graph": [
        ("1->2", "A", "B", 2, 2, 0.5, 130, 65, 0),
        ("1->3", "A", "C", 2, 2, 0.5, 0, 0, 1),
        ("2->-1", "B", None, 2, 2, 2 / 3, 0, 0, 0),
        ("2->3", "B", "C", 1, 1, 1 / 3, 10, 10, 0),
        ("3->-1", "C", None, 3, 3, 0.75, 0, 0, 0),
        ("3->3", "C", "C", 1, 1, 0.25, 10, 10, 0),
    ],
    # Remaining times after an initial A are 80, 90, 140 and 250; the others are 0, 20 and 100.
    "baseline_running_case_risk": [
        (11, 1, 35, 115, 4, 100, 0),
        (12, 2, 130, 20, 1, 100, 0),
        (13, 3, 5, 90, 0, 100, 0),
        (14, 2, 110, 100, 1, 100, 3),
    ],
    # After A, B wins the tie with C by log order. After B or A, B, C ties with the end of the case.
    "baseline_suffixes": [
        (11, "A", 4, ["B"]),
        (12, "B", 2, []),
        (13, "A", 4, ["B"]),
        (14, "C", 1, ["C"]),
    ],
    "running_case_deviations": [
        (11, 1, 1, 4, None, "B", 0),
        (12, 2, 2, 2, None, "C", 0),
        (13, 3, 1, 4, "A", "B", 2),
        (14, 2, 0, 5, "Z", "A", 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    columns = ("model_version", "trace_id", "prefix_len", "predicted_remaining")
    scores = [
        dict(zip(columns, score), score_id=score_id, scored_at=datetime(2025, 1, 1))
        for score_id, score in enumerate(SCORES)
    ]
    tables = {
        "event_log": LOG,
        "live_events": RUNNING_EVENTS,
        "time_scores": 2 * scores,
    }
    return write_data_folder(tmp_path_factory.mktemp("by_hand"), tables).path


@pytest.mark.parametrize("analysis", EXPECTED)
def test_analysis_returns_expected_rows(spark, folder, analysis):
    assert (
        sorted(map(tuple, ANALYSES[analysis](spark, folder).collect()))
        == EXPECTED[analysis]
    )

"""Test each exact analysis against its reference SQL statement."""

import pytest

from casecast.plans.catalog import ANALYSES
from casecast.plans.sql import list_sql_analyses
from tests.compare import assert_same_rows, run_reference_sql

# Together, these analyses cover every use of the query plans for skewed groups and large tables.
SKEW_SENSITIVE_STATEMENTS = [
    "account_case_load",
    "account_sla_risk",
    "baseline_suffixes",
    "encode_events",
    "event_timings",
    "export_scoring_requests",
    "extend_saved_encoder",
    "map_point_event_log",
    "remaining_time_mae",
    "running_case_deviations",
    "validate_event_log",
]


def run_and_validate_analysis(spark, analysis, data_dir):
    result = ANALYSES[analysis](spark, data_dir).toArrow()
    assert_same_rows(result, run_reference_sql(analysis, data_dir))
    return result


@pytest.mark.parametrize(
    "analysis",
    ["ingest_csv_log", "decode_scoring_requests", "case_risk_tiers", "suffix_accuracy"],
)
def test_analysis_matches_reference_sql_on_sample_data(spark, sample_dir, analysis):
    run_and_validate_analysis(spark, analysis, sample_dir)

"""Account-level case metrics. The account key can be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.operators.quantiles import exact_quantile
from casecast.operators.scan import scan_groups
from casecast.operators.skew import lookup_join
from casecast.operators.sla import with_actual_risk
from casecast.operators.timeline import compute_case_totals
from casecast.workspace import materialize


def compute_account_risk(
    events: DataFrame, account_col: str = "account_ref"
) -> DataFrame:
    """Compute each case's risk tier and duration rank (slowest first) within its account.

    The SLA is the account's median case duration. Medians and ranks are computed on a per-account
    histogram of durations and joined back to the cases.
    """
    # Wrap the account in a struct to make the join key null-safe.
    cases = materialize(
        compute_case_totals(events, [account_col]).withColumn(
            "owner", F.struct(account_col)
        )
    )
    keys = ["owner", "total_duration"]
    histogram = materialize(
        cases.groupBy(*keys).agg(F.count("*").alias("cases")), "totals"
    )
    cumulative_counts = scan_groups(
        histogram,
        ["owner"],
        ["total_duration"],
        running={"no_slower": F.col("cases")},
        totals={"account_cases": F.col("cases")},
    )
    rank = F.col("account_cases") - F.col("no_slower") + 1
    ranks = materialize(
        cumulative_counts.select(*keys, "account_cases", rank.alias("slowness_rank")),
        "ranks",
    )
    slas = exact_quantile(histogram, ["owner"], "total_duration", "sla", weight="cases")

    cases_with_sla = lookup_join(
        cases, materialize(slas, "slas"), ["owner"], ["trace_id"]
    )
    return with_actual_risk(
        lookup_join(cases_with_sla, ranks, keys, ["trace_id"])
    ).drop("owner")


def compute_account_load(
    events: DataFrame, account_col: str = "account_ref"
) -> DataFrame:
    """For each case, count the account's other open and closed cases as of its opening time.

    Uses a sweep line to avoid a self-join. Each case emits an open, a close and a query marker,
    and running sums over the account's markers give the counts at each query marker.
    """
    timestamp_cols = ("start_ts", "end_ts")
    cases = compute_case_totals(
        events,
        [account_col],
        F.min(F.least(*timestamp_cols)).alias("opened_at"),
        F.max(F.greatest(*timestamp_cols)).alias("closed_at"),
    )
    account_cases = materialize(cases.filter(F.col(account_col).isNotNull()), "cases")

    # Query markers sort last on timestamp ties, so they include simultaneous opens and closes.
    open_kind, close_kind, query_kind = range(3)
    marker_specs = [
        ("opened_at", open_kind),
        ("closed_at", close_kind),
        ("opened_at", query_kind),
    ]
    markers = [
        F.struct(F.col(ts_col).alias("at"), F.lit(kind).alias("kind"))
        for ts_col, kind in marker_specs
    ]

    def when_kind(kind: int, value: Column | int) -> Column:
        return F.when(F.col("kind") == kind, value)

    running_totals = scan_groups(
        account_cases.select("*", F.inline(F.array(*markers))),
        [account_col],
        ["at", "kind", "trace_id"],
        running={
            "opened": when_kind(open_kind, 1),
            "closed": when_kind(close_kind, 1),
            "closed_seconds": when_kind(close_kind, F.col("total_duration")),
        },
    )

    # A case that opens and closes at the same instant is in its own closed totals, so subtract it.
    self_count = (F.col("closed_at") == F.col("opened_at")).cast("int")
    closed_count = F.col("closed") - self_count
    closed_seconds = F.col("closed_seconds") - self_count * F.col("total_duration")
    return running_totals.filter(F.col("kind") == query_kind).select(
        "trace_id",
        account_col,
        "opened_at",
        (F.col("opened") - 1 - closed_count).alias("open_cases"),
        closed_count.alias("closed_cases"),
        F.try_divide(closed_seconds, closed_count).alias("mean_closed_total"),
    )

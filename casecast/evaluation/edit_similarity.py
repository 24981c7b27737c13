"""Edit distance and similarity between each predicted suffix and the full true suffix.

Each case's path is split into pages of bounded length. Almost every suffix fits in one page and
needs a single call to Spark's ``levenshtein``. For multi-page suffixes, every slice of the short
prediction is compared with every page, and dynamic programming finds the minimum-cost split of the
prediction across the pages, which gives the exact distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.evaluation.points import POINT_KEYS, filter_scored_cases
from casecast.functions.sequences import (
    PADDING_CODE,
    edit_distance,
    drop_first,
    lookup_name,
    collect_ordered_list,
)
from casecast.operators.encoder import Encoder
from casecast.operators.skew import lookup_join
from casecast.operators.timeline import build_event_timeline
from casecast.workspace import materialize

EVENTS_PER_PAGE = 50_000

_SCORE_COLUMNS = ("score_id", "model_version", "predicted_length", "true_length")


def compute_edit_similarities(
    scores: DataFrame,
    events: DataFrame,
    encoder: Encoder,
    page_size: int = EVENTS_PER_PAGE,
) -> DataFrame:
    """Return the predicted and true suffix lengths, ``distance`` and ``similarity`` per score.

    Scores with an unknown case or an out-of-range ``prefix_len`` are dropped.
    """
    scores = materialize(
        scores.select("score_id", "model_version", *POINT_KEYS, "predicted_codes")
    )
    # Unknown activities stay in the path as code 0, which never matches a predicted step.
    timeline = build_event_timeline(
        encoder.encode_activities(events).fillna(PADDING_CODE, "code")
    )
    pages = materialize(
        _paginate_paths(filter_scored_cases(timeline, scores), page_size), "paths"
    )
    case_lengths = pages.filter(F.col("page") == 0).select("trace_id", "n")
    prefix_len = F.col("prefix_len")
    n = F.col("n")
    activity_names = encoder.activity_names
    valid_scores = lookup_join(
        scores, case_lengths, ["trace_id"], ["score_id"], "inner"
    ).filter(prefix_len.between(1, n))

    predicted_suffix = F.filter(
        "predicted_codes", lambda code: lookup_name(code, activity_names).isNotNull()
    )
    page_range = F.sequence(
        F.floor(F.least(prefix_len, n - 1) / page_size), F.floor((n - 1) / page_size)
    )
    paged_scores = valid_scores.withColumns(
        {
            "said": predicted_suffix,
            "predicted_length": F.size(predicted_suffix),
            "true_length": n - prefix_len,
            "span": page_range,
        }
    ).withColumn("page", F.explode("span"))
    page_offset = F.greatest(prefix_len - F.col("page") * page_size, F.lit(0))
    score_pages = lookup_join(
        paged_scores, pages.drop("n"), ["trace_id", "page"], ["score_id"]
    ).withColumn("done", drop_first(F.col("path"), page_offset))

    single_page_distances = score_pages.filter(F.size("span") == 1).select(
        *_SCORE_COLUMNS, edit_distance(F.col("said"), F.col("done")).alias("distance")
    )
    distances = single_page_distances.unionByName(
        _combine_page_costs(score_pages.filter(F.size("span") > 1))
    )
    max_length = F.greatest("predicted_length", "true_length", F.lit(1))
    return distances.withColumn("similarity", 1 - F.col("distance") / max_length)


def _paginate_paths(timeline: DataFrame, page_size: int) -> DataFrame:
    page = F.floor((F.col("position") - 1) / page_size).alias("page")
    return timeline.groupBy("trace_id", "n", page).agg(
        collect_ordered_list("code").alias("path")
    )


def _combine_page_costs(score_pages: DataFrame) -> DataFrame:
    """Combine per-page costs into one edit distance per score, using dynamic programming.

    ``costs[end][start]`` is the distance between the prediction's ``[start:end]`` slice and the
    part of the true suffix on that page.
    """
    end_offsets = F.sequence(F.lit(0), "predicted_length")

    def compute_slice_costs(end: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), end),
            lambda start: edit_distance(
                F.slice("said", start + 1, end - start), F.col("done")
            ),
        )

    def merge_page_costs(acc: Column, page_costs: Column) -> Column:
        return F.transform(
            page_costs,
            lambda slice_costs: F.array_min(
                F.zip_with(acc, slice_costs, lambda a, b: a + b)
            ),
        )

    # Base case: before the first page, consuming k predicted steps costs k deletions.
    min_costs = F.aggregate(
        collect_ordered_list("costs", "page"),
        end_offsets.cast("array<long>"),
        merge_page_costs,
    )
    return (
        score_pages.withColumn("costs", F.transform(end_offsets, compute_slice_costs))
        .groupBy(*_SCORE_COLUMNS)
        .agg(F.element_at(min_costs, -1).alias("distance"))
    )

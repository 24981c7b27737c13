"""Weighted source mixing, where each source contributes exactly its share of a word budget.

Hashing ``doc_id`` gives each document a sampling key, which puts each source in a deterministic
random order. A source's target is filled with full epochs, and the remainder with a prefix of that
order. The cutoff comes from a prefix sum of document sizes. Keys are uniformly distributed, so
equal-width key ranges hold similar numbers of documents. Each range is sorted and summed
independently, then offset by the total of the preceding ranges.

A null source is treated as a regular source, and a null text has size 0. Within a source, rows with
a duplicate or null ``doc_id`` share one position in the order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.llm.words import WordBatch, iter_chunk_slices, word_count
from casecast.operators.scan import with_row_number, scan_groups
from casecast.operators.skew import (
    lookup_join,
    get_max_group_rows,
    get_shuffle_partitions,
)
from casecast.workspace import materialize, materialize_and_release

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

MAX_EPOCHS = 3
SEED = 42

_RANGES_PER_TASK = 4


def make_named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, falling back to ``default``."""
    _validate_weights([*weights.values(), default])
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }

    def add_weights(sources: DataFrame) -> DataFrame:
        names = F.lit(list(weights_by_name)).cast("array<string>")
        weight_map = F.map_from_arrays(
            names, F.lit(list(weights_by_name.values())).cast("array<double>")
        )
        fallback = F.when(
            F.col("source").isNull(), weights.get(None, default)
        ).otherwise(default)
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], fallback)
        )

    return add_weights


def make_round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin, in code point order with nulls last."""
    _validate_weights(cycle)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources, [], [F.col("source").isNull(), "source"], "rank"
        )
        weight = F.lit([float(value) for value in cycle])[
            (F.col("rank") - 1) % len(cycle)
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute how much of each input row is sampled into the mix.

    ``budget`` defaults to the corpus size and is allocated to sources in proportion to their
    weights. Each ``target`` is capped at ``max_epochs`` times ``source_size``, and the excess is
    redistributed to the other sources. Sizes are word counts unless ``size`` supplies token counts.

    ``taken`` includes repeats and sums to the source's target, rounded to an integer. It is a
    multiple of ``size`` except for the document at the cutoff. Rows tied at the cutoff split the
    remainder proportionally, rounded down. ``offset`` is the cumulative size of the preceding
    documents in the same source.
    """

    def build() -> DataFrame:
        size_col = (
            word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
        )
        doc_sizes = docs.select(
            "doc_id", "source", size_col.alias("size"), *_build_sampling_keys(seed)
        )
        doc_sizes = materialize(doc_sizes, "sizes")
        sources = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
        sources = _allocate_budget(
            materialize(weight_fn(materialize(sources))), budget, max_epochs
        )
        joined = lookup_join(
            doc_sizes,
            sources.drop("source"),
            ["source_key"],
            ["key"],
            key_counts=sources,
        )

        spark = docs.sparkSession
        rows_per_range = (
            doc_sizes.count() // (_RANGES_PER_TASK * get_shuffle_partitions(spark)) + 1
        )
        with_offsets = _add_cumulative_offsets(
            joined, min(rows_per_range, get_max_group_rows(spark))
        )
        return with_offsets.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _sampled_size().alias("taken"),
            "offset",
        )

    return materialize_and_release(docs.sparkSession, build, "mix")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``plan_mix``, with one copy per 1-based ``epoch``.

    An existing ``epoch`` column is overwritten. The last copy of the document at each source's
    cutoff is truncated to fit the target. Documents without words are sampled by key position, like
    their neighbours. Only the per-source cutoffs are joined to the corpus, which avoids shuffling
    texts by document.
    """
    plan = plan_mix(docs, weight_fn, budget, max_epochs, seed=seed).select(
        "*", *_build_sampling_keys(seed)
    )
    full_epochs, remainder = _full_epochs_and_remainder()
    partial_words = F.col("taken") - full_epochs * F.col("size")
    cutoff_candidate = F.when(
        (F.col("offset") < remainder) & (F.col("size") > 0),
        F.struct("key", partial_words.alias("words")),
    )
    cutoffs = plan.groupBy("source_key").agg(
        F.max(full_epochs).alias("epochs"), F.max(cutoff_candidate).alias("cut")
    )

    keyed_docs = docs.select(F.struct("*").alias("row"), *_build_sampling_keys(seed))
    keyed_docs = lookup_join(
        keyed_docs, materialize(cutoffs, "cuts"), ["source_key"], ["key"]
    )
    n_copies = F.col("epochs") + F.when(F.col("key") <= F.col("cut.key"), 1).otherwise(
        0
    )
    is_cutoff = F.col("key") == F.col("cut.key")
    truncated_text = F.arrow_udf(_truncate_to_words, "string")(
        F.when(is_cutoff, F.make_valid_utf8("row.text")), "cut.words"
    )
    sampled = keyed_docs.filter(n_copies > 0).withColumn("head", truncated_text)
    sampled = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), n_copies.cast("int")))
    )
    text = F.when(is_cutoff & (F.col("epoch") > F.col("epochs")), F.col("head"))
    row = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    return sampled.select(row.withField("epoch", F.col("epoch")).alias("row")).select(
        "row.*"
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights are finite numbers, and not negative")


def _build_sampling_keys(seed: int) -> list[Column]:
    """Return a non-null join key for the source and a pseudo-random sort key for the document."""
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return [
        source_key.alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
    ]


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling.

    The size per unit of weight is raised until the uncapped sources absorb the remaining budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > capacity
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, capacity).cast("double")
            )
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _add_cumulative_offsets(df: DataFrame, rows_per_range: int) -> DataFrame:
    """Add the per-source total size of rows with a smaller key (``offset``) or equal key (``tied``)."""
    n_ranges = F.ceil(F.col("count") / rows_per_range)
    df = df.withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * n_ranges))
    range_keys = ["source_key", "range"]
    range_totals = materialize(
        df.groupBy(*range_keys).agg(F.sum("size").alias("size")), "ranges"
    )
    running_totals = scan_groups(
        range_totals, ["source_key"], ["range"], running={"end": F.col("size")}
    )
    range_starts = running_totals.select(
        *range_keys, (F.col("end") - F.col("size")).alias("range_start")
    )

    window = Window.partitionBy(*range_keys).orderBy("key")
    tied_size = F.sum("size").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    offset = F.col("range_start") + F.sum("size").over(window) - tied_size
    return df.join(range_starts, range_keys).withColumns(
        {"tied": tied_size, "offset": offset}
    )


def _full_epochs_and_remainder() -> tuple[Column, Column]:
    target = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    return F.call_function("div", target, source_size), target % source_size


def _sampled_size() -> Column:
    full_epochs, remainder = _full_epochs_and_remainder()
    available = F.least(F.greatest(remainder - F.col("offset"), F.lit(0)), "tied")
    partial_size = F.call_function(
        "div",
        available.cast("decimal(19)") * F.col("size"),
        F.greatest("tied", F.lit(1)),
    )
    return full_epochs * F.col("size") + partial_size


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    truncated = []
    for chunk in iter_chunk_slices(texts):
        words = WordBatch.of(texts[chunk])
        for row, count in enumerate(counts[chunk].to_pylist()):
            word_ends = words.ends[words.first[row] : words.first[row + 1]][:count]
            truncated.append(
                words.data[words.bounds[row] : word_ends[-1]].decode()
                if len(word_ends)
                else ""
            )
    return pa.array(truncated, pa.string())

"""SimHash near-duplicate detection with exact recall within a Hamming radius.

Fingerprints are deduplicated first, so exact copies add no comparisons. The 64 bits are then split
into bands. Two fingerprints within the radius differ in at most ``radius`` bands, so they match on
some combination of the remaining bands (Manku, Jain and Das Sarma, 2007); each combination is an
LSH bucket key. Oversized buckets are split recursively on the bits that vary within them. Each
bucket is compared with bit slicing and emits only a star graph per cluster instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.llm.bitslice import cluster_by_hamming_distance
from casecast.llm.components import find_connected_components
from casecast.llm.words import apply_text_udf
from casecast.operators.skew import lookup_join, salted_join, get_shuffle_partitions
from casecast.workspace import materialize, materialize_and_release

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42

_SHINGLES_PER_BATCH = 2**15
_ROWS_PER_CALL = 100_000
_MAX_LSH_KEYS = 128


def simhash_fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a
    shingle is treated as one shingle, and a null or empty text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return apply_text_udf(fingerprint_batch, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    See ``cluster_fingerprints`` for how components are assigned. Texts are never truncated. Null
    and empty texts share a fingerprint and form one group.
    """

    def build_groups() -> DataFrame:
        fingerprints = docs.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
        return cluster_fingerprints(materialize(fingerprints, "fingerprints"), radius)

    return materialize_and_release(docs.sparkSession, build_groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` in each near-duplicate group.

    If several rows share a ``doc_id``, the one whose text sorts first is kept. Rows with a null id
    cannot be identified, so all of them are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, slice_rows: int = 4_096
) -> DataFrame:
    """Add ``component_id``, the smallest connected id, to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are connected when their Hamming distance is at most ``radius``. A row with a null
    id contributes no edges and gets a null component. Buckets with more than ``2 * slice_rows``
    fingerprints are split across tasks, which does not affect the result. ``fingerprints`` is
    scanned more than once.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius lies between 0 and 63 bits")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node"), F.count("*").alias("count")
    )
    distinct = materialize(distinct, "distinct")
    nodes = distinct.select("fingerprint", "node").filter("node IS NOT NULL")

    components = find_connected_components(
        _build_similarity_edges(nodes, radius, slice_rows)
    )
    roots = nodes.join(components.hint("merge"), "node", "left")
    roots = roots.select("fingerprint", F.coalesce("root", "node").alias("root"))
    rows = fingerprints.select("doc_id", "fingerprint")
    joined = salted_join(rows, roots, ["fingerprint"], ["doc_id"], key_counts=distinct)
    component = F.when(F.col("doc_id").isNotNull(), F.col("root"))
    return joined.select("doc_id", "fingerprint", component.alias("component_id"))


def build_lsh_key_masks(radius: int, n_buckets: float) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match on at least one.

    Using more, narrower bands gives longer keys but more of them. This picks the fewest keys that
    can distinguish ``n_buckets`` buckets, so bucket size does not grow with the corpus.
    """
    n_bands = radius + 1
    while (
        2 ** (64 * (n_bands - radius) / n_bands) < n_buckets
        and n_bands < 64
        and math.comb(n_bands + 1, radius) <= _MAX_LSH_KEYS
    ):
        n_bands += 1
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = [sum(key_bands) for key_bands in combinations(bands, n_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def split_oversized_buckets(
    bucketed: DataFrame, radius: int, slice_rows: int
) -> Iterator[DataFrame]:
    """Split buckets of ``node``, ``fingerprint``, ``bucket`` rows to about ``2 * slice_rows`` rows.

    Fingerprints within the radius that shared a bucket still share one. The bits that vary in an
    oversized bucket are assigned round-robin to ``radius + 1`` bands, and its rows are rebucketed
    once per band. This repeats as long as it at least halves the rows that tiling would produce;
    only buckets too dense to split fall back to tiling.
    """
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    bucket_size = F.col("count")

    def tiling_cost(size: Column) -> Column:
        return size.cast("double") * F.greatest(F.ceil(size / slice_rows) - 1, F.lit(1))

    while True:
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("count"), varying_bits
        )
        oversized = bucket_stats.filter(bucket_size > 2 * slice_rows).withColumn(
            "bands", _build_band_masks(radius + 1)
        )
        oversized = materialize(oversized.drop("varying"), "crowded")
        if oversized.isEmpty():
            yield bucketed
            return
        joined = lookup_join(
            bucketed, oversized, ["bucket"], ["node"], key_counts=oversized
        )
        yield joined.filter(bucket_size.isNull()).select(bucketed.columns)

        oversized_rows = materialize(joined.filter(bucket_size.isNotNull()), "crowds")
        sub_bucket = F.xxhash64(
            "bucket", "band", F.col("fingerprint").bitwiseAND(F.col("band"))
        )
        rebucketed = oversized_rows.withColumn("band", F.explode("bands")).withColumn(
            "part", sub_bucket
        )
        sub_bucket_sizes = rebucketed.groupBy("bucket", "count", "part").agg(
            F.count("*").alias("size")
        )
        costs = sub_bucket_sizes.groupBy("bucket", "count").agg(
            F.sum(tiling_cost(F.col("size"))).alias("cost")
        )
        dense_buckets = costs.filter(2 * F.col("cost") > tiling_cost(bucket_size))
        dense_buckets = materialize(dense_buckets.select("bucket"), "dense")

        dense_rows = lookup_join(
            oversized_rows,
            dense_buckets,
            ["bucket"],
            ["node"],
            "left_semi",
            key_counts=oversized,
        )
        yield _tile_buckets(dense_rows, slice_rows)
        rebucketed = lookup_join(
            rebucketed,
            dense_buckets,
            ["bucket"],
            ["node"],
            "left_anti",
            key_counts=oversized,
        )
        bucketed = rebucketed.select(
            "node", "fingerprint", F.col("part").alias("bucket")
        )


def _build_similarity_edges(
    nodes: DataFrame, radius: int, slice_rows: int
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as all pairs within ``radius``."""
    n_nodes = nodes.count()
    masks = build_lsh_key_masks(radius, 8 * n_nodes / slice_rows)
    mask = F.explode(F.array(*[F.lit(key_mask).cast("long") for key_mask in masks]))
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucketed = nodes.withColumn("mask", mask).select(
        "node", "fingerprint", bucket.alias("bucket")
    )

    # Batch many small buckets into each UDF call to keep the 64 bit lanes and the arrays full.
    n_calls = max(
        4 * get_shuffle_partitions(nodes.sparkSession),
        n_nodes * len(masks) // _ROWS_PER_CALL,
    )
    small_buckets = reduce(
        DataFrame.union, split_oversized_buckets(bucketed, radius, slice_rows)
    )
    batched = small_buckets.withColumn("call", F.pmod("bucket", F.lit(n_calls)))
    return batched.groupBy("call").applyInArrow(
        lambda table: _build_star_edges(table, radius), "a long, b long"
    )


def _build_band_masks(n_bands: int) -> Column:
    """Distribute the set bits of the ``varying`` column round-robin across ``n_bands`` masks."""
    all_bits = F.array(*[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_mask)


def _tile_buckets(rows: DataFrame, slice_rows: int) -> DataFrame:
    """Split each bucket of ``count`` rows into slices and emit one bucket per pair of slices."""
    n_slices = F.ceil(F.col("count") / slice_rows)
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    other_slices = F.array_remove(F.sequence(F.lit(0), n_slices - 1), slice_id)
    tile_id = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return rows.withColumn("other", F.explode(other_slices)).select(
        "node", "fingerprint", tile_id.alias("bucket")
    )


def _build_star_edges(table: pa.Table, radius: int) -> pa.Table:
    """Connect each node to the smallest node of its connected component within the bucket."""
    table = table.sort_by([("bucket", "ascending"), ("node", "ascending")])
    nodes = table["node"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    roots = nodes[
        cluster_by_hamming_distance(fingerprints, table["bucket"].to_numpy(), radius)
    ]
    return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_length = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(shingle_length))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )

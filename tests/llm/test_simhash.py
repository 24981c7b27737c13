"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from casecast.llm import queries
from casecast.llm.bitslice import cluster_by_hamming_distance
from casecast.llm.components import find_connected_components
from casecast.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    build_lsh_key_masks,
    cluster_fingerprints,
    split_oversized_buckets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def plain_simhash(text):
    words = words_of(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints, radius):
    roots = {node: node for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and roots[
            a
        ] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def generate_fingerprint_chains(n_fingerprints, radius):
    """Generate chains with steps within and beyond the Hamming radius, fixing every fifth bit."""
    rng, fingerprints = random.Random(radius), [0]
    free_bits = [bit for bit in range(64) if bit % 5]
    while len(fingerprints) < n_fingerprints:
        flipped_bits = rng.sample(
            free_bits, rng.choice([0, radius, radius, radius + 1, 25])
        )
        fingerprints.append(
            rng.choice(fingerprints[-3:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 17])
def test_bit_sliced_clustering_matches_popcount_reference(radius):
    fingerprints = generate_fingerprint_chains(400, radius)
    buckets = np.repeat(np.arange(5), [1, 63, 65, 200, 71])
    expected = {}
    for bucket in range(5):
        expected |= reference_components(
            {index: fingerprints[index] for index in np.flatnonzero(buckets == bucket)},
            radius,
        )
    assert cluster_by_hamming_distance(
        np.array(fingerprints, np.uint64), buckets, radius
    ).tolist() == list(expected.values())


@pytest.mark.parametrize(("n_buckets", "n_keys"), [(1, 5), (10**6, 15), (10**8, 35)])
def test_fingerprints_within_radius_share_lsh_key(n_buckets, n_keys):
    masks = build_lsh_key_masks(4, n_buckets)
    rng = random.Random(0)
    assert len(masks) == n_keys
    for _ in range(500):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a b c d e",
        "ÉÉ aa bb cc",
        generate_text(1, 40_000),
    ]
    rows = (
        make_documents(spark, texts)
        .select("doc_id", simhash_fingerprint())
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1] % 2**64 for row in rows] == list(map(plain_simhash, texts))


def test_clustering_handles_skewed_buckets_and_many_duplicates(spark, tight_limits):
    fingerprints = generate_fingerprint_chains(300, 4)
    fingerprints += [fingerprints[7]] * 150
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id long, fingerprint long"
    ).coalesce(2)
    actual = dict(
        cluster_fingerprints(fingerprints_df, slice_rows=20)
        .select("doc_id", "component_id")
        .collect()
    )
    assert actual == reference_components(dict(enumerate(fingerprints)), 4)


@pytest.mark.parametrize(("n_bits", "most_copies"), [(50, 5), (11, 16)])
def test_hot_bucket_is_split_if_sparse_and_tiled_if_dense(spark, n_bits, most_copies):
    rng = random.Random(n_bits)
    originals = [rng.getrandbits(n_bits) for _ in range(500)]
    near_duplicates = [
        original ^ sum(1 << bit for bit in rng.sample(range(n_bits), 4))
        for original in originals
    ]
    fingerprints = sorted({*originals, *near_duplicates})
    bucketed_df = spark.createDataFrame(
        [(fingerprint, fingerprint, 0) for fingerprint in fingerprints],
        "node long, fingerprint long, bucket long",
    ).coalesce(2)

    nodes_by_bucket = defaultdict(set)
    buckets_by_node = defaultdict(set)
    for split_df in split_oversized_buckets(bucketed_df, radius=4, slice_rows=60):
        for node, _, bucket in split_df.collect():
            nodes_by_bucket[bucket].add(node)
            buckets_by_node[node].add(bucket)
    assert max(map(len, nodes_by_bucket.values())) < 3 * 60
    assert max(map(len, buckets_by_node.values())) <= most_copies
    assert all(
        buckets_by_node[a] & buckets_by_node[b]
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 500), (600, 700)], "a long, b long"
    )
    assert dict(find_connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | {700: 600}


def test_deduplication_keeps_one_document_per_cluster(spark):
    base = generate_text("base", 3_000)
    texts = [
        base + " more",
        base,
        base.upper(),
        "other words",
        "other words",
        None,
        "",
        base,
        base,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [5, 6, 7, 8, 8, 9, 10, None, None])
    )
    rows = assert_columns_preserved(drop_near_duplicates(docs), docs)
    assert sorted((row.doc_id for row in rows), key=str) == [5, 8, 9, None, None]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: plain_simhash(row.text)
        for row in queries.read(spark, sample_dir).collect()
    }
    roots = reference_components(fingerprints, 4)
    rows = queries.near_duplicates(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]

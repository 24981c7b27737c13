"""Bit-sliced Hamming distance within a task, comparing 64 fingerprints per machine word.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, one
per lane, in blocks of 64 lanes. A block's 64 distance counters are also bit-sliced, with one word
per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LANES = 64

_ALL_ONES_MASK = np.uint64(2**64 - 1)
_PLANES_PER_STEP = 8
_BLOCKS_PER_BATCH = 2**15


def cluster_by_hamming_distance(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component.

    Two fingerprints are linked if they share a bucket and are within Hamming distance ``radius``.
    Equal ``buckets`` values must be contiguous. Pairs are merged as they are found, never stored.
    """
    roots = np.arange(len(fingerprints))
    planes = to_bit_planes(fingerprints)
    for queries, blocks, lane_masks in _iter_block_comparisons(buckets):
        queries, blocks, lane_masks = find_lanes_within_radius(
            planes, fingerprints, queries, blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        roots = _union_components(
            roots, queries[match_idx], blocks[match_idx] * LANES + lane_idx
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block, keeping those within ``radius``.

    Differing bits are counted with a carry-save adder tree, eight planes at a time. After each
    step, blocks whose lanes all exceed the radius are pruned.
    """
    counter_bits = np.zeros((max(3, radius.bit_length()), len(queries)), np.uint64)
    for start in range(0, 64, _PLANES_PER_STEP):
        shifts = np.arange(start, start + _PLANES_PER_STEP, dtype=np.uint64)[:, None]
        query_planes = (fingerprints[queries] >> shifts & np.uint64(1)) * _ALL_ONES_MASK
        carries = list(
            planes[start : start + _PLANES_PER_STEP].take(blocks, axis=1) ^ query_planes
        )
        for bit_idx in range(len(counter_bits)):
            counter_bits[bit_idx], carries = _carry_save_add(
                counter_bits[bit_idx], carries
            )
        lane_masks = lane_masks & ~(carries[0] | _exceeds_radius(counter_bits, radius))
        active = np.flatnonzero(lane_masks)
        queries = queries[active]
        blocks = blocks[active]
        lane_masks = lane_masks[active]
        counter_bits = counter_bits.take(active, axis=1)
    return queries, blocks, lane_masks


def _carry_save_add(
    counter_bit: np.ndarray, terms: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equal-weight words to a counter bit in pairs. The carries have twice the weight."""
    if len(terms) == 1:
        return counter_bit ^ terms[0], [counter_bit & terms[0]]
    carries = []
    for a, b in zip(terms[::2], terms[1::2]):
        partial_sum = a ^ b
        carries.append(a & b | counter_bit & partial_sum)
        counter_bit = counter_bit ^ partial_sum
    return counter_bit, carries


def _exceeds_radius(counter_bits: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of the lanes whose count exceeds ``radius``, comparing from the lowest bit."""
    exceeds = np.zeros_like(counter_bits[0])
    for bit_idx, counter_bit in enumerate(counter_bits):
        exceeds = (
            exceeds & counter_bit if radius >> bit_idx & 1 else exceeds | counter_bit
        )
    return exceeds


def _iter_block_comparisons(
    buckets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query, block, lane mask) batches covering the earlier entries in each query's bucket."""
    is_bucket_start = np.append(True, buckets[1:] != buckets[:-1])
    queries = np.flatnonzero(~is_bucket_start)
    bucket_starts = np.flatnonzero(is_bucket_start)[
        np.cumsum(is_bucket_start)[queries] - 1
    ]
    n_blocks = (queries - 1) // LANES - bucket_starts // LANES + 1
    offsets = np.append(0, np.cumsum(n_blocks))
    for batch_start in range(0, offsets[-1], _BLOCKS_PER_BATCH):
        pair_idx = np.arange(
            batch_start, min(batch_start + _BLOCKS_PER_BATCH, offsets[-1])
        )
        query_idx = np.searchsorted(offsets, pair_idx, side="right") - 1
        blocks = bucket_starts[query_idx] // LANES + pair_idx - offsets[query_idx]
        skip_low = (
            (bucket_starts[query_idx] - blocks * LANES).clip(min=0).astype(np.uint64)
        )
        skip_high = (
            ((blocks + 1) * LANES - queries[query_idx]).clip(min=0).astype(np.uint64)
        )
        yield queries[
            query_idx
        ], blocks, _ALL_ONES_MASK << skip_low & _ALL_ONES_MASK >> skip_high


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair (union-find), using the smallest index as the root."""
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)

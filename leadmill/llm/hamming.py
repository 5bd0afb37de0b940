"""Exact clustering of 64-bit fingerprints by Hamming distance, without materializing all matching pairs."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.graphs import connected_components
from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch
from leadmill.functions.evaluation import collection_literal
from leadmill.llm.arrays import (
    union_components,
    mix64,
    ranges,
    run_offsets,
    iter_slices_by_size,
    rebatch_by_key,
)

BUCKET_ROWS = 8192
LINKS_PER_TASK = 1_000_000

_LANES = 64
_ALL_LANES = ~np.uint64(0)
_BLOCKS_AT_ONCE = 1 << 14
_PLANES_PER_CHECK = 8


def close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs (i, j) with i < j < stops[i] and a Hamming distance of at most `radius`.

    Fingerprints are bit-sliced: each word of a bit plane holds one bit from a block of 64 fingerprints.
    A probe fingerprint is compared with a block plane by plane. The 64 distance counters are also bit-sliced,
    one word per counter bit, and accumulate two planes at a time through a carry-save adder. They are
    initialized to overflow when the distance exceeds the radius. A block is pruned as soon as all of its
    lanes have overflowed.
    """
    fingerprints = fingerprints.view(np.uint64)
    indices = np.arange(len(fingerprints))
    bits = np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )
    padded = np.pad(bits, ((0, -len(bits) % _LANES), (0, 0)))
    planes = np.ascontiguousarray(
        np.packbits(padded.T, axis=1, bitorder="little")
    ).view("<u8")
    # Fingerprints in the same bucket share a run of bits, so use a stride to avoid visiting adjacent planes in sequence.
    plane_order = [bit * 27 % 64 for bit in range(64)]
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius

    first_blocks = (indices + 1) // _LANES
    block_counts = np.where(
        indices + 1 < stops, (stops - 1) // _LANES - first_blocks + 1, 0
    )
    for batch in iter_slices_by_size(block_counts, _BLOCKS_AT_ONCE):
        probes, blocks = np.repeat(indices[batch], block_counts[batch]), ranges(
            first_blocks[batch], block_counts[batch]
        )
        skip_low = np.maximum(probes + 1 - blocks * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * _LANES - stops[probes], 0).astype(
            np.uint64
        )
        lane_mask = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        counter_bits = [
            np.full(len(probes), _ALL_LANES * np.uint64(initial_count >> i & 1))
            for i in range(counter_width)
        ]
        for start in range(0, 64, _PLANES_PER_CHECK):
            probe_values = fingerprints[probes]
            diffs = [
                planes[bit][blocks] ^ -(probe_values >> bit & 1)
                for bit in plane_order[start : start + _PLANES_PER_CHECK]
            ]
            for diff_a, diff_b in zip(diffs[::2], diffs[1::2]):
                partial_sum = diff_a ^ diff_b
                carry = (diff_a & diff_b) | (partial_sum & counter_bits[0])
                counter_bits[0] ^= partial_sum
                for i in range(1, counter_width):
                    counter_bits[i], carry = (
                        counter_bits[i] ^ carry,
                        counter_bits[i] & carry,
                    )
                lane_mask &= ~carry
            active = np.flatnonzero(lane_mask)
            probes, blocks, lane_mask, *counter_bits = (
                arr[active] for arr in (probes, blocks, lane_mask, *counter_bits)
            )
        hits, lanes = np.nonzero(
            lane_mask[:, None] >> np.arange(_LANES, dtype=np.uint64) & 1
        )
        yield probes[hits], blocks[hits] * _LANES + lanes


def find_hamming_clusters(
    fingerprints: DataFrame,
    radius: int,
    scratch: Scratch,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find clusters connected by Hamming distances of at most `radius`. Every pair within the radius shares a cluster.

    Expects distinct `fingerprint` values and returns a row per cluster and member: `neighbourhood` (a cluster id
    derived only from its members), `fingerprint`, and `hub` (a representative member). Rows may be duplicated.
    Clusters have at most `bucket_rows` members, and singletons are omitted.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must lie between 0 and 63 bits")

    def cluster_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket"):
            values = table["fingerprint"].to_numpy()
            offsets = run_offsets(table["bucket"].to_numpy())
            labels = np.arange(len(values))
            for left, right in close_pairs(
                values, np.repeat(offsets[1:], np.diff(offsets)), radius
            ):
                labels = union_components(labels, left, right)
            members = np.flatnonzero(np.bincount(labels)[labels] > 1)
            cluster_ids = np.zeros(len(values), np.int64)
            np.bitwise_xor.at(
                cluster_ids,
                labels[members],
                mix64(values[members].view(np.uint64)).view(np.int64),
            )
            columns = [
                cluster_ids[labels[members]],
                values[members],
                values[labels[members]],
            ]
            yield pa.record_batch(columns, ["neighbourhood", "fingerprint", "hub"])

    buckets_df = _pigeonhole_buckets(fingerprints, radius, scratch, bucket_rows)
    partitioned_df = buckets_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(
        cluster_buckets, "neighbourhood LONG, fingerprint LONG, hub LONG"
    )


def find_linked_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its component, given edges as two numeric columns.

    Each task first reduces a bounded partition of the edges to star graphs, so few distributed iterations are needed.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.column_stack([col.to_numpy() for col in batch.columns]).ravel()
            for batch in batches
        ]
        nodes, node_indices = np.unique(
            np.concatenate([np.zeros(0, np.int64), *endpoints]), return_inverse=True
        )
        roots = nodes[
            union_components(
                np.arange(len(nodes)), node_indices[::2], node_indices[1::2]
            )
        ]
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["high", "low"]
        )

    with Scratch() as scratch:
        links = scratch.materialize(links)
        coalesced_df = links.coalesce(math.ceil(links.count() / LINKS_PER_TASK) or 1)
        return connected_components(
            scratch.materialize(
                coalesced_df.mapInArrow(reduce_to_stars, "high LONG, low LONG")
            )
        )


def _pigeonhole_buckets(
    fingerprints: DataFrame, radius: int, scratch: Scratch, bucket_rows: int
) -> DataFrame:
    """Assign fingerprints to buckets so that every pair within the radius shares at least one bucket.

    When the bits are split into `radius` + 1 blocks, such a pair must match on at least one block, so each block's
    value is a bucket key. The same holds for the remaining free bits within a bucket. Oversized buckets are split
    this way until each has at most `bucket_rows` rows or too few free bits to be large.
    """
    bucket = F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed"))).alias(
        "bucket"
    )
    df, masks, final_dfs = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("fixed")),
        [0],
        [],
    )
    while masks:
        child_masks = collection_literal(
            {str(mask): _refine_masks(mask, radius) for mask in masks},
            "map<string, array<bigint>>",
        )
        df = df.select(
            "fingerprint",
            F.explode(child_masks[F.col("fixed").cast("string")]).alias("fixed"),
        )
        df = df.select("*", bucket)
        sizes_df = df.groupBy("bucket", "fixed").count()
        can_split = F.bit_count("fixed") < 63 - radius
        oversized_df = scratch.materialize(
            sizes_df.where((F.col("count") > bucket_rows) & can_split)
        )
        masks = oversized_df.agg(F.collect_set("fixed")).first()[0]
        final_dfs.append(
            skew_aware_join(df, oversized_df.select("bucket"), ["bucket"], "left_anti")
            if masks
            else df
        )
        if masks:
            df = scratch.materialize(
                skew_aware_join(
                    df, oversized_df.select("bucket"), ["bucket"], "left_semi"
                )
            )
    return reduce(
        DataFrame.union,
        (final_df.select("bucket", "fingerprint") for final_df in final_dfs),
    )


def _refine_masks(fixed_mask: int, radius: int) -> list[int]:
    """Return `radius` + 1 signed 64-bit masks, each extending `fixed_mask` with one block of its free bits."""
    free_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not fixed_mask >> bit & 1
    ]
    return [
        fixed_mask | sum(block.tolist())
        for block in np.array_split(free_bits, radius + 1)
    ]

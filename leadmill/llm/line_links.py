"""Verify the edit similarity of candidate lines in bounded-size tiles, shuffling each text once per tile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch, session_settings
from leadmill.llm.arrays import (
    changes,
    flatten_bytes,
    coalesce_batches,
    union_components,
    ranges,
    enable_allocator_reuse,
    run_offsets,
    iter_slices_by_size,
    rebatch_by_key,
)
from leadmill.llm.edits import PreparedTexts, max_allowed_edits
from leadmill.llm.line_join import within_radius
from leadmill.llm.line_prints import (
    COUNT_BYTES,
    SimilarityConfig,
    edit_distance_lower_bound,
)

# Approximate size limits for a slice of a cluster. A tile holds one or two slices.
SLICE_LINES = 512
SLICE_CHARS = 2 << 20

# In clusters with more slices than this, every line is first compared with a few probe lines.
UNPROBED_SLICES = 4
PROBES = 8

# Roles within a tile: a _MUTUAL line is compared with all later lines, an _ASKING line with all _ANSWERING lines.
_MUTUAL, _ASKING, _ANSWERING = range(3)

_TEXT_BYTES_AT_ONCE = 32 << 20
# Size partitions so that each task gets about as much text as it can compare in one batch.
_FULL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TEXT_BYTES_AT_ONCE * 3 // 4)
}
_PAIRS_AT_ONCE = 1 << 21
_SMALLEST_ROUND, _LARGEST_ROUND = 1 << 12, 1 << 18


def build_verified_links(
    candidates: DataFrame,
    line_features: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as the similar pairs among `candidates`.

    `candidates` is the output of `meetings`. `line_features` must have the `node`, `address`, `length`,
    `fingerprint`, `counts`, `periodic` and trimmed `line` of every candidate line.

    Probing resolves a cluster of near-duplicates in linear time, since the lines it connects need no further
    comparison with each other. Close pairs that fail verification cost one banded edit distance each, but add no rows.
    """

    def join_nodes(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, line_features.select("address", "node", "length"), ["address"], "inner"
        )

    def materialize_links(tiles: DataFrame) -> DataFrame:
        links = _verify_tiles(scratch.materialize(tiles), line_features, config)
        with session_settings(links.sparkSession, _FULL_TASKS):
            return scratch.materialize(links)

    clustered = candidates.where("crowded").select(
        F.col("one").alias("address"), F.col("other").alias("crowd")
    )
    members = scratch.materialize(join_nodes(clustered))
    endpoints = candidates.where("NOT crowded").select(
        F.xxhash64("one", "other").alias("tile"), F.explode(F.array("one", "other"))
    )
    pairs = join_nodes(endpoints.toDF("tile", "address")).select(
        "tile", F.col("tile").alias("crowd"), "node", F.lit(_MUTUAL)
    )

    large_clusters = scratch.materialize(
        members.groupBy("crowd")
        .count()
        .where(F.col("count") > UNPROBED_SLICES * SLICE_LINES)
    )
    if large_clusters.isEmpty():
        return materialize_links(
            _build_pair_tiles(members.withColumn("settled", F.lit(False))).union(pairs)
        ).drop("crowd")
    is_probe = F.pmod(F.xxhash64("address"), F.col("count")) < PROBES
    probe_links = materialize_links(
        _build_pair_tiles(
            skew_aware_join(members, large_clusters, ["crowd"], "inner").withColumn(
                "settled", ~is_probe
            )
        )
    )
    largest_components = (
        probe_links.groupBy("crowd", "root")
        .count()
        .groupBy("crowd")
        .agg(F.max_by("root", "count").alias("root"))
    )
    connected = skew_aware_join(
        probe_links,
        scratch.materialize(largest_components),
        ["crowd", "root"],
        "left_semi",
    ).select("crowd", "node")
    members = members.join(
        connected.distinct().withColumn("settled", F.lit(True)),
        ["crowd", "node"],
        "left",
    )
    remaining_links = materialize_links(
        _build_pair_tiles(scratch.materialize(members.fillna(False))).union(pairs)
    )
    return probe_links.union(remaining_links).drop("crowd")


def _build_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover all pairs within each cluster (`crowd`), except pairs of two `settled` members."""
    is_settled = F.col("settled")
    slice_fraction = F.greatest(F.col("length") / SLICE_CHARS, F.lit(1 / SLICE_LINES))
    slice_counts = members.groupBy("crowd").agg(
        *(
            F.ceil(F.sum(slice_fraction * condition.cast("int"))).alias(name)
            for name, condition in (("open", ~is_settled), ("shut", is_settled))
        )
    )
    unsettled_slices = F.col("open")
    settled_slices = F.col("shut")
    node_hash = F.xxhash64("node")
    own_slice = F.when(
        is_settled, unsettled_slices + F.pmod(node_hash, settled_slices)
    ).otherwise(F.pmod(node_hash, unsettled_slices))
    target_slices = F.sequence(
        F.lit(0),
        F.when(is_settled, unsettled_slices).otherwise(
            unsettled_slices + settled_slices
        )
        - 1,
    )
    exploded = skew_aware_join(
        members, slice_counts.where(unsettled_slices > 0), ["crowd"], "inner"
    ).withColumn("with", F.explode(target_slices))
    other_slice = F.col("with")
    role = (
        F.when(own_slice == other_slice, _MUTUAL)
        .when(own_slice < other_slice, _ASKING)
        .otherwise(_ANSWERING)
    )
    tile_id = F.xxhash64(
        "crowd", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
    )
    return exploded.select(tile_id.alias("tile"), "crowd", "node", role.alias("role"))


def _verify_tiles(
    tiles: DataFrame, line_features: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each line to the first line of its connected component within each tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_allocator_reuse()
        # Larger batches lower the comparison cost per pair.
        for table in rebatch_by_key(
            coalesce_batches(batches, _TEXT_BYTES_AT_ONCE), "tile"
        ):
            bounds = run_offsets(table["tile"].to_numpy())
            text_bytes = np.diff(flatten_bytes(table["line"])[1][bounds])
            tile_costs = np.maximum(
                text_bytes,
                np.diff(bounds) ** 2 * (_TEXT_BYTES_AT_ONCE // _PAIRS_AT_ONCE) // 4,
            )
            for chunk in iter_slices_by_size(tile_costs, _TEXT_BYTES_AT_ONCE):
                tile_batch = table[bounds[chunk.start] : bounds[chunk.stop]]
                nodes = tile_batch["node"].to_numpy()
                labels = _find_tile_components(tile_batch, config)
                is_non_root = nodes[labels] != nodes
                columns = [
                    tile_batch["crowd"].to_numpy()[is_non_root],
                    nodes[is_non_root],
                    nodes[labels][is_non_root],
                ]
                yield pa.record_batch(columns, ["crowd", "node", "root"])

    enriched = skew_aware_join(
        tiles,
        line_features.select("node", "fingerprint", "counts", "periodic", "line"),
        ["node"],
        "inner",
    )
    partitioned = enriched.repartition("tile").sortWithinPartitions(
        "tile", "role", "node"
    )
    return partitioned.mapInArrow(verify_partition, "crowd LONG, node LONG, root LONG")


def _find_tile_components(tiles: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Label each row with the first row index in its connected component, skipping pairs that are already connected."""
    texts = PreparedTexts(tiles["line"].to_numpy().tolist())
    left, right = _find_close_pairs(tiles, texts.lengths, config)
    labels = np.arange(len(tiles))
    batch_size = max(len(tiles), _SMALLEST_ROUND)
    # In random order, a few pairs per line find nearly all connections. Grow the batch only when a round prunes few pairs.
    pending = np.random.default_rng(0).permutation(len(left))
    while len(pending):
        batch_left = left[pending[:batch_size]]
        batch_right = right[pending[:batch_size]]
        pending = pending[batch_size:]
        is_similar = texts.are_similar(batch_left, batch_right, config.min_similarity)
        labels = union_components(
            labels, batch_left[is_similar], batch_right[is_similar]
        )
        is_connected = labels[left[pending]] == labels[right[pending]]
        pending = pending[~is_connected]
        batch_size = (
            batch_size
            if is_connected.sum() > batch_size
            else min(4 * batch_size, _LARGEST_ROUND)
        )
    return labels


def _find_close_pairs(
    tiles: pa.Table, lengths: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    def get_run_stops(is_run_start: np.ndarray) -> np.ndarray:
        return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
            np.cumsum(is_run_start)
        ]

    fingerprints = np.ascontiguousarray(
        flatten_bytes(tiles["fingerprint"])[0].view("u8").reshape(len(tiles), -1).T
    )
    char_counts = flatten_bytes(tiles["counts"])[0].reshape(-1, COUNT_BYTES)
    roles = tiles["role"].to_numpy()
    periodic = tiles["periodic"].to_numpy()
    indices = np.arange(len(tiles))
    is_tile_start = changes(tiles["tile"].to_numpy())
    max_edits = max_allowed_edits(lengths, config.min_similarity)
    starts = np.where(
        roles == _MUTUAL, indices + 1, get_run_stops(is_tile_start | changes(roles))
    )
    counts = get_run_stops(is_tile_start) - starts
    pairs = []
    for chunk in iter_slices_by_size(counts, 8 * _SMALLEST_ROUND):
        left = np.repeat(indices[chunk], counts[chunk])
        right = ranges(starts[chunk], counts[chunk])
        within_budget = np.flatnonzero(
            np.abs(lengths[left] - lengths[right])
            <= np.maximum(max_edits[left], max_edits[right])
        )
        left = left[within_budget]
        right = right[within_budget]
        is_close = (
            within_radius(fingerprints, left, right, config.radius())
            | periodic[left]
            | periodic[right]
        )
        close_pairs = np.stack([left[is_close], right[is_close]]).astype(np.int32)
        lower_bound = edit_distance_lower_bound(
            *char_counts.take(close_pairs, axis=0), np.subtract(*lengths[close_pairs])
        )
        pairs.append(close_pairs[:, lower_bound <= max_edits[close_pairs].max(axis=0)])
    return np.concatenate(pairs, axis=1)

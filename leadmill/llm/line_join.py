"""Self-join lines on pigeonhole blocks to find candidate pairs whose fingerprints are within the Hamming radius.

Fingerprint blocks match nearly identical lines. However, editing a fifth of a line flips over a quarter of its
bits, and blocks narrow enough to tolerate that would make all lines collide. Text blocks (shingles) are therefore
used as join keys too, since the edits cannot touch all of them either. Short lines often share one by chance, and
then also have similar fingerprints. A character count filter prunes most such pairs before they are emitted as rows.

Blocks are small and numerous, so they are shuffled as packed records, with one binary value per batch and shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.scratch import Scratch
from leadmill.functions.text import any_of
from leadmill.llm import line_prints
from leadmill.llm.arrays import (
    to_binary_array,
    changes,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    ranges,
    enable_allocator_reuse,
    run_offsets,
    iter_slices_by_size,
)
from leadmill.llm.line_prints import (
    COUNT_BYTES,
    FINGERPRINT_BITS,
    FINGERPRINT_BLOCKS,
    SimilarityConfig,
    ShingleSpec,
)

# A line with more neighbors than this in one bucket belongs to a cluster, whose pairs are never enumerated.
LISTED_PARTNERS = 8
# A cluster's texts are replicated once per this many members. Listing pairs is cheaper until a line has
# as many neighbors as there would be replicas.
LINES_PER_LISTED_PARTNER = 512

# A block with more lines than this is a hot key. Similar lines are spread over all shards and form one cluster.
# Lines that only share a common phrase are split into slices, with one bucket for each pair of slices.
HOT_LINES = 1 << 15
MAX_HOT_BLOCKS = 100_000

# Blocks are shuffled in waves, each of which frees its disk space before the next starts.
RECORDS_PER_WAVE = 4_000_000
CHARS_PER_WAVE_RECORD = 46
RECORDS_PER_SHARD = 1 << 17
# Starting a Python task costs as much as processing a shard, so each task handles several shards.
SHARDS_PER_TASK = 16

_SAMPLED_PER_HOT_BLOCK = 32
_SAMPLED_BITS = 32
# Records are packed in cache-sized chunks, unless that would leave too few records in each shard's binary value.
_RECORDS_PER_VALUE = 512
_FEWEST_PACKED = 1 << 16
_MOST_PACKED = 1 << 19
_BATCH_BYTES = 1 << 20
_AT_ONCE = 1 << 15

# A strip of this many adjacent records in a bucket is compared as one matrix if it exceeds the pair threshold.
_STRIP_RECORDS, _STRIP_PAIRS = 32, 1024

# `before` and `after` count the characters on either side of the block's start, scaled to fit in float16.
# The sign bits are flags: a negative `after` marks a periodic line, and a negative `before` marks a hot block.
_LEAN_RECORD = np.dtype(
    [
        ("key", "u4"),
        ("before", "f2"),
        ("after", "f2"),
        ("line", "i8"),
        ("fingerprint", "u8", FINGERPRINT_BITS // 64),
    ]
)
_RECORD = np.dtype([*_LEAN_RECORD.descr, ("counts", "u1", COUNT_BYTES)])
_PLACE_UNIT = np.float32(2**-15)
_PLACE_ERROR = 0.003

_WHOLE_LINES = ShingleSpec(0, math.inf, 0, 1.0)


class _HashRange(NamedTuple):
    """A hash range over the blocks of one spec. `kind.chars` is 0 for fingerprint blocks."""

    kind: ShingleSpec
    low: float
    high: float


class _ShuffleWave(NamedTuple):
    """Hash ranges (`shares`) shuffled together, with their estimated count (`records`) and record dtype (`layout`)."""

    shares: list[_HashRange]
    records: float
    layout: np.dtype


class _HotBlocks(NamedTuple):
    """Sorted hot block hashes: `alike` for similar lines, and `common` for common phrases, with counts of `slices`."""

    alike: np.ndarray = np.zeros(0, np.uint64)
    common: np.ndarray = np.zeros(0, np.uint64)
    slices: np.ndarray = np.zeros(0, np.int64)


def meetings(lines: DataFrame, config: SimilarityConfig, scratch: Scratch) -> DataFrame:
    """Return distinct candidates: lines that share a block at a similar offset and have close fingerprints.

    Lines are identified by `address`. Each row is a candidate pair (`one`, `other`), unless `crowded` is true.
    In that case `one` is a member of the cluster with ID `other`, and any two members may be a candidate pair.
    This keeps the output linear in the number of lines. `lines` must have `address`, `length`, `fingerprint`,
    `counts`, `periodic` and the normalized `line`, and may contain duplicate rows.
    """
    specs = [_WHOLE_LINES, *config.passages()]
    num_lines, num_chars, *block_counts = lines.agg(
        F.count("*"), F.sum("length"), *map(_expected_block_count, specs)
    ).first()
    wave_bytes = (
        max(RECORDS_PER_WAVE, (num_chars or 0) / CHARS_PER_WAVE_RECORD)
        * _RECORD.itemsize
    )
    waves = _plan_waves(specs, block_counts, wave_bytes, config)
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    coalesced = lines.coalesce(
        _choose_num_tasks(max(wave.records for wave in waves), num_cores)
    )
    hot = (
        _detect_hot_blocks(coalesced, specs, config)
        if num_lines > HOT_LINES
        else _HotBlocks()
    )
    # Any wave may contain the common-phrase blocks, whose records are replicated when they are sliced.
    num_replicas = HOT_LINES * int((hot.slices * (hot.slices - 2)).sum())
    with Scratch() as wave_scratch:
        wave_candidates = [
            wave_scratch.materialize(
                _find_wave_candidates(
                    lines,
                    wave,
                    _choose_num_tasks(wave.records + num_replicas, num_cores),
                    hot,
                    config,
                )
            )
            for wave in waves
        ]
        return scratch.materialize(reduce(DataFrame.union, wave_candidates).distinct())


def within_radius(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a mask of the pairs within Hamming distance `radius`. `fingerprints` has shape (words, lines)."""
    return (
        sum(
            np.bitwise_count(word.take(left) ^ word.take(right))
            for word in fingerprints
        )
        <= radius
    )


def _is_in_length_range(kind: ShingleSpec) -> Column:
    return F.col("length").between(kind.shortest, min(kind.longest, 2**31 - 1))


def _expected_block_count(kind: ShingleSpec) -> Column:
    blocks_per_line = (
        F.col("length") * kind.share if kind.chars else F.lit(FINGERPRINT_BLOCKS)
    )
    return F.zeroifnull(F.sum(F.when(_is_in_length_range(kind), blocks_per_line)))


def _choose_record_dtype(
    hash_ranges: list[_HashRange], config: SimilarityConfig
) -> np.dtype:
    """Omit character counts for long lines, since they rarely prune pairs allowed one edit per character class."""
    allowed_edits = min((spec.shortest for spec, _, _ in hash_ranges), default=0) * (
        1 - config.min_similarity
    )
    return _RECORD if allowed_edits < 2 * COUNT_BYTES else _LEAN_RECORD


def _plan_waves(
    specs: list[ShingleSpec],
    block_counts: list[float],
    wave_bytes: float,
    config: SimilarityConfig,
) -> list[_ShuffleWave]:
    """Split each spec into the fewest hash ranges that each fit a wave, since every range rereads and rehashes its lines.

    Small ranges share a wave. If the fingerprint blocks had to be split, their ranges stay separate and read no text.
    """
    waves = [_ShuffleWave([], 0, _RECORD)]
    for spec, count in zip(specs, block_counts):
        num_splits = math.ceil(
            count
            * _choose_record_dtype([_HashRange(spec, 0, spec.share)], config).itemsize
            / wave_bytes
        )
        for i in range(num_splits):
            hash_range = _HashRange(
                spec, spec.share * (i / num_splits), spec.share * ((i + 1) / num_splits)
            )
            hash_ranges = [*waves[-1].shares, hash_range]
            num_records = waves[-1].records + count / num_splits
            merged = _ShuffleWave(
                hash_ranges, num_records, _choose_record_dtype(hash_ranges, config)
            )
            can_merge = hash_ranges[0].kind.chars or not waves[1:]
            if (
                len(hash_ranges) == 1
                or can_merge
                and num_records * merged.layout.itemsize <= wave_bytes
            ):
                waves[-1] = merged
            else:
                waves.append(
                    _ShuffleWave(
                        [hash_range],
                        count / num_splits,
                        _choose_record_dtype([hash_range], config),
                    )
                )
    return waves


def _choose_num_tasks(records: float, num_cores: int) -> int:
    """Return the fewest tasks that can hold the records, but at least one per core if there are enough shards."""
    num_shards = math.ceil(records / RECORDS_PER_SHARD) or 1
    return max(math.ceil(num_shards / SHARDS_PER_TASK), min(num_shards, num_cores))


def _find_wave_candidates(
    lines: DataFrame,
    wave: _ShuffleWave,
    tasks: int,
    hot: _HotBlocks,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the candidates (see `meetings`) for the blocks of one wave, without deduplication."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_allocator_reuse()
        buffers_by_shard = defaultdict(list)
        for batch in batches:
            data, offsets = flatten_bytes(batch["records"])
            for shard, start, stop in zip(
                batch["shard"].to_numpy().tolist(),
                offsets.tolist(),
                offsets[1:].tolist(),
            ):
                buffers_by_shard[shard].append(data[start:stop])
        for buffers in buffers_by_shard.values():
            yield _find_shard_candidates(
                np.concatenate(buffers).view(wave.layout), hot.alike, config
            )

    sharded = _dealt(lines.coalesce(tasks), wave, hot, tasks * SHARDS_PER_TASK)
    return sharded.repartitionById(tasks, "shard").mapInArrow(
        find_candidates, "one LONG, other LONG, crowded BOOLEAN"
    )


def _generate_blocks(
    batches: Iterable[pa.RecordBatch],
    hash_ranges: list[_HashRange],
    record_dtype: np.dtype,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (block hashes, records) for the lines, leaving the record keys unset."""
    for batch in batches:
        lengths = batch["length"].to_numpy()
        addresses = batch["address"].to_numpy()
        signed_scales = np.where(
            batch["periodic"].to_numpy(False), -_PLACE_UNIT, _PLACE_UNIT
        )
        fingerprints = flatten_bytes(batch["fingerprint"])[0].reshape(
            -1, FINGERPRINT_BITS // 8
        )
        templates = np.zeros(len(batch), record_dtype)
        templates["line"], templates["fingerprint"] = addresses, fingerprints.view("u8")
        if "counts" in record_dtype.names:
            templates["counts"] = flatten_bytes(batch["counts"])[0].reshape(
                -1, COUNT_BYTES
            )
        # Group ASCII-only lines together, since their bytes can be used directly as symbols.
        order = np.argsort(
            np.diff(flatten_bytes(batch["line"])[1]) > lengths + 2, kind="stable"
        )
        for spec, low, high in hash_ranges:
            eligible_rows = order[
                ((lengths >= spec.shortest) & (lengths <= spec.longest))[order]
            ]
            for chunk in iter_slices_by_size(
                lengths[eligible_rows] if spec.chars else np.ones_like(eligible_rows),
                4 * _AT_ONCE,
            ):
                rows = eligible_rows[chunk]
                if spec.chars:
                    symbols = line_prints.symbols(batch["line"].take(rows))
                    hashes, line_indices, starts = line_prints.hash_shingle_blocks(
                        *symbols, spec.chars, low, high
                    )
                else:
                    hashes = line_prints.hash_fingerprint_blocks(
                        fingerprints[rows]
                    ).ravel()
                    selected = line_prints.indices_in_hash_range(hashes, low, high)
                    hashes = hashes[selected]
                    line_indices = selected // FINGERPRINT_BLOCKS
                    starts = np.zeros(len(selected))
                rows = rows[line_indices]
                starts = starts.astype(np.float32)
                records = _take_records(templates, rows)
                records["before"] = starts * _PLACE_UNIT
                records["after"] = (
                    lengths[rows].astype(np.float32) + 2 - starts
                ) * signed_scales[rows]
                yield mix64(hashes + np.uint64(spec.shortest)), records


def _take_records(records: np.ndarray, places: np.ndarray) -> np.ndarray:
    return records.view((np.void, records.itemsize)).take(places).view(records.dtype)


def _detect_hot_blocks(
    lines: DataFrame, specs: list[ShingleSpec], config: SimilarityConfig
) -> _HotBlocks:
    """Estimate the most frequent blocks from a sample. This affects only how work is distributed, not the results.

    A block is classified as `alike` if the mean pairwise Hamming distance of its lines is within the radius.
    """
    hash_ranges = [_HashRange(spec, 0, spec.share) for spec in specs]

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, records in _generate_blocks(batches, hash_ranges, _LEAN_RECORD):
            bits = records["fingerprint"][:, 0].astype(np.int64)
            yield pa.record_batch(
                [hashes.view(np.int64), records["line"], bits],
                ["block", "line", "bits"],
            )

    sample_interval = max(HOT_LINES // _SAMPLED_PER_HOT_BLOCK, 1)
    sample = lines.where(F.col("address") % sample_interval == 0).mapInArrow(
        explode_blocks, "block LONG, line LONG, bits LONG"
    )
    bit_frequencies = F.array(
        *(F.avg(F.getbit("bits", F.lit(bit))) for bit in range(_SAMPLED_BITS))
    )
    mean_distance = F.aggregate(
        bit_frequencies, F.lit(0.0), lambda acc, p: acc + 2 * p * (1 - p)
    )
    is_similar = mean_distance <= _SAMPLED_BITS * config.radius() / FINGERPRINT_BITS
    block_stats = (
        sample.distinct()
        .groupBy("block")
        .agg(
            (F.count("*") * sample_interval).alias("lines"),
            is_similar.alias("is_alike"),
        )
    )
    hot_rows = (
        block_stats.where(F.col("lines") > HOT_LINES)
        .orderBy(F.desc("lines"), "block")
        .take(MAX_HOT_BLOCKS)
    )
    hot_stats = np.array(hot_rows, np.int64).reshape(-1, 3)
    blocks, sizes, similar_flags = hot_stats[
        np.argsort(hot_stats[:, 0].astype(np.uint64))
    ].T
    blocks = blocks.astype(np.uint64)
    is_common = similar_flags == 0
    return _HotBlocks(
        blocks[~is_common], blocks[is_common], -(-sizes[is_common] // HOT_LINES)
    )


def _among(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the `hashes` found in `sorted_hashes`. A low-bit prefilter avoids most binary searches."""
    if not len(sorted_hashes):
        return np.zeros(0, np.int64)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[sorted_hashes.astype(np.uint16)] = True
    indices = np.flatnonzero(prefilter.take(hashes.astype(np.uint16)))
    return indices[
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes[indices]), mode="clip")
        == hashes[indices]
    ]


def _split_common_blocks(
    hashes: np.ndarray, records: np.ndarray, hot: _HotBlocks
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Salt each common-phrase block into one key per pair of slices, so any two of its lines still share a key."""
    common_indices = _among(hashes, hot.common)
    if not len(common_indices):
        yield hashes, records
        return
    regular_indices = np.delete(np.arange(len(hashes)), common_indices)
    yield hashes[regular_indices], _take_records(records, regular_indices)
    num_copies = hot.slices[np.searchsorted(hot.common, hashes[common_indices])] - 1
    for chunk in iter_slices_by_size(num_copies, _AT_ONCE):
        copy_indices, num_slices = (
            np.repeat(values, num_copies[chunk])
            for values in (common_indices[chunk], num_copies[chunk] + 1)
        )
        own_slice = records["line"][copy_indices] % num_slices
        other_slice = (
            own_slice + ranges(np.ones_like(num_copies[chunk]), num_copies[chunk])
        ) % num_slices
        salt = np.minimum(own_slice, other_slice) * num_slices + np.maximum(
            own_slice, other_slice
        )
        yield mix64(hashes[copy_indices] + salt.view(np.uint64)), _take_records(
            records, copy_indices
        )


def _dealt(
    lines: DataFrame, wave: _ShuffleWave, hot: _HotBlocks, shards: int
) -> DataFrame:
    """Return the packed block `records` by `shard`. Hot blocks of similar lines are keyed by their index in `hot.alike`."""
    hash_ranges, _, record_dtype = wave
    flush_threshold = min(
        max(shards * _RECORDS_PER_VALUE, _FEWEST_PACKED), _MOST_PACKED
    )

    def pack_records(
        chunks: list[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate([hashes for hashes, _ in chunks])
        records = np.concatenate(
            [records.view(np.uint8) for _, records in chunks]
        ).view(record_dtype)
        records["key"] = hashes
        hot_indices = _among(hashes, hot.alike)
        records["key"][hot_indices], records["before"][hot_indices] = (
            np.searchsorted(hot.alike, hashes[hot_indices]),
            -1,
        )
        hashes[hot_indices] = records["line"][hot_indices].view(np.uint64)
        shard_ids = ((hashes >> 32) * np.uint64(shards) >> 32).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        bounds = run_offsets(shard_ids[order])
        columns = [
            shard_ids[order[bounds[:-1]]].astype(np.int32),
            to_binary_array(_take_records(records, order), bounds),
        ]
        batch = pa.record_batch(columns, ["shard", "records"])
        return (
            batch[chunk]
            for chunk in iter_slices_by_size(
                np.diff(bounds) * record_dtype.itemsize, _BATCH_BYTES
            )
        )

    def shard_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_allocator_reuse()
        chunks, num_buffered = [], 0
        for chunk in (
            chunk
            for blocks in _generate_blocks(batches, hash_ranges, record_dtype)
            for chunk in _split_common_blocks(*blocks, hot)
        ):
            chunks.append(chunk)
            if (num_buffered := num_buffered + len(chunk[0])) >= flush_threshold:
                yield from pack_records(chunks)
                chunks, num_buffered = [], 0
        if num_buffered:
            yield from pack_records(chunks)

    needs_text = any_of(
        _is_in_length_range(spec) for spec, _, _ in hash_ranges if spec.chars
    )
    eligible_lines = lines.where(
        any_of(_is_in_length_range(spec) for spec, _, _ in hash_ranges)
    )
    eligible_lines = eligible_lines.withColumn(
        "line", F.when(needs_text, F.col("line"))
    )
    projected = (
        eligible_lines
        if "counts" in record_dtype.names
        else eligible_lines.drop("counts")
    )
    return projected.mapInArrow(shard_blocks, "shard INT, records BINARY")


def _find_shard_candidates(
    records: np.ndarray, hot: np.ndarray, config: SimilarityConfig
) -> pa.RecordBatch:
    """Return the candidates in one shard. A cluster's ID is its lowest line address, which most of its buckets share."""
    is_hot = np.signbit(records["before"])
    hot_records = _take_records(records, np.flatnonzero(is_hot))
    records = _drop_singleton_buckets(records, np.flatnonzero(~is_hot))
    left, right, members = _find_pairs_and_clusters(records, config)
    addresses = records["line"]
    bounds = run_offsets(records["key"][members])
    left_ids = [
        np.minimum(addresses[left], addresses[right]),
        addresses[members],
        hot_records["line"],
    ]
    right_ids = [
        np.maximum(addresses[left], addresses[right]),
        np.repeat(addresses[members[bounds[:-1]]], np.diff(bounds)),
        hot.view(np.int64)[hot_records["key"]],
    ]
    is_clustered = np.arange(sum(map(len, left_ids))) >= len(left)
    return pa.record_batch(
        {
            "one": np.concatenate(left_ids),
            "other": np.concatenate(right_ids),
            "crowded": is_clustered,
        }
    )


def _find_pairs_and_clusters(
    records: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right indices of close pairs and the indices of cluster members. `records` must be sorted by key.

    Lines that share a common phrase can have many neighbors by chance, but few among each other. Each cluster is
    therefore reprocessed on its own while that at least halves its bucket, and members that drop out are emitted as pairs.
    """
    indices = np.arange(len(records))
    left_parts = []
    right_parts = []
    members = []
    while len(indices) or not members:
        left, right, is_clustered = _SortedBuckets(records, config).close_pairs()
        bounds = run_offsets(records["key"])
        bucket_sizes = np.diff(bounds)
        is_halved = np.repeat(
            2 * np.diff(counts_to_offsets(is_clustered)[bounds]) <= bucket_sizes,
            bucket_sizes,
        )
        left_parts.append(indices[left])
        right_parts.append(indices[right])
        members.append(indices[is_clustered & ~is_halved])
        remaining = np.flatnonzero(is_clustered & is_halved)
        indices = indices[remaining]
        records = _take_records(records, remaining)
    return (
        np.concatenate(left_parts),
        np.concatenate(right_parts),
        np.concatenate(members),
    )


def _drop_singleton_buckets(records: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the records at indices `places` with a non-unique key, sorted and deduplicated by (key, line), keeping the first."""
    sorted_keys = np.sort(
        records["key"][places].astype(np.uint64) << 32 | places.view(np.uint64)
    )
    is_bucket_start = changes(sorted_keys >> 32)
    colliding = _take_records(
        records,
        sorted_keys[~(is_bucket_start & np.append(is_bucket_start[1:], True))].astype(
            np.uint32
        ),
    )
    order = np.argsort(
        colliding["key"].astype(np.uint64) << 32
        | colliding["line"].view(np.uint64) >> 32,
        kind="stable",
    )
    return _take_records(
        colliding,
        order[changes(colliding["key"][order]) | changes(colliding["line"][order])],
    )


class _SortedBuckets:
    """Finds close pairs within each bucket of records that are sorted by key."""

    def __init__(self, records: np.ndarray, config: SimilarityConfig):
        bounds = run_offsets(records["key"])
        self.stops, self._sizes = (
            np.repeat(values, np.diff(bounds))
            for values in (bounds[1:], np.diff(bounds))
        )
        self._before, after = (
            records[name].astype(np.float32) / _PLACE_UNIT
            for name in ("before", "after")
        )
        self._after = np.abs(after)
        self._periodic = after < 0
        self._lengths = self._before + self._after
        self._counts = (
            np.ascontiguousarray(records["counts"])
            if "counts" in records.dtype.names
            else None
        )
        self._edit_share = 1 - config.min_similarity + _PLACE_ERROR
        self._edits = self._lengths * np.float32(self._edit_share)
        self._prints = np.ascontiguousarray(records["fingerprint"].T)
        self._radius = config.radius()

    def close_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the close pairs with at least one record outside a cluster, and a mask of the cluster members.

        A short lookahead identifies most members of a large cluster. They are sorted last in their bucket and
        start no further comparisons, so any number of near-duplicates is handled in linear time.

        Editing a fraction of a line shifts a block by at most that fraction of the line's length. The remaining
        records are therefore sorted by relative block offset and compared only within a window of that size.
        """
        indices = np.arange(len(self.stops))
        degrees = np.zeros(len(self.stops), np.int64)
        num_following = self.stops - indices - 1
        lookahead = 4 * LISTED_PARTNERS
        for pair in self._close(
            indices,
            indices + 1,
            np.where(
                self._sizes > 4 * lookahead, np.minimum(num_following, lookahead), 0
            ),
        ):
            np.add.at(degrees, pair.ravel(), 1)
        max_degree = np.maximum(
            self._sizes // LINES_PER_LISTED_PARTNER, LISTED_PARTNERS
        )
        degrees = np.where(degrees > LISTED_PARTNERS, max_degree + 1, 0)
        # Composite sort key: a bucket's unclustered records span one unit, and its cluster members are offset by four.
        sort_keys = 8.0 * self.stops + 4 * (degrees > 0) + self._before / self._lengths
        order = np.argsort(sort_keys)
        max_shift = min(self._edit_share, 1) + _PLACE_ERROR
        sort_keys = sort_keys[order]
        is_unclustered = degrees[order] == 0
        windows = [(indices + 1, np.searchsorted(sort_keys, sort_keys + max_shift))]
        if not is_unclustered.all():
            windows.append(
                np.searchsorted(
                    sort_keys, [sort_keys + 4 - max_shift, sort_keys + 4 + max_shift]
                )
            )
        pairs = [np.zeros((2, 0), np.int64)]
        for starts, stops in windows:
            for pair in self._close(order, starts, (stops - starts) * is_unclustered):
                np.add.at(degrees, pair.ravel(), 1)
                pairs.append(pair[:, (degrees[pair] <= max_degree[pair]).any(axis=0)])
        pair = np.concatenate(pairs, axis=1)
        is_clustered = degrees > max_degree
        return *pair[:, ~is_clustered[pair].all(axis=0)], is_clustered

    def _close(
        self, order: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield close pairs, comparing each record `order[i]` with the `counts[i]` records from `order[starts[i]]` on.

        If the shared block is part of an alignment, the edit budget must cover the length differences on both sides of it.
        """
        before = self._before[order]
        after = self._after[order]
        max_edits = self._edits[order]
        for left, right in _iter_near_pairs(
            self._prints.take(order, axis=1),
            self._periodic[order],
            starts,
            counts,
            self._radius,
        ):
            required_edits = np.abs(before.take(left) - before.take(right)) + np.abs(
                after.take(left) - after.take(right)
            )
            within_budget = np.flatnonzero(
                required_edits
                <= np.maximum(max_edits.take(left), max_edits.take(right))
            )
            pairs = np.stack([order[left[within_budget]], order[right[within_budget]]])
            if self._counts is not None:
                lower_bound = line_prints.edit_distance_lower_bound(
                    *self._counts.take(pairs, axis=0),
                    np.subtract(*self._lengths[pairs]),
                )
                pairs = pairs[:, lower_bound <= self._edits[pairs].max(axis=0)]
            yield pairs


def _iter_near_pairs(
    fingerprints: np.ndarray,
    periodic: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    radius: int,
) -> Iterator[np.ndarray]:
    """Yield the index pairs that are within the Hamming radius or include a periodic line.

    Index `i` is compared with the `counts[i]` indices from `starts[i]` on. Adjacent records in a large bucket have
    nearly the same window, so a strip of them is compared as one matrix, which is much cheaper than enumerating pairs.
    """
    indices = np.flatnonzero(counts)
    stops = starts + counts
    is_pairwise = np.ones(len(indices), bool)
    is_strip_start = changes(indices // _STRIP_RECORDS)
    is_strip_start[1:] |= starts[indices[1:]] >= stops[indices[:-1]]
    bounds = np.append(np.flatnonzero(is_strip_start), len(indices))
    buffer = []
    num_buffered = 0
    for i in np.flatnonzero(
        np.add.reduceat(counts[indices], bounds[:-1]) > _STRIP_PAIRS
    ):
        chunk = slice(bounds[i], bounds[i + 1])
        strip, is_pairwise[chunk] = indices[chunk], False
        window = slice(starts[strip[0]], stops[strip[-1]])
        close = (
            sum(
                np.bitwise_count(word[strip, None] ^ word[window])
                for word in fingerprints
            )
            <= radius
        )
        close |= periodic[window]
        close[periodic[strip]] = True
        rows, columns = np.divmod(np.flatnonzero(close), close.shape[1])
        left, right = pair = np.stack([strip[rows], columns + window.start])
        buffer.append(pair[:, (starts[left] <= right) & (right < stops[left])])
        if (num_buffered := num_buffered + len(left)) >= _AT_ONCE:
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer, axis=1)
    indices = indices[is_pairwise]
    for chunk in iter_slices_by_size(counts[indices], _AT_ONCE):
        chunk_indices = indices[chunk]
        left = np.repeat(chunk_indices, counts[chunk_indices])
        right = ranges(starts[chunk_indices], counts[chunk_indices])
        close = np.flatnonzero(
            within_radius(fingerprints, left, right, radius)
            | periodic.take(left)
            | periodic.take(right)
        )
        yield np.stack([left[close], right[close]])

"""Suffix-array deduplication: remove passages that already occur in an earlier document.

Suffixes are sorted only by their first `threshold` bytes (their window), using a most-significant-digit
radix sort. The groups that remain at that depth are exactly the repeated windows.

The first digit partitions suffixes across tasks. It is the window's anchor (minimizer): the minimum hash
of its n-grams. Equal windows have equal anchors and adjacent windows usually do, so adjacent windows are
shuffled together as one text segment. This first pass also prunes the groups confined to a single
document. That requires only the anchors, so text with no repeats is never sorted.
Hashes are used only for partitioning: two windows match only if all their bytes are equal.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.scratch import Scratch, materialize
from leadmill.llm.arrays import (
    to_binary_array,
    sliding_uint64_words,
    changes,
    flatten_bytes,
    hash_ngrams,
    mix64,
    counts_to_offsets,
    ranges,
    run_offsets,
)
from leadmill.llm.documents import MAX_ID, column

MIN_BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32
_HASH_BATCH_SIZE = 1 << 15

# An anchor's low byte is reserved for metadata: its window count, encoded as 4 * log2, and a multi-document flag.
_NOTES = np.uint64(0xFF)
_LOAD = np.uint64(0x7F)
_IN_SEVERAL_DOCUMENTS = np.uint64(0x80)

# Bit i of `windows` is set if the window at block offset `start` + i also occurs in an earlier document.
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4")])

_BUCKET_SHUFFLE_SCHEMA = "bucket LONG, block LONG, records BINARY"
_BLOCK_SHUFFLE_SCHEMA = "block LONG, crowded BOOLEAN, records BINARY"
_RESULT_SCHEMA = (
    "id LONG, n_bytes LONG, spans ARRAY<STRUCT<start: LONG, stop: LONG>>, kept BINARY"
)


def remove_repeats(
    docs: DataFrame,
    threshold: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a `threshold`-byte substring that also occurs in a document with a lower id.

    Returns each row's id, its UTF-8 length `n_bytes`, the maximal removed `spans` (start, stop) and
    the `kept` bytes, which may begin or end inside a character. Other columns are ignored.

    Matches never cross document boundaries and are evaluated against the original input. Null text is
    treated as empty, and null ids sort last. Repeats within a document or between rows with equal ids
    are not removed. Texts are never truncated, and empty input produces empty output.

    Each task processes `block_bytes` of text at a time. A very common passage is shuffled once per block,
    so the default block size grows with the square root of the corpus size to keep both the size and
    the number of blocks small. Segments are sorted in waves, each shuffling at most the size of the corpus.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    text_bytes = F.coalesce(column(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_bytes.alias("data")
    )
    total_bytes = (
        texts.agg(F.sum(F.length("data").cast("long") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    block_bytes = block_bytes or max(MIN_BLOCK_BYTES, 4 * math.isqrt(total_bytes))
    block_count = math.ceil(total_bytes / block_bytes)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("id", "data"), F.lit(block_count))
    ).groupBy("block")
    sizes = _WindowConfig(threshold, bucket_windows=max(block_bytes // 16, 1))

    with Scratch() as scratch:
        anchors = blocks.applyInArrow(
            lambda rows: _emit_anchors(sizes, block_count, rows), _BUCKET_SHUFFLE_SCHEMA
        )
        shared_anchors = scratch.materialize(
            anchors.groupBy("bucket").applyInArrow(
                lambda rows: _find_shared_anchors(sizes, rows),
                f"{_BLOCK_SHUFFLE_SCHEMA}, bucket LONG, windows DOUBLE",
            )
        )
        window_count = shared_anchors.agg(F.sum("windows")).first()[0] or 0
        wave_count = math.ceil(
            window_count * sizes.bytes_per_window / max(total_bytes, MIN_BLOCK_BYTES)
        )
        match_dfs = [
            materialize(
                shared_anchors.where("crowded").select("block", "crowded", "records")
            )
        ]
        for wave in range(wave_count):
            emit_segments = partial(
                _emit_segments,
                sizes,
                math.ceil(window_count / wave_count / sizes.bucket_windows),
            )
            wave_anchors = shared_anchors.where(
                F.col("bucket") % wave_count == wave
            ).groupBy("block")
            segments = blocks.cogroup(wave_anchors).applyInArrow(
                emit_segments, _BUCKET_SHUFFLE_SCHEMA
            )
            wave_matches = segments.groupBy("bucket").applyInArrow(
                lambda rows: _find_repeats(sizes, rows), _BLOCK_SHUFFLE_SCHEMA
            )
            match_dfs.append(materialize(wave_matches))

    matches = reduce(DataFrame.union, match_dfs).groupBy("block")
    return (
        blocks.cogroup(matches)
        .applyInArrow(partial(_remove_repeated_spans, sizes), _RESULT_SCHEMA)
        .withColumnRenamed("id", id_col)
    )


def group_equal_windows(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes at `starts` by their first `depth` bytes, eight bytes per pass.

    Returns the indices into `starts` of the suffixes that share this prefix with another suffix, in
    sorted order, and the offsets of their groups. Each pass reorders only the groups that its
    digit splits, and drops singleton groups.
    """
    words = sliding_uint64_words(data)
    order = np.arange(len(starts))
    is_group_start = order == 0
    for offset in range(0, depth, 8):
        digits = words[offset:][starts[order]].astype(np.uint64) >> (
            8 * max(offset + 8 - depth, 0)
        )
        splits = changes(digits) & ~is_group_start
        if splits.any():
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[splits]] = True
            positions = np.flatnonzero(is_split[group_ids])
            by_digit = positions[np.argsort(digits[positions])]
            if offset:
                by_digit = by_digit[
                    np.sort((group_ids[by_digit] << 32) | np.arange(len(positions)))
                    & 0xFFFFFFFF
                ]
            order[positions], digits[positions] = order[by_digit], digits[by_digit]
            is_group_start |= changes(digits)
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        order = order[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return order, np.append(np.flatnonzero(is_group_start), len(order))


@dataclass(frozen=True)
class _WindowConfig:
    """Window length, number of windows sorted per task, and the sizes derived from them."""

    threshold: int
    bucket_windows: int

    @property
    def reach(self) -> int:
        """The number of n-grams per window, which is also the maximum number of windows per segment."""
        return min(self.threshold // 2 + 1, 32)

    @property
    def segment(self) -> np.dtype:
        text_field = ("text", "u1", (self.threshold + self.reach - 1,))
        return np.dtype([text_field, ("count", "u1"), ("start", "<u4"), ("id", "<i8")])

    @property
    def bytes_per_window(self) -> float:
        return 2 * self.segment.itemsize / (self.reach + 1)


class _DocumentBlock:
    """Documents concatenated in id order. The layout is deterministic across reads of the block."""

    def __init__(self, rows: pa.Table, sizes: _WindowConfig):
        self.rows = rows.sort_by([("id", "ascending"), ("data", "ascending")])
        self.sizes = sizes
        self.data, self.offsets = flatten_bytes(self.rows["data"])
        self.ids = self.rows["id"].fill_null(MAX_ID).to_numpy()

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each run of windows with the same anchor."""
        threshold = self.sizes.threshold
        ngrams_per_window = self.sizes.reach
        is_boundary = np.zeros(len(self.data) + 1, bool)
        window_stops = np.maximum(self.offsets[1:] - threshold + 1, self.offsets[:-1])
        is_boundary[self.offsets] = is_boundary[window_stops] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, len(self.data), _HASH_BATCH_SIZE):
            min_hashes = hash_ngrams(
                self.data[offset : offset + _HASH_BATCH_SIZE + threshold],
                threshold - ngrams_per_window + 1,
            )
            covered = 1
            while step := min(covered, ngrams_per_window - covered):
                min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered += step
            min_hashes = min_hashes[:_HASH_BATCH_SIZE]
            run_starts = np.flatnonzero(
                changes(min_hashes) | is_boundary[offset : offset + len(min_hashes)]
            )
            starts.append(offset + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = mix64(np.concatenate(anchors)) & ~_NOTES
        counts = np.diff(starts, append=len(self.data))
        in_bounds = starts < window_stops[self.document_at(starts)]
        return starts[in_bounds], counts[in_bounds], anchors[in_bounds]

    def first_equals(self, window_starts: np.ndarray) -> np.ndarray:
        """Map each window to the start offset of its first occurrence among the given windows."""
        order, group_offsets = group_equal_windows(
            self.data, window_starts, self.sizes.threshold
        )
        first_starts = window_starts.copy()
        first_starts[order] = np.repeat(
            np.minimum.reduceat(window_starts[order], group_offsets[:-1]),
            np.diff(group_offsets),
        )
        return first_starts

    def send(
        self, records: np.ndarray, hashes: np.ndarray, bucket_count: int
    ) -> pa.Table:
        """Hash-partition the records into buckets and return one row per bucket."""
        buckets = (mix64(hashes) % np.uint64(bucket_count)).astype(
            np.min_scalar_type(bucket_count)
        )
        order = np.argsort(buckets, kind="stable")
        buckets, packed = _pack_records(buckets[order], records[order])
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(self.rows["block"][0], len(buckets)),
                "records": packed,
            }
        )


def _pack_records(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Pack records into one binary value per run of equal keys, to avoid Spark's per-row overhead."""
    offsets = run_offsets(keys)
    return keys[offsets[:-1]].astype(np.int64), to_binary_array(records, offsets)


def _unpack_records(rows: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return all records packed in the rows, and the block id of each."""
    data, offsets = flatten_bytes(rows["records"])
    records = np.frombuffer(data, dtype)
    return records, np.repeat(
        rows["block"].to_numpy(), np.diff(offsets) // records.itemsize
    )


def _replies(rows: pa.Table, is_hot: bool, dtype: np.dtype) -> np.ndarray:
    return _unpack_records(rows.filter(rows["crowded"].to_numpy() == is_hot), dtype)[0]


def _emit_anchors(sizes: _WindowConfig, bucket_count: int, rows: pa.Table) -> pa.Table:
    """Emit a block's distinct anchors, each tagged with its metadata byte."""
    block = _DocumentBlock(rows, sizes)
    starts, counts, anchors = block.segments()
    order = np.argsort(anchors)
    group_starts = run_offsets(anchors[order])[:-1]
    doc_indices = block.document_at(starts)[order]
    is_multi_doc = np.minimum.reduceat(
        doc_indices, group_starts
    ) != np.maximum.reduceat(doc_indices, group_starts)
    log_counts = np.round(
        4 * np.log2(np.add.reduceat(counts[order], group_starts))
    ).astype(np.uint64)
    distinct_anchors = anchors[order[group_starts]]
    return block.send(
        distinct_anchors | log_counts | is_multi_doc * _IN_SEVERAL_DOCUMENTS,
        ~distinct_anchors,
        bucket_count,
    )


def _find_shared_anchors(sizes: _WindowConfig, rows: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple documents, flagging hot ones that would overflow a bucket."""
    tagged_anchors, block_ids = _unpack_records(rows, np.uint64)
    anchors = tagged_anchors & ~_NOTES
    window_counts = np.exp2((tagged_anchors & _LOAD) / 4)
    _, group_ids, block_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_shared = (block_counts[group_ids] > 1) | (
        (tagged_anchors & _IN_SEVERAL_DOCUMENTS) > 0
    )
    is_hot = np.bincount(group_ids, window_counts)[group_ids] > sizes.bucket_windows
    tables = []
    for hot_flag in (False, True):
        mask = is_shared & (is_hot == hot_flag)
        target_blocks, packed = _pack_records(block_ids[mask], anchors[mask])
        columns = {
            "block": target_blocks,
            "crowded": np.full(len(target_blocks), hot_flag),
            "records": packed,
        }
        window_totals = np.add.reduceat(
            window_counts[mask], run_offsets(block_ids[mask])[:-1]
        )
        tables.append(
            pa.table(
                {
                    **columns,
                    "bucket": pa.repeat(rows["bucket"][0], len(target_blocks)),
                    "windows": window_totals,
                }
            )
        )
    return pa.concat_tables(tables)


def _emit_segments(
    sizes: _WindowConfig, bucket_count: int, rows: pa.Table, shared: pa.Table
) -> pa.Table:
    """Emit the text of a block's windows that have shared anchors.

    To avoid skew, windows with a hot anchor are deduplicated within the block and partitioned by their full hash.
    """
    block = _DocumentBlock(rows, sizes)
    starts, counts, anchors = block.segments()
    is_hot = np.isin(anchors, _replies(shared, True, np.uint64))
    hot_starts = np.unique(block.first_equals(ranges(starts[is_hot], counts[is_hot])))
    hot_hashes = (
        hash_ngrams(block.data, sizes.threshold)[hot_starts]
        if len(hot_starts)
        else anchors[:0]
    )

    shared_anchors = np.append(
        np.sort(_replies(shared, False, np.uint64)), ~np.uint64(0)
    )
    chunks_per_run = -(-counts // sizes.reach) * (
        shared_anchors[np.searchsorted(shared_anchors, anchors)] == anchors
    )
    chunk_starts = ranges(starts, chunks_per_run, sizes.reach)
    chunk_sizes = np.minimum(
        np.repeat(starts + counts, chunks_per_run) - chunk_starts, sizes.reach
    )

    records = np.zeros(len(chunk_starts) + len(hot_starts), sizes.segment)
    records["start"] = np.concatenate([chunk_starts, hot_starts])
    records["count"] = np.concatenate([chunk_sizes, np.ones_like(hot_starts)])
    records["id"] = block.ids[block.document_at(records["start"])]
    width = records["text"].shape[1]
    records["text"] = np.lib.stride_tricks.sliding_window_view(
        np.pad(block.data, (0, width)), width
    )[records["start"]]
    # Zero the bytes after the last window so they compress well in the shuffle.
    records["text"][:, sizes.threshold :] *= (
        np.arange(1, sizes.reach) < records["count"][:, None]
    )
    return block.send(
        records,
        np.concatenate([np.repeat(anchors, chunks_per_run), hot_hashes]),
        bucket_count,
    )


def _find_repeats(sizes: _WindowConfig, rows: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes and return the windows that also occur in a document with a lower id."""
    segments, block_ids = _unpack_records(rows, sizes.segment)
    segment_indices = np.repeat(np.arange(len(segments)), segments["count"])
    shifts = ranges(np.zeros(len(segments), np.int64), segments["count"])
    order, group_offsets = group_equal_windows(
        segments.view(np.uint8),
        segment_indices * segments.itemsize + shifts,
        sizes.threshold,
    )
    ids = segments["id"][segment_indices[order]]
    repeated = order[
        ids
        > np.repeat(
            np.minimum.reduceat(ids, group_offsets[:-1]), np.diff(group_offsets)
        )
    ]

    matches = np.zeros(len(segments), _MATCH_DTYPE)
    matches["start"] = segments["start"]
    matches["windows"] = np.bincount(
        segment_indices[repeated], 1 << shifts[repeated], len(segments)
    )
    has_match = matches["windows"] > 0
    target_blocks, packed = _pack_records(block_ids[has_match], matches[has_match])
    return pa.table(
        {
            "block": target_blocks,
            "crowded": np.zeros(len(target_blocks), bool),
            "records": packed,
        }
    )


def _repeated_window_starts(block: _DocumentBlock, found: pa.Table) -> np.ndarray:
    """Return the start offsets of a block's repeated windows, including those deduplicated before the shuffle."""
    matches = _replies(found, False, _MATCH_DTYPE)
    is_repeated = np.zeros(len(block.data), bool)
    for shift in range(block.sizes.reach):
        is_repeated[
            matches["start"][(matches["windows"] >> shift) & 1 == 1] + shift
        ] = True
    if len(hot_anchors := _replies(found, True, np.uint64)):
        starts, counts, anchors = block.segments()
        is_hot = np.isin(anchors, hot_anchors)
        window_starts = ranges(starts[is_hot], counts[is_hot])
        first_starts = block.first_equals(window_starts)
        in_later_doc = (
            block.ids[block.document_at(window_starts)]
            > block.ids[block.document_at(first_starts)]
        )
        is_repeated[window_starts] = is_repeated[first_starts] | in_later_doc
    return np.flatnonzero(is_repeated)


def _remove_repeated_spans(
    sizes: _WindowConfig, rows: pa.Table, found: pa.Table
) -> pa.Table:
    """Merge a block's repeated windows into spans and remove them from its documents."""
    block = _DocumentBlock(rows, sizes)
    window_starts = _repeated_window_starts(block, found)
    doc_indices = block.document_at(window_starts)
    is_span_start = changes(doc_indices) | (
        np.diff(window_starts, prepend=0) > sizes.threshold
    )
    starts = window_starts[is_span_start]
    stops = window_starts[np.roll(is_span_start, -1)] + sizes.threshold
    doc_indices = doc_indices[is_span_start]

    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(block.data)
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block.offsets)))
    doc_starts = block.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return pa.table(
        {
            "id": block.rows["id"],
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                kept_bytes,
                block.offsets - counts_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )

"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
# Chunk size in 64-bit words, small enough to stay in the CPU cache between passes.
_CACHE_CHUNK_WORDS = 1 << 14


def to_large_binary(values: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert string or binary values to a single large binary array, replacing nulls with empty bytes."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.fill_null(b"") if values.null_count else values


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, from 0 to the total length."""
    values = to_large_binary(values)
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Inverse of `flatten_bytes`. Offsets are measured in elements of `data`, which may have a structured dtype."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists without nulls to the rows of a matrix, zero-padding shorter lists on the right."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros(len(vectors) * width, values.dtype)
    matrix[ranges(np.arange(len(vectors)) * width, lengths)] = values
    return matrix.reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Inverse of `to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def enable_allocator_reuse() -> None:
    """Make the allocator reuse memory for small temporary arrays instead of mapping new memory for each.

    glibc retains up to twice the size of the largest block it has freed.
    """
    np.empty(16 << 20, np.uint8)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` values that begin at `starts[i]` and increase by `step`."""
    offsets = counts_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values, from 0 to the total length."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def iter_slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to about `target_size`, exceeding it by at most their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that each one except the last has at least `min_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by a numeric key into tables, so that no key spans two tables."""
    remainder = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [batch] if remainder is None else [*remainder.to_batches(), batch]
        )
        last_key_start = int(run_offsets(table[key].to_numpy())[-2])
        if last_key_start:
            yield table.slice(0, last_key_start)
        remainder = table.slice(last_key_start)
    if remainder is not None:
        yield remainder


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so that every output bit depends on every input bit."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the `length`-byte n-gram at each position, zero-padded past the end."""
    if length <= 8:
        return mix64(sliding_uint64_words(data).astype(np.uint64) >> (64 - 8 * length))
    words = sliding_uint64_words(data)
    hashes = np.zeros(len(data), np.uint64)
    for start in range(0, len(data), _CACHE_CHUNK_WORDS):
        mixed = mix64(words[start : start + _CACHE_CHUNK_WORDS + length])
        chunk = hashes[start : start + _CACHE_CHUNK_WORDS]
        for offset in (length - 8, *range(0, length - 8, 8)):
            shifted = mixed[offset:][: len(chunk)]
            chunk *= _GOLDEN
            chunk[: len(shifted)] += shifted
    return hashes


def count_set_bits(
    hashes: np.ndarray, offsets: np.ndarray, weights: np.ndarray = np.uint64(1)
) -> np.ndarray:
    """For each segment between two offsets, return the weighted count of hashes that have each of the 64 bits set.

    Weights must be small. Eight bit positions are counted at once, one per byte of a 64-bit sum,
    over chunks short enough that no byte overflows.
    """
    chunk_size = 255 // int(weights.max(initial=1))
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    starts = ranges(offsets[:-1], chunk_counts, chunk_size)
    partial_sums = np.zeros((len(starts), 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(
            ((hashes >> bit) & _LOW_BIT_OF_EACH_BYTE) * weights, starts
        )
        partial_sums[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros((len(chunk_counts), 64), np.int64)
    counts[chunk_counts > 0] = np.add.reduceat(
        partial_sums.reshape(-1, 64),
        counts_to_offsets(chunk_counts)[:-1][chunk_counts > 0],
        dtype=np.int64,
    )
    return counts


def simhash_from_bit_counts(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return SimHash fingerprints as signed integers. A bit is set if its count exceeds half of the total."""
    return (
        np.packbits(2 * counts > totals[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge connected components along the edges from `left` to `right` using union-find.

    Both `labels` and the result map each node to the lowest node in its component.
    """
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels

"""Line normalisation and features for fuzzy matching: SimHash fingerprints, character counts and blocking keys."""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadmill.llm.arrays import flatten_bytes, hash_ngrams, mix64

FINGERPRINT_BITS = 192
FINGERPRINT_BLOCKS = 8
COUNT_BYTES = 16

# A feature's bin is the high byte of its 16-bit hash.
_NUM_BINS = 256
# Arbitrary odd multipliers for hashing a character pair to a bin, keyed by the distance between the characters.
_PAIR_MULTIPLIERS = {1: (40_503, 26_417), 2: (47_981, 15_259), 3: (19_843, 58_211)}
# Margin for noise in the Hamming distance, which is about seven bits in either direction.
_SPARE_BITS = 20

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATOR_TO_SPACE_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class ShingleSpec(NamedTuple):
    """Shingle size (`chars`) and sampling rate (`share`) for one range of line lengths.

    Applies to pairs whose longer line has between `shortest` and `longest` characters.
    """

    shortest: int
    longest: float
    chars: int
    share: float


# Long shingles only survive edits in long lines, which have enough shingles that a sample is sufficient.
SHINGLE_SPECS = (
    ShingleSpec(1, 9, 3, 1.0),
    ShingleSpec(10, 20, 4, 1.0),
    ShingleSpec(21, 36, 6, 1.0),
    ShingleSpec(37, 64, 8, 0.7),
    ShingleSpec(65, 100, 10, 0.5),
    ShingleSpec(101, 224, 12, 0.22),
    ShingleSpec(225, 560, 14, 0.14),
    ShingleSpec(561, 2000, 16, 0.09),
    ShingleSpec(2001, math.inf, 16, 0.04),
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for matching normalised lines.

    Unrelated lines share shingles by chance, more often in larger corpora. A `passage_factor` above 1 lengthens
    all shingles, which gives far fewer false candidates but lowers recall on lines with many typos.
    """

    min_similarity: float = 0.8
    passage_factor: float = 1.0

    def radius(self) -> int:
        """Return the maximum Hamming distance between the fingerprints of a candidate pair.

        The similarity is squared because a feature is preserved only if both of its characters are.
        """
        return (
            math.ceil(FINGERPRINT_BITS * math.acos(self.min_similarity**2) / math.pi)
            + _SPARE_BITS
        )

    def passages(self) -> list[ShingleSpec]:
        """Return the scaled `SHINGLE_SPECS`, with each length range extended to cover the shorter line of a pair."""
        return [
            ShingleSpec(
                int(min_length * self.min_similarity),
                max_length,
                round(shingle_size * self.passage_factor),
                sample_rate,
            )
            for min_length, max_length, shingle_size, sample_rate in SHINGLE_SPECS
        ]


def normalise_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the lines, pad them with spaces and collapse each run of separators to a single space.

    Returns data and offsets in the `flatten_bytes` format.
    """
    space = pa.scalar(" ", pa.large_string())
    empty = pa.scalar("", pa.large_string())
    lowercased = pc.utf8_lower(lines.cast(pa.large_string()))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, lowercased, space, empty)
    )
    data = np.frombuffer(data.tobytes().translate(_SEPARATOR_TO_SPACE_TABLE), np.uint8)
    is_space = data == ord(" ")
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    return _drop_bytes(data, offsets, is_repeated_space)


def symbols(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but keep only the last byte of each UTF-8 character so all scripts are weighted equally."""
    data, offsets = flatten_bytes(lines)
    if data.max(initial=0) < 0x80:
        return data, offsets
    return _drop_bytes(data, offsets, np.roll(data & 0xC0 == 0x80, -1))


def _drop_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return data[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _build_hyperplanes() -> np.ndarray:
    """Build orthogonal projection vectors from the columns of a Hadamard matrix with pseudorandom row signs."""
    bins = np.arange(_NUM_BINS, dtype=np.uint64)[:, None]
    bits = np.arange(FINGERPRINT_BITS, dtype=np.uint64)
    return np.where(
        (np.bitwise_count(bins & bits) ^ mix64(bins)) & 1, np.float32(1), np.float32(-1)
    )


_HYPERPLANES = _build_hyperplanes()


def compute_fingerprints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's SimHash bytes and a flag for lines too periodic for the SimHash to be informative.

    Takes the output of `symbols`. Features are character pairs up to three positions apart. Their frequencies are
    similar across all lines of a language, so each is weighted by the difference between its counts in the first
    and second half of the line, in standard deviations. Unrelated lines then differ in half their bits at any
    length, and a shift only affects the features it moves across the midpoint. In a periodic line the halves cancel.
    """
    lengths = np.diff(offsets)
    half_lengths = np.column_stack([lengths // 2, lengths - lengths // 2]).ravel()
    bin_offsets = np.repeat(
        np.arange(len(half_lengths)).reshape(2, -1).T * _NUM_BINS, half_lengths
    )
    counts = np.zeros(len(half_lengths) * _NUM_BINS, np.float32)
    padded = np.append(data, np.zeros(3, np.uint16))
    for gap, (left_multiplier, right_multiplier) in _PAIR_MULTIPLIERS.items():
        second = padded[gap:][: len(data)] * np.uint16(right_multiplier)
        for from_end in range(1, gap + 1):
            second[offsets[1:] - from_end] = 0
        np.add.at(
            counts,
            bin_offsets
            + ((padded[: len(data)] * np.uint16(left_multiplier) + second) >> 8),
            np.float32(1),
        )
    first, second = counts.reshape(2, -1, _NUM_BINS)
    count_diff = first - second
    # Integer weights sum exactly, so the result does not depend on the machine or on a line's position in the batch.
    weights = np.rint(16 * count_diff / np.sqrt(np.maximum(first + second, 1)))
    return (
        np.packbits(weights @ _HYPERPLANES > 0, axis=1),
        np.einsum("ij,ij->i", count_diff, count_diff) < lengths,
    )


def count_character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count 32 character classes per line of `symbols` output. Counts are modulo 16 and packed two per byte."""
    num_classes = 2 * COUNT_BYTES
    lengths = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(lengths)) * num_classes, lengths) + (
        data & num_classes - 1
    )
    counts = (
        np.bincount(bin_indices, minlength=len(lengths) * num_classes)
        .astype(np.uint8)
        .reshape(-1, 2, COUNT_BYTES)
    )
    return counts[:, 0] << 4 | counts[:, 1] & 15


def edit_distance_lower_bound(
    left_counts: np.ndarray, right_counts: np.ndarray, length_diffs: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's edit distance from its `count_character_classes` and length difference.

    An edit changes either two counts, or one count and the length, by one. Filtering on this bound therefore
    never drops a true match.
    """
    count_diffs = (
        np.hstack(
            [left_counts - right_counts, (left_counts >> 4) - (right_counts >> 4)]
        )
        & 15
    )
    return (
        np.minimum(count_diffs, 16 - count_diffs).sum(axis=1, dtype=np.int32)
        + np.abs(length_diffs)
    ) / 2


def hash_fingerprint_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Hash each block of each fingerprint. Fingerprints with fewer differing bits than blocks share at least one hash."""
    blocks = fingerprints.reshape(
        len(fingerprints),
        FINGERPRINT_BLOCKS,
        FINGERPRINT_BITS // 8 // FINGERPRINT_BLOCKS,
    )
    values = np.arange(FINGERPRINT_BLOCKS, dtype=np.uint64)
    for byte in blocks.transpose(2, 0, 1):
        values = values << 8 | byte
    return mix64(values)


def indices_in_hash_range(hashes: np.ndarray, low: float, high: float) -> np.ndarray:
    """Return the indices of the hashes in [`low`, `high`), with bounds given as fractions of the 64-bit hash space."""
    lower_bound = int(low * 2**64)
    return np.flatnonzero(
        hashes - np.uint64(lower_bound)
        <= np.uint64(int(high * 2**64) - lower_bound - 1)
    )


def hash_shingle_blocks(
    data: np.ndarray, offsets: np.ndarray, shingle_size: int, low: float, high: float
) -> list[np.ndarray]:
    """Return the hash, line index and start offset of each shingle whose hash is in the given range.

    Takes the output of `symbols`. Sampling by hash selects the same shingles regardless of their position.
    """
    hashes = hash_ngrams(data, shingle_size)
    starts = indices_in_hash_range(hashes, low, high)
    line_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    within_line = starts + shingle_size <= offsets[1:][line_indices]
    return [
        values[within_line]
        for values in (hashes[starts], line_indices, starts - offsets[line_indices])
    ]

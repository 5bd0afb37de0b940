"""Exact edit distance threshold checks, for a single long pair of texts or a large batch of pairs.

Both implementations use Myers's bit-vector algorithm (1999). They only compute the diagonal band reachable within
the edit budget (Ukkonen, 1985), and exit early once the final diagonal, which never decreases, exceeds the budget.
Near-duplicates rarely need this: any alignment within the budget proves a match, so a heuristic one is tried first.

Bit vectors use the conventional names: `vp`/`vn` and `hp`/`hn` are the positive/negative vertical and horizontal
deltas, `eq` is the match mask, and `d0` marks zero diagonal deltas.
"""

import sys
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadmill.llm.arrays import changes, counts_to_offsets, run_offsets

COLUMNS_PER_CHECK = 1024
ANCHOR_CHARS = 12

_WORD = 64
_CELLS_AT_ONCE = 1 << 20
_CHARS_AT_ONCE = 1 << 16

# Characters that greedy alignment may skip in each text to resynchronize after a mismatch, by descending cost.
_REACH = 16
_SKIPS = np.array(
    sorted(
        np.ndindex(_REACH, _REACH),
        key=lambda skip: (max(skip), sum(skip)),
        reverse=True,
    )
).T
_SKIP_RANKS = np.lexsort(_SKIPS[::-1]).astype(np.uint8).reshape(_REACH, _REACH, 1)


def max_allowed_edits(
    max_length: np.ndarray | int, min_similarity: float
) -> np.ndarray:
    """Return the largest edit count for which `1 - edits / max_length` is at least `min_similarity`."""
    return np.floor((1 - min_similarity) * max_length + 1e-9).astype(np.int64)


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    """Check if the edit distance is within `max_allowed_edits`. Near-duplicates take linear time, even if shifted."""
    max_edits = int(max_allowed_edits(max(len(left), len(right)), min_similarity))
    if abs(len(left) - len(right)) > max_edits:
        return False
    if len(left) > 2 * COLUMNS_PER_CHECK and _is_within_anchored_distance(
        left, right, max_edits
    ):
        return True
    return edit_distance(left, right, max_edits) <= max_edits


def edit_distance(left: str, right: str, limit: int = sys.maxsize) -> int:
    """Return the Levenshtein distance, capped at `limit + 1`."""
    start = _common_prefix_length(left, right)
    left = left[start:][::-1]
    right = right[start:][::-1]
    start = _common_prefix_length(left, right)
    short, long = sorted((left[start:], right[start:]), key=len)
    distance = length_diff = len(long) - len(short)
    margin = (min(limit, len(long)) - length_diff) // 2
    points = _to_code_points(long)

    def sum_deltas(num_rows: int) -> int:
        mask = (1 << num_rows) - 1
        return (vp & mask).bit_count() - (vn & mask).bit_count()

    # `vp` and `vn` mark where the distance increases or decreases between adjacent rows, from `top` to `bottom`.
    vp = vn = top = bottom = top_distance = 0
    # Unrelated texts exceed the limit after slightly more than `limit` columns.
    step = min(max(limit, _WORD), COLUMNS_PER_CHECK)
    for offset in range(0, len(short), step):
        if distance > limit:
            break
        columns = short[offset : offset + step]
        shift = max(offset - margin, 0) - top
        new_bottom = min(offset + len(columns) + length_diff + margin, len(long))
        vp |= ((1 << new_bottom - bottom) - 1) << bottom - top
        top_distance += sum_deltas(shift) + len(columns)
        vp, vn, top, bottom = vp >> shift, vn >> shift, top + shift, new_bottom
        band_mask = (1 << bottom - top) - 1
        match_masks = _places_in(points[top:bottom], "".join(set(columns)))
        for char in columns:
            eq = match_masks[char] | vn
            d0 = (((eq & vp) + vp) ^ vp) | eq
            hp = (vn | (band_mask ^ (d0 | vp))) << 1 | 1
            vp = ((vp & d0) << 1 | (band_mask ^ (d0 | hp))) & band_mask
            vn = hp & d0 & band_mask
        distance = top_distance + sum_deltas(offset + len(columns) + length_diff - top)
    return min(distance, limit + 1)


class PreparedTexts:
    """Texts encoded for batched pairwise comparison. Each text is encoded once and reused across pairs."""

    def __init__(self, texts: Sequence[str]):
        self._texts = texts
        self.lengths = np.fromiter(map(len, texts), np.int64)
        # A common suffix does not affect the distance, so identical padding can fill each text's last 64-bit word.
        padding = " " * (int(self.lengths.max(initial=0)) + 2 * _WORD)
        joined = (" " * _WORD).join([padding[_WORD:], *texts, padding[_WORD:]])
        self._symbols, self._alphabet = _dense_encode_chars(joined)
        self._starts = counts_to_offsets(self.lengths + _WORD)[:-1] + len(padding)

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Evaluate `is_similar` for a batch of pairs, given as indices into the prepared texts."""
        swapped = self.lengths[left] > self.lengths[right]
        short = np.where(swapped, right, left)
        long = np.where(swapped, left, right)
        max_edits = max_allowed_edits(self.lengths[long], min_similarity)
        similar = np.zeros(len(left), bool)
        band_bucket = np.log2(max_edits + _WORD).astype(np.int64)
        pairs = np.flatnonzero(self.lengths[long] - self.lengths[short] <= max_edits)
        pairs = pairs[
            np.lexsort([short[pairs], self.lengths[short[pairs]], band_bucket[pairs]])
        ]
        for batch in np.array_split(
            pairs, len(pairs) * _SKIP_RANKS.size // _CELLS_AT_ONCE + 1
        ):
            similar[batch] = self.fit_by_walking(
                short[batch], long[batch], max_edits[batch]
            )
        pairs = pairs[~similar[pairs]]
        for start, stop in pairwise(run_offsets(band_bucket[pairs])):
            band_width = int(max_edits[pairs[start:stop]].max()) + _WORD
            for batch in np.array_split(
                pairs[start:stop], (stop - start) * band_width // _CELLS_AT_ONCE + 1
            ):
                # NumPy's cost per column is the same for one pair as for hundreds, so wide bands need large batches.
                if 2 * len(batch) > band_width:
                    similar[batch] = self._are_within(
                        short[batch], long[batch], max_edits[batch]
                    )
                else:
                    texts = (
                        (self._texts[short[pair]], self._texts[long[pair]])
                        for pair in batch
                    )
                    similar[batch] = [
                        is_similar(*text_pair, min_similarity) for text_pair in texts
                    ]
        return similar

    def fit_by_walking(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check if a greedy alignment, which replaces each mismatch up to the next match, is within `max_edits`.

        Runs in linear time. False is inconclusive, because the optimal alignment may need fewer edits.
        """
        strips = sliding_window_view(self._symbols, _WORD)
        stride = self._symbols.itemsize
        ngrams = np.ndarray(
            (len(strips), _REACH), np.uint64, self._symbols, strides=(stride, stride)
        )
        texts, pairs, matched = (
            np.stack([left, right]),
            np.arange(len(left)),
            np.zeros(len(left), bool),
        )
        remaining, ends = self.lengths[texts], self._starts[texts] + self.lengths[texts]
        while len(pairs):
            mismatches = np.not_equal(*strips[ends - remaining])
            mismatches[:, -1] = True
            remaining = remaining - np.minimum(
                mismatches.argmax(axis=1), remaining.min(axis=0)
            )
            left_grams, right_grams = np.ascontiguousarray(
                ngrams[ends - remaining].transpose(0, 2, 1)
            )
            skips = np.minimum(
                _SKIPS[
                    :,
                    ((left_grams[:, None] == right_grams) * _SKIP_RANKS).max(
                        axis=(0, 1)
                    ),
                ],
                remaining,
            )
            remaining, max_edits = remaining - skips, max_edits - skips.max(axis=0)
            matched[pairs] = remaining.max(axis=0) <= max_edits
            active = np.flatnonzero(
                ~matched[pairs] & (np.ptp(remaining, axis=0) <= max_edits)
            )
            pairs, max_edits, remaining, ends = (
                arr.take(active, axis=-1) for arr in (pairs, max_edits, remaining, ends)
            )
        return matched

    def _are_within(
        self, short: np.ndarray, long: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check each pair against `max_edits` with banded Myers, in 64-character strips of the shorter text."""
        length_diff = self.lengths[long] - self.lengths[short]
        margin = (max_edits - length_diff) // 2
        matched = np.zeros(len(short), bool)
        pairs = np.arange(len(short))
        columns = np.arange(max_edits.max() + _WORD)[:, None]
        bands = sliding_window_view(self._symbols, len(columns))
        # The distance at the left end of the row above the strip, and the horizontal deltas along that row.
        corner = margin
        deltas = np.where(columns < margin, np.int8(-1), np.int8(1))
        offset = 0
        while len(pairs):
            masks, tables = self._places(self._starts[short] + offset)
            _advance_strip_deltas(
                masks,
                tables,
                np.ascontiguousarray(bands[self._starts[long] + offset - margin].T),
                deltas,
            )
            distance = (
                corner
                + _WORD
                + (deltas * (columns < _WORD + length_diff + margin)).sum(
                    axis=0, dtype=np.int32
                )
            )
            corner = corner + _WORD + deltas[:_WORD].sum(axis=0, dtype=np.int32)
            offset += _WORD
            within_limit = distance <= max_edits
            finished = self.lengths[short] <= offset
            matched[pairs[within_limit & finished]] = True
            active = np.flatnonzero(within_limit & ~finished)
            state = (pairs, short, long, max_edits, length_diff, margin, corner)
            pairs, short, long, max_edits, length_diff, margin, corner = (
                arr[active] for arr in state
            )
            deltas = np.concatenate(
                [
                    deltas[_WORD:].take(active, axis=1),
                    np.ones((_WORD, len(pairs)), np.int8),
                ]
            )
        return matched

    def _places(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated match mask tables for the 64-symbol strips at `starts`, and each table's offset."""
        is_new = changes(starts)
        strips = sliding_window_view(self._symbols, _WORD)[starts[is_new]]
        table_offsets = np.arange(len(strips)) * self._alphabet
        match_masks = np.zeros(len(strips) * self._alphabet, np.uint64)
        bits = np.tile(np.uint64(1) << np.arange(_WORD, dtype=np.uint64), len(strips))
        np.add.at(match_masks, (table_offsets[:, None] + strips).ravel(), bits)
        return match_masks, table_offsets[np.cumsum(is_new) - 1]


def _advance_strip_deltas(
    places: np.ndarray, tables: np.ndarray, band: np.ndarray, deltas: np.ndarray
) -> None:
    """Update the horizontal `deltas` in place from the top to the bottom of each pair's strip, column by column.

    `places` holds the match masks and `tables` holds each pair's offset into them.
    """
    vp = np.full(len(tables), ~np.uint64(0))
    vn = np.zeros(len(tables), np.uint64)
    is_positive, is_negative = deltas > 0, deltas < 0
    for symbols, hp_carry, hn_carry in zip(band, is_positive, is_negative):
        eq = places.take(tables + symbols)
        hn_in = hn_carry.astype(np.uint64)
        xv = eq | vn
        eq |= hn_in
        xh = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(xh | vp), vp & xh
        shifted_hp = (hp + hp) | hp_carry
        shifted_hn = (hn + hn) | hn_in
        np.less(hp.view(np.int64), 0, out=hp_carry)
        np.less(hn.view(np.int64), 0, out=hn_carry)
        vp = shifted_hn | ~(xv | shifted_hp)
        vn = shifted_hp & xv
    np.subtract(is_positive.view(np.int8), is_negative.view(np.int8), out=deltas)


def _is_within_anchored_distance(left: str, right: str, max_edits: int) -> bool:
    """Check if an alignment through the anchors is within `max_edits`. If not, another alignment still may be."""
    anchors = _find_anchors(left, right)
    for (left_start, right_start), (left_end, right_end) in pairwise(
        [(0, 0), *anchors, (len(left), len(right))]
    ):
        left_seg = left[left_start:left_end]
        right_seg = right[right_start:right_end]
        if (
            not anchors
            or left_seg != right_seg
            and (max_edits := max_edits - edit_distance(left_seg, right_seg, max_edits))
            < 0
        ):
            return False
    return True


def _find_anchors(left: str, right: str) -> list[tuple[int, int]]:
    """Return the positions of the longest chain of unique `left` blocks that occur in the same order in `right`."""
    block_positions: dict[str, int | None] = {}
    for left_pos in range(0, len(left) - ANCHOR_CHARS + 1, ANCHOR_CHARS):
        block = left[left_pos : left_pos + ANCHOR_CHARS]
        block_positions[block] = None if block in block_positions else left_pos
    tails, chains = [], [None]
    for right_pos in range(len(right) - ANCHOR_CHARS + 1):
        if (
            left_pos := block_positions.get(right[right_pos : right_pos + ANCHOR_CHARS])
        ) is not None:
            size = bisect_left(tails, left_pos)
            tails[size : size + 1], chains[size + 1 : size + 2] = [left_pos], [
                ((left_pos, right_pos), chains[size])
            ]
    anchors, chain = [], chains[-1]
    while chain:
        anchor, chain = chain
        anchors.append(anchor)
    return anchors[::-1]


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _dense_encode_chars(text: str) -> tuple[np.ndarray, int]:
    """Return each character's dense rank and the alphabet size. Works in chunks to limit memory use."""
    chunks = [
        slice(start, start + _CHARS_AT_ONCE)
        for start in range(0, len(text), _CHARS_AT_ONCE)
    ]
    seen = np.zeros(sys.maxunicode + 1, bool)
    for chunk in chunks:
        seen[_to_code_points(text[chunk]).astype(np.intp)] = True
    alphabet = np.flatnonzero(seen)
    ranks = np.zeros(alphabet[-1] + 1, np.min_scalar_type(len(alphabet)))
    ranks[alphabet] = np.arange(len(alphabet))
    return np.concatenate(
        [ranks.take(_to_code_points(text[chunk])) for chunk in chunks]
    ), len(alphabet)


def _places_in(points: np.ndarray, alphabet: str) -> dict[str, int]:
    """Map each character of `alphabet` to a bitmask of its positions in the code point array `points`."""
    masks = np.packbits(
        _to_code_points(alphabet)[:, None] == points, axis=1, bitorder="little"
    )
    return {
        char: int.from_bytes(mask.tobytes(), "little")
        for char, mask in zip(alphabet, masks)
    }

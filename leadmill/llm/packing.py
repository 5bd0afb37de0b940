"""Best-fit bin packing of document pieces into training sequences, using a few bulk-synchronous passes."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.numbering import add_row_numbers
from leadmill.core.scratch import Scratch, materialize
from leadmill.functions.evaluation import collection_literal
from leadmill.llm.documents import column, pack_row_struct


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = 2048,
    length_col: str = "length",
    key_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack pieces into sequences of at most `capacity` tokens, adding or replacing `sequence_id` and `offset`.

    Each pass opens as many sequences as `min_sequences_needed` requires, range-sorts the pending pieces together
    with the gaps (each sequence's remaining capacity), assigns each piece the tightest gap not taken by a
    higher-ranked piece, and shrinks the gaps. Only counts per length are collected to the driver. Sequences are
    filled contiguously from offset 0.

    All rows are returned. Rows whose length is null, below 1 or above the capacity are left unassigned.
    Ties on length are broken by a hash of `key_cols`, which may contain nulls, so results are deterministic except
    that rows with the same length and keys may be swapped. Duplicate rows are packed separately. Empty input
    returns no rows.
    """
    spark = pieces.sparkSession
    size = column(length_col).cast("long").alias("size")
    tiebreaker = F.xxhash64(*map(column, key_cols)).alias("tie")
    row = pack_row_struct(pieces, ["sequence_id", "offset"])
    keyed_pieces = materialize(
        pieces.select(
            row, F.monotonically_increasing_id().alias("id"), size, tiebreaker
        )
    )

    # Each state row is either a pending piece or a gap. For a gap, `id` is the sequence id.
    state = keyed_pieces.where(F.col("size").between(1, capacity)).select(
        F.lit(False).alias("is_gap"), "id", "size", "tie"
    )
    assignments = [
        state.limit(0).select("id", "size", "tie", F.col("id").alias("sequence_id"))
    ]
    num_sequences = 0
    with Scratch() as pass_scratch:
        while True:
            piece_counts, gap_counts = _counts_by_size(state, capacity)
            if not piece_counts.any():
                break
            num_needed = min_sequences_needed(piece_counts, gap_counts)
            new_gaps = spark.range(num_sequences, num_sequences + num_needed).select(
                F.lit(True), "id", F.lit(capacity), "id"
            )
            num_sequences, gap_counts[capacity] = (
                num_sequences + num_needed,
                gap_counts[capacity] + num_needed,
            )
            with Scratch() as sort_scratch:
                pass_result = pass_scratch.materialize(
                    _assign_pieces_to_gaps(
                        state.union(new_gaps), piece_counts, gap_counts, sort_scratch
                    )
                )
            assignments.append(
                pass_result.where(F.col("sequence_id").isNotNull()).drop("is_gap")
            )
            state = pass_result.where(F.col("sequence_id").isNull()).drop("sequence_id")

        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("size"), "tie", "id"
        )
        offset = (F.sum("size").over(sequence_window) - F.col("size")).alias("offset")
        placements = materialize(
            reduce(DataFrame.union, assignments).select("id", "sequence_id", offset)
        )
    return keyed_pieces.join(placements, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Aggregate `pack_best_fit` output into one row per sequence, with concatenated `ids` and piece start `offsets`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", column(ids_col).alias("ids")))
    ).alias("parts")
    sequences = (
        packed_pieces.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts indexed by size.

    Pieces of a given length or longer only fit in gaps of at least that length. Any shortfall, measured in
    tokens or in multiples of that length, must be covered by new sequences.
    """
    capacity, num_needed = len(piece_counts) - 1, 0
    for length in np.flatnonzero(piece_counts):
        sizes = np.arange(length, capacity + 1)
        excess = (piece_counts - gap_counts)[length:]
        num_needed = max(
            num_needed,
            -(-(excess @ sizes) // capacity),
            -(-(excess @ (sizes // length)) // (capacity // length)),
        )
    return int(num_needed)


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _lookup_by_size(values: np.ndarray) -> Column:
    return F.get(
        collection_literal(values.tolist(), "array<bigint>"), F.col("size").cast("int")
    )


def _assign_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray, scratch: Scratch
) -> DataFrame:
    """Run one packing pass, setting `sequence_id` on matched pieces and reducing each gap to its remaining size.

    Conceptually, rows are scanned by descending size: gaps are pushed onto a stack and each piece pops the top
    one, which is the tightest fit. The stack height at a row can be derived from its rank, so each piece is
    matched to the preceding row at the same height. Each height has at most two rows per size.

    A gap that can hold the longest piece several times is expanded into several slots, as long as there are
    pieces to fill them. This keeps the number of passes logarithmic for short pieces.
    """
    min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    guaranteed_slots = np.cumsum(_reverse_cumsum(gap_counts)[max_length::max_length])
    max_slots_per_gap = min(
        int(np.searchsorted(guaranteed_slots, piece_counts.sum())) + 1,
        len(guaranteed_slots),
    )
    slot_counts = gap_counts.copy()
    for reserved in range(max_length, max_slots_per_gap * max_length, max_length):
        slot_counts[max_length:-reserved] += gap_counts[max_length + reserved :]

    is_gap, size = F.col("is_gap"), F.col("size")
    min_slot_size = F.least(
        size, F.greatest(F.lit(max_length), size - (max_slots_per_gap - 1) * max_length)
    )
    sizes = F.when(
        is_gap, F.sequence(size, min_slot_size, F.lit(-max_length))
    ).otherwise(F.array(size))
    exploded = (
        state.where(size >= min_length)
        .withColumn("whole", size)
        .withColumn("size", F.explode(sizes))
    )
    ranked = add_row_numbers(
        exploded,
        [F.desc("size"), F.desc("is_gap"), "tie", "id"],
        "rank",
        scratch=scratch,
    )

    height_after_push = (
        F.col("rank")
        + 1
        - 2 * _lookup_by_size(_reverse_cumsum(piece_counts) - piece_counts)
    )
    height_before_pop = 2 * _lookup_by_size(_reverse_cumsum(slot_counts)) - F.col(
        "rank"
    )
    height_window = Window.partitionBy("height").orderBy("rank")
    matched = ranked.withColumn(
        "height", F.when(is_gap, height_after_push).otherwise(height_before_pop)
    ).withColumns(
        {
            "used": F.when(is_gap, F.lead("size", 1, 0).over(height_window)).otherwise(
                0
            ),
            "sequence_id": F.when(~is_gap, F.lag("id").over(height_window)),
        }
    )
    remaining_size = (F.max("whole") - F.sum("used")).alias("size")
    return matched.groupBy("is_gap", "id").agg(
        remaining_size, *(F.max(name).alias(name) for name in ("tie", "sequence_id"))
    )

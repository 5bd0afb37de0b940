"""Consecutive global row numbers, computed without moving all rows to a single partition."""

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import (
    MAX_TOP_ROWS,
    ColumnsOrNames,
    skew_aware_join,
    top_n_per_key,
)
from leadmill.core.scratch import Scratch, materialize
from leadmill.functions.evaluation import collection_literal

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33

ROWS_PER_RANGE = 4096
MAX_RANGES = 1 << 16


def add_row_numbers(
    df: DataFrame,
    order_by: ColumnsOrNames,
    name: str,
    start: int = 0,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add row numbers from `start` in column `name`.

    The sort range-partitions on the full sort key, so a skewed leading value is spread over many
    partitions. These are checkpointed, which keeps row positions stable even if executors are lost,
    and each is then offset by the total size of the preceding ones. Only the partition sizes are
    collected to the driver. The result stays sorted, and is readable until `scratch` is cleaned up.
    """
    sorted_df = (scratch or Scratch()).checkpoint(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    local_index = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        name,
        F.get(collection_literal(list(offsets), "array<bigint>"), partition_id)
        + local_index,
    )


def add_row_numbers_per_key(
    df: DataFrame, key: str, order_by: ColumnsOrNames, name: str
) -> DataFrame:
    """Number the rows of each key from 1, for keys with too many rows for a window function."""
    numbered_df = add_row_numbers(df, [key, *order_by], name)
    offsets_df = materialize(numbered_df.groupBy(key).agg(F.min(name).alias("_first")))
    return (
        skew_aware_join(numbered_df, offsets_df, [key])
        .withColumn(name, F.col(name) - F.col("_first") + 1)
        .drop("_first")
    )


def top_n_per_skewed_key(
    df: DataFrame, key: str, order_by: ColumnsOrNames, limit: int, name: str
) -> DataFrame:
    """Return the first `limit` rows per non-null key, numbered from 1. Handles any limit and any degree of skew."""
    if limit <= MAX_TOP_ROWS:
        return top_n_per_key(df, [key], order_by, limit, name)
    numbered_df = add_row_numbers_per_key(df, key, order_by, name).where(
        F.col(name) <= limit
    )
    return numbered_df.select(*df.columns, F.col(name).cast("int"))


def add_row_numbers_for_subset(
    values: DataFrame, name: str, subset_df: DataFrame
) -> DataFrame:
    """Apply `add_row_numbers` to one column of distinct integers, returning only the requested and nearby rows.

    `subset_df` has one column, which holds values if named like the `values` column and row numbers
    otherwise. Values are counted per range, and only ranges that contain requested rows are sorted.
    At most `MAX_RANGES` counts are collected to the driver.
    """
    (key,) = values.columns
    min_value, max_value, total = values.agg(
        F.zeroifnull(F.min(key)), F.zeroifnull(F.max(key)), F.count(key)
    ).first()
    shift = min(
        (
            (max_value - min_value) // min(total // ROWS_PER_RANGE + 1, MAX_RANGES)
        ).bit_length(),
        63,
    )
    range_id = (
        F.shiftright(F.col(key).cast("long"), shift) - (min_value >> shift)
    ).cast("int")
    range_sizes = dict(values.groupBy(range_id).count().collect())
    range_starts = list(
        accumulate(
            (
                range_sizes.get(index, 0)
                for index in range(max(range_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )

    if subset_df.columns == [key]:
        range_ids_df = (
            subset_df.where(F.col(key).between(min_value, max_value))
            .select(range_id)
            .distinct()
        )
        selected_ranges = {index for (index,) in range_ids_df.collect()}
    else:
        block_size = total // len(range_starts) + 1
        blocks_df = (
            subset_df.where(F.col(name).between(0, total - 1))
            .select(F.col(name) - F.col(name) % block_size)
            .distinct()
        )
        spans = (
            (
                bisect_right(range_starts, start) - 1,
                bisect_left(range_starts, start + block_size),
            )
            for (start,) in blocks_df.collect()
        )
        selected_ranges = {index for span in spans for index in range(*span)}

    skipped_counts = accumulate(
        (
            0 if index in selected_ranges else range_sizes.get(index, 0)
            for index in range(len(range_starts))
        ),
        initial=0,
    )
    range_offsets = [
        count if index in selected_ranges else None
        for index, count in enumerate(skipped_counts)
    ]
    offset = F.get(collection_literal(range_offsets, "array<bigint>"), range_id)
    return add_row_numbers(values.where(offset.isNotNull()), [key], name).withColumn(
        name, F.col(name) + offset
    )

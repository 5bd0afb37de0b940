"""Forward fill for groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.scratch import materialize


def forward_fill(
    df: DataFrame,
    key: str,
    position_col: str,
    columns: Sequence[str],
    span: int,
    block_size: int,
    include_current: bool = True,
) -> DataFrame:
    """Fill each of `columns` with its last non-null value, ordered by `position_col`, an integer unique per key.

    `span` is the difference between the highest and lowest position. If it does not fit in one block,
    positions are split into blocks that are filled independently. The values carried into each block are
    computed recursively from one summary row per block, so every window partition stays near `block_size`.
    """
    frame = (Window.unboundedPreceding, 0 if include_current else -1)
    if span < block_size:
        window = Window.partitionBy(key).orderBy(position_col).rowsBetween(*frame)
        return df.withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in columns}
        )

    block_col = f"{position_col}_block"
    blocked_df = df.withColumn(
        block_col, F.call_function("div", F.col(position_col), F.lit(block_size))
    )
    last_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(position_col))).alias(name)
        for name in columns
    )
    summary_df = blocked_df.groupBy(key, block_col).agg(*last_values)
    preceding_df = forward_fill(
        materialize(summary_df),
        key,
        block_col,
        columns,
        span // block_size,
        block_size,
        False,
    )
    carry_df = preceding_df.dropna("all", subset=list(columns)).select(
        key, block_col, F.struct(*columns).alias("_inherited")
    )

    window = (
        Window.partitionBy(key, block_col).orderBy(position_col).rowsBetween(*frame)
    )
    filled_cols = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(window), F.col("_inherited")[name]
        )
        for name in columns
    }
    return (
        blocked_df.join(carry_df, [key, block_col], "left")
        .withColumns(filled_cols)
        .select(*df.columns)
    )

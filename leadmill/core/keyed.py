"""Skew-aware grouping and joins, for data where a single key may account for a large share of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.frames import get_input_bytes, is_small_input, will_be_broadcast
from leadmill.functions.evaluation import collection_literal

ColumnsOrNames = Sequence[Column | str]

# Up to this value, Spark applies the per-key limit map-side, before the shuffle
# (spark.sql.optimizer.windowGroupLimitThreshold).
MAX_TOP_ROWS = 1000

# Inputs of this size have thousands of partitions, producing too many partial results for one task to merge.
TWO_STEP_BYTES = 256 << 30
PARTITIONS_PER_MERGE = 512

# Maximum Bloom filter size in 64-bit words. This gives a false positive rate of about 10% at 20 million keys.
FILTER_WORDS = 1 << 21

# A key is hot if it would fill more than half of an average shuffle partition, and has at least this many rows.
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000
_SAMPLED_PER_HOT_KEY = 100
_PIECES_PER_PARTITION = 8


def merge_group() -> Column:
    """Return a group ID shared by a few hundred input partitions, for two-stage merging of partial results."""
    return F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)


def _filter_by_row_number(
    rows: DataFrame,
    keys: ColumnsOrNames,
    order_by: ColumnsOrNames,
    limit: int,
    rank_col: str,
) -> DataFrame:
    # Phone numbers, emails and URLs often share prefixes. Sorting by hash first avoids costly string comparisons.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def first_row_per_key(
    rows: DataFrame, keys: ColumnsOrNames, order_by: ColumnsOrNames
) -> DataFrame:
    """Deduplicate by key, keeping the first row (unlike `dropDuplicates`). Each map task shuffles one row per key."""
    return _filter_by_row_number(rows, keys, order_by, 1, "_rank").drop("_rank")


def top_n_per_key(
    rows: DataFrame,
    keys: ColumnsOrNames,
    order_by: ColumnsOrNames,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Each map task shuffles at most `limit` rows per key. With very many tasks this still adds up for a
    hot key, so the top rows of each `merge_group` are selected first. If `limit` exceeds `MAX_TOP_ROWS`,
    all rows of a key are shuffled to one task; use `numbering.top_n_per_skewed_key` to avoid that.
    """
    if get_input_bytes(rows) > TWO_STEP_BYTES:
        grouped_df = rows.withColumn("_group", merge_group())
        rows = _filter_by_row_number(
            grouped_df, [*keys, "_group"], order_by, limit, rank_col
        ).drop("_group", rank_col)
    return _filter_by_row_number(rows, keys, order_by, limit, rank_col)


def hot_keys(rows: DataFrame, key: str, weight: str | None = None) -> dict:
    """Detect hot keys by sampling, and map each to the number of shuffle partitions it would fill.

    Returns only the most frequent keys, at most `MAX_HOT_KEYS` + 1.
    If given, `weight` names a column holding the number of rows that each row represents.
    """
    fraction = min(_SAMPLED_PER_HOT_KEY / MIN_HOT_ROWS, 1.0)
    if weight is None:
        sample_df = rows.sample(fraction, seed=0)
        count_expr = F.count("*")
    else:
        # Stochastic rounding makes the scaled weights sum like a sample and keeps most small keys out of the shuffle.
        sampled_weight = F.floor(F.col(weight) * fraction + F.rand(seed=0))
        sample_df = rows.withColumn(weight, sampled_weight).where(F.col(weight) > 0)
        count_expr = F.sum(weight)
    counts_df = sample_df.rollup(key).agg(
        F.grouping(key).alias("is_total"), count_expr.alias("n")
    )
    frequent_df = counts_df.where(F.col("n") >= MIN_HOT_ROWS * fraction).orderBy(
        F.desc("is_total"), F.desc("n")
    )
    total, *candidates = frequent_df.take(MAX_HOT_KEYS + 2) or [None]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    load_by_key = {
        candidate[key]: candidate.n / total.n * num_partitions
        for candidate in candidates
    }
    return {value: load for value, load in load_by_key.items() if load > 0.5}


def apply_steps_by_key(
    rows: DataFrame,
    key: str,
    steps: Callable[[DataFrame], DataFrame],
    hot_key_loads: dict | None = None,
) -> DataFrame:
    """Apply steps that each group by the non-null `key` plus other columns, with as few shuffles as skew allows.

    Rows with non-hot keys are repartitioned once by `key`, and all steps reuse that partitioning.
    Hot keys would overload a task that way, so for their rows each step shuffles by its own,
    finer grouping keys. If there are more than `MAX_HOT_KEYS` hot keys, all rows are treated as hot.
    Pass a precomputed `hot_keys` result as `hot_key_loads` to save a scan.
    """
    hot_key_loads = hot_keys(rows, key) if hot_key_loads is None else hot_key_loads
    if not hot_key_loads:
        return steps(rows.repartition(key))
    if len(hot_key_loads) > MAX_HOT_KEYS:
        return steps(rows)
    is_hot = F.col(key).isin(list(hot_key_loads))
    return steps(rows.where(~is_hot).repartition(key)).union(steps(rows.where(is_hot)))


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    Unless one side is small, hot keys are salted: their rows are spread across salt values, and the
    matching lookup rows are replicated once per salt. Adaptive query execution alone is not enough, since
    it cannot detect a skewed partition among thousands unless the cluster is configured for that.

    The join also uses a hash of the keys, which carries the salt and gives the sort a selective prefix.
    """
    key_hash = F.col("_key_hash")
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (rows, lookup_df)
    )
    if [left.schema[key].dataType for key in keys] != [
        right.schema[key].dataType for key in keys
    ]:
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    if (
        not is_small_input(rows)
        and not will_be_broadcast(right)
        and (hot_key_loads := hot_keys(left, "_key_hash"))
    ):
        salt_counts = [
            math.ceil(load * _PIECES_PER_PARTITION) for load in hot_key_loads.values()
        ]
        salt_count_map = F.map_from_arrays(
            collection_literal(list(hot_key_loads), "array<bigint>"),
            collection_literal(salt_counts, "array<bigint>"),
        )
        num_salts = F.when(
            key_hash.isin(list(hot_key_loads)), salt_count_map[key_hash]
        ).otherwise(1)
        # Salt by partition ID so that a retried task assigns its rows the same salt.
        left = left.withColumn(
            "_key_hash", key_hash.bitwiseXOR(F.spark_partition_id() % num_salts)
        )
        replicated_df = right.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        right = replicated_df.withColumn(
            "_key_hash", key_hash.bitwiseXOR(F.col("_piece"))
        ).drop("_piece")
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def prefilter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Drop most rows whose `key` is not in `keys_df`, using a Bloom filter to avoid shuffling `df`.

    False positives remain, so use this to cut expensive work ahead of an exact join. Each key sets
    three bits in one word. Only non-empty words are broadcast, at most `FILTER_WORDS`, and duplicate
    keys add nothing. With 'left_anti', returns the rows that the filter rejects instead.
    """

    def bloom_index_and_mask(col_name: str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(col_name)
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (40, 46, 52)
        )
        return F.pmod(key_hash, F.lit(FILTER_WORDS)), first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)

    word_index, mask = bloom_index_and_mask(*keys_df.columns)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = bloom_index_and_mask(key)
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on the single column of distinct keys in `keys_df`, shuffling very few non-matching rows."""
    (key,) = keys_df.columns
    candidates_df = (
        rows
        if is_small_input(rows) or will_be_broadcast(keys_df)
        else prefilter_by_keys(rows, key, keys_df)
    )
    return skew_aware_join(candidates_df, keys_df, [key], "left_semi").select(
        *rows.columns
    )


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that `semi_join_keys` excludes, shuffling very few of them."""
    (key,) = keys_df.columns
    if is_small_input(rows) or will_be_broadcast(keys_df):
        return skew_aware_join(rows, keys_df, [key], "left_anti").select(*rows.columns)
    false_positives_df = skew_aware_join(
        prefilter_by_keys(rows, key, keys_df), keys_df, [key], "left_anti"
    )
    return prefilter_by_keys(rows, key, keys_df, "left_anti").unionByName(
        false_positives_df
    )

"""Hash bucketing by key, so that lookups of a few keys can skip most files.

There are far too many buckets for directory partitioning, so the bucket is stored as a sorted column.
Parquet then skips row groups and pages whose statistics or dictionaries exclude the requested buckets.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.frames import is_small_input
from leadmill.core.keyed import semi_join_keys, skew_aware_join

BUCKETS = 1 << 24

# Maximum number of buckets pushed down to the Parquet reader as a filter. Larger key sets use a Bloom filter.
MAX_LISTED_BUCKETS = 10_000

# A Bloom filter goes through the driver, so it only pays off with at least this many table rows per requested key.
MIN_ROWS_PER_FILTERED_KEY = 16

# Parquet page skipping needs one equality predicate per bucket. Each bucket then costs one page read.
MAX_SINGLE_BUCKETS = 512
ROWS_PER_PAGE = 1000


def small_page_options() -> dict[str, str]:
    """Return Parquet writer options that keep pages small, for tables that are read by bucket."""
    return {
        "parquet.page.row.count.limit": str(ROWS_PER_PAGE),
        "parquet.page.size.row.check.min": "10",
    }


def bucket_for_key(key: str) -> Column:
    """Return the hash bucket of the `key` column, aliased as `bucket`."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def range_partition_by_bucket(
    df: DataFrame, sort_cols: Sequence[str] = ("bucket",)
) -> DataFrame:
    """Range-partition by `bucket` and sort each partition by `sort_cols`. A hot bucket spans several partitions."""
    return df.repartitionByRange(
        "bucket", F.xxhash64(*df.columns)
    ).sortWithinPartitions(*sort_cols)


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a balanced OR tree of equality predicates, since a linear chain would be too deep for the planner."""
    if not (mid := len(buckets) // 2):
        return f"bucket = {buckets[0]}"
    return f"({_build_bucket_predicate(buckets[:mid])} OR {_build_bucket_predicate(buckets[mid:])})"


class BucketKeyFilter:
    """Filters bucketed tables by a single-column DataFrame of distinct keys, which is evaluated more than once."""

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys, (self._name,) = keys_df, keys_df.columns

    @cached_property
    def _count(self) -> int:
        return self._keys.count()

    @cached_property
    def _buckets(self) -> list[int]:
        return sorted(
            row.bucket
            for row in self._keys.select(bucket_for_key(self._name)).collect()
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys, without the `bucket` column."""
        if is_small_input(df):
            return self._among(df, self._keys)
        if self._count > MAX_LISTED_BUCKETS:
            if self._count * MIN_ROWS_PER_FILTERED_KEY <= df.count():
                return semi_join_keys(df, self._keys).drop("bucket")
            # Force a sort-merge join: Spark sizes long keys by their compressed table and would broadcast too many.
            return self._among(df, self._keys.hint("merge"))
        if not self._count:
            return df.limit(0).drop("bucket")
        pruned_df = df.where(f"bucket IN ({', '.join(map(str, self._buckets))})")
        can_skip_pages = len(self._buckets) <= MAX_SINGLE_BUCKETS
        # Apply the IN filter first so that non-matching rows in a page are not tested against every equality predicate.
        return self._among(
            (
                pruned_df.where(_build_bucket_predicate(self._buckets))
                if can_skip_pages
                else pruned_df
            ),
            self._keys,
        )

    def _among(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return (
            skew_aware_join(df, keys_df, [self._name], "left_semi")
            .select(*df.columns)
            .drop("bucket")
        )

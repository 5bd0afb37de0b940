"""Tables stored as plain Parquet directories. Each table assumes a single writer at a time.

Reports that can be recomputed are simply overwritten. Tables with downstream dependents are written
as a new snapshot. Incremental tables, such as the lead history, get a new subdirectory per write and
are merged on read, so write cost depends only on the new data. Neither is rewritten in place, so a crash
cannot lose previously stored data. Nothing is deleted: `obsolete_folders` lists what is safe to remove.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.core.buckets import (
    BucketKeyFilter,
    bucket_for_key,
    range_partition_by_bucket,
    small_page_options,
)
from leadmill.core.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    SMALL_ROW_GROUP_OPTIONS,
    exists,
    is_write_complete,
    list_matching_children,
)
from leadmill.core.frames import create_empty_df, is_small_input, will_be_broadcast
from leadmill.core.keyed import skew_aware_join, prefilter_by_keys
from leadmill.core.scratch import materialize

FOLDERS_PER_MERGE = 8


class ParquetTable:
    """A directory of Parquet files that any other tool can read.

    Set `large_values` for data such as pages or payloads to keep row groups small, because a reader
    decodes thousands of rows from a row group at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, large_values: bool = False
    ) -> None:
        self.spark, self.path = spark, path
        self._options = SUCCESS_MARKER_OPTIONS | (
            SMALL_ROW_GROUP_OPTIONS if large_values else {}
        )

    def exists(self) -> bool:
        """Return whether a write to the table has completed."""
        return is_write_complete(self.spark, self.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current table. Passing a schema skips schema inference."""
        return (
            self.spark.read if schema is None else self.spark.read.schema(schema)
        ).parquet(self.path)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read all rows appended so far, or return an empty DataFrame if the path does not exist."""
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.read(StructType.fromDDL(schema))

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        df.write.options(**self._options).mode("overwrite").parquet(self.path)
        return self.read(df.schema)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and return the full table."""
        df.write.options(**self._options).mode("append").parquet(self.path)
        return self.read(df.schema)

    def lacking(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        if not exists(self.spark, self.path):
            return df
        return df.join(
            self.read(df.select(*key_columns).schema), list(key_columns), "left_anti"
        ).select(*df.columns)

    def add_new(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Append rows whose keys are not yet stored, so reruns are idempotent. Keys must be unique in `df`."""
        return self.append(self.lacking(df, key_columns))


class SnapshotTable:
    """A table replaced in full on each write. Readers see the previous snapshot until the next is complete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _numbers(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in list_matching_children(
                self.spark, self.path, "edition-([0-9]+)"
            )
        )

    def edition(self, number: int) -> ParquetTable:
        """Return the snapshot with the given number."""
        return ParquetTable(self.spark, f"{self.path}/edition-{number:08d}")

    def latest(self, before: float = math.inf) -> int | None:
        """Return the number of the latest complete snapshot, or None if there is none."""
        return next(
            (
                n
                for n in reversed(self._numbers())
                if n < before and self.edition(n).exists()
            ),
            None,
        )

    def next_number(self) -> int:
        """Return the next snapshot number."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def exists(self) -> bool:
        """Return whether a complete snapshot exists."""
        return self.latest() is not None

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame."""
        return self.edition(self.latest() or 0).read()

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Publish `df` as the next snapshot and return the stored rows."""
        return self.edition(self.next_number()).overwrite(df)

    def obsolete_folders(self) -> list[str]:
        """Return the paths of snapshots older than the latest."""
        latest = self.latest() or 0
        return [
            self.edition(number).path for number in self._numbers() if number < latest
        ]


class BatchRange(NamedTuple):
    """The inclusive range of batch IDs covered by one directory."""

    first: int
    last: int


class BatchedTable:
    """A table written in numbered batches. A batch becomes visible once its directory is complete.

    `merge` selects the rows to retain, such as the latest per key. It is applied to each
    batch on write, and across batches on read.

    Before a write, the most recent directories are compacted if enough of similar size have accumulated,
    so the number of directories a reader opens grows logarithmically with the number of batches.
    With `bucket_by`, rows are clustered by that column's hash bucket so `read_touched` can prune buckets.
    """

    # Sort order within each file of a bucketed table.
    _file_order: Sequence[str] = ("bucket",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._merge = merge
        self._bucket_by = bucket_by
        self.schema = f"{schema}, batch_id BIGINT" + (
            ", bucket INT" if bucket_by else ""
        )

    def _spans(self) -> list[BatchRange]:
        matches = list_matching_children(
            self.spark, self.path, "(?:batch|merged-([0-9]+))-([0-9]+)"
        )
        return [
            BatchRange(int(match[1] or match[2]), int(match[2])) for match in matches
        ]

    def _live(self, before: float = math.inf) -> list[BatchRange]:
        """Return the active batch ranges, now or `before` a batch. Superseded ranges are not checked for completion."""
        active_spans = []
        for span in sorted(self._spans(), key=lambda span: (-span.last, span.first)):
            if span.last < before and is_write_complete(self.spark, self._folder(span)):
                active_spans.append(span)
                before = span.first
        return active_spans[::-1]

    def _folder(self, span: BatchRange) -> str:
        prefix = "batch" if span.first == span.last else f"merged-{span.first:08d}"
        return f"{self.path}/{prefix}-{span.last:08d}"

    def _load(self, spans: Sequence[BatchRange]) -> DataFrame:
        if not spans:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, spans))

    def _merged(self, spans: Sequence[BatchRange]) -> DataFrame:
        """Return the compacted rows of these ranges, including any tombstones for earlier batches."""
        df = self._load(spans)
        return self._merge(df) if self._merge and len(spans) > 1 else df

    def _content(self, spans: Sequence[BatchRange]) -> DataFrame:
        return self._merged(spans)

    def _store(self, df: DataFrame, span: BatchRange) -> None:
        template_df = create_empty_df(self.spark, self.schema)
        df = df.withColumn("batch_id", F.lit(span.last))
        df = template_df.unionByName(df, allowMissingColumns=True).select(
            *template_df.columns
        )
        if self._bucket_by:
            df = df.withColumn("bucket", bucket_for_key(self._bucket_by))
            is_small_batch = span.first == span.last and is_small_input(df)
            df = (
                df.sortWithinPartitions(*self._file_order)
                if is_small_batch
                else self._laid_out(df, span)
            )
        options = SUCCESS_MARKER_OPTIONS | (
            SMALL_ROW_GROUP_OPTIONS | small_page_options() if self._bucket_by else {}
        )
        df.write.options(**options).mode("overwrite").parquet(self._folder(span))

    def _laid_out(self, df: DataFrame, span: BatchRange) -> DataFrame:
        """Range-partition one directory's rows by bucket and sort within each partition."""
        return range_partition_by_bucket(df, self._file_order)

    def _merge_folders(self, spans: Sequence[BatchRange]) -> BatchRange:
        merged_span = BatchRange(spans[0].first, spans[-1].last)
        self._store(self._merged(spans), merged_span)
        return merged_span

    def next_batch_id(self) -> int:
        """Return the next batch ID."""
        return max((span.last for span in self._live()), default=-1) + 1

    def is_empty(self, before: float = math.inf) -> bool:
        """Return whether there are no complete batches, or none `before` the given batch."""
        return not self._live(before)

    def write(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write `df` as a batch, filling missing columns with null. Reusing the latest ID overwrites that batch."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        active_spans = self._live(batch_id) if batch_id >= FOLDERS_PER_MERGE else []
        while (
            len(recent_spans := active_spans[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE
        ):
            if (
                recent_spans[0].last - recent_spans[0].first
                > recent_spans[-1].last - recent_spans[1].first
            ):
                break
            active_spans[-FOLDERS_PER_MERGE:] = [self._merge_folders(recent_spans)]
        self._store(
            self._merge(df) if self._merge else df, BatchRange(batch_id, batch_id)
        )
        return batch_id

    def replace_all(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with `df`, which may be derived from the table itself."""
        self._store(df, BatchRange(0, self.next_batch_id()))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._content([BatchRange(batch_id, batch_id)]).drop(
            "batch_id", "bucket"
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state `before` a batch. Later writes do not affect the returned DataFrame."""
        return self._content(self._live(before)).drop("batch_id", "bucket")

    def read_touched(
        self,
        key_filter: BucketKeyFilter,
        before: float = math.inf,
        where: Column | None = None,
    ) -> DataFrame:
        """Read all unmerged rows for the given `bucket_by` values, pruning other buckets.

        Unlike a filter on the result, `where` also applies to the scans that choose the join strategy.
        """
        df = self._load(self._live(before))
        return key_filter.pick(df if where is None else df.where(where)).drop(
            "batch_id"
        )

    def compact(self) -> None:
        """Compact all active directories into one."""
        if len(active_spans := self._live()) > 1:
            self._merge_folders(active_spans)

    def obsolete_folders(self) -> list[str]:
        """Return the directories superseded by compaction, which new readers no longer need."""
        active_spans = self._live()
        superseded_spans = (
            span
            for span in sorted(self._spans())
            if active_spans
            and span not in active_spans
            and span.last <= active_spans[-1].last
        )
        return [self._folder(span) for span in superseded_spans]


class KeyedTable(BatchedTable):
    """A batched table where new rows for a key replace all earlier rows for that key. Null is a valid key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        super().__init__(spark, path, f"{schema}, cleared BOOLEAN")
        self.key = key

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, batch_id: int | None = None
    ) -> int:
        """Upsert `df` by key. Existing rows for the keys in `clear` are deleted even if `df` has no replacements."""
        if clear is not None:
            tombstones = (
                clear.select(self.key).distinct().withColumn("cleared", F.lit(True))
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self.write(df, batch_id)

    def _merged(self, spans: Sequence[BatchRange]) -> DataFrame:
        df = self._load(spans)
        if len(spans) < 2:
            return df
        if spans[0].first == 0:
            df = df.where(F.col("cleared").isNull())
        # Wrap the key in a struct to make the join null-safe.
        join_key = F.struct(self.key).alias("_key")
        # Skip the first directory when aggregating keys: it is usually by far the largest and supersedes nothing here.
        latest_batches = (
            self._load(spans[1:])
            .groupBy(join_key)
            .agg(F.max("batch_id").alias("newest"))
        )
        is_current = F.col("newest").isNull() | (F.col("newest") == F.col("batch_id"))

        def filter_current(candidates: DataFrame) -> DataFrame:
            return (
                skew_aware_join(
                    candidates.select("*", join_key), latest_batches, ["_key"]
                )
                .where(is_current)
                .select(*df.columns)
            )

        if is_small_input(df):
            return filter_current(df)
        # Materialize for accurate size statistics, so a small key set is broadcast and the table is not shuffled.
        latest_batches = materialize(latest_batches)
        if will_be_broadcast(latest_batches):
            return filter_current(df)
        # Otherwise shuffle only rows that may be superseded. Rows in the last directory are always current.
        is_last_batch = F.col("batch_id") == spans[-1].last
        updated_keys = latest_batches.select("_key.*")
        candidate_df, unchanged_df = (
            prefilter_by_keys(df.where(~is_last_batch), self.key, updated_keys, how)
            for how in ("left_semi", "left_anti")
        )
        return (
            filter_current(candidate_df)
            .union(unchanged_df)
            .union(df.where(is_last_batch))
        )

    def _content(self, spans: Sequence[BatchRange]) -> DataFrame:
        return self._merged(spans).where(F.col("cleared").isNull()).drop("cleared")

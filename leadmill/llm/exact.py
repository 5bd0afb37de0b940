"""Exact deduplication against a persistent index of text digests, using only DataFrame and SQL operations."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.filesystem import (
    ensure_directory,
    list_matching_children,
    qualify_path,
)
from leadmill.core.keyed import first_row_per_key, skew_aware_join
from leadmill.core.scratch import materialize, session_settings
from leadmill.functions.text import null_to_empty
from leadmill.llm.documents import column, pack_row_struct

Normalizer = Callable[[Column], Column]

# Lets a sort-merge join skip sorting buckets that consist of a single sorted file.
_BUCKETED_SCAN_ORDERING_CONF = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


class DigestIndex:
    """Persistent index mapping each text's SHA-256 `digest` to `keep_id`, the id of the retained row.

    Stored in `folder` as a Parquet table bucketed and sorted by digest, so new data is joined bucket by bucket
    and the index itself is never shuffled. The context manager registers a temporary name in the catalog; the
    files persist after exit. An existing index keeps its bucket count. A new one uses `buckets`, which defaults
    to the number of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        existing = [
            int(match[1])
            for match in list_matching_children(spark, str(folder), "buckets-([0-9]+)")
        ]
        self.buckets = (
            existing[0]
            if existing
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.spark, self.path = (
            spark,
            f"{str(folder).rstrip('/')}/buckets-{self.buckets}",
        )
        self._table = f"digest_index_{uuid.uuid4().hex}"

    def __enter__(self) -> "DigestIndex":
        ensure_directory(self.spark, self.path)
        location = (
            qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE {self._table}")

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        return self.spark.table(self._table)

    def lacking(self, entries: DataFrame) -> DataFrame:
        """Return the entries missing from the index, using a sort-merge anti-join. Expects one row per `digest`."""
        return entries.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, entries: DataFrame) -> None:
        """Append the entries missing from the index, as one sorted file per bucket. Retry the call after a crash.

        To compact small files or change the bucket count, add all of this index's `entries()` to a new index.
        """
        with session_settings(self.spark, _BUCKETED_SCAN_ORDERING_CONF):
            self.lacking(entries).select("digest", "keep_id").write.insertInto(
                self._table
            )


def flag_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    loads: int = 1,
    normalize: Normalizer | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the texts to the index and return each row's id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts already in the index retain their `keep_id`. Among new duplicates, the row with the largest id is kept.
    `group_size` counts identical texts within `docs`. The operation is idempotent. Rows are appended in `loads`
    batches in descending id order, so a restart does not need to append completed batches again.

    Null texts are treated as empty. Texts of any length are hashed in full, after `normalize`, and never shuffled.
    Null ids rank lowest. If several rows have the same id and text, only one is kept. Other columns are
    ignored, and empty input produces empty output.
    """
    keyed_df = docs.select(
        *_id_and_digest_columns(id_col, text_col, normalize),
        F.monotonically_increasing_id().alias("row"),
    )
    digests_df = materialize(keyed_df)
    for batch_df in _split_by_descending_id(digests_df, loads):
        index.add(batch_df.groupBy("digest").agg(F.max("id").alias("keep_id")))

    best_row = F.max(F.struct("id", "row")).alias("best")
    groups_df = digests_df.groupBy("digest").agg(
        F.count("*").alias("group_size"), best_row
    )
    indexed_groups_df = materialize(
        groups_df.join(index.entries().hint("merge"), "digest")
    )
    return skew_aware_join(digests_df, indexed_groups_df, ["digest"], "inner").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (
            (F.col("row") == F.col("best.row"))
            & F.col("id").eqNullSafe(F.col("keep_id"))
        ).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    normalize: Normalizer | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `flag_exact_duplicates` marks as `kept`, with all their original columns."""
    flagged_df = flag_exact_duplicates(docs, index, 1, normalize, id_col, text_col)
    kept_digests_df = flagged_df.where("kept").select(
        F.unhex("text_sha256").alias("digest"), F.col("group_size") > 1
    )
    joined_df = skew_aware_join(
        docs.select(
            *_id_and_digest_columns(id_col, text_col, normalize), pack_row_struct(docs)
        ),
        materialize(kept_digests_df.toDF("digest", "repeated")),
        ["digest"],
        "inner",
    )
    deduplicated_df = first_row_per_key(
        joined_df.where("repeated"), ["digest"], [F.desc("id")]
    )
    return joined_df.where("NOT repeated").union(deduplicated_df).select("row.*")


def _id_and_digest_columns(
    id_col: str, text_col: str, normalize: Normalizer | None
) -> list[Column]:
    text = null_to_empty(column(text_col))
    digest = F.unhex(F.sha2(null_to_empty(normalize(text)) if normalize else text, 256))
    return [column(id_col).cast("long").alias("id"), digest.alias("digest")]


def _split_by_descending_id(df: DataFrame, loads: int) -> list[DataFrame]:
    """Split the rows by id range into `loads` batches of roughly equal size, highest ids first."""
    if loads == 1:
        return [df]
    boundaries = (
        df.agg(F.percentile_approx("id", [i / loads for i in range(1, loads)])).first()[
            0
        ]
        or []
    )
    batch_index = sum(
        (F.when(F.col("id") > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    return [df.where(batch_index == i) for i in range(len(boundaries), -1, -1)]

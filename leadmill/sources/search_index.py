"""A persistent inverted index over a lead list, so that searches avoid a full table scan."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.buckets import (
    BucketKeyFilter,
    bucket_for_key,
    range_partition_by_bucket,
)
from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch, materialize
from leadmill.core.substrings import (
    MIN_SAMPLED_BYTES,
    find_substring_matches,
    explode_ngrams_by_phase,
    explode_sampled_ngrams,
)
from leadmill.operators.screening import SearchFields, unpivot_search_fields
from leadmill.sources.tables import BatchedTable, BatchRange

_FIELDS_SCHEMA = (
    "seq BIGINT, business_name STRING, lead_score DOUBLE, field INT, text STRING"
)

# Approximate number of postings a task buffers before grouping them into posting lists.
POSTINGS_PER_BATCH = 1 << 21
_MAX_POSTING_LIST_LENGTH = 256


def _sum_gram_counts(frequencies: DataFrame) -> DataFrame:
    return frequencies.groupBy("gram").agg(F.sum("count").alias("count"))


class _PostingsTable(BatchedTable):
    """One row per n-gram and text. Rows are small and numerous, so they are shuffled and sorted as posting lists."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "gram BIGINT, text_id BIGINT", bucket_by="gram")

    def _laid_out(self, df: DataFrame, batch_range: BatchRange) -> DataFrame:
        def build_posting_lists(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            grams, text_ids = (
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            )
            sort_indices = np.argsort(grams, kind="stable")
            grams = grams[sort_indices]
            is_list_start = np.append(True, grams[1:] != grams[:-1])
            is_list_start[::_MAX_POSTING_LIST_LENGTH] = True
            offsets = np.append(np.flatnonzero(is_list_start), len(grams)).astype(
                np.int32
            )
            return pa.record_batch(
                [
                    grams[is_list_start],
                    pa.ListArray.from_arrays(offsets, text_ids[sort_indices]),
                ],
                ["gram", "texts"],
            )

        def group_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in filter(len, batches):
                buffer.append(batch)
                if sum(map(len, buffer)) >= POSTINGS_PER_BATCH:
                    yield build_posting_lists(buffer)
                    buffer = []
            if buffer:
                yield build_posting_lists(buffer)

        posting_lists = df.select("gram", "text_id").mapInArrow(
            group_postings, "gram BIGINT, texts ARRAY<BIGINT>"
        )
        text_id = F.explode("texts").alias("text_id")
        batch_id = F.lit(batch_range.last).cast("bigint").alias("batch_id")
        return range_partition_by_bucket(
            posting_lists.select("*", bucket_for_key("gram"))
        ).select("gram", text_id, batch_id, "bucket")


class SearchIndex(SearchFields):
    """An index of a lead list's search fields, stored in four tables that are each bucketed by their lookup key.

    `frequencies` identifies a term's rarest n-grams, `postings` maps those to IDs in `texts`, and `fields` maps
    a matching text to its leads. IDs and n-grams may collide, but every candidate text is verified, so results
    are identical to a full scan. The first three tables are append-only: each text is tokenized once, however
    many leads and list versions contain it. An index that has never been updated returns no matches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.frequencies = BatchedTable(
            spark,
            f"{folder}/frequencies",
            "gram BIGINT, count BIGINT",
            _sum_gram_counts,
            "gram",
        )
        self.postings = _PostingsTable(spark, f"{folder}/postings")
        self.texts = BatchedTable(
            spark, f"{folder}/texts", "text_id BIGINT, text STRING", bucket_by="text_id"
        )
        self.fields = BatchedTable(
            spark, f"{folder}/fields", _FIELDS_SCHEMA, bucket_by="text"
        )

    def exists(self) -> bool:
        """Return whether at least one update has completed."""
        return not self.fields.is_empty()

    def update(self, leads: DataFrame) -> None:
        """Index a cleaned lead list, replacing the previous one. After a crash the previous list stays active; retry."""
        fields = unpivot_search_fields(leads)
        batch_id = self.texts.next_batch_id()
        unindexed_texts = (
            fields.select("text")
            .distinct()
            .join(self.texts.read(), "text", "left_anti")
        )
        with Scratch() as scratch:
            # Sequential IDs compress much better than hashes. Each update gets its own high bits.
            text_id = F.monotonically_increasing_id().bitwiseXOR(
                F.shiftleft(F.xxhash64(F.lit(batch_id)), 33)
            )
            new_texts = scratch.materialize(
                unindexed_texts.withColumn("text_id", text_id)
            )
            if not new_texts.isEmpty():
                self.postings.write(explode_sampled_ngrams(new_texts), batch_id)
                self.frequencies.write(
                    self.postings.read_batch(batch_id).withColumn("count", F.lit(1)),
                    batch_id,
                )
                # Only this write commits the batch ID, so the next update overwrites an incomplete one.
                self.texts.write(new_texts, batch_id)
        self.fields.replace_all(fields)

    def obsolete_folders(self) -> list[str]:
        """Return the directories that new readers no longer need."""
        tables = (self.frequencies, self.postings, self.texts, self.fields)
        return [folder for table in tables for folder in table.obsolete_folders()]

    def all_texts(self) -> DataFrame:
        """Return all indexed texts, including those found only in earlier versions of the list."""
        return self.texts.read().select("text")

    def containing(self, terms: DataFrame) -> DataFrame:
        """Return the (`term`, `text`) pairs where the text contains the term.

        Terms too short for an n-gram lookup match much of any list, so they share a single scan of all texts.
        """
        is_short = F.octet_length("term") < MIN_SAMPLED_BYTES
        with Scratch() as scratch:
            distinct_terms = terms.toDF("term").where(F.col("term") != "").distinct()
            terms = scratch.materialize(
                distinct_terms.withColumn("number", F.monotonically_increasing_id())
            )
            matches = materialize(self._look_up(terms.where(~is_short), scratch))
            short_terms = terms.where(is_short).select("term")
            return (
                matches
                if short_terms.isEmpty()
                else matches.union(
                    find_substring_matches(short_terms, self.all_texts())
                )
            )

    def with_terms(self, matches: DataFrame) -> DataFrame:
        """Join the search fields to their matching terms, reading only the buckets that hold matched texts."""
        return skew_aware_join(
            materialize(_lookup_by_key(matches, self.fields, "text")),
            matches,
            ["text"],
            "inner",
        )

    def _look_up(self, terms: DataFrame, scratch: Scratch) -> DataFrame:
        term_grams = scratch.materialize(explode_ngrams_by_phase(terms).drop("term"))
        gram_counts = skew_aware_join(
            term_grams,
            _sum_gram_counts(_lookup_by_key(term_grams, self.frequencies, "gram")),
            ["gram"],
        ).fillna(0, "count")
        rarest_grams = gram_counts.groupBy("number", "phase").agg(
            F.min_by("gram", "count"), F.min("count")
        )
        indexed_grams = rarest_grams.toDF("number", "phase", "gram", "n").where("n > 0")
        probes = scratch.materialize(
            indexed_grams.join(terms, "number").select("term", "gram")
        )
        postings = scratch.materialize(_lookup_by_key(probes, self.postings, "gram"))
        candidates = scratch.materialize(
            skew_aware_join(postings, probes, ["gram"], "inner").drop("gram").distinct()
        )
        candidate_texts = skew_aware_join(
            candidates,
            _lookup_by_key(candidates, self.texts, "text_id"),
            ["text_id"],
            "inner",
        )
        return candidate_texts.where(F.col("text").contains(F.col("term"))).select(
            "term", "text"
        )


def _lookup_by_key(keys_df: DataFrame, table: BatchedTable, key: str) -> DataFrame:
    return table.read_touched(BucketKeyFilter(keys_df.select(key).distinct()))

"""Test exact deduplication against reference SQL, and digest index persistence across runs."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadmill.llm.exact import DigestIndex, drop_exact_duplicates, flag_exact_duplicates
from leadmill.llm.queries import exact_copies
from leadmill.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import create_documents_df
from tests.support import (
    as_if_large,
    assert_same_rows,
    get_final_plan,
    rows,
    count_shuffled_rows,
)


def test_query_matches_sql_on_edge_cases(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    assert sum(not kept for _, _, _, kept, _ in expected) == 8
    with as_if_large(spark):
        assert_same_rows(exact_copies(spark, corpus_dir).collect(), expected)
    assert spark.catalog.listTables() == []


def test_index_preserves_keep_id_from_earliest_run(spark, tmp_path):
    def run_dedup(*documents):
        with DigestIndex(spark, tmp_path / "the team's index", buckets=3) as index:
            flagged_df = flag_exact_duplicates(
                create_documents_df(spark, documents), index, normalize=F.lower
            )
        return rows(flagged_df, "doc_id", "keep_id", "group_size", "kept")

    assert run_dedup((1, "a"), (2, "A")) == [(1, 2, 2, False), (2, 2, 2, True)]
    for _ in range(2):
        assert run_dedup((9, "a"), (8, "b")) == [(8, 8, 1, True), (9, 2, 1, False)]
    with DigestIndex(spark, tmp_path / "the team's index", buckets=50) as index:
        next_batch_df = create_documents_df(
            spark, [(20, "a"), (21, "c"), (22, "c"), (22, "c"), (23, None)]
        )
        assert rows(drop_exact_duplicates(next_batch_df, index), "doc_id", "text") == [
            (22, "c"),
            (23, None),
        ]
        assert (index.buckets, rows(index.entries(), "keep_id")) == (3, [2, 8, 22, 23])


def test_index_is_sorted_avoids_shuffle_and_recovers_from_partial_write(
    spark, tmp_path
):
    def create_entries_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "unhex(sha2(string(id), 256)) AS digest", "id AS keep_id"
        )

    with DigestIndex(spark, tmp_path, buckets=4) as index:
        index.add(create_entries_df(0, 1000))
        plan = get_final_plan(index.lacking(create_entries_df(995, 1005)))
        assert (
            "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
        )
        assert count_shuffled_rows(index.lacking(create_entries_df(995, 1005))) == 10
    files = sorted(Path(index.path).glob("*.parquet"))
    digests_per_file = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(files) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    files[0].unlink()
    with DigestIndex(spark, tmp_path) as index:
        index.add(create_entries_df(0, 1000))
        assert rows(index.entries(), "keep_id") == list(range(1000))

"""Tests for persisted tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from leadmill.core import buckets
from leadmill.core.keyed import first_row_per_key
from leadmill.core.scratch import (
    Scratch,
    get_checkpoint_dir,
    materialize,
    session_settings,
)
from leadmill.sources import tables
from leadmill.sources.tables import (
    BatchedTable,
    SnapshotTable,
    KeyedTable,
    ParquetTable,
)
from tests.support import (
    as_if_large,
    get_final_plan,
    create_df,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
)

SCHEMA = "key STRING, value INT"


def key_value_df(spark, *pairs):
    return create_df(
        spark, SCHEMA, [dict(key=key, value=value) for key, value in pairs]
    )


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    assert rows(table.read()) == []
    table.upsert(key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    before_df = table.read()
    table.upsert(
        key_value_df(spark, ("a", 6), (None, 7)),
        clear=key_value_df(spark, ("a", 0), ("b", 0)),
    )
    assert rows(table.read()) == [(None, 7), ("a", 6), ("c", 4)]
    assert before_df.count() == 5

    assert table.obsolete_folders() == []
    table.compact()
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "batch-00000000",
        "batch-00000001",
    ]
    table.upsert(key_value_df(spark, ("c", 8)))
    assert rows(table.read()) == [(None, 7), ("a", 6), ("c", 8)]
    assert not any("batch-00000000" in file for file in table.read().inputFiles())


def test_batch_folders_are_merged_as_they_accumulate_despite_crashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    expected = {}
    for batch_id in range(20):
        upserted_key = f"k{batch_id % 7}"
        deleted_key = f"k{batch_id * 3 % 11}"
        table.upsert(
            key_value_df(spark, (upserted_key, batch_id)),
            clear=key_value_df(spark, (deleted_key, 0)),
        )
        expected.pop(deleted_key, None)
        expected[upserted_key] = batch_id
        if batch_id == 3:
            (tmp_path / "merged-00000000-00000002" / "_SUCCESS").unlink()
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6
        if batch_id % 4 == 3:
            assert rows(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("listed_buckets", [10, 1])
def test_key_filter_prunes_unmatched_buckets(
    spark, tmp_path, monkeypatch, listed_buckets
):
    monkeypatch.setattr(buckets, "MAX_LISTED_BUCKETS", listed_buckets)
    table = BatchedTable(spark, str(tmp_path), "run BIGINT", bucket_by="run")
    for start in (0, 20_000):
        table.write(
            spark.range(start, start + 20_000, 1, 8).selectExpr("id div 50 AS run")
        )
    with as_if_large(spark):
        result_df = table.read_touched(
            buckets.BucketKeyFilter(spark.range(7, 9).toDF("run"))
        )
    assert rows(result_df, "run") == [7] * 50 + [8] * 50
    assert count_scanned_rows(result_df) <= (2500 if listed_buckets == 10 else 40_000)


def test_inset_filter_precedes_per_bucket_predicates(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), "run BIGINT", bucket_by="run")
    table.write(spark.range(100).selectExpr("nullif(id, 0) AS run"))
    with as_if_large(spark):
        result_df = table.read_touched(
            buckets.BucketKeyFilter(spark.range(20).selectExpr("nullif(id, 0) AS run"))
        )
    assert " INSET " in get_final_plan(result_df).partition(" OR ")[0]
    assert rows(result_df, "run") == list(range(1, 20))


def test_unmatched_rows_are_filtered_before_shuffle_when_bucket_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_LISTED_BUCKETS", 1)
    table = BatchedTable(spark, str(tmp_path), "run BIGINT", bucket_by="run")
    table.write(spark.range(20_000).selectExpr("id div 50 AS run"))
    with as_if_large(spark):
        result_df = table.read_touched(
            buckets.BucketKeyFilter(spark.range(7, 9).toDF("run"))
        )
        assert 100 <= count_shuffled_rows(result_df) < 1000


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_keys_covering_much_of_table_are_not_broadcast(
    spark, tmp_path, monkeypatch, threshold
):
    monkeypatch.setattr(buckets, "MAX_LISTED_BUCKETS", 10)
    table = BatchedTable(spark, str(tmp_path), "run BIGINT", bucket_by="run")
    table.write(spark.range(3000).toDF("run"))
    with as_if_large(spark), session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        result_df = table.read_touched(
            buckets.BucketKeyFilter(spark.range(0, 4000, 3).toDF("run"))
        )
        assert "Broadcast" not in get_final_plan(result_df)
    assert rows(result_df, "run") == list(range(0, 3000, 3))


def test_large_keyed_table_read_shuffles_only_potentially_replaced_rows(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key="key")
    table.upsert(
        key_value_df(spark, (None, 0), *((str(number), 0) for number in range(5000)))
    )
    table.upsert(key_value_df(spark, ("1", 1), ("2", 1), (None, 1)))
    table.upsert(
        key_value_df(spark, ("2", 2), ("2", 2)), clear=key_value_df(spark, ("0", 0))
    )
    with as_if_large(spark):
        result_df = table.read()
        assert count_shuffled_rows(result_df) < 100
    assert rows(result_df.where("value > 0")) == [
        (None, 1),
        ("1", 1),
        ("2", 2),
        ("2", 2),
    ]
    assert rows(result_df.where("value = 0"), "key") == sorted(map(str, range(3, 5000)))


def test_failed_overwrite_keeps_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="made-up crash"):
        table.overwrite(
            spark.range(1).selectExpr(
                "CAST(raise_error('made-up crash') AS STRING) AS key"
            )
        )
    assert rows(table.read()) == [("a", 1)]
    table.overwrite(key_value_df(spark, ("b", 2)))
    assert (table.latest(), rows(table.read())) == (1, [("b", 2)])
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "edition-00000000"
    ]


def test_uncommitted_batch_is_ignored_then_overwritten(spark, tmp_path):
    table = BatchedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: first_row_per_key(df, ["key"], ["value"]),
    )
    table.write(key_value_df(spark, ("a", 5), ("a", 4), ("b", 1)))
    table.write(key_value_df(spark, ("a", 0)))
    (tmp_path / "batch-00000001" / "_SUCCESS").unlink()
    assert rows(table.read()) == [("a", 4), ("b", 1)]
    assert table.write(key_value_df(spark, ("a", 3), ("b", 2))) == 1
    assert rows(table.read()) == [("a", 3), ("b", 1)]


def test_add_new_skips_existing_keys(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"))
    table.add_new(key_value_df(spark, ("a", 1)), ["key"])
    assert rows(table.add_new(key_value_df(spark, ("a", 2), ("b", 3)), ["key"])) == [
        ("a", 1),
        ("b", 3),
    ]


def test_scratch_files_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_files_are_deleted_when_no_longer_needed(spark):
    with Scratch() as scratch:
        first_df, second_df = (scratch.materialize(spark.range(3)) for _ in range(2))
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (first_df, second_df)
        ]
        scratch.keep_only(second_df)
        assert [file.exists() for file in files] == [False, True]
        assert second_df.count() == 3
    assert not files[1].exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

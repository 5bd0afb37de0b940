"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadmill.core.filesystem import (
    SMALL_ROW_GROUP_OPTIONS,
    SessionDirectory,
    create_session_directory,
)

# Shuffle files are not needed once a result is materialized. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Stacks of previous values, innermost last. Shared across threads, so the last block to exit restores the original.
_saved_settings: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)
_settings_lock = threading.Lock()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration within a `with` block."""
    with _settings_lock:
        for key, value in values.items():
            _saved_settings[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in values:
                if (value := _saved_settings[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
                if not _saved_settings[spark, key]:
                    del _saved_settings[spark, key]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _create_unique_directory(spark, tempfile.gettempdir()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_unique_directory(spark: SparkSession, parent: str) -> SessionDirectory:
    return create_session_directory(spark, parent, f"leadmill-{uuid.uuid4().hex}")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _create_unique_directory(spark, get_checkpoint_dir(spark)).path


class Scratch:
    """Tracks intermediate results so they can be deleted early. As a context manager, deletes them all on exit."""

    def __init__(self):
        self._stored: list[tuple[DataFrame, SessionDirectory]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.keep_only()

    def materialize(self, df: DataFrame, large_values: bool = False) -> DataFrame:
        """Write the DataFrame to Parquet and read it back.

        Downstream reads benefit from column pruning, and joins are planned with the actual size, not an estimate.
        """
        spark = df.sparkSession
        directory = _create_unique_directory(spark, get_checkpoint_dir(spark))
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(
                **(SMALL_ROW_GROUP_OPTIONS if large_values else {})
            ).parquet(f"{directory.path}/rows")
        materialized_df = spark.read.schema(df.schema).parquet(f"{directory.path}/rows")
        self._stored.append((materialized_df, directory))
        return materialized_df

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint the DataFrame, preserving its partitions and the row order within each."""
        get_checkpoint_dir(df.sparkSession)
        checkpointed_df = df.checkpoint()
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._stored.append((checkpointed_df, SessionDirectory(df.sparkSession, path)))
        return checkpointed_df

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete every result stored by this instance except the given DataFrames."""
        retained_ids = {id(df) for df in retained_dfs}
        for df, directory in self._stored:
            if id(df) not in retained_ids:
                directory.remove()
        self._stored = [
            (df, directory) for df, directory in self._stored if id(df) in retained_ids
        ]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the application; see `Scratch.materialize`."""
    return Scratch().materialize(df)

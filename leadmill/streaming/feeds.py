"""Streaming sources and the base class for streaming jobs."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadmill.core.scratch import create_scratch_dir
from leadmill.sources.inputs import input_schema, read_table, table_path

REPLAY_BATCHES = 3


def read_folder_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the named input table."""
    reader = spark.readStream.schema(input_schema(table_name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as roughly `batches` micro-batches, in arbitrary order, to backfill a job.

    The file source reads whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, data_dir, table_name)
    folder = table_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < batches:
        staging_path = f"{create_scratch_dir(spark)}/{table_name}"
        partition_id = F.pmod(F.xxhash64(*df.columns[:2]), F.lit(batches))
        df.withColumn("piece", partition_id).write.partitionBy("piece").parquet(
            staging_path
        )
        num_files = len(spark.read.schema(df.schema).parquet(staging_path).inputFiles())
        folder = f"{staging_path}/*"
    return read_folder_stream(
        spark, folder, table_name, max(math.ceil(num_files / batches), 1)
    )


class StreamingJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under one directory.

    Writes are idempotent by batch ID: a micro-batch that Spark replays after a crash overwrites
    its previous attempt. To restart, recreate the job with the same `folder`.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output for the batches committed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '30 seconds'. Without one, process all available data and stop."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the job's output."""
        self.start(stream_df).awaitTermination()
        return self.read()

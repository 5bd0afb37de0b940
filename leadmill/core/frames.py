"""DataFrame helpers that do not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession

# Spark reads at least this much of a file per task, so smaller inputs cannot overload a task regardless of skew.
SMALL_INPUT_BYTES = 4 << 20


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer prune downstream operations."""
    return spark.sql(
        f"SELECT record.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS record) LIMIT 0"
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the DataFrame's sources, based on Spark's file listing statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small_input(df: DataFrame, tasks: int = 1) -> bool:
    """Return whether the input is small enough for Spark to read with the given number of tasks."""
    return get_input_bytes(df) < SMALL_INPUT_BYTES * tasks


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )

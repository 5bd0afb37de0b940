"""Readers for the input tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadmill.core.filesystem import exists
from leadmill.core.frames import create_empty_df, get_input_bytes, is_small_input
from leadmill.operators.harvest import CaptureTables
from leadmill.operators.saved import repair_leads
from leadmill.schemas import INPUT_TABLES, LEGACY_RUN

_LEAD_TABLES = ("raw_leads", "saved_leads")
_OPTIONAL_TABLES = (*_LEAD_TABLES, "city_ledger")

# Minimum compressed input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 96 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def input_schema(name: str) -> StructType:
    """Return the schema of a table in `schemas.INPUT_TABLES`.

    Lead files that predate the run label column default to `LEGACY_RUN`. Null labels in other files stay null.
    """
    schema = StructType.fromDDL(INPUT_TABLES[name])
    if name in _LEAD_TABLES:
        schema["spin"].metadata = {"EXISTS_DEFAULT": f"'{LEGACY_RUN}'"}
    return schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The ledger and lead tables are optional and read as empty if missing from the directory."""
    path = table_path(data_dir, name)
    if (
        name in _OPTIONAL_TABLES
        and not exists(spark, path)
        and exists(spark, str(data_dir))
    ):
        return create_empty_df(spark, INPUT_TABLES[name])
    return spark.read.schema(input_schema(name)).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_saved_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved leads, with trimmed text, numeric scores and valid tiers."""
    return repair_leads(read_table(spark, data_dir, "saved_leads"))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages or files, partitioned for parsing.

    Parsing is much slower than reading, so a small table is first repartitioned across the available cores.
    Larger tables already have enough partitions, so their text is never shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, get_input_bytes(df) // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1 and is_small_input(df, tasks=4)
        else df
    )


def read_captures(spark: SparkSession, data_dir: str) -> CaptureTables:
    """Read the four capture tables from a data directory."""
    page_dfs = (
        read_documents(spark, data_dir, name)
        for name in ("search_pages", "listing_pages", "site_pages")
    )
    return CaptureTables(read_table(spark, data_dir, "city_responses"), *page_dfs)

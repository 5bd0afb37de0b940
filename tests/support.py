"""Test helpers for building small inputs and comparing results."""

import importlib
import inspect
import pkgutil
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

import leadmill.queries
from leadmill.core import frames, keyed, numbering
from leadmill.core.scratch import session_settings
from leadmill.schemas import INPUT_TABLES

NOON = datetime(2024, 5, 1, 12, 0)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def _to_arrow_table(schema, records):
    fields = [field.split() for field in schema.split(", ")]
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields]),
    )


def create_df(spark, table_or_schema, records):
    """Create a DataFrame from dicts, given an input table name or a DDL schema. Missing keys become null."""
    schema = INPUT_TABLES.get(table_or_schema, table_or_schema)
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_file(path, table_name, records):
    """Write dicts to a single Parquet file using the schema of an input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_TABLES[table_name], records), path)


def write_tables(folder, **tables):
    """Write all input tables to a folder and return its path. Tables that are not provided are written empty."""
    for name in INPUT_TABLES:
        write_file(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def evaluate_column_function(spark, func, values, dtype="STRING"):
    """Apply a column function to each value and return the results in input order."""
    input_df = create_df(
        spark,
        f"n INT, value {dtype}",
        ({"n": n, "value": value} for n, value in enumerate(values)),
    )
    return [
        result
        for _, result in sorted(input_df.select("n", func(input_df.value)).collect())
    ]


def rows(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, or as sorted values if exactly one is given."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing doubles to 12 significant digits."""

    def count_rows(records):
        return Counter(
            tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
            for row in records
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (len(extra), len(missing)) == (
        0,
        0,
    ), f"unexpected {extra[:3]}, missing {missing[:3]}"


def run_sql(sql, data_dir):
    """Run a SQL statement in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def _query_modules():
    names = (module.name for module in pkgutil.iter_modules(leadmill.queries.__path__))
    return [importlib.import_module(f"leadmill.queries.{name}") for name in names]


QUERIES = {
    name: function
    for module in _query_modules()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and not module.__name__.endswith("_sql")
}

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in _query_modules()
    for name in QUERIES
    if hasattr(module, name.upper())
}


@contextmanager
def as_if_large(spark):
    """Force the large-input code paths on small tables: salting, many partitions and no broadcast joins."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        session_settings(spark, conf),
        patch.object(frames, "SMALL_INPUT_BYTES", 0),
        patch.multiple(
            keyed,
            MIN_HOT_ROWS=2,
            FILTER_WORDS=4,
            TWO_STEP_BYTES=0,
            PARTITIONS_PER_MERGE=2,
        ),
        patch.object(numbering, "ROWS_PER_RANGE", 4),
    ):
        yield


def count_scanned_rows(df, among=None):
    """Execute the DataFrame with AQE disabled and return the number of rows output by its Parquet scans.

    If `among` is given, count only scans that read at least one of those files.
    """

    def should_count(scan):
        return among is None or not set(among).isdisjoint(scan.relation().inputFiles())

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    matching_scans = (
        scan for scan in scans if "parquet" in scan.nodeName() and should_count(scan)
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def count_shuffled_rows(df):
    """Execute the DataFrame with AQE disabled and return the number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

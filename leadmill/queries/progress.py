"""Queries over the progress events of past and active harvest runs."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators import progress
from leadmill.operators.jobs import validate_jobs
from leadmill.sources.inputs import read_table, read_tables


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its job, start time, status, lead count and duration."""
    events, jobs = read_tables(spark, data_dir, "run_events", "scrape_jobs")
    return progress.build_run_history(events, validate_jobs(jobs))


def tail_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 100 log lines of each run, oldest first."""
    return progress.tail_log(read_table(spark, data_dir, "run_events"))


def run_progress_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the displayed run status as of each progress event."""
    return progress.build_status_timeline(read_table(spark, data_dir, "run_events"))

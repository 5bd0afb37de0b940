"""Backfill queries that replay stored tables through a streaming job and return its final output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadmill.core.scratch import create_scratch_dir
from leadmill.schemas import LEAD_COLUMNS
from leadmill.sources.inputs import read_table, read_tables
from leadmill.streaming.background import BackgroundRuns
from leadmill.streaming.feeds import replay_table
from leadmill.streaming.harvest import HarvestJob, parse_capture_streams
from leadmill.streaming.leads import LeadIngestJob, RescoringJob
from leadmill.streaming.monitors import (
    LiveStatsJob,
    RunMonitorJob,
    RunProgressJob,
    SiteContactsJob,
)

_MONITOR_COLUMNS = """
    run_id business_type country max_cities state city city_index total_cities business_index total_businesses
    cities_completed total_leads progress_pct error started_at elapsed_seconds log_lines log status cancelled
    leads_found run_leads duration
""".split()


def stream_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the raw leads from search, listing and website captures, parsing each page once."""
    job = HarvestJob(
        spark,
        create_scratch_dir(spark),
        *read_tables(spark, data_dir, "scrape_jobs", "city_responses")
    )
    streams = (
        replay_table(spark, data_dir, table)
        for table in ("search_pages", "listing_pages", "site_pages")
    )
    return job.catch_up(parse_capture_streams(*streams))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit incoming leads to a raw store in micro-batches, deduplicated by business and run."""
    job = LeadIngestJob(
        spark, create_scratch_dir(spark), read_table(spark, data_dir, "scrape_jobs")
    )
    return job.catch_up(replay_table(spark, data_dir, "incoming_leads")).select(
        "seq", "job_id", *LEAD_COLUMNS
    )


def stream_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the scored table as raw leads arrive, correcting it when late rows change which duplicate is kept."""
    return RescoringJob(spark, create_scratch_dir(spark)).catch_up(
        replay_table(spark, data_dir, "raw_leads")
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate progress events into one live status row per run."""
    return RunProgressJob(spark, create_scratch_dir(spark)).catch_up(
        replay_table(spark, data_dir, "run_events")
    )


def stream_run_monitor(
    spark: SparkSession, data_dir: str, viewed_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Track each run's job, progress, elapsed time, rolling log and history entry as events arrive."""
    monitor = RunMonitorJob(
        spark, create_scratch_dir(spark), read_table(spark, data_dir, "scrape_jobs")
    )
    monitor.start(replay_table(spark, data_dir, "run_events")).awaitTermination()
    return monitor.read(viewed_at).select(*_MONITOR_COLUMNS)


def stream_live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's statistics, charts and run list as saved leads arrive."""
    return LiveStatsJob(spark, create_scratch_dir(spark)).catch_up(
        replay_table(spark, data_dir, "saved_leads")
    )


def stream_site_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each website's contacts as new captures arrive."""
    return SiteContactsJob(spark, create_scratch_dir(spark)).catch_up(
        replay_table(spark, data_dir, "site_pages")
    )


def stream_background_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store leads as they arrive, track progress, and publish a run's scored leads once it has succeeded."""
    runs = BackgroundRuns(
        spark, create_scratch_dir(spark), read_table(spark, data_dir, "scrape_jobs")
    )
    return runs.catch_up(
        replay_table(spark, data_dir, "incoming_leads"),
        replay_table(spark, data_dir, "run_events"),
    )

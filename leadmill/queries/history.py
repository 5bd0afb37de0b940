"""Queries that merge incoming leads into the history and the saved leads, and maintain the resume ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import jobs
from leadmill.operators.runs import lead_changes
from leadmill.plans import history
from leadmill.plans.cleaning import clean_history
from leadmill.plans.delivery import publish_changes
from leadmill.schemas import SCORE_METRIC_COLUMNS, TEXT_COLUMNS
from leadmill.sources.inputs import read_table, read_tables
from leadmill.sources.store import LeadStore


def validate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job with its first validation error or its run label, and quarantine the invalid jobs."""
    scrape_jobs = read_table(spark, data_dir, "scrape_jobs")
    history.validate_and_quarantine_jobs(scrape_jobs, LeadStore.in_scratch(spark))
    return jobs.validate_jobs(scrape_jobs)


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add run and job metadata to incoming leads, and quarantine those without a valid job."""
    incoming_leads, scrape_jobs = read_tables(
        spark, data_dir, "incoming_leads", "scrape_jobs"
    )
    return history.validate_and_quarantine_leads(
        incoming_leads, scrape_jobs, LeadStore.in_scratch(spark)
    )


def replace_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored rows of each incoming run and return the updated history."""
    raw_leads, incoming_leads, scrape_jobs = read_tables(
        spark, data_dir, "raw_leads", "incoming_leads", "scrape_jobs"
    )
    store = LeadStore.in_scratch(spark)
    history.import_history(raw_leads, store)
    load_no = history.replace_runs(incoming_leads, scrape_jobs, store)
    origin = F.when(F.col("load_no") == load_no, "current").otherwise("history")
    return store.raw_leads.read().select(origin.alias("origin"), "seq", *TEXT_COLUMNS)


def run_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's lead count and owning load from the manifest: 0 for the import, 1 for the incoming leads."""
    raw_leads, incoming_leads, scrape_jobs = read_tables(
        spark, data_dir, "raw_leads", "incoming_leads", "scrape_jobs"
    )
    store = LeadStore.in_scratch(spark)
    history.import_history(raw_leads, store)
    history.replace_runs(incoming_leads, scrape_jobs, store)
    return (
        store.raw_leads.manifest()
        .groupBy("spin", "owner")
        .agg(F.sum("leads").alias("leads"))
    )


def publish_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a change feed for CRM sync: the scored leads that the incoming runs insert, update or delete."""
    raw_leads, incoming_leads, scrape_jobs = read_tables(
        spark, data_dir, "raw_leads", "incoming_leads", "scrape_jobs"
    )
    store = LeadStore.in_scratch(spark)
    history.import_history(raw_leads, store)
    clean_history(store)
    base_version = store.scored_leads.latest()
    history.replace_runs(incoming_leads, scrape_jobs, store)
    result = clean_history(store)
    return (
        publish_changes(store, base_version)
        if result.has_input
        else lead_changes(result.leads, result.leads)
    )


def merge_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming leads of all jobs to the saved leads and deduplicate by business name."""
    saved_leads, incoming, scrape_jobs = read_tables(
        spark, data_dir, "saved_leads", "incoming_leads", "scrape_jobs"
    )
    merged = history.merge_deliveries(
        saved_leads, incoming, scrape_jobs, LeadStore.in_scratch(spark)
    )
    return merged.select(
        "origin", "seq", "job_id", *TEXT_COLUMNS, *SCORE_METRIC_COLUMNS
    )


def record_finished_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly finished cities to the ledger, remove successfully completed jobs and return the updated ledger."""
    ledger, events = read_tables(spark, data_dir, "city_ledger", "run_events")
    store = LeadStore.in_scratch(spark)
    history.import_ledger(ledger, store)
    return history.record_finished_cities(events, store)

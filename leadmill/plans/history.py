"""Jobs that maintain the raw lead history and the checkpoint ledger used to resume harvests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.cleaning import backfill_columns
from leadmill.operators.jobs import refused_jobs, get_valid_jobs
from leadmill.operators.ledger import apply_events
from leadmill.operators.runs import (
    first_in_each_run,
    merge_lead_lists,
    find_orphaned_leads,
    attach_job_metadata,
)
from leadmill.sources.store import LeadStore


def validate_and_quarantine_jobs(jobs_df: DataFrame, store: LeadStore) -> DataFrame:
    """Quarantine invalid jobs with their error, and return the valid ones."""
    store.table("refused_jobs").add_new(refused_jobs(jobs_df), ["job_id"])
    return get_valid_jobs(jobs_df)


def _label_or_quarantine(
    incoming_df: DataFrame, jobs_df: DataFrame, store: LeadStore
) -> DataFrame:
    valid_jobs_df = get_valid_jobs(jobs_df)
    store.table("quarantined_leads").add_new(
        find_orphaned_leads(incoming_df, valid_jobs_df), ["seq"]
    )
    return attach_job_metadata(incoming_df, valid_jobs_df)


def validate_and_quarantine_leads(
    incoming_df: DataFrame, jobs_df: DataFrame, store: LeadStore
) -> DataFrame:
    """Quarantine incoming leads that have no valid job, and return the rest, deduplicated, with their run label."""
    return _label_or_quarantine(incoming_df, jobs_df, store).distinct()


def import_history(history_df: DataFrame, store: LeadStore) -> int:
    """Load existing raw leads into the store, deduplicated by name within each run. Returns their `load_no`."""
    return store.replace_runs(first_in_each_run(backfill_columns(history_df)))


def replace_runs(incoming_df: DataFrame, jobs_df: DataFrame, store: LeadStore) -> int:
    """Overwrite the matching runs in the history with the incoming leads. Returns the new rows' `load_no`."""
    return store.replace_runs(
        first_in_each_run(_label_or_quarantine(incoming_df, jobs_df, store))
    )


def merge_deliveries(
    saved_df: DataFrame, incoming_df: DataFrame, jobs_df: DataFrame, store: LeadStore
) -> DataFrame:
    """Overwrite `merged_leads` with the saved list plus the incoming leads whose names are not already in it."""
    merged_df = merge_lead_lists(
        saved_df,
        attach_job_metadata(incoming_df, get_valid_jobs(jobs_df)),
        ["job_id", "seq"],
    )
    return store.table("merged_leads").overwrite(merged_df)


def import_ledger(entries_df: DataFrame, store: LeadStore) -> None:
    """Upsert existing ledger entries as is, replacing any stored entries for the same jobs."""
    store.ledger.upsert(entries_df.withColumn("origin", F.lit("ledger")))


def record_finished_cities(events_df: DataFrame, store: LeadStore) -> DataFrame:
    """Apply progress events to the stored ledger and return its finished cities.

    The ledger is small relative to the lead data, so it is cleaned up and rewritten in full.
    """
    ledger_df = store.ledger.read()
    completed_jobs_df = (
        events_df.where(F.col("event_type") == "run_done")
        .select(F.col("run_id").alias("job_id"))
        .distinct()
    )
    open_jobs_df = ledger_df.where(F.col("spin").isNotNull()).join(
        completed_jobs_df, "job_id", "left_anti"
    )
    store.ledger.upsert(
        apply_events(ledger_df, events_df).unionByName(
            open_jobs_df, allowMissingColumns=True
        ),
        clear=ledger_df,
    )
    return (
        store.ledger.read()
        .where(F.col("city").isNotNull())
        .select("job_id", "city", "origin")
    )

"""Supervise background harvests: handle cancellations and failures, and report each run's final status."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.harvest import DEFAULT_OPTIONS, CaptureTables, HarvestOptions
from leadmill.operators.jobs import get_valid_jobs
from leadmill.operators.progress import get_run_outcomes
from leadmill.plans.cleaning import CleaningResult, clean_history
from leadmill.plans.harvest import harvest
from leadmill.sources.store import LeadStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SupervisionResult:
    """Each run's outcome, the scoring result if any run succeeded, and the error that aborted the harvest, if any."""

    report: DataFrame
    cleaning: CleaningResult | None
    error: Exception | None


def request_stop(job_ids_df: DataFrame, store: LeadStore) -> None:
    """Signal the harvest running on this store, in any process, to cancel these jobs before its next wave."""
    request_no = store.stop_requests.next_batch_id()
    store.stop_requests.write(
        job_ids_df.select("job_id", F.lit(request_no).alias("request_no")), request_no
    )


def supervise(
    jobs_df: DataFrame,
    captures: CaptureTables,
    store: LeadStore,
    options: HarvestOptions = DEFAULT_OPTIONS,
    stop_after: DataFrame | None = None,
) -> SupervisionResult:
    """Harvest with event logging enabled, overwrite `run_report`, and score the history if any run succeeded.

    A job that is cancelled, or marked as failed in `stop_after`, keeps its finished cities and its ledger entry while
    the other jobs continue. An exception in the harvest itself fails all unfinished runs and is returned, not raised.
    The report contains the `get_run_outcomes` result for the stored events and each job's `stored_leads` count.
    """
    load_no = store.raw_leads.next_batch_id()
    harvest_error = None
    try:
        harvest(
            jobs_df, captures, store, replace(options, write_events=True), stop_after
        )
    except Exception as error:
        log.exception("the harvest failed")
        harvest_error = error
    new_leads_df = store.raw_leads.read().where(F.col("load_no") == load_no)
    lead_counts_df = new_leads_df.groupBy("job_id").agg(
        F.count("*").alias("stored_leads")
    )
    outcomes_df = get_run_outcomes(store.run_events.read()).withColumnRenamed(
        "run_id", "job_id"
    )
    report_df = outcomes_df.join(get_valid_jobs(jobs_df), "job_id", "left_semi").join(
        lead_counts_df, "job_id", "left"
    )
    report_df = store.table("run_report").overwrite(
        report_df.fillna(0, ["stored_leads"])
    )
    any_succeeded = not report_df.where(F.col("end_event") == "run_done").isEmpty()
    return SupervisionResult(
        report_df, clean_history(store) if any_succeeded else None, harvest_error
    )

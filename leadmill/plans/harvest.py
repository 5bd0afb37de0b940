"""Jobs that harvest captured pages into the store: new harvests, resumed harvests and end-to-end pipelines."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join
from leadmill.core.scratch import materialize
from leadmill.functions.text import null_to_empty
from leadmill.operators.cleaning import backfill_columns
from leadmill.operators.harvest import (
    DEFAULT_OPTIONS,
    CaptureTables,
    HarvestOptions,
    backlog,
)
from leadmill.operators.jobs import (
    JobRequest,
    create_job_table,
    get_valid_jobs,
    validate_jobs,
)
from leadmill.plans.cleaning import CleaningResult, clean_history
from leadmill.plans.delivery import deliver, prepare_payloads
from leadmill.plans.history import validate_and_quarantine_jobs
from leadmill.plans.waves import WaveHarvest
from leadmill.schemas import JOB_TAG_COLUMNS, TEXT_COLUMNS
from leadmill.sources.store import ARRIVAL_ORDER, JOB_COLUMNS, LeadStore
from leadmill.sources.web import Webhook

log = logging.getLogger(__name__)

Jobs = DataFrame | JobRequest | Iterable[JobRequest | tuple]


class ExitCode(IntEnum):
    """Process exit code of an end-to-end job."""

    SUCCESS = 0
    ERROR = 1
    NO_LEADS = 3


@dataclass(frozen=True)
class RunOutcome:
    """Result of `harvest_and_score`. A field is None if its step failed or did not run."""

    load_no: int | None
    cleaning: CleaningResult | None
    receipts: DataFrame | None
    errors: tuple[Exception, ...]

    @property
    def status(self) -> ExitCode:
        """The exit code. `NO_LEADS` takes precedence over `ERROR`."""
        if self.cleaning is not None and not self.cleaning.has_input:
            return ExitCode.NO_LEADS
        return ExitCode.ERROR if self.errors else ExitCode.SUCCESS


@dataclass(frozen=True)
class BatchOutcome:
    """Result of `run_batch`: the load number, the scored leads, and each job's `leads` count or `error`."""

    load_no: int
    cleaning: CleaningResult
    report: DataFrame


def _to_job_table(jobs: Jobs, store: LeadStore) -> DataFrame:
    if isinstance(jobs, DataFrame):
        return jobs
    return create_job_table(
        store.spark, [jobs] if isinstance(jobs, JobRequest) else jobs
    )


def harvest(
    jobs: Jobs,
    captures: CaptureTables,
    store: LeadStore,
    options: HarvestOptions = DEFAULT_OPTIONS,
    stop_after: DataFrame | None = None,
) -> int:
    """Harvest the jobs, overwriting any runs in the history that have the same labels.

    A job stays in the ledger until all its searches have succeeded. Jobs in `stop_after` stop after their
    `last_city` and are marked as cancelled, or as failed if they have an `error`. Pages parsed by an earlier
    harvest are not read again. Returns the `load_no` of the harvested leads in `store.raw_leads`.
    """
    load_no = store.raw_leads.next_batch_id()
    valid_jobs_df = validate_and_quarantine_jobs(
        _to_job_table(jobs, store), store
    ).withColumn("load_no", F.lit(load_no).cast("bigint"))
    WaveHarvest(
        valid_jobs_df.select(*JOB_COLUMNS), captures, store, options, ledger=None
    ).run(stop_after)
    return load_no


def get_open_jobs(store: LeadStore) -> DataFrame:
    """Return the unfinished jobs that were started or resumed in this store, with their `pending_cities` count.

    The count is null before a job's first wave. A job stays open as long as any of its cities has no capture.
    """
    return (
        store.ledger.read()
        .where(F.col("spin").isNotNull())
        .select(*JOB_COLUMNS, "pending_cities")
    )


def get_unstarted_jobs(jobs_df: DataFrame, store: LeadStore) -> DataFrame:
    """Return the jobs that are not in the ledger. Running only these leaves interrupted jobs for `resume`."""
    return materialize(
        jobs_df.join(
            store.ledger.read().select("job_id").distinct(), "job_id", "left_anti"
        )
    )


def resume(
    jobs_df: DataFrame,
    captures: CaptureTables,
    store: LeadStore,
    options: HarvestOptions = DEFAULT_OPTIONS,
    read_back: bool = True,
) -> DataFrame | None:
    """Resume the jobs in the ledger, adding the leads from their pending cities to their stored runs.

    All stored business names are preserved, regardless of intervening writes. The exception is old rows that were
    due to be replaced by a job that stopped before its first wave. `jobs_df` only needs to include jobs started
    outside this store. Returns the resumed runs, with `origin` set to 'stored' or 'new'. Reading them back takes
    several Spark jobs, so callers that only need the store updated can disable `read_back` and get None instead.
    """
    ledger_df = store.ledger.read()
    open_jobs_df = get_open_jobs(store).select(*JOB_COLUMNS)
    external_jobs_df = get_valid_jobs(jobs_df).join(
        ledger_df.select("job_id").subtract(open_jobs_df.select("job_id")), "job_id"
    )
    resumed_jobs_df = materialize(
        open_jobs_df.unionByName(external_jobs_df, allowMissingColumns=True).select(
            *JOB_COLUMNS
        )
    )
    harvester = WaveHarvest(resumed_jobs_df, captures, store, options, ledger_df)
    searched_cities_df = harvester.run().select(
        "job_id", "city_rank", F.lit("new").alias("origin")
    )
    if not read_back:
        return None
    return skew_aware_join(
        harvester.stored_leads(harvester.runs),
        searched_cities_df,
        ["job_id", "city_rank"],
    ).fillna("stored", ["origin"])


def publish_backlog(
    jobs_df: DataFrame,
    captures: CaptureTables,
    store: LeadStore,
    options: HarvestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite `backlog` (the collectors' work queue) and `jobs_lacking_searches`, and return the backlog."""
    backlog_df = store.table("backlog").overwrite(
        backlog(get_valid_jobs(jobs_df), captures, options)
    )
    search_counts_df = (
        backlog_df.where(F.col("source") == "search")
        .groupBy("job_id")
        .agg(F.count("*").alias("searches"))
    )
    store.table("jobs_lacking_searches").overwrite(search_counts_df)
    return backlog_df


def harvest_and_score(
    jobs: Jobs,
    captures: CaptureTables,
    store: LeadStore,
    options: HarvestOptions = DEFAULT_OPTIONS,
    webhook: Webhook | None = None,
) -> RunOutcome:
    """Harvest the jobs into the history, score the full history and prepare the delivery payloads.

    The existing history is still scored if the harvest fails. Payloads are sent only
    if a webhook is given. Errors are logged and returned in the outcome, not raised.
    """
    load_no = cleaning_result = receipts_df = None
    errors = []
    try:
        load_no = harvest(jobs, captures, store, options)
    except Exception as error:
        log.exception("the harvest failed; scoring the existing history")
        errors.append(error)
    try:
        cleaning_result = clean_history(store)
        if cleaning_result.has_input:
            payloads_df = prepare_payloads(cleaning_result.leads, store)
            receipts_df = deliver(payloads_df, store, webhook) if webhook else None
    except Exception as error:
        log.exception("scoring or delivery failed")
        errors.append(error)
    return RunOutcome(load_no, cleaning_result, receipts_df, tuple(errors))


def run_batch(
    jobs: Jobs,
    captures: CaptureTables,
    saved_df: DataFrame | None,
    store: LeadStore,
    options: HarvestOptions = DEFAULT_OPTIONS,
) -> BatchOutcome:
    """Harvest multiple jobs in one plan and score the resulting history.

    The history is replaced by the union of the saved list, stored history and new leads, deduplicated by business
    name in that order of precedence. Saved leads get a negative `load_no` that is lower than all earlier ones.
    """
    jobs = _to_job_table(jobs, store)
    load_no = harvest(jobs, captures, store, options)
    history_df = store.raw_leads.read()
    is_new = F.col("load_no") == load_no
    lead_counts_df = (
        history_df.where(is_new).groupBy("job_id").agg(F.count("*").alias("leads"))
    )
    report_df = (
        validate_jobs(jobs).join(lead_counts_df, "job_id", "left").fillna(0, ["leads"])
    )
    report_df = store.table("job_report").overwrite(
        report_df.select("job_id", *JOB_TAG_COLUMNS, "leads", "error")
    )

    tagged_df = skew_aware_join(
        history_df.where(is_new).drop(*JOB_TAG_COLUMNS),
        report_df.select("job_id", *JOB_TAG_COLUMNS),
        ["job_id"],
    )
    merged_df = history_df.where(~is_new).unionByName(tagged_df)
    if saved_df is not None:
        backfilled_df = backfill_columns(saved_df).select(
            F.lit(-1 - load_no).alias("load_no"), "seq", *TEXT_COLUMNS
        )
        merged_df = merged_df.unionByName(backfilled_df, allowMissingColumns=True)
    deduplicated_df = first_row_per_key(
        merged_df, [null_to_empty("business_name")], ARRIVAL_ORDER
    )
    store.raw_leads.replace_all(deduplicated_df.sortWithinPartitions("spin"))
    return BatchOutcome(load_no, clean_history(store), report_df)

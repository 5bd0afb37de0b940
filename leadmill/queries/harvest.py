"""Harvest queries that turn jobs and captured pages into raw and scored leads, plus yield reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import harvest
from leadmill.operators.jobs import get_valid_jobs
from leadmill.operators.searches import QUICK_MODE_LINKS
from leadmill.plans import harvest as harvest_plans
from leadmill.plans.cleaning import clean_and_score, clean_history
from leadmill.plans.history import import_history, import_ledger, replace_runs
from leadmill.schemas import LEAD_COLUMNS, SCORED_COLUMNS
from leadmill.sources.inputs import read_captures, read_table, read_tables
from leadmill.sources.store import LeadStore


def harvest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all jobs into the store: resolve cities, parse searches and listings, and add website contacts."""
    store = LeadStore.in_scratch(spark)
    harvest_plans.harvest(
        read_table(spark, data_dir, "scrape_jobs"),
        read_captures(spark, data_dir),
        store,
    )
    return store.raw_leads.read().select(*harvest.HARVEST_ORDER, *LEAD_COLUMNS)


def quick_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all jobs on the first three listings of each search and return the leads without storing them."""
    jobs = get_valid_jobs(read_table(spark, data_dir, "scrape_jobs"))
    options = harvest.HarvestOptions(links_per_search=QUICK_MODE_LINKS)
    return harvest.harvest_leads(jobs, read_captures(spark, data_dir), options)


def resume_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted jobs and return their stored leads plus the leads of cities not yet in the ledger."""
    jobs, raw_leads, ledger = read_tables(
        spark, data_dir, "scrape_jobs", "raw_leads", "city_ledger"
    )
    store = LeadStore.in_scratch(spark)
    import_history(raw_leads, store)
    import_ledger(ledger, store)
    return (
        harvest_plans.resume(jobs, read_captures(spark, data_dir), store)
        .select("origin", *LEAD_COLUMNS)
        .fillna("")
    )


def harvest_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop unfinished jobs at their last completed city, resume them, and return the stored leads at both stages."""
    jobs, events = read_tables(spark, data_dir, "scrape_jobs", "run_events")
    event_type = F.col("event_type")
    cutoffs = events.groupBy(F.col("run_id").alias("job_id")).agg(
        F.zeroifnull(
            F.max(F.when(event_type == "city_done", F.col("city_index")))
        ).alias("last_city"),
        F.bool_or(event_type == "run_done").alias("ended"),
    )
    captures = read_captures(spark, data_dir)
    store = LeadStore.in_scratch(spark)

    def read_snapshot(stage: str) -> DataFrame:
        return store.raw_leads.read().select(
            F.lit(stage).alias("stage"), *harvest.HARVEST_ORDER, *LEAD_COLUMNS
        )

    harvest_plans.harvest(
        jobs,
        captures,
        store,
        harvest.HarvestOptions(waves=2),
        stop_after=cutoffs.where("NOT ended"),
    )
    stopped_snapshot = read_snapshot("stopped")
    harvest_plans.resume(jobs, captures, store)
    return stopped_snapshot.union(read_snapshot("resumed"))


def harvest_with_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all jobs into the history in two waves and return the emitted progress events."""
    jobs, raw_leads = read_tables(spark, data_dir, "scrape_jobs", "raw_leads")
    store = LeadStore.in_scratch(spark)
    import_history(raw_leads, store)
    options = harvest.HarvestOptions(waves=2, write_events=True)
    harvest_plans.harvest(jobs, read_captures(spark, data_dir), store, options)
    return store.run_events.read().drop("ts", "message", "city_rank", "step")


def harvest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the collector backlog: each job's searches, listings and websites that have no usable capture."""
    jobs = read_table(spark, data_dir, "scrape_jobs")
    store = LeadStore.in_scratch(spark)
    return harvest_plans.publish_backlog(jobs, read_captures(spark, data_dir), store)


def harvest_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all jobs into the history, then clean and score all leads and prepare them for delivery."""
    jobs, raw_leads = read_tables(spark, data_dir, "scrape_jobs", "raw_leads")
    store = LeadStore.in_scratch(spark)
    import_history(raw_leads, store)
    result = harvest_plans.harvest_and_score(
        jobs, read_captures(spark, data_dir), store
    )
    if result.errors:
        raise result.errors[0]
    origin = F.when(F.col("load_no") == result.load_no, "harvest").otherwise("history")
    return result.cleaning.leads.select("id", origin.alias("origin"), *SCORED_COLUMNS)


def run_job_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs as one batch, append new businesses to the saved leads and score the merged list."""
    jobs, saved_leads = read_tables(spark, data_dir, "scrape_jobs", "saved_leads")
    result = harvest_plans.run_batch(
        jobs, read_captures(spark, data_dir), saved_leads, LeadStore.in_scratch(spark)
    )
    return result.cleaning.leads.select("id", "job_id", *SCORED_COLUMNS)


def batch_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the history with a batch's merged leads, upsert the incoming runs and score the result."""
    table_names = ("scrape_jobs", "saved_leads", "raw_leads", "incoming_leads")
    jobs, saved_leads, raw_leads, incoming_leads = read_tables(
        spark, data_dir, *table_names
    )
    store = LeadStore.in_scratch(spark)
    import_load = import_history(raw_leads, store)
    batch_load = harvest_plans.run_batch(
        jobs, read_captures(spark, data_dir), saved_leads, store
    ).load_no
    loads = {
        import_load: "history",
        batch_load: "batch",
        replace_runs(incoming_leads, jobs, store): "delivery",
    }
    origin = F.coalesce(
        *(F.when(F.col("load_no") == load_no, name) for load_no, name in loads.items()),
        F.lit("saved")
    )
    return clean_history(store).leads.select(
        "id", origin.alias("origin"), *SCORED_COLUMNS
    )


def resume_after_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unstarted jobs as a batch, resume interrupted jobs in the same store and return the resulting history."""
    jobs, raw_leads, ledger = read_tables(
        spark, data_dir, "scrape_jobs", "raw_leads", "city_ledger"
    )
    captures = read_captures(spark, data_dir)
    store = LeadStore.in_scratch(spark)
    import_load = import_history(raw_leads, store)
    import_ledger(ledger, store)
    leads = store.lead_list() if clean_and_score(raw_leads, store).has_input else None
    batch_load = harvest_plans.run_batch(
        harvest_plans.get_unstarted_jobs(jobs, store), captures, leads, store
    ).load_no
    harvest_plans.resume(jobs, captures, store, read_back=False)
    load_no = F.col("load_no")
    origin = (
        F.when(load_no < 0, "scored")
        .when(load_no == import_load, "history")
        .when(load_no == batch_load, "batch")
    )
    return (
        store.raw_leads.read()
        .select(origin.otherwise("resumed").alias("origin"), *LEAD_COLUMNS)
        .fillna("")
    )


def harvest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off per job from failed searches, failed listing loads, consent walls, empty pages and duplicates."""
    jobs = get_valid_jobs(read_table(spark, data_dir, "scrape_jobs"))
    return harvest.compute_harvest_funnel(jobs, read_captures(spark, data_dir))


def city_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lead yield per job and searched city, with running totals for the run and the store."""
    jobs, raw_leads = read_tables(spark, data_dir, "scrape_jobs", "raw_leads")
    return harvest.city_yield(
        get_valid_jobs(jobs), read_captures(spark, data_dir), raw_leads
    )

"""Queries that clean, score and compare the raw lead history."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.core.scratch import materialize
from leadmill.operators import cleaning, linking, payloads, runs
from leadmill.plans import cleaning as cleaning_plans
from leadmill.schemas import SCORED_COLUMNS
from leadmill.sources.inputs import read_table
from leadmill.sources.store import LeadStore


def clean_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history, deduplicate within each run, score every lead and store the ranked list."""
    result = cleaning_plans.clean_and_score(
        read_table(spark, data_dir, "raw_leads"), LeadStore.in_scratch(spark)
    )
    return result.leads.select("seq", "id", *SCORED_COLUMNS)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead counts before and after cleaning, and the Hot, Warm and Cold counts of the cleaned leads."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    return cleaning.cleaning_summary(raw_leads, cleaning.clean_leads(raw_leads))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each raw lead whether cleaning keeps it, which rule drops it and which lead it duplicates."""
    return cleaning.audit_duplicates(read_table(spark, data_dir, "raw_leads"))


def dedup_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full history by business name, with occurrence and distinct run counts for each name."""
    return runs.dedup_across_runs(read_table(spark, data_dir, "raw_leads"))


def link_duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads connected by shared emails or phone numbers, so that each owner is contacted only once."""
    return linking.link_leads(read_table(spark, data_dir, "raw_leads"))


def new_leads_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and previously seen businesses among each run's cleaned leads."""
    scored_leads = cleaning.clean_leads(read_table(spark, data_dir, "raw_leads"))
    return runs.count_new_leads_per_run(
        materialize(scored_leads.select("seq", "spin", "business_name", "priority"))
    )


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs by raw and cleaned row counts, tiers, contact coverage, and average score and completeness."""
    return runs.compute_run_quality(read_table(spark, data_dir, "raw_leads"))


def top_leads_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a call list for each city: its top 25 businesses across all runs, deduplicated by name."""
    top_leads = runs.get_top_leads_per_city(
        cleaning.clean_leads(read_table(spark, data_dir, "raw_leads"))
    )
    return top_leads.select(
        "city",
        "lead_rank",
        "seq",
        "business_name",
        "phone",
        "email",
        "spin",
        "lead_score",
        "priority",
    )


def build_webhook_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the scored leads, highest score first, into JSON payloads of at most 500 leads with their tier counts."""
    ranked_leads = cleaning.clean_and_rank(read_table(spark, data_dir, "raw_leads"))
    return payloads.build_payloads(ranked_leads).drop("payload_id")

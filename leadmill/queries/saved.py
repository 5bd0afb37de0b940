"""Queries that load, rescore and prepare the saved leads for outreach."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.functions.text import trimmed
from leadmill.operators import outreach, saved, screening
from leadmill.schemas import FLAG_COLUMNS, LEAD_COLUMNS, SCORE_METRIC_COLUMNS
from leadmill.sources.inputs import read_saved_leads, read_table
from leadmill.sources.store import LeadStore


def load_saved_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize the saved leads, using each lead's row position as its `id`."""
    leads_with_ids = saved.assign_ids(read_table(spark, data_dir, "saved_leads"))
    return saved.repair_leads(leads_with_ids).select(
        "seq", "id", *LEAD_COLUMNS, *SCORE_METRIC_COLUMNS
    )


def rescore_saved_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the saved leads with the current rules and report priority tier changes."""
    rescored = saved.rescore(read_table(spark, data_dir, "saved_leads"))
    return rescored.select(
        "seq",
        "old_score",
        "old_priority",
        *FLAG_COLUMNS,
        *SCORE_METRIC_COLUMNS,
        "tier_move"
    )


def normalize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the website and social links of each saved lead to absolute URLs."""
    return saved.normalize_links(read_table(spark, data_dir, "saved_leads")).select(
        "seq", *saved.LINK_COLUMNS
    )


def enrich_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company, industry and quality of each named lead, for loading into a CRM."""
    companies = outreach.filter_named_leads(read_table(spark, data_dir, "saved_leads"))
    return outreach.enrich(companies.select("seq", "company"))


def render_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a draft outreach message for each named lead. No messages are sent."""
    companies = outreach.filter_named_leads(read_table(spark, data_dir, "saved_leads"))
    return outreach.draft_messages(
        companies.select("seq", "company", trimmed("email").alias("email"))
    )


def screen_incoming_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming leads for duplicates by counting name, phone and email matches in the saved leads."""
    return screening.screen_leads(
        read_table(spark, data_dir, "incoming_leads"), read_saved_leads(spark, data_dir)
    )


def screen_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a search index of the saved leads, then screen incoming leads using only the index."""
    index = LeadStore.in_scratch(spark).search_index
    index.update(read_saved_leads(spark, data_dir))
    return screening.screen_leads(read_table(spark, data_dir, "incoming_leads"), index)

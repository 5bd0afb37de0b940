"""Queries over captured websites: contacts, summaries, links, archiving and prospects."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.functions.text import trimmed
from leadmill.operators import crawl, sites
from leadmill.plans import sites as site_plans
from leadmill.plans.cleaning import clean_and_score
from leadmill.schemas import SCORE_METRIC_COLUMNS, SITE_COLUMNS
from leadmill.sources.inputs import read_documents, read_table
from leadmill.sources.store import LeadStore


def scan_page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch count, failure count and latest successful snapshot for each captured URL."""
    sources = ("search", "listing", "site")
    return sites.build_snapshot_index(
        {source: read_table(spark, data_dir, f"{source}_pages") for source in sources}
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest HTML of each website under a filename-safe key and return the archive index."""
    archive = site_plans.archive_pages(
        read_table(spark, data_dir, "site_pages"), LeadStore.in_scratch(spark)
    )
    return sites.build_archive_index(archive)


def extract_site_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each website's first business email and first Instagram, Facebook and LinkedIn links."""
    return sites.site_contacts(read_documents(spark, data_dir, "site_pages")).drop(
        "fetched_at"
    )


def last_social_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract contacts with simpler rules: each website's first email of any kind and last link per social network."""
    return sites.extract_simple_site_contacts(
        read_documents(spark, data_dir, "site_pages")
    ).drop("fetched_at")


def extract_all_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct email addresses on each page, excluding image filenames."""
    return sites.extract_site_emails(read_documents(spark, data_dir, "site_pages"))


def summarize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's site, title, emails, link count and crawl time."""
    return sites.summarize_pages(read_documents(spark, data_dir, "site_pages"))


def filter_crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article links on each page, excluding links to files, categories and other namespaces."""
    return crawl.extract_crawl_links(read_documents(spark, data_dir, "site_pages"))


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page reachable from the seed pages via article links, with its depth and capture status."""
    return crawl.compute_crawl_depths(read_documents(spark, data_dir, "site_pages"))


def prospect_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one prospect per crawled website, tiered by email count, with a draft message."""
    return site_plans.build_prospects(
        read_table(spark, data_dir, "site_pages"), LeadStore.in_scratch(spark)
    )


def attach_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw lead to the email and social links extracted from its website."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    pages = read_documents(spark, data_dir, "site_pages")
    enriched = sites.attach_contacts(
        raw_leads.select("seq", trimmed("website").alias("website")), pages
    )
    return enriched.select("seq", "website", "page_id", *SITE_COLUMNS)


def refresh_lead_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history, then fill the stored leads' missing contact fields from their websites and rescore them."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    pages = read_documents(spark, data_dir, "site_pages")
    store = LeadStore.in_scratch(spark)
    refreshed = site_plans.refresh_contacts(
        clean_and_score(raw_leads, store).leads, pages, store
    )
    return refreshed.select(
        "seq", *SITE_COLUMNS, "fields_filled", "old_score", *SCORE_METRIC_COLUMNS
    )

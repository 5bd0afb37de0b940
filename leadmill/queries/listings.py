"""Queries over captured map searches and the business listings they link to."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators import listings, searches
from leadmill.plans.waves import quarantine_pages
from leadmill.sources.inputs import read_documents, read_table
from leadmill.sources.store import LeadStore


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct listing links from each captured search, in page order."""
    feeds = searches.parse_feeds(read_documents(spark, data_dir, "search_pages"))
    return searches.explode_links(feeds).select(
        "page_id", "link_rank", "job_id", "link"
    )


def sample_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three listing links of each search, for a cheap quick-mode trial of many jobs."""
    return searches.sample_links(read_documents(spark, data_dir, "search_pages"))


def quarantine_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine search pages that have no results feed for debugging, and return their metadata."""
    return quarantine_pages(
        read_table(spark, data_dir, "search_pages"), LeadStore.in_scratch(spark)
    ).drop("html")


def extract_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, name, phone, address and website from each successfully loaded listing."""
    fields = listings.listing_fields(read_documents(spark, data_dir, "listing_pages"))
    return fields.select(
        "page_id", "url", "title", "business_name", "phone", "address", "website"
    )


def reject_interstitials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as a real listing or an interstitial (consent or sign-in page)."""
    fields = listings.listing_fields(read_documents(spark, data_dir, "listing_pages"))
    return listings.flag_interstitials(fields).select("page_id", "url", "verdict")


def attach_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct listing link to its first successful capture and report whether it yields a lead."""
    links = extract_listing_links(spark, data_dir).select("link").distinct()
    return listings.attach_listings(
        links, read_documents(spark, data_dir, "listing_pages"), distinct_links=True
    )

"""Approximate aggregates and model predictions. Results have bounded error and are not exact."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators import estimates
from leadmill.plans import learning
from leadmill.sources.inputs import read_table, read_tables
from leadmill.sources.store import LeadStore


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of businesses, emails and phones in the history, per country and overall."""
    return estimates.estimate_distinct_contacts(
        read_table(spark, data_dir, "raw_leads")
    )


def approx_city_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical and worst-case time to harvest one city, per business type."""
    return estimates.estimate_city_durations(
        *read_tables(spark, data_dir, "run_events", "scrape_jobs")
    )


def frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, phones and websites shared by many leads, as candidates for the blocklist."""
    return estimates.find_frequent_contacts(read_table(spark, data_dir, "raw_leads"))


def infer_business_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on names and websites, and predict the business type of each named raw lead."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    return learning.train_business_type_model(
        raw_leads, LeadStore.in_scratch(spark)
    ).predictions


def learn_lead_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on manually assigned priority tiers and predict a tier for each saved lead."""
    saved_leads = read_table(spark, data_dir, "saved_leads")
    return learning.train_lead_quality_model(
        saved_leads, LeadStore.in_scratch(spark)
    ).predictions

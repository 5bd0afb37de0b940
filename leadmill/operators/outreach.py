"""Prepare outreach data: CRM fields, draft messages and prospects from crawled sites. Nothing is sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.text import null_to_empty, trimmed

MESSAGE_TEMPLATE = (
    "Hello {company},\n\nMay we show you how to reach more customers?\n\nKind regards"
)

# Placeholder labels for a lead; `operators.learning` provides model-based alternatives.
DEFAULT_INDUSTRY = "Ecommerce"
DEFAULT_QUALITY = "High"

# Minimum number of e-mail addresses a site needs for the 'High' and 'Medium' tiers.
HIGH_FROM, MEDIUM_FROM = 5, 2


def filter_named_leads(leads: DataFrame) -> DataFrame:
    """Add the trimmed business name as `company` and drop leads without one."""
    return leads.withColumn("company", trimmed("business_name")).where(
        F.col("company") != ""
    )


def enrich(
    companies: DataFrame,
    industry: str = DEFAULT_INDUSTRY,
    lead_quality: str = DEFAULT_QUALITY,
) -> DataFrame:
    """Add constant `industry` and `lead_quality` columns."""
    return companies.withColumns(
        {"industry": F.lit(industry), "lead_quality": F.lit(lead_quality)}
    )


def draft_messages(companies: DataFrame, template: str = MESSAGE_TEMPLATE) -> DataFrame:
    """Add a `message` by replacing the literal '{company}' in the template with the `company` column."""
    return companies.withColumn(
        "message", F.replace(F.lit(template), F.lit("{company}"), F.col("company"))
    )


def email_count_tier(
    email_count: Column,
    high_threshold: int = HIGH_FROM,
    medium_threshold: int = MEDIUM_FROM,
) -> Column:
    """Bucket an e-mail count into 'High', 'Medium' or 'Low'."""
    return (
        F.when(email_count >= high_threshold, "High")
        .when(email_count >= medium_threshold, "Medium")
        .otherwise("Low")
    )


def prospects(summaries: DataFrame, template: str = MESSAGE_TEMPLATE) -> DataFrame:
    """Aggregate page summaries into one prospect per website, named after its first non-empty page title."""
    pages = summaries.where(F.col("website") != "")
    sites = pages.groupBy("website").agg(
        F.count("*").alias("pages"),
        F.min_by("title", F.when(F.col("title") != "", F.col("page"))).alias("title"),
    )
    email_stats = (
        pages.where(F.col("emails_found") != "")
        .select("website", F.explode(F.split("emails_found", ",")).alias("email"))
        .distinct()
        .groupBy("website")
        .agg(F.count("*").alias("email_count"), F.min("email").alias("first_email"))
    )
    email_count = F.zeroifnull("email_count")
    companies = sites.join(email_stats, "website", "left").select(
        "website",
        "pages",
        email_count.alias("email_count"),
        null_to_empty("first_email").alias("first_email"),
        email_count_tier(email_count).alias("tier"),
        F.coalesce("title", "website").alias("company"),
    )
    return draft_messages(enrich(companies), template)

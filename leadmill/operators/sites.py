"""Extract contacts, summaries and archive copies from captured websites.

Each URL is represented by its latest loaded capture, regardless of HTTP status. Except for the
archive, pages are parsed before deduplication, so only the extracted fields are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join
from leadmill.functions import contacts
from leadmill.functions.markup import (
    Tag,
    extract_attribute_values,
    extract_first_texts,
    hrefs,
)
from leadmill.functions.text import null_to_empty, strip
from leadmill.functions.times import format_to_second
from leadmill.functions.urls import archive_key, host
from leadmill.operators.scoring import DEFAULT_RULES, ScoringRules, score_leads
from leadmill.schemas import SITE_COLUMNS


def latest_per_url(captures: DataFrame) -> DataFrame:
    """Return the latest row for each `url`, breaking ties by highest `page_id`."""
    return first_row_per_key(
        captures, ["url"], [F.desc("fetched_at"), F.desc("page_id")]
    )


def extract_from_latest_captures(
    site_pages: DataFrame, **expressions: Column
) -> DataFrame:
    """Evaluate the expressions on the `html` of each URL's latest loaded capture. URLs that never loaded are omitted."""
    loaded_pages = site_pages.where(F.col("html").isNotNull())
    return latest_per_url(
        loaded_pages.withColumns(expressions).select(
            "url", "page_id", "fetched_at", *expressions
        )
    )


@cache
def _first_contact_columns(blocklist: tuple[str, ...]) -> dict[str, Column]:
    html = F.col("html")
    return {
        "email": contacts.first_email(html, blocklist),
        "links": contacts.extract_first_social_links(hrefs(html)),
    }


def with_contacts(
    pages: DataFrame, blocklist: Sequence[str] = contacts.EMAIL_BLOCKLIST
) -> DataFrame:
    """Add the first business email and the first link to each social network in `html`, or '' if missing."""
    return (
        pages.withColumns(_first_contact_columns(tuple(blocklist)))
        .select("*", "links.*")
        .drop("links")
    )


def parse_sites(
    site_pages: DataFrame, blocklist: Sequence[str] = contacts.EMAIL_BLOCKLIST
) -> DataFrame:
    """Parse each capture into a `loaded` flag and its contacts. The result can be used in place of raw captures."""
    if "loaded" in site_pages.columns:
        return site_pages
    pages = site_pages.select(
        "url",
        "page_id",
        "fetched_at",
        F.col("html").isNotNull().alias("loaded"),
        "html",
    )
    return with_contacts(pages, blocklist).drop("html")


def site_contacts(
    site_pages: DataFrame, blocklist: Sequence[str] = contacts.EMAIL_BLOCKLIST
) -> DataFrame:
    """Return each site's first business email and first link to each social network, or '' if missing."""
    return latest_per_url(
        parse_sites(site_pages, blocklist).where("loaded").drop("loaded")
    )


def extract_simple_site_contacts(site_pages: DataFrame) -> DataFrame:
    """Return each site's first email, without filtering placeholders, and its last link to each social network."""
    html = F.col("html")
    email = contacts.first_email(html, blocklist=())
    links = contacts.extract_last_social_links(hrefs(html))
    return (
        extract_from_latest_captures(site_pages, email=email, links=links)
        .select("*", "links.*")
        .drop("links")
    )


def extract_site_emails(site_pages: DataFrame) -> DataFrame:
    """Return one row per `url` and distinct `email` on its page."""
    pages = extract_from_latest_captures(
        site_pages, emails=contacts.extract_distinct_emails(F.col("html"))
    )
    return pages.select("url", F.explode("emails").alias("email"))


def summarize_pages(site_pages: DataFrame) -> DataFrame:
    """Return one row per page with its host, title, comma-separated emails, link count and capture time."""
    html = F.col("html")
    pages = extract_from_latest_captures(
        site_pages,
        title=strip(extract_first_texts(html, Tag("title"))[0]),
        emails_found=F.array_join(contacts.extract_distinct_emails(html), ","),
        total_links=F.size(extract_attribute_values(html, Tag("a"), "href")),
    )
    return pages.select(
        F.col("url").alias("page"),
        host(F.col("url")).alias("website"),
        "title",
        "emails_found",
        "total_links",
        format_to_second(F.col("fetched_at")).alias("crawl_time"),
    )


def _join_site_contacts(leads: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Left join site contacts to the leads on `website`, as the nullable struct `site`."""
    sites = site_contacts(site_pages.where(F.col("url") != ""))
    contacts_by_website = sites.select(
        F.col("url").alias("website"), F.struct("page_id", *SITE_COLUMNS).alias("site")
    )
    return skew_aware_join(leads, contacts_by_website, ["website"])


def attach_contacts(leads: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Overwrite each lead's email and social links with those on its `website`, and add the capture's `page_id`."""
    site = F.col("site")
    site_values = {
        "page_id": site["page_id"],
        **{name: null_to_empty(site[name]) for name in SITE_COLUMNS},
    }
    return _join_site_contacts(leads, site_pages).withColumns(site_values).drop("site")


def fill_missing_contacts(
    scored: DataFrame, site_pages: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Backfill the empty contact fields of scored leads from their websites, then rescore them.

    Existing values are never overwritten. Adds `fields_filled` and `old_score`.
    """
    site_values = {name: null_to_empty(F.col("site")[name]) for name in SITE_COLUMNS}
    should_fill = {
        name: (F.col(name) == "") & (value != "") for name, value in site_values.items()
    }
    updates = {
        **{
            name: F.when(should_fill[name], value).otherwise(F.col(name))
            for name, value in site_values.items()
        },
        "fields_filled": sum(
            condition.cast("int") for condition in should_fill.values()
        ),
        "old_score": F.col("lead_score"),
    }
    return score_leads(
        _join_site_contacts(scored, site_pages).withColumns(updates).drop("site"), rules
    )


def build_page_archive(site_pages: DataFrame) -> DataFrame:
    """Return the latest HTML of each URL with its filename-safe `archive_key` and SHA-256 hash.

    The latest ids are selected first and then semi-joined to the captures, so the HTML of a frequently fetched URL
    is never shuffled to a single task.
    """
    latest_ids = extract_from_latest_captures(site_pages).select("page_id")
    latest_pages = site_pages.join(latest_ids, "page_id", "left_semi").select(
        "url", "page_id", "fetched_at", "html"
    )
    return latest_pages.withColumns(
        {"archive_key": archive_key(F.col("url")), "html_sha256": F.sha2("html", 256)}
    )


def build_archive_index(archive: DataFrame) -> DataFrame:
    """Return the archive metadata without the HTML. `urls_with_key` above 1 indicates a key collision."""
    key_counts = archive.groupBy("archive_key").agg(F.count("*").alias("urls_with_key"))
    indexed = skew_aware_join(archive, key_counts, ["archive_key"])
    return indexed.select(
        "url", "archive_key", "page_id", "urls_with_key", "html_sha256"
    )


def build_snapshot_index(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fetch count, failure count and latest loaded capture's metadata per source table and URL."""
    html = F.col("html")
    capture_metadata = F.struct(
        "fetched_at",
        "page_id",
        "status",
        F.length(html).cast("bigint").alias("html_length"),
    )
    source_dfs = (
        pages.select(
            F.lit(source).alias("source"),
            "url",
            F.when(html.isNotNull(), capture_metadata).alias("copy"),
        )
        for source, pages in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy(F.xxhash64("url"), "source", "url")
        .agg(
            F.count("*").alias("captures"),
            F.count_if(F.col("copy").isNull()).alias("failures"),
            F.max("copy").alias("latest"),
        )
        .select("source", "url", "captures", "failures", "latest.*")
        .select(
            "source",
            "url",
            "captures",
            "failures",
            "page_id",
            "status",
            "fetched_at",
            "html_length",
        )
    )

"""Extract business fields from captured listing pages and determine which pages yield a lead."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join
from leadmill.functions.markup import (
    Tag,
    extract_attribute_values,
    extract_first_start_tag,
    extract_first_texts,
    unescape_value,
)
from leadmill.functions.text import (
    any_of,
    contains_any_ignore_case,
    null_to_empty,
    strip,
)
from leadmill.schemas import LISTING_COLUMNS

# Title or heading phrases, and the host, that identify a consent or sign-in page.
INTERSTITIAL_PHRASES = (
    "before you continue",
    "sign in",
    "consent",
    "google accounts",
    "verify it's you",
    "choose an account",
    "we use cookies",
)
CONSENT_HOST = "consent.google"

# The icon-font glyphs that prefix the phone and address, and the suffix after the business name in a title.
ICON_GLYPHS = "\ue0b0\ue0c8"
TITLE_SUFFIX = " - Google"

MAX_ATTEMPTS = 2

_TITLE, _HEADING = Tag("title"), Tag("h1")
_PHONE_SELECTOR = Tag("button").containing("data-item-id", "phone")
_ADDRESS_SELECTOR = Tag("button").equal("data-item-id", "address")
_WEBSITE_SELECTOR = Tag("a").equal("data-item-id", "authority")


def clean_listing_text(text: Column) -> Column:
    """Remove icon glyphs, replace newlines with spaces and strip surrounding whitespace."""
    for glyph in ICON_GLYPHS:
        text = F.replace(text, F.lit(glyph))
    return strip(F.replace(text, F.lit("\n"), F.lit(" ")))


@cache
def _extraction_columns() -> dict[str, Column]:
    html = F.col("html")
    hrefs = F.transform(
        extract_attribute_values(
            extract_first_start_tag(html, _WEBSITE_SELECTOR), Tag("a"), "href"
        ),
        unescape_value,
    )
    return {
        "texts": extract_first_texts(
            html, _TITLE, _HEADING, _PHONE_SELECTOR, _ADDRESS_SELECTOR
        ),
        "targets": hrefs,
    }


@cache
def _fields() -> dict[str, Column]:
    texts = F.col("texts")
    title = strip(texts[0])
    heading = clean_listing_text(texts[1])
    return {
        "title": title,
        "business_name": F.coalesce(
            F.nullif(heading, F.lit("")),
            strip(F.substring_index(title, TITLE_SUFFIX, 1)),
        ),
        "phone": clean_listing_text(texts[2]),
        "address": clean_listing_text(texts[3]),
        "website": F.array_join("targets", ""),
    }


def listing_fields(listing_pages: DataFrame) -> DataFrame:
    """Return the loaded pages with their HTML replaced by the extracted title, name, phone, address and website."""
    loaded = listing_pages.where(F.col("html").isNotNull())
    return (
        loaded.withColumns(_extraction_columns())
        .withColumns(_fields())
        .drop("html", *_extraction_columns())
    )


def flag_interstitials(
    listings: DataFrame, phrases: Sequence[str] = INTERSTITIAL_PHRASES
) -> DataFrame:
    """Add a `verdict` to `listing_fields` output: 'kept', or the rule that detected a consent or sign-in page."""
    verdict = (
        F.when(F.lower("final_url").contains(CONSENT_HOST), "consent_url")
        .when(contains_any_ignore_case(F.col("title"), phrases), "consent_title")
        .when(contains_any_ignore_case(F.col("business_name"), phrases), "consent_name")
        .otherwise("kept")
    )
    return listings.withColumn("verdict", verdict)


def parse_listings(
    listing_pages: DataFrame, phrases: Sequence[str] = INTERSTITIAL_PHRASES
) -> DataFrame:
    """Parse each page into a `loaded` flag, an `outcome` and its fields. Already parsed input is returned unchanged."""
    if "loaded" in listing_pages.columns:
        return listing_pages
    pages = listing_pages.withColumns(
        {"loaded": F.col("html").isNotNull(), "html": null_to_empty("html")}
    )
    has_any_field = any_of(F.col(name) != "" for name in LISTING_COLUMNS)
    outcome = (
        F.when(F.col("verdict") != "kept", "interstitial")
        .when(has_any_field, "lead")
        .otherwise("empty")
    )
    metadata_columns = ("page_id", "url", "fetched_at", "attempt", "loaded")
    flagged = flag_interstitials(listing_fields(pages), phrases)
    return flagged.select(*metadata_columns, outcome.alias("outcome"), *LISTING_COLUMNS)


def listing_outcomes(
    listing_pages: DataFrame, phrases: Sequence[str] = INTERSTITIAL_PHRASES
) -> DataFrame:
    """Return the first successfully loaded page for each `link`, with its `outcome`.

    The outcome is 'interstitial', 'empty' or 'lead', and the four listing fields are null unless it is 'lead'.
    Pages are parsed before deduplication, so no HTML is shuffled.
    """
    parsed = parse_listings(listing_pages, phrases).where(
        F.col("loaded") & F.col("attempt").between(1, MAX_ATTEMPTS)
    )
    return first_row_per_key(parsed, ["url"], ["attempt", "page_id"]).select(
        F.col("url").alias("link"),
        "outcome",
        "page_id",
        *(
            F.when(F.col("outcome") == "lead", F.col(name)).alias(name)
            for name in LISTING_COLUMNS
        ),
    )


def attach_listings(
    links: DataFrame, listing_pages: DataFrame, distinct_links: bool = False
) -> DataFrame:
    """Left join `listing_outcomes` on `link`. A link that never loaded gets the outcome 'no_page'.

    Unless `distinct_links` is set, `links` is sampled for hot keys and so should be materialized.
    """
    outcomes = listing_outcomes(listing_pages)
    joined = (
        links.join(outcomes, "link", "left")
        if distinct_links
        else skew_aware_join(links, outcomes, ["link"])
    )
    return joined.withColumn("outcome", F.coalesce("outcome", F.lit("no_page")))

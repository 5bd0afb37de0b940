"""Plan the map searches for each job and extract listing links from their captured pages."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join
from leadmill.functions.evaluation import with_pushdown_barrier
from leadmill.functions.markup import Tag, extract_first_element, has_element, hrefs
from leadmill.operators.cities import resolve_cities
from leadmill.operators.jobs import MAX_CITIES

# URL under which a search is captured; %s is replaced with the search phrase.
SEARCH_URL_TEMPLATE = "https://maps.test/maps/search/%s?hl=en&gl=in"
QUICK_MODE_LINKS = 3

_FEED_SELECTOR = Tag("div").equal("role", "feed")


def plan_searches(
    jobs: DataFrame, city_responses: DataFrame, search_url: str = SEARCH_URL_TEMPLATE
) -> DataFrame:
    """Return one row per valid job and top city in its country, with the search `phrase` and `url`."""
    cities = resolve_cities(jobs, city_responses).where(
        F.col("city_rank") <= MAX_CITIES
    )
    return (
        skew_aware_join(
            jobs, cities.select("country", "city_rank", "city"), ["country"], "inner"
        )
        .where(F.col("city_rank") <= F.col("max_cities"))
        .withColumn("phrase", F.concat_ws(" in ", "business_type", "city"))
        .withColumn(
            "url",
            F.replace(F.lit(search_url), F.lit("%s"), F.translate("phrase", " ", "+")),
        )
        .select("job_id", "city_rank", "city", "phrase", "url", "spin", "scraped_at")
    )


@cache
def _extract_feed_links() -> Column:
    """Extract the distinct listing links from the first results feed, in page order, or null if there is no feed."""
    listing_links = F.filter(
        hrefs(extract_first_element(F.col("html"), _FEED_SELECTOR)),
        lambda href: href.contains("/place/"),
    )
    return F.array_distinct(
        F.transform(listing_links, lambda href: F.substring_index(href, "&", 1))
    )


def parse_searches(search_pages: DataFrame) -> DataFrame:
    """Parse each capture's results feed into `links`. Captures without a feed get null links and keep their HTML.

    `parse_feeds` and `find_failed_pages` accept the result in place of raw captures, so they can share one parse.
    """
    if "links" in search_pages.columns:
        return search_pages
    capture_columns = ("page_id", "job_id", "url", "fetched_at", "city", "html")
    parsed = search_pages.select(
        *capture_columns, with_pushdown_barrier(links=_extract_feed_links())
    )
    return parsed.withColumn("html", F.when(F.col("links").isNull(), F.col("html")))


def parse_feeds(search_pages: DataFrame) -> DataFrame:
    """Return the captures that have a results feed, even an empty one, with `links` in place of the HTML."""
    return (
        parse_searches(search_pages)
        .where(F.col("links").isNotNull())
        .drop("html", "fetched_at")
    )


def latest_feeds(
    search_pages: DataFrame, keys: Sequence[str] = ("job_id", "url")
) -> DataFrame:
    """Return the latest capture with a feed for each search."""
    return first_row_per_key(parse_feeds(search_pages), keys, [F.desc("page_id")])


def explode_links(feeds: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode feeds into one row per `link` with a one-based `link_rank`, keeping the first `limit` per feed if set."""
    links = F.col("links") if limit is None else F.slice("links", 1, limit)
    exploded = feeds.select("*", F.posexplode(links).alias("link_rank", "link")).drop(
        "links"
    )
    return exploded.withColumn("link_rank", F.col("link_rank") + 1)


def sample_links(search_pages: DataFrame, limit: int = QUICK_MODE_LINKS) -> DataFrame:
    """Return the first `limit` links of each search for quick mode, with the total count in `links_found`."""
    feeds = latest_feeds(search_pages).withColumn(
        "links_found", F.size("links").cast("bigint")
    )
    return explode_links(feeds, limit).select(
        "job_id", "url", "link_rank", "city", "link", "links_found"
    )


def find_failed_pages(search_pages: DataFrame) -> DataFrame:
    """Return the captures without a results feed, with their HTML, a failure `reason` and a filename-safe `city_key`."""
    html = F.col("html")
    is_failed = (
        F.col("links").isNull()
        if "links" in search_pages.columns
        else html.isNull() | ~has_element(html, _FEED_SELECTOR)
    )
    return search_pages.where(is_failed).select(
        "page_id",
        "job_id",
        "url",
        F.regexp_replace("city", "[^a-zA-Z0-9_-]", "_").alias("city_key"),
        F.when(html.isNull(), "not_loaded").otherwise("no_feed").alias("reason"),
        F.length(html).cast("bigint").alias("html_length"),
        html,
    )

"""Extract raw leads from valid jobs and captured pages by joining searches, links, listings and websites.

Search results and listing visits are materialized so that the next stage can prefilter pages before
parsing them. Running a few jobs against a large capture archive then costs little more than scanning it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join, prefilter_by_keys
from leadmill.core.overlap import meanwhile
from leadmill.core.scratch import materialize
from leadmill.functions.text import null_to_empty
from leadmill.operators.ledger import get_pending_searches
from leadmill.operators.listings import attach_listings
from leadmill.operators.searches import (
    SEARCH_URL_TEMPLATE,
    explode_links,
    latest_feeds,
    plan_searches,
)
from leadmill.operators.sites import attach_contacts
from leadmill.schemas import LEAD_COLUMNS

# Sort key for the order in which a harvest discovers leads.
HARVEST_ORDER = ("job_id", "city_rank", "link_rank")


@dataclass(frozen=True)
class CaptureTables:
    """The tables of captured pages that a harvest reads."""

    city_responses: DataFrame
    search_pages: DataFrame
    listing_pages: DataFrame
    site_pages: DataFrame

    def pages(self, table: str, key: str, key_values: DataFrame) -> DataFrame:
        """Prefilter a table to the pages whose `key` is in `key_values`. The result may include other pages too."""
        return prefilter_by_keys(getattr(self, table), key, key_values)


@dataclass(frozen=True)
class HarvestOptions:
    """Options for matching searches to captures, limiting the links read, and committing results.

    `links_per_search` enables quick mode by capping the links per search. `share_searches` lets a job reuse
    another job's capture of the same search, which is required for newly submitted ad hoc jobs.

    A harvest into a store commits its cities in `waves` batches; by default, larger harvests use more.
    With `write_events` it also writes progress events, which requires counting the stored history.
    """

    search_url: str = SEARCH_URL_TEMPLATE
    links_per_search: int | None = None
    share_searches: bool = False
    waves: int | None = None
    write_events: bool = False


DEFAULT_OPTIONS = HarvestOptions()


def get_search_results(
    jobs: DataFrame,
    captures: CaptureTables,
    options: HarvestOptions = DEFAULT_OPTIONS,
    ledger: DataFrame | None = None,
    inspect_pages: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Return the searches of valid jobs with their `links` (null on failure), skipping cities completed in `ledger`.

    `inspect_pages` is called with the search pages that were read. City resolution uses only a few cores, so
    unless searches are shared it runs concurrently with parsing and inspecting those pages.
    """

    def build_searches() -> DataFrame:
        searches = plan_searches(
            jobs, captures.city_responses, options.search_url
        ).drop("phrase")
        if options.write_events:
            searches = searches.withColumn(
                "planned_cities", F.count("*").over(Window.partitionBy("job_id"))
            )
        if ledger is not None:
            searches = get_pending_searches(searches, ledger).select(*searches.columns)
        return (
            materialize(searches)
            if inspect_pages or options.share_searches
            else searches
        )

    def load_feeds(key_values: DataFrame, *keys: str) -> DataFrame:
        pages = captures.pages("search_pages", keys[0], key_values.select(keys[0]))
        if inspect_pages:
            inspect_pages(pages)
        return latest_feeds(pages, keys).select(*keys, "links")

    if options.share_searches:
        shared_searches = build_searches()
        results = skew_aware_join(
            shared_searches, load_feeds(shared_searches, "url"), ["url"]
        )
    else:
        with meanwhile(jobs.sparkSession, build_searches) as searches_future:
            job_feeds = load_feeds(jobs, "job_id", "url")
        results = searches_future.result().join(job_feeds, ["job_id", "url"], "left")
    links = (
        F.col("links")
        if options.links_per_search is None
        else F.slice("links", 1, options.links_per_search)
    )
    return materialize(results.withColumn("links", links))


def join_listing_details(results: DataFrame, captures: CaptureTables) -> DataFrame:
    """Return one row per search and link, with the `outcome` and fields of the linked listing.

    `link` is null except on rows with no captured page.
    """
    links = explode_links(
        results.select("job_id", "city_rank", "city", "spin", "scraped_at", "links")
    )
    pages = captures.pages("listing_pages", "url", links.select("link"))
    uncaptured_link = F.when(F.col("outcome") == "no_page", F.col("link"))
    return materialize(
        attach_listings(links, pages)
        .withColumn("link", uncaptured_link)
        .drop("page_id")
    )


def collect_leads(visits: DataFrame, captures: CaptureTables) -> DataFrame:
    """Return the first lead per business name in each run, enriched with the contacts from its website."""
    leads = visits.where(F.col("outcome") == "lead")
    pages = captures.pages("site_pages", "url", leads.select("website"))
    deduplicated = first_row_per_key(leads, ["business_name", "spin"], HARVEST_ORDER)
    return attach_contacts(deduplicated, pages).select(*HARVEST_ORDER, *LEAD_COLUMNS)


def harvest_leads(
    jobs: DataFrame, captures: CaptureTables, options: HarvestOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the raw leads for all valid jobs."""
    return collect_leads(
        join_listing_details(get_search_results(jobs, captures, options), captures),
        captures,
    )


def compute_harvest_funnel(
    jobs: DataFrame, captures: CaptureTables, options: HarvestOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count, per valid job, the searches, links and leads dropped and retained at each stage."""
    results = get_search_results(jobs, captures, options)
    visits = join_listing_details(results, captures)
    outcome_by_metric = {
        "no_page": "no_page",
        "interstitials": "interstitial",
        "empty_pages": "empty",
        "leads": "lead",
    }
    search_counts = results.groupBy("job_id").agg(
        F.count("*").alias("searches"),
        F.count_if(F.col("links").isNull()).alias("failed_searches"),
    )
    visit_counts = visits.groupBy("job_id").agg(
        F.count("*").alias("links"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_metric.items()
        ),
    )
    lead_counts = (
        collect_leads(visits, captures)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("kept_leads"),
            *(
                F.count_if(F.col(name) != "").alias(f"with_{name}")
                for name in ("website", "email")
            ),
        )
    )
    return (
        search_counts.join(visit_counts, "job_id", "left")
        .join(lead_counts, "job_id", "left")
        .fillna(0)
    )


def city_yield(
    jobs: DataFrame,
    captures: CaptureTables,
    history: DataFrame,
    options: HarvestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return, per search, the link and lead counts and the running lead totals for the run and the whole store."""
    results = get_search_results(jobs, captures, options)
    leads = join_listing_details(results, captures).where(F.col("outcome") == "lead")
    count_columns = ("links_found", "city_leads", "run_leads", "total_leads")
    return compute_search_yields(results, leads, run_sizes(history)).select(
        "job_id", "city_rank", "city", *count_columns
    )


def run_sizes(history: DataFrame) -> DataFrame:
    """Eagerly count the distinct business names in each run as `stored`."""
    names = history.select(
        null_to_empty("spin").alias("spin"), null_to_empty("business_name")
    ).distinct()
    return materialize(names.groupBy("spin").agg(F.count("*").alias("stored")))


def compute_search_yields(
    results: DataFrame, leads: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Add the `city_yield` counts to search results. `leads` may include other cities of the same jobs."""
    search_keys = ["job_id", "city_rank"]
    lead_counts = leads.groupBy(*search_keys).agg(F.count("*").alias("city_leads"))
    first_seen = leads.groupBy("job_id", "business_name").agg(
        F.min("city_rank").alias("city_rank")
    )
    new_name_counts = first_seen.groupBy(*search_keys).agg(
        F.count("*").alias("new_names")
    )
    other_runs_total = sizes.agg(F.zeroifnull(F.sum("stored"))).scalar() - F.zeroifnull(
        "stored"
    )

    # A valid job has at most `jobs.MAX_CITIES` searches, which bounds this window.
    run_leads = F.sum(F.zeroifnull("new_names")).over(
        Window.partitionBy("job_id").orderBy("city_rank")
    )
    return (
        skew_aware_join(results, sizes, ["spin"])
        .join(lead_counts, search_keys, "left")
        .join(new_name_counts, search_keys, "full")
        .withColumn("run_leads", run_leads)
        .where(F.col("city").isNotNull())
        .select(
            *results.columns,
            F.zeroifnull(F.array_size("links")).cast("bigint").alias("links_found"),
            F.zeroifnull("city_leads").alias("city_leads"),
            "run_leads",
            (F.col("run_leads") + other_runs_total).alias("total_leads"),
        )
    )


def backlog(
    jobs: DataFrame, captures: CaptureTables, options: HarvestOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return, per valid job, each `url` with no usable capture and its `source` (search, listing or site).

    `city_rank` is the first city that needs the URL, and `captures` is the number of fetch attempts so far.
    """
    results = get_search_results(jobs, captures, options)
    visits = join_listing_details(results, captures)
    leads = first_row_per_key(
        visits.where(F.col("outcome") == "lead"),
        ["business_name", "spin"],
        HARVEST_ORDER,
    )

    def find_missing_urls(
        source: str,
        candidates: DataFrame,
        url_column: str,
        pages: DataFrame,
        join_keys: list[str],
    ) -> DataFrame:
        required_urls = candidates.groupBy(
            "job_id", F.col(url_column).alias("url")
        ).agg(F.min("city_rank").alias("city_rank"))
        usable_count = F.count("html") if source == "site" else F.lit(0)
        attempts = pages.groupBy(*join_keys).agg(
            F.count("*").alias("captures"), usable_count.alias("usable")
        )
        missing_urls = (
            skew_aware_join(materialize(required_urls), attempts, join_keys)
            .where(F.zeroifnull("usable") == 0)
            .fillna(0, ["captures"])
        )
        return missing_urls.select(
            "job_id", F.lit(source).alias("source"), "url", "city_rank", "captures"
        )

    return (
        find_missing_urls(
            "search",
            results.where(F.col("links").isNull()),
            "url",
            captures.search_pages,
            ["job_id", "url"],
        )
        .union(
            find_missing_urls(
                "listing",
                visits.where(F.col("link").isNotNull()),
                "link",
                captures.listing_pages,
                ["url"],
            )
        )
        .union(
            find_missing_urls(
                "site",
                leads.where(F.col("website") != ""),
                "website",
                captures.site_pages,
                ["url"],
            )
        )
    )

"""Streaming harvest that updates raw leads as search, listing and website captures arrive in any order."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.buckets import BucketKeyFilter
from leadmill.core.keyed import first_row_per_key, semi_join_keys, skew_aware_join
from leadmill.core.scratch import Scratch, materialize
from leadmill.operators.harvest import HARVEST_ORDER, CaptureTables
from leadmill.operators.listings import attach_listings, listing_outcomes
from leadmill.operators.searches import (
    SEARCH_URL_TEMPLATE,
    explode_links,
    latest_feeds,
    plan_searches,
    parse_feeds,
)
from leadmill.operators.sites import attach_contacts, site_contacts
from leadmill.plans.history import validate_and_quarantine_jobs
from leadmill.plans.waves import quarantine_pages
from leadmill.schemas import LEAD_COLUMNS, text_schema
from leadmill.sources.parsed_pages import PARSED_SCHEMAS, PARSERS
from leadmill.sources.store import LeadStore
from leadmill.sources.tables import BatchedTable, KeyedTable
from leadmill.streaming.feeds import StreamingJob

_SEARCH_KEY_COLUMNS = ["job_id", "url"]
_RAW_LEADS_SCHEMA = (
    f"job_id BIGINT, city_rank INT, link_rank INT, {text_schema(LEAD_COLUMNS)}"
)


def parse_capture_streams(
    search_pages: DataFrame, listing_pages: DataFrame, site_pages: DataFrame
) -> DataFrame:
    """Parse the three page streams and union them into the input stream for `HarvestJob`."""
    streams = zip(PARSERS.items(), (search_pages, listing_pages, site_pages))
    parsed_streams = (
        parse(pages).withColumn("source", F.lit(table_name))
        for (table_name, parse), pages in streams
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parsed_streams
    )


def _keys(df: DataFrame, column: str, key_name: str = "url") -> BucketKeyFilter:
    return BucketKeyFilter(df.select(F.col(column).alias(key_name)).dropna().distinct())


class HarvestJob(StreamingJob):
    """Incrementally maintains the raw leads to match a full harvest of all captures received so far.

    Each parsed capture is stored once, bucketed by its lookup key. A reverse index maps each website to the listings
    that reference it, and each listing to the runs that found it. Each batch uses the index to find the runs affected
    by captures that supersede earlier ones, and recomputes only those runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        jobs: DataFrame,
        city_responses: DataFrame,
        search_url: str = SEARCH_URL_TEMPLATE,
    ) -> None:
        super().__init__(spark, folder)
        self.set_aside = LeadStore(spark, f"{self.folder}/set_aside")
        self._city_responses = city_responses
        self._planned = materialize(
            plan_searches(
                validate_and_quarantine_jobs(jobs, self.set_aside),
                city_responses,
                search_url,
            )
        )
        self.searches, self.listings, self.sites = (
            BatchedTable(spark, f"{self.folder}/{table_name}", schema, bucket_by=key)
            for (table_name, schema), key in zip(
                PARSED_SCHEMAS.items(), ("job_id", "url", "url")
            )
        )
        self._uses = BatchedTable(
            spark,
            f"{self.folder}/uses",
            "url STRING, link STRING, spin STRING",
            bucket_by="url",
        )
        self.raw_leads = KeyedTable(
            spark, f"{self.folder}/raw_leads", _RAW_LEADS_SCHEMA, key="spin"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch from `parse_capture_streams` and upsert the leads of the affected runs."""
        with Scratch() as scratch:
            batch_df = scratch.materialize(batch_df, large_values=True)
            new_captures = [
                batch_df.where(F.col("source") == table_name) for table_name in PARSERS
            ]
            for table, pages in zip(
                (self.searches, self.listings, self.sites), new_captures
            ):
                table.write(pages, batch_id)
            quarantine_pages(new_captures[0], self.set_aside)
            affected_runs = scratch.materialize(
                self._affected_runs(*new_captures, batch_id, scratch)
            )
            self.raw_leads.upsert(
                self._leads_of(affected_runs, scratch),
                clear=affected_runs,
                batch_id=batch_id,
            )

    def read(self) -> DataFrame:
        """Return the raw leads."""
        return self.raw_leads.read()

    def captures(self) -> CaptureTables:
        """Return all parsed captures received so far, for reuse when harvesting other jobs."""
        return CaptureTables(
            self._city_responses,
            self.searches.read(),
            self.listings.read(),
            self.sites.read(),
        )

    def _affected_runs(
        self,
        searches: DataFrame,
        listings: DataFrame,
        sites: DataFrame,
        batch_id: int,
        scratch: Scratch,
    ) -> DataFrame:
        """Add the new captures to the reverse index and return the labels of the runs that may change."""
        feeds = skew_aware_join(
            parse_feeds(searches).select(*_SEARCH_KEY_COLUMNS, "links"),
            self._planned,
            _SEARCH_KEY_COLUMNS,
            "inner",
        )
        site_to_listing = listings.where(F.col("website") != "").select(
            F.col("website").alias("url"), F.col("url").alias("link")
        )
        listing_to_run = feeds.select(F.explode("links").alias("url"), "spin")
        self._uses.write(
            site_to_listing.unionByName(
                listing_to_run, allowMissingColumns=True
            ).distinct(),
            batch_id,
        )

        updated_sites = site_contacts(
            self.sites.read_touched(_keys(sites, "url"))
        ).join(sites, "page_id", "left_semi")
        current_listings = listing_outcomes(
            self.listings.read_touched(_keys(listings, "url"))
        )
        affected_links = current_listings.join(listings, "page_id", "left_semi").select(
            "link"
        )
        updated_sites = scratch.materialize(updated_sites.select("url"))
        affected_links = scratch.materialize(
            affected_links.union(
                self._uses.read_touched(_keys(updated_sites, "url")).select("link")
            )
        )
        runs = self._uses.read_touched(_keys(affected_links, "link")).select("spin")
        return runs.union(feeds.select("spin")).dropna().distinct()

    def _leads_of(self, runs: DataFrame, scratch: Scratch) -> DataFrame:
        planned_searches = semi_join_keys(self._planned, runs)
        feeds = latest_feeds(
            self.searches.read_touched(_keys(planned_searches, "job_id", "job_id"))
        ).select(*_SEARCH_KEY_COLUMNS, "links")
        links = scratch.materialize(
            explode_links(
                planned_searches.join(feeds, _SEARCH_KEY_COLUMNS).drop("url", "phrase")
            )
        )
        visits = attach_listings(
            links, self.listings.read_touched(_keys(links, "link"))
        ).drop("page_id")
        leads = first_row_per_key(
            visits.where(F.col("outcome") == "lead"),
            ["business_name", "spin"],
            HARVEST_ORDER,
        )
        leads = scratch.materialize(leads)
        return attach_contacts(leads, self.sites.read_touched(_keys(leads, "website")))

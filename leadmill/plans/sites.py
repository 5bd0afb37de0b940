"""Jobs that process business websites: archiving, prospecting, fetching and refreshing contacts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.scratch import materialize
from leadmill.functions.charsets import decode_response_column
from leadmill.operators.cleaning import rank_by_score
from leadmill.operators.crawl import find_missing_sites
from leadmill.operators.outreach import MESSAGE_TEMPLATE, prospects
from leadmill.operators.scoring import DEFAULT_RULES, ScoringRules
from leadmill.operators.sites import (
    build_page_archive,
    fill_missing_contacts,
    summarize_pages,
    with_contacts,
)
from leadmill.sources.store import LeadStore
from leadmill.sources.web import Fetcher, fetch_pages, http_get


def archive_pages(site_pages_df: DataFrame, store: LeadStore) -> DataFrame:
    """Overwrite `page_archive` with the successfully loaded pages, deduplicated by URL, and return it."""
    return store.table("page_archive", large_values=True).overwrite(
        build_page_archive(site_pages_df)
    )


def build_prospects(
    site_pages_df: DataFrame, store: LeadStore, template: str = MESSAGE_TEMPLATE
) -> DataFrame:
    """Archive the pages, overwrite `page_summaries` and `prospects`, and return the prospects."""
    summaries_df = store.table("page_summaries").overwrite(
        summarize_pages(archive_pages(site_pages_df, store))
    )
    return store.table("prospects").overwrite(prospects(summaries_df, template))


def get_known_pages(site_pages_df: DataFrame, store: LeadStore) -> DataFrame:
    """Return the union of the given captures and the pages already fetched or ingested into the store."""
    return site_pages_df.unionByName(
        store.fetched_pages.read(), allowMissingColumns=True
    )


def ingest_responses(responses_df: DataFrame, store: LeadStore) -> DataFrame:
    """Decode raw HTTP responses, append them to the store's pages, and return them with their `charset` and contacts.

    Responses use the `site_pages` schema, with a binary `body` and a `content_type` instead of `html`. Unknown charsets
    and invalid bytes never drop a page, and no shuffle is needed. A response without a body is a failed capture.
    """
    pages_df = responses_df.drop("charset", "html").withColumn(
        "page", decode_response_column(F.col("body"), F.col("content_type"))
    )
    return with_contacts(
        store.fetched_pages.read_batch(
            store.fetched_pages.write(pages_df.select("*", "page.*"))
        )
    )


def fetch_missing_sites(
    leads_df: DataFrame,
    site_pages_df: DataFrame,
    store: LeadStore,
    fetcher: Fetcher = http_get,
    waves: int = 1,
) -> DataFrame:
    """Fetch each lead website that has no successful capture once, and store the responses, including failures.

    Each wave is committed before the next starts, which limits the work lost in a crash: a restart skips pages
    that already loaded. Returns the `find_missing_sites` rows with the response `status` and `html`.
    """
    pages_df = get_known_pages(site_pages_df, store)
    next_page_id = pages_df.agg(F.zeroifnull(F.max("page_id")) + 1).scalar()
    missing_df = find_missing_sites(leads_df, pages_df).withColumn(
        "page_id", next_page_id + F.monotonically_increasing_id()
    )
    missing_df = materialize(missing_df)
    for wave in range(waves):
        urls_df = missing_df.where(
            F.pmod(F.xxhash64("url"), F.lit(waves)) == wave
        ).select("page_id", "url")
        fetched_at = F.lit(datetime.now().isoformat()).cast("timestamp_ntz")
        store.fetched_pages.write(
            fetch_pages(urls_df, fetcher).withColumn("fetched_at", fetched_at)
        )
    responses_df = store.fetched_pages.read().select("page_id", "status", "html")
    return missing_df.join(responses_df, "page_id").drop("page_id")


def refresh_contacts(
    scored_df: DataFrame,
    site_pages_df: DataFrame,
    store: LeadStore,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Fill missing contacts in the scored leads from their websites. Returns all leads with `fields_filled` and `old_score`.

    Raising one lead's score shifts the ids of every lead it passes, so the whole table is re-ranked and
    rewritten. The write is skipped if nothing changed. Ties keep their existing order. The raw history is
    not updated, so run this after every cleaning job.
    """
    refreshed_df = fill_missing_contacts(
        scored_df, get_known_pages(site_pages_df, store), rules
    ).withColumnRenamed("id", "old_id")
    ranked_df = rank_by_score(refreshed_df, ["old_id"])
    if not ranked_df.where(F.col("fields_filled") > 0).isEmpty():
        store.scored_leads.overwrite(ranked_df.select(*scored_df.columns))
    return ranked_df

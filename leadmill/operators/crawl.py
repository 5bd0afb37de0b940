"""Traverse the article link graph and find websites that still need to be fetched."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.buckets import (
    BucketKeyFilter,
    bucket_for_key,
    range_partition_by_bucket,
)
from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch, materialize
from leadmill.functions.markup import hrefs
from leadmill.functions.text import cleaned, contains_any
from leadmill.functions.urls import resolve_url
from leadmill.operators.sites import extract_from_latest_captures

# URL substrings that identify articles, and the non-article namespaces to exclude.
ARTICLE_MARKERS = ("/wiki/",)
NAMESPACE_MARKERS = (
    "File:",
    "Special:",
    "Category:",
    "Help:",
    "Wikipedia:",
    "Template:",
)

_CHECKPOINT_INTERVAL = 8


def _extract_article_links(
    site_pages: DataFrame, include: Sequence[str], exclude: Sequence[str]
) -> DataFrame:
    links = F.filter(
        hrefs(F.col("html")),
        lambda href: contains_any(href, include) & ~contains_any(href, exclude),
    )
    return extract_from_latest_captures(site_pages, links=links)


def extract_crawl_links(
    site_pages: DataFrame,
    include: Sequence[str] = ARTICLE_MARKERS,
    exclude: Sequence[str] = NAMESPACE_MARKERS,
) -> DataFrame:
    """Return one row per page and distinct crawlable `link`, with its occurrence count as `mentions`."""
    links = _extract_article_links(site_pages, include, exclude).select(
        "url", F.explode("links").alias("link")
    )
    return links.groupBy("url", "link").agg(F.count("*").alias("mentions"))


def compute_crawl_depths(
    site_pages: DataFrame,
    include: Sequence[str] = ARTICLE_MARKERS,
    exclude: Sequence[str] = NAMESPACE_MARKERS,
) -> DataFrame:
    """Return every URL reachable through article links, using the captured non-article pages as seeds.

    `depth` is the shortest path length, `parent` is the smallest linking URL at the previous depth,
    and `captured` is false for URLs that still need to be fetched.
    """
    url = F.col("url")
    targets = F.array_distinct(
        F.transform("links", lambda link: resolve_url(link, url))
    )
    pages = materialize(
        _extract_article_links(site_pages, include, exclude).select(
            "url", targets.alias("targets")
        )
    )
    seeds = pages.where(~contains_any(url, include)).select("url")
    edges = pages.select(
        url.alias("parent"), F.explode("targets").alias("url")
    ).dropna()
    captured = pages.select("url", F.lit(True).alias("captured"))
    return (
        breadth_first_search(seeds, edges)
        .join(captured, "url", "left")
        .select(
            "url", "depth", F.col("captured").isNotNull().alias("captured"), "parent"
        )
    )


def breadth_first_search(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `url`, `depth` and `parent` for every URL reachable from `seeds` along `edges` (`parent` to `url`).

    Edges are bucketed by parent up front, so each level reads only the buckets of its frontier. Recent
    levels are compacted into one table every `_CHECKPOINT_INTERVAL` levels. Each time the depth doubles,
    edges into visited URLs are pruned. Scratch tables are dropped once they are no longer needed.
    """
    scratch = Scratch()

    def prune_and_partition(
        remaining_edges: DataFrame, visited: DataFrame
    ) -> DataFrame:
        return scratch.materialize(
            range_partition_by_bucket(
                skew_aware_join(
                    remaining_edges, visited.select("url"), ["url"], "left_anti"
                )
            )
        )

    frontier = seeds.select(
        "url", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth")
    )
    edges = prune_and_partition(
        edges.withColumn("bucket", bucket_for_key("parent")), frontier
    )
    pruned_levels = [frontier]
    recent_levels = []
    next_prune_depth = _CHECKPOINT_INTERVAL
    for depth in count(1):
        if frontier.isEmpty():
            break
        parent_filter = BucketKeyFilter(frontier.select(F.col("url").alias("parent")))
        neighbors = (
            parent_filter.pick(edges)
            .groupBy("url")
            .agg(F.min("parent").alias("parent"), F.lit(depth).alias("depth"))
        )
        if recent_levels:
            neighbors = neighbors.join(
                reduce(DataFrame.union, recent_levels), "url", "left_anti"
            )
        frontier = scratch.materialize(neighbors)
        recent_levels.append(frontier)
        if depth % _CHECKPOINT_INTERVAL == 0:
            recent_levels = [
                scratch.materialize(
                    reduce(DataFrame.union, recent_levels).hint("rebalance")
                )
            ]
        if depth == next_prune_depth:
            edges = prune_and_partition(edges, recent_levels[0])
            pruned_levels = pruned_levels + recent_levels
            recent_levels = []
            next_prune_depth = 2 * depth
        scratch.keep_only(edges, frontier, *pruned_levels, *recent_levels)
    scratch.keep_only(*pruned_levels, *recent_levels)
    return reduce(DataFrame.union, pruned_levels + recent_levels)


def find_missing_sites(leads: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Return the lead websites with no successful capture, with their `leads` and `earlier_failures` counts."""
    lead_sites = (
        leads.groupBy(cleaned("website").alias("url"))
        .agg(F.count("*").alias("leads"))
        .where(F.col("url") != "")
    )
    fetch_counts = site_pages.groupBy("url").agg(
        F.count("*").alias("fetches"), F.count("html").alias("loads")
    )
    return (
        lead_sites.join(fetch_counts, "url", "left")
        .where(F.zeroifnull("loads") == 0)
        .select("url", "leads", F.zeroifnull("fetches").alias("earlier_failures"))
    )

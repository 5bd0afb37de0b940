"""Persistent cache of parsed pages, keyed by `page_id`, so that later waves and jobs do not reparse them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.keyed import prefilter_by_keys
from leadmill.core.scratch import Scratch, materialize
from leadmill.operators.harvest import CaptureTables
from leadmill.operators.listings import parse_listings
from leadmill.operators.searches import parse_searches
from leadmill.operators.sites import parse_sites
from leadmill.schemas import LISTING_COLUMNS, SITE_COLUMNS, text_schema
from leadmill.sources.tables import BatchedTable

_CAPTURE_FIELDS_DDL = "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ"

# The parser and cached output schema for each capture table.
PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "search_pages": parse_searches,
    "listing_pages": parse_listings,
    "site_pages": parse_sites,
}
PARSED_SCHEMAS = {
    "search_pages": f"{_CAPTURE_FIELDS_DDL}, job_id BIGINT, city STRING, html STRING, links ARRAY<STRING>",
    "listing_pages": f"{_CAPTURE_FIELDS_DDL}, attempt INT, loaded BOOLEAN, outcome STRING, {text_schema(LISTING_COLUMNS)}",
    "site_pages": f"{_CAPTURE_FIELDS_DDL}, loaded BOOLEAN, {text_schema(SITE_COLUMNS)}",
}

_CAPTURE_KEY_COLUMNS = ["page_id", "taken"]


def _add_capture_key(pages: DataFrame) -> DataFrame:
    """Add a hash of the URL and fetch time to the key, in case another dataset has reused the same `page_id`."""
    return pages.withColumn("taken", F.xxhash64("url", "fetched_at"))


class ParsedPages(BatchedTable):
    """Parse cache for one capture table, with one row per parsed capture, including failed ones."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        super().__init__(spark, f"{folder}/{table}", PARSED_SCHEMAS[table])
        self._parse = PARSERS[table]

    def of(self, pages: DataFrame, key: str, requested_keys: DataFrame) -> DataFrame:
        """Return parsed rows for at least the pages whose `key` is in `requested_keys`, parsing and caching any misses.

        Detecting cache misses reads no HTML. The scan that loads them skips files containing only other IDs.
        """
        if self.is_empty():
            return self.read_batch(
                self.write(self._parse(prefilter_by_keys(pages, key, requested_keys)))
            )
        capture_keys = materialize(
            _add_capture_key(prefilter_by_keys(pages, key, requested_keys))
            .select(*_CAPTURE_KEY_COLUMNS)
            .distinct()
        )

        def read_cached() -> DataFrame:
            return _add_capture_key(
                prefilter_by_keys(
                    self.read(), "page_id", capture_keys.select("page_id")
                )
            )

        with Scratch() as scratch:
            cache_misses = scratch.materialize(
                capture_keys.join(read_cached(), _CAPTURE_KEY_COLUMNS, "left_anti")
            )
            min_id, max_id = cache_misses.agg(
                F.min("page_id"), F.max("page_id")
            ).first()
            if min_id is not None:
                unparsed_pages = prefilter_by_keys(
                    pages.where(F.col("page_id").between(min_id, max_id)),
                    "page_id",
                    cache_misses.select("page_id"),
                )
                # Use an inner join: Spark would push a semi-join below the parsing step and shuffle the HTML.
                self.write(
                    _add_capture_key(self._parse(unparsed_pages)).join(
                        cache_misses, _CAPTURE_KEY_COLUMNS
                    )
                )
        return (
            read_cached()
            .join(capture_keys, _CAPTURE_KEY_COLUMNS, "left_semi")
            .drop("taken")
        )


@dataclass(frozen=True)
class CachedCaptures(CaptureTables):
    """Capture tables whose pages are served from the `ParsedPages` caches under `folder`."""

    folder: str

    def pages(self, table: str, key: str, requested_keys: DataFrame) -> DataFrame:
        """Return parsed pages from `table`, including at least those whose `key` is in `requested_keys`."""
        return ParsedPages(requested_keys.sparkSession, self.folder, table).of(
            getattr(self, table), key, requested_keys
        )

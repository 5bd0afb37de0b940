"""Queries that resolve each job's country to cities and plan their map searches."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators import cities, searches
from leadmill.operators.jobs import get_valid_jobs
from leadmill.operators.ledger import get_pending_searches
from leadmill.sources.inputs import read_table, read_tables


def city_source_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate encyclopedia pages and the fallback search for each requested country's cities."""
    return cities.build_source_candidates(
        get_valid_jobs(read_table(spark, data_dir, "scrape_jobs"))
    )


def decode_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML of the latest response for each encyclopedia page, or the reason it is unusable."""
    return cities.decode_pages(read_table(spark, data_dir, "city_responses"))


def explode_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles from the first five hits of each encyclopedia search."""
    return cities.extract_search_hits(read_table(spark, data_dir, "city_responses"))


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell in the data tables of all encyclopedia pages."""
    return cities.table_cells(read_table(spark, data_dir, "city_responses"))


def extract_city_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered list of cities from each encyclopedia page that has one."""
    return cities.city_lists(read_table(spark, data_dir, "city_responses"))


def resolve_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities of each requested country, with their source page."""
    jobs, responses = read_tables(spark, data_dir, "scrape_jobs", "city_responses")
    return cities.resolve_cities(get_valid_jobs(jobs), responses)


def plan_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map searches for each valid job, one per top city in its country."""
    jobs, responses = read_tables(spark, data_dir, "scrape_jobs", "city_responses")
    return searches.plan_searches(get_valid_jobs(jobs), responses).select(
        "job_id", "city_rank", "city", "phrase", "url"
    )


def pending_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches still pending for each job after an interruption, in their original order."""
    pending = get_pending_searches(
        plan_searches(spark, data_dir), read_table(spark, data_dir, "city_ledger")
    )
    return pending.select(
        "job_id", "city_rank", "city", "url", "city_index", "total_cities"
    )

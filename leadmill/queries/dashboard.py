"""Dashboard queries over a lead list: metrics, search, sorting, pagination and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import browse, reports, requests
from leadmill.operators.browse import BEST_FIRST, LeadFilter, LeadSort
from leadmill.plans import delivery
from leadmill.plans.cleaning import clean_and_score
from leadmill.plans.dashboard import publish_dashboard, serve_requests
from leadmill.schemas import EXPORT_HEADERS, LEAD_COLUMNS, SCORE_METRIC_COLUMNS
from leadmill.sources.inputs import read_saved_leads, read_table
from leadmill.sources.store import LeadStore

# Default parameters for the queries below.
WARM_VENUES_FILTER = LeadFilter(
    search="Bistro|caf.|GYM|www",
    priority="warm",
    min_score=40,
    max_score=69,
    spin="all",
    start_date="2024-02-01",
    end_date="2024-11-30",
)
CALL_LIST_FILTER = LeadFilter(min_score=40)
SORT_BY_NAME = LeadSort("business_name", "asc")
SORT_BY_EMAIL_DESC = LeadSort("email", "desc")

_DETAIL_COLUMNS = (*LEAD_COLUMNS, *SCORE_METRIC_COLUMNS)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the dashboard from the raw history: statistics, three charts and the list of runs."""
    store = LeadStore.in_scratch(spark)
    return publish_dashboard(
        clean_and_score(read_table(spark, data_dir, "raw_leads"), store).leads, store
    ).figures


def lead_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count, tier counts, average score and average completeness of the saved leads."""
    return reports.compute_lead_stats(read_saved_leads(spark, data_dir))


def lead_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved leads by tier, score bucket and completeness bucket."""
    return reports.compute_lead_charts(read_saved_leads(spark, data_dir))


def distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct run labels of the saved leads, for populating a run filter."""
    return reports.get_distinct_runs(read_saved_leads(spark, data_dir))


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value length of each export column, for sizing spreadsheet columns."""
    return reports.compute_column_widths(read_saved_leads(spark, data_dir))


def browse_leads(
    spark: SparkSession,
    data_dir: str,
    where: LeadFilter = WARM_VENUES_FILTER,
    sort: LeadSort = SORT_BY_NAME,
) -> DataFrame:
    """Return all saved leads that match a search and filters on tier, score, run and date, in sorted order."""
    return browse.browse_leads(read_saved_leads(spark, data_dir), where, sort).select(
        "id", "sort_position", *_DETAIL_COLUMNS
    )


def paginate_leads(
    spark: SparkSession,
    data_dir: str,
    where: LeadFilter = CALL_LIST_FILTER,
    sort: LeadSort = SORT_BY_NAME,
    page: int = 2,
) -> DataFrame:
    """Return one page of the filtered, sorted leads, with the page number and the total lead and page counts."""
    lead_page = browse.paginate(read_saved_leads(spark, data_dir), where, sort, page)
    pagination = {
        "page": lead_page.number,
        "total": lead_page.total,
        "total_pages": lead_page.total_pages,
    }
    pagination_columns = (
        F.lit(value).cast("bigint").alias(name) for name, value in pagination.items()
    )
    return lead_page.leads.select(
        *pagination_columns, "sort_position", "seq", *_DETAIL_COLUMNS
    )


def sort_leads(
    spark: SparkSession, data_dir: str, sort: LeadSort = SORT_BY_EMAIL_DESC
) -> DataFrame:
    """Stable-sort all saved leads and return them with their sort positions."""
    leads = read_saved_leads(spark, data_dir).select(
        "seq", *browse.TEXT_SORT_KEYS, *browse.NUMBER_SORT_KEYS
    )
    sorted_leads = browse.sort_leads(leads, sort)
    return sorted_leads.select(
        "seq", "sort_position", "business_name", "email", "lead_score", "priority"
    )


def export_leads(
    spark: SparkSession,
    data_dir: str,
    where: LeadFilter = CALL_LIST_FILTER,
    sort: LeadSort = BEST_FIRST,
) -> DataFrame:
    """Export the filtered, sorted leads as CSV with display headers, and return the exported records."""
    output_dir = LeadStore.in_scratch(spark).path("export")
    exported_leads = delivery.export_leads(
        read_saved_leads(spark, data_dir), output_dir, where, sort
    )
    return exported_leads.select(
        F.col("sort_position").alias("row_no"), *EXPORT_HEADERS
    )


def search_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads that match each saved search term, with the matching fields."""
    return requests.search_matches(
        read_saved_leads(spark, data_dir), read_table(spark, data_dir, "lead_requests")
    )


def search_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search index of the saved leads, and evaluate every saved search term using only that index."""
    index = LeadStore.in_scratch(spark).search_index
    index.update(read_saved_leads(spark, data_dir))
    return requests.search_index(index, read_table(spark, data_dir, "lead_requests"))


def filter_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching leads for each valid saved request, without pagination."""
    return requests.find_matching_leads(
        read_saved_leads(spark, data_dir), read_table(spark, data_dir, "lead_requests")
    )


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pagination metadata for each saved request: match count, page count, current page and row range."""
    return requests.page_metadata(
        read_saved_leads(spark, data_dir), read_table(spark, data_dir, "lead_requests")
    )


def serve_lead_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of filtered, sorted leads for each valid saved request."""
    saved_requests = read_table(spark, data_dir, "lead_requests")
    pages = serve_requests(
        read_saved_leads(spark, data_dir), saved_requests, LeadStore.in_scratch(spark)
    )
    return pages.select("request_id", "sort_position", "page", "id", *_DETAIL_COLUMNS)


def lookup_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the details of the leads that users opened, by position in the saved list."""
    opened_ids = read_table(spark, data_dir, "lead_requests").select(
        "request_id", F.col("opened_position").alias("id")
    )
    details = browse.lookup_leads(
        read_saved_leads(spark, data_dir), opened_ids.where(F.col("id").isNotNull())
    )
    return details.select("request_id", "id", "found", "seq", *_DETAIL_COLUMNS)

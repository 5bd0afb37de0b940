"""Jobs that precompute dashboard data so that serving it only requires reading small tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.scratch import materialize
from leadmill.operators.browse import DEFAULT_PAGE_SIZE
from leadmill.operators.reports import dashboard_figures, compute_partial_aggregates
from leadmill.operators.requests import page_metadata, refused_requests, serve_pages
from leadmill.operators.saved import assign_ids
from leadmill.schemas import SCORED_COLUMNS
from leadmill.sources.store import LeadStore
from leadmill.sources.tables import SnapshotTable


@dataclass(frozen=True)
class Dashboard:
    """Metrics and top-ranked leads computed from the same snapshot of the scored table."""

    figures: DataFrame
    first_page: DataFrame


def _get_versioned_tables(store: LeadStore) -> list[SnapshotTable]:
    return [
        SnapshotTable(store.spark, store.path(name))
        for name in ("dashboard_figures", "dashboard_leads")
    ]


def publish_dashboard(ranked_df: DataFrame, store: LeadStore) -> Dashboard:
    """Write a new dashboard version. Metrics are committed last, so readers never see a partial version."""
    metrics_table, first_page_table = _get_versioned_tables(store)
    version = metrics_table.next_number()
    top_leads_df = ranked_df.where(F.col("id") < DEFAULT_PAGE_SIZE).select(
        "id", *SCORED_COLUMNS
    )
    first_page_df = first_page_table.edition(version).overwrite(top_leads_df)
    aggregates_df = materialize(compute_partial_aggregates(ranked_df, "spin"))
    return Dashboard(
        metrics_table.edition(version).overwrite(dashboard_figures(aggregates_df)),
        first_page_df,
    )


def read_dashboard(store: LeadStore) -> Dashboard | None:
    """Return the latest complete dashboard version, or None if there is none."""
    metrics_table, first_page_table = _get_versioned_tables(store)
    version = metrics_table.latest()
    return (
        None
        if version is None
        else Dashboard(
            metrics_table.edition(version).read(),
            first_page_table.edition(version).read(),
        )
    )


def publish_saved_list(repaired_df: DataFrame, store: LeadStore) -> DataFrame:
    """Store the repaired list with precomputed ids, so reads avoid a sort and can use predicate pushdown."""
    return store.saved_list.overwrite(assign_ids(repaired_df))


def serve_requests(
    leads_df: DataFrame, requests_df: DataFrame, store: LeadStore
) -> DataFrame:
    """Store the rejected requests, pagination metadata and requested pages, and return the pages."""
    store.table("refused_requests").overwrite(refused_requests(requests_df))
    metadata_df = store.table("page_metadata").overwrite(
        page_metadata(leads_df, requests_df)
    )
    return store.table("served_pages").overwrite(
        serve_pages(leads_df, requests_df, metadata_df)
    )

"""Jobs that deliver scored leads to downstream systems by webhook, change feed or CSV export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.frames import is_small_input
from leadmill.core.keyed import semi_join_keys
from leadmill.operators.browse import (
    ALL_LEADS,
    BEST_FIRST,
    LeadFilter,
    LeadSort,
    sort_leads,
)
from leadmill.operators.payloads import LEADS_PER_PAYLOAD, build_payloads
from leadmill.operators.runs import compute_net_changes, lead_changes
from leadmill.plans.cleaning import get_provenance, find_changed_runs
from leadmill.plans.outbox import DeliveryPass, get_receipts
from leadmill.schemas import EXPORT_HEADERS
from leadmill.sources.csv_output import write_export
from leadmill.sources.store import LeadStore
from leadmill.sources.web import Webhook


def prepare_payloads(
    ranked_df: DataFrame, store: LeadStore, leads_per_payload: int = LEADS_PER_PAYLOAD
) -> DataFrame:
    """Build payloads from the scored leads and write them to the `payloads` outbox table without sending them.

    Files are range-partitioned by chunk, so each delivery wave can skip the files outside its range.
    """
    partitioned_df = (
        ranked_df
        if is_small_input(ranked_df)
        else ranked_df.repartitionByRange(F.floor(F.col("id") / leads_per_payload))
    )
    payloads_df = build_payloads(
        partitioned_df, leads_per_payload
    ).sortWithinPartitions("chunk_no")
    return store.table("payloads", large_values=True).overwrite(payloads_df)


def deliver(
    payloads_df: DataFrame,
    store: LeadStore,
    webhook: Webhook,
    payloads_per_wave: int | None = None,
) -> DataFrame:
    """Send the stored payloads that have no receipt for this webhook, and return its receipts for all the payloads.

    The highest-ranked leads are sent first, and receipts are committed after each wave.
    """
    delivery_pass = DeliveryPass(payloads_df, store, webhook)
    for chunk_range in delivery_pass.waves(payloads_per_wave):
        delivery_pass.send(chunk_range)
    return get_receipts(payloads_df, store, webhook)


def resume_delivery(
    store: LeadStore, webhook: Webhook, payloads_per_wave: int | None = None
) -> DataFrame:
    """Run `deliver` on the existing outbox, for example after a crash. Payload ids are preserved."""
    return deliver(store.table("payloads").read(), store, webhook, payloads_per_wave)


def publish_changes(store: LeadStore, since: int | None = None) -> DataFrame:
    """Store the `lead_changes` up to the latest version of the scored table, under that version number.

    The baseline is the last version whose changes were published. On the first call it is `since`, or an empty
    table if `since` is None. If there is no new version, nothing is written and the stored changes are returned.

    If every version after the baseline has a changelog in `rescored_runs`, only the changelogs are read. Otherwise
    the two versions are diffed, restricted to the replaced runs when the history manifest identifies them.
    """
    latest_version = store.scored_leads.latest()
    published_version = store.lead_changes.latest()
    if published_version is not None and published_version == latest_version:
        return store.lead_changes.read()
    new_df = store.scored_leads.read()
    since = since if published_version is None else published_version
    changelogs = (
        []
        if since is None
        else list(
            map(store.rescored_runs.edition, range(since + 1, latest_version + 1))
        )
    )
    if changelogs and all(changelog.exists() for changelog in changelogs):
        changelog_df = store.spark.read.parquet(
            *(changelog.path for changelog in changelogs)
        )
        return store.lead_changes.edition(latest_version).overwrite(
            compute_net_changes(changelog_df)
        )
    old_df = (
        new_df.limit(0) if since is None else store.scored_leads.edition(since).read()
    )
    changed_runs_df = (
        None
        if since is None
        else find_changed_runs(
            get_provenance(old_df, since), get_provenance(new_df, latest_version), store
        )
    )
    if changed_runs_df is not None:
        old_df = semi_join_keys(old_df, changed_runs_df)
        new_df = semi_join_keys(new_df, changed_runs_df)
    return store.lead_changes.edition(latest_version).overwrite(
        lead_changes(old_df, new_df)
    )


def export_leads(
    leads_df: DataFrame,
    output_folder: str,
    lead_filter: LeadFilter = ALL_LEADS,
    sort: LeadSort = BEST_FIRST,
    fallback_to_all: bool = False,
) -> DataFrame:
    """Overwrite the folder with the filtered, sorted leads as CSV, and return them with their `sort_position`.

    Files are numbered in sort order. If the filter matches nothing, only the header is exported, unless
    `fallback_to_all` is set, in which case all leads are exported.
    """
    filtered_df = lead_filter.apply(leads_df)
    if fallback_to_all and filtered_df.isEmpty():
        filtered_df = leads_df
    export_df = sort_leads(filtered_df.select("seq", *EXPORT_HEADERS), sort)
    write_export(export_df, output_folder)
    return export_df

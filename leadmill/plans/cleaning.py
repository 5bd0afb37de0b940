"""Jobs that turn raw leads into the scored table or the scored CSV."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadmill.core.keyed import semi_join_keys, anti_join_keys, skew_aware_join
from leadmill.core.scratch import Scratch, materialize
from leadmill.functions.text import cleaned
from leadmill.operators.cleaning import (
    clean_and_rank,
    clean_leads,
    cleaning_summary,
    rank_by_score,
)
from leadmill.operators.runs import build_changelog_entries
from leadmill.operators.scoring import DEFAULT_RULES, ScoringRules
from leadmill.sources import lead_files
from leadmill.sources.csv_output import write_scored
from leadmill.sources.store import ARRIVAL_ORDER, LeadStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """The ranked leads and the single `cleaning_summary` row, whose `status` is 'ok' or 'no_leads'."""

    leads: DataFrame
    summary: Row

    @property
    def has_input(self) -> bool:
        """False if the input was empty, in which case nothing was written."""
        return self.summary.status == "ok"


def _summarize(
    raw_df: DataFrame, ranked_df: DataFrame, weight: str | None = None
) -> CleaningResult:
    summary = cleaning_summary(raw_df, ranked_df, weight).first()
    log.info("cleaning finished: %s", summary.asDict())
    return CleaningResult(ranked_df, summary)


def clean_and_score(
    raw_df: DataFrame,
    store: LeadStore,
    order_by: Sequence[str] = ("seq",),
    rules: ScoringRules = DEFAULT_RULES,
) -> CleaningResult:
    """Clean and rank the leads and publish a new version of the scored table. Skip the write if the input is empty."""
    return _publish(raw_df, clean_and_rank(raw_df, order_by, rules), store)


def _publish(
    raw_df: DataFrame, ranked_df: DataFrame, store: LeadStore, weight: str | None = None
) -> CleaningResult:
    is_input_empty = ranked_df.isEmpty() and raw_df.isEmpty()
    return _summarize(
        raw_df,
        ranked_df if is_input_empty else store.scored_leads.overwrite(ranked_df),
        weight,
    )


def get_provenance(edition: DataFrame, number: int) -> dict:
    """Return the `history` state and `rules` that `clean_history` used to build a table version.

    Returns an empty dict for versions written by other jobs. A derived version can inherit its source's
    column metadata, so the metadata is only trusted if its version number matches `number`.
    """
    metadata = edition.schema["id"].metadata
    return metadata if metadata.get("edition") == number else {}


def find_changed_runs(
    old_provenance: dict, new_provenance: dict, store: LeadStore
) -> DataFrame | None:
    """Return the cleaned labels of runs that may differ between two versions, or None if any run may differ."""
    if not old_provenance or old_provenance["rules"] != new_provenance.get("rules"):
        return None
    labels_df = store.raw_leads.rewritten_since(old_provenance["history"])
    return (
        None
        if labels_df is None
        else materialize(labels_df.select(cleaned("spin").alias("spin")).distinct())
    )


def clean_history(
    store: LeadStore, rules: ScoringRules = DEFAULT_RULES
) -> CleaningResult:
    """Clean and score the store's raw history like `clean_and_score`, incrementally where possible.

    Runs are cleaned independently. If this function also wrote the previous version, only the runs rewritten
    since then are read from the history, and the remaining leads are just re-ranked. The before and after rows
    of those runs are written as a changelog to `rescored_runs`, under the new version number.

    When available, the manifest's per-run row counts avoid scanning the history for its size and skewed runs.
    """
    history = store.raw_leads
    version = store.scored_leads.next_number()
    provenance = {
        "history": history.next_batch_id(),
        "rules": repr(rules),
        "edition": version,
    }
    previous_df = store.scored_leads.read() if store.scored_leads.exists() else None
    changed_runs_df = (
        None
        if previous_df is None
        else find_changed_runs(
            get_provenance(previous_df, version - 1), provenance, store
        )
    )

    def publish(ranked_df: DataFrame, run_sizes_df: DataFrame) -> CleaningResult:
        return _publish(
            run_sizes_df,
            ranked_df.withMetadata("id", provenance),
            store,
            weight="leads",
        )

    if changed_runs_df is None:
        raw_df, run_sizes_df = history.read(), history.run_sizes()
        ranked_df = clean_and_rank(raw_df, ARRIVAL_ORDER, rules, run_sizes_df)
        return publish(
            ranked_df,
            (
                raw_df.withColumn("leads", F.lit(1))
                if run_sizes_df is None
                else run_sizes_df
            ),
        )
    with Scratch() as scratch:
        run_sizes_df = scratch.materialize(history.manifest())
        manifest_df = run_sizes_df.withColumn("run", cleaned("spin"))
        changed_entries_df = scratch.materialize(
            skew_aware_join(
                manifest_df, changed_runs_df.toDF("run"), ["run"], "left_semi"
            )
        )
        rewritten_df = history.read_runs(changed_entries_df).drop("owner")
        rescored_df = scratch.materialize(
            clean_leads(rewritten_df, ARRIVAL_ORDER, rules, changed_entries_df)
        )
        result = publish(
            rank_by_score(
                rescored_df.unionByName(
                    anti_join_keys(previous_df.drop("id"), changed_runs_df)
                ),
                ARRIVAL_ORDER,
            ),
            run_sizes_df,
        )
        # Write the changelog after its version: a crash can leave it missing, but never attached to the wrong version.
        if store.scored_leads.latest() == version:
            store.rescored_runs.edition(version).overwrite(
                build_changelog_entries(
                    semi_join_keys(previous_df, changed_runs_df), rescored_df, version
                )
            )
    return result


def parse_and_quarantine_files(files_df: DataFrame, store: LeadStore) -> DataFrame:
    """Parse a table of lead files and quarantine the malformed ones, skipping any already quarantined."""
    parsed_df = lead_files.parse_files(files_df)
    quarantine_table = store.table("quarantined_files", large_values=True)
    quarantine_table.add_new(
        lead_files.get_malformed_files(parsed_df),
        ["file_path", "part", "content_sha256"],
    )
    return parsed_df


def score_files(
    files_df: DataFrame,
    store: LeadStore,
    output_folder: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> CleaningResult:
    """Clean all raw files as one dataset and overwrite the scored CSV in rank order, preserving unknown columns."""
    order_by = ("file_id", "row_no")
    raw_df = materialize(
        lead_files.extract_raw_records(
            parse_and_quarantine_files(files_df.where("kind = 'raw'"), store)
        )
    )
    result = _summarize(raw_df, clean_and_rank(raw_df, order_by, rules))
    if result.has_input:
        write_scored(result.leads, output_folder)
    return result

"""Run-level operators: attach job metadata to incoming leads, merge lead lists and compare runs.

Raw leads are compared as stored: untrimmed and case-sensitive, with null equal to ''.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join
from leadmill.core.numbering import top_n_per_skewed_key
from leadmill.functions.text import null_to_empty
from leadmill.operators.cleaning import clean_leads, normalize_text
from leadmill.operators.scoring import tier_count_columns
from leadmill.schemas import SCORED_COLUMNS, TEXT_COLUMNS

CALL_LIST_LENGTH = 25


def attach_job_metadata(incoming: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join incoming leads to valid jobs, adding the label, start time, business type and country. Keeps duplicates."""
    return skew_aware_join(incoming, jobs, ["job_id"], "inner").select(
        "seq", "job_id", *TEXT_COLUMNS
    )


def find_orphaned_leads(incoming: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the distinct incoming leads that have no valid job."""
    return (
        skew_aware_join(incoming, jobs.select("job_id"), ["job_id"], "left_anti")
        .select(*incoming.columns)
        .distinct()
    )


def first_in_each_run(leads: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Deduplicate raw leads by business name within each run, keeping the first."""
    return first_row_per_key(
        leads, [null_to_empty("business_name"), null_to_empty("spin")], order
    )


def merge_lead_lists(
    saved: DataFrame, new: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Union the saved list with leads from new jobs and deduplicate by business name across all runs.

    Columns are matched by name. `origin` is 'saved' or 'job', and a saved lead always takes precedence over a new one.
    """
    combined = saved.withColumn("origin", F.lit("saved")).unionByName(
        new.withColumn("origin", F.lit("job")), allowMissingColumns=True
    )
    return first_row_per_key(
        combined, [null_to_empty("business_name")], [F.col("origin") == "job", *order]
    )


def lead_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two editions of scored leads by run and name, setting `change` to 'added', 'removed' or 'changed'.

    `changed_fields` lists the text columns that differ. Rows carry the new values, or the old ones for a removed lead.
    """
    before, after = F.col("before"), F.col("after")
    snapshots = (
        edition.select("spin", "business_name", F.struct(*SCORED_COLUMNS).alias(name))
        for edition, name in ((old, "before"), (new, "after"))
    )
    changed_fields = F.concat_ws(
        ",", *(F.when(before[name] != after[name], name) for name in TEXT_COLUMNS)
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(changed_fields != "", "changed")
    )
    return (
        DataFrame.join(*snapshots, ["spin", "business_name"], "full")
        .select(
            change_type.alias("change"),
            changed_fields.alias("changed_fields"),
            F.coalesce(after, before).alias("lead"),
        )
        .where(F.col("change").isNotNull())
        .select("change", "changed_fields", "lead.*")
    )


def build_changelog_entries(
    before: DataFrame, after: DataFrame, edition: int
) -> DataFrame:
    """Return the before and after images of the scored leads in the runs `edition` replaced, flagged by `is_after`."""
    snapshots = (
        leads.select(
            *SCORED_COLUMNS,
            F.lit(edition).alias("edition"),
            F.lit(is_after).alias("is_after"),
        )
        for leads, is_after in ((before, False), (after, True))
    )
    return DataFrame.union(*snapshots)


def compute_net_changes(changelog: DataFrame) -> DataFrame:
    """Collapse the `build_changelog_entries` output of consecutive editions into net `lead_changes`.

    A lead existed at the start if its first entry is a before image, and exists at the end if its last entry is an
    after image. A lead that was added and then removed, or changed and then reverted, has no net change.
    """
    keys = ["spin", "business_name"]
    order = ["edition", "is_after"]
    first = first_row_per_key(changelog, keys, order)
    last = first_row_per_key(changelog, keys, list(map(F.desc, order)))
    return lead_changes(first.where("NOT is_after"), last.where("is_after"))


def dedup_across_runs(raw: DataFrame) -> DataFrame:
    """Keep the first raw lead per business name, with its counts of occurrences (`sightings`) and distinct `runs`."""
    keyed = raw.withColumn("name", null_to_empty("business_name")).withColumn(
        "name_hash", F.xxhash64("name")
    )
    by_name = keyed.groupBy("name_hash", "name")
    # Counting distinct runs takes two shuffles. Aggregating separately keeps the full lead rows out of the second.
    first_leads = by_name.agg(F.min_by(F.struct(*raw.columns), "seq").alias("lead"))
    counts = by_name.agg(
        F.count("*").alias("sightings"),
        F.count_distinct(null_to_empty("spin")).alias("runs"),
    )
    return first_leads.join(counts, ["name_hash", "name"]).select(
        "lead.*", "sightings", "runs"
    )


def count_new_leads_per_run(scored: DataFrame) -> DataFrame:
    """Count each run's new leads (the first occurrence of a name across all runs) and already known leads."""
    totals = scored.groupBy("spin").agg(F.count("*").alias("leads"))
    new_counts = (
        first_row_per_key(scored, ["business_name"], ["seq"])
        .groupBy("spin")
        .agg(
            F.count("*").alias("new_leads"),
            F.count_if(F.col("priority") == "Hot").alias("new_hot_leads"),
        )
    )
    leads = F.col("leads")
    new_leads = F.col("new_leads")
    return (
        totals.join(new_counts, "spin", "left")
        .fillna(0)
        .select(
            "spin",
            leads,
            new_leads,
            (leads - new_leads).alias("known_leads"),
            "new_hot_leads",
            (new_leads / leads).alias("new_share"),
        )
    )


def compute_run_quality(raw: DataFrame) -> DataFrame:
    """Compute per-run metrics: raw and cleaned counts, tiers, contact coverage, cities, mean score and completeness."""
    coverage_flags = {
        "with_website": "has_website",
        "with_email": "has_email",
        "with_social": "has_social_media",
    }
    raw_counts = normalize_text(raw).groupBy("spin").agg(F.count("*").alias("raw_rows"))
    # Summing integer hundredths is exact, so the mean does not depend on row order.
    completeness_hundredths = F.rint(F.col("contact_completeness") * 100).cast("bigint")
    cleaned_metrics = (
        clean_leads(raw)
        .groupBy("spin")
        .agg(
            F.count("*").alias("leads"),
            *tier_count_columns(),
            *(
                F.count_if(F.col(flag) == "Yes").alias(name)
                for name, flag in coverage_flags.items()
            ),
            F.count_distinct(F.nullif("city", F.lit(""))).alias("cities"),
            F.avg("lead_score").alias("avg_score"),
            (F.sum(completeness_hundredths) / (F.count("*") * 100)).alias(
                "avg_completeness"
            ),
        )
    )
    return raw_counts.join(cleaned_metrics, "spin", "left").fillna(0)


def get_top_leads_per_city(
    scored: DataFrame, limit: int = CALL_LIST_LENGTH
) -> DataFrame:
    """Return each city's top businesses across all runs with their `lead_rank`, using each one's top-scoring lead."""
    rank_order = [F.desc("lead_score"), "seq"]
    businesses = first_row_per_key(
        scored.where(F.col("city") != ""), ["business_name", "city"], rank_order
    )
    return top_n_per_skewed_key(businesses, "city", rank_order, limit, "lead_rank")

"""Clean raw leads: normalize text, deduplicate within each run, then score and rank.

`order` lists the columns that define arrival order. Together they must form a unique key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.frames import is_small_input
from leadmill.core.keyed import (
    first_row_per_key,
    hot_keys,
    skew_aware_join,
    apply_steps_by_key,
)
from leadmill.core.numbering import add_row_numbers
from leadmill.core.scratch import Scratch, materialize
from leadmill.functions.text import cleaned
from leadmill.operators.scoring import (
    DEFAULT_RULES,
    ScoringRules,
    score_leads,
    tier_count_columns,
)
from leadmill.schemas import LEGACY_RUN, TEXT_COLUMNS

# Two leads in a run are duplicates if they match on one of these columns, checked in this order. Each
# entry is (column, outcome for the later lead, whether empty values match each other).
DUPLICATE_RULES = (
    ("business_name", "same_name", True),
    ("email", "same_email", False),
    ("phone", "same_phone", False),
)


def backfill_columns(leads: DataFrame) -> DataFrame:
    """Add the text columns missing from an older schema. A missing `spin` defaults to `LEGACY_RUN`."""
    existing_columns = set(leads.columns)
    missing_columns = {
        name: F.lit(LEGACY_RUN if name == "spin" else "")
        for name in TEXT_COLUMNS
        if name not in existing_columns
    }
    return leads.withColumns(missing_columns) if missing_columns else leads


def normalize_text(leads: DataFrame) -> DataFrame:
    """Trim every text column and replace nulls and placeholders with ''."""
    return backfill_columns(leads).withColumns(
        {name: cleaned(name) for name in TEXT_COLUMNS}
    )


def fill_other_nulls(leads: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Fill nulls in user-added columns with '' for strings and 0 for numbers."""
    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in leads.columns
        if name not in (*TEXT_COLUMNS, *order)
    ]
    return (
        leads.fillna("", extra_columns).fillna(0, extra_columns)
        if extra_columns
        else leads
    )


def remove_duplicates(leads: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Apply each deduplication rule to the output of the previous one, then drop leads without a name.

    The rules are not transitive: a lead dropped by the phone rule may already have eliminated others by email.
    """
    for column, _, match_empty in DUPLICATE_RULES:
        # Give each lead with an empty value a unique key, which also avoids skew from the many empty values.
        salt_columns = (
            []
            if match_empty
            else [F.when(F.col(column) == "", F.col(name)) for name in order]
        )
        leads = first_row_per_key(leads, [column, "spin", *salt_columns], order)
    return leads.where(F.col("business_name") != "")


def clean_leads(
    raw: DataFrame,
    order: Sequence[str] = ("seq",),
    rules: ScoringRules = DEFAULT_RULES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated leads with normalized text, flags, completeness, score and priority. Other columns are kept.

    `sizes` holds raw `leads` counts by `spin`, one or more rows per run. Passing it skips the scan for hot keys.
    """
    normalized = fill_other_nulls(normalize_text(raw), order)
    hot_runs = (
        None
        if sizes is None
        else hot_keys(sizes.withColumn("spin", cleaned("spin")), "spin", "leads")
    )
    return score_leads(
        apply_steps_by_key(
            normalized, "spin", lambda leads: remove_duplicates(leads, order), hot_runs
        ),
        rules,
    )


def rank_by_score(scored: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Sort by descending score, breaking ties by arrival order, and add a 0-based `id`."""
    return add_row_numbers(scored, [F.desc("lead_score"), *order], "id")


def clean_and_rank(
    raw: DataFrame,
    order: Sequence[str] = ("seq",),
    rules: ScoringRules = DEFAULT_RULES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run `clean_leads`, then `rank_by_score`.

    A global sort reads its input twice, first to sample range boundaries. Large inputs are therefore
    checkpointed between the two steps, which is cheaper than recomputing the deduplication.
    """
    scored = clean_leads(raw, order, rules, sizes)
    with Scratch() as scratch:
        return rank_by_score(
            scored if is_small_input(raw) else scratch.checkpoint(scored), order
        )


def cleaning_summary(
    raw: DataFrame, scored: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return a single row with the lead counts before and after cleaning and the count per tier.

    If `weight` is given, it names the column holding the number of leads each row of `raw` represents.
    """
    original_count = raw.agg(
        F.count("*") if weight is None else F.zeroifnull(F.sum(weight))
    ).scalar()
    counts = scored.agg(F.count("*").alias("cleaned_leads"), *tier_count_columns())
    summary = counts.select(original_count.alias("original_leads"), "*")
    return summary.select(
        F.when(F.col("original_leads") == 0, "no_leads")
        .otherwise("ok")
        .alias("status"),
        "*",
    )


def audit_duplicates(raw: DataFrame) -> DataFrame:
    """Return each raw lead's cleaning `outcome` and, for a duplicate, the `seq` of the lead it matched as `lost_to`.

    Each rule aggregates to find the first lead per duplicated key and joins the result back, because
    a window would send all duplicates of a business to a single task.
    """
    key_columns = ["spin", *(column for column, _, _ in DUPLICATE_RULES)]
    leads = normalize_text(raw).select("seq", *key_columns)
    leads = leads.withColumns(
        {"outcome": F.lit(None).cast("string"), "lost_to": F.lit(None).cast("bigint")}
    )
    is_unresolved = F.col("outcome").isNull()
    for column, outcome, match_empty in DUPLICATE_RULES:
        leads = materialize(leads)
        duplicate_groups = (
            leads.where(
                is_unresolved if match_empty else is_unresolved & (F.col(column) != "")
            )
            .groupBy("spin", column)
            .agg(F.min("seq").alias("winner"), F.count("*").alias("rivals"))
            .where(F.col("rivals") > 1)
        )
        is_duplicate = is_unresolved & (F.col("winner") < F.col("seq"))
        updates = {
            "outcome": F.when(is_duplicate, outcome).otherwise(F.col("outcome")),
            "lost_to": F.when(is_duplicate, F.col("winner")).otherwise(
                F.col("lost_to")
            ),
        }
        leads = (
            skew_aware_join(leads, duplicate_groups, ["spin", column])
            .withColumns(updates)
            .drop("winner", "rivals")
        )
    default_outcome = F.when(F.col("business_name") == "", "no_name").otherwise("kept")
    return leads.select(
        "seq",
        "spin",
        F.coalesce("outcome", default_outcome).alias("outcome"),
        "lost_to",
    )

"""Operators for the saved lead list, whose scores and priorities come from older rules and manual edits."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.frames import is_small_input
from leadmill.core.numbering import add_row_numbers, add_row_numbers_for_subset
from leadmill.functions.text import cleaned, to_number, trimmed
from leadmill.functions.urls import openable
from leadmill.operators.scoring import DEFAULT_RULES, ScoringRules, score_leads
from leadmill.schemas import (
    CONTACT_COLUMNS,
    FLAG_COLUMNS,
    PRIORITIES,
    SOCIAL_NETWORKS,
    TEXT_COLUMNS,
)

LINK_COLUMNS = ("website", *SOCIAL_NETWORKS)


def parse_priority() -> Column:
    """Return the trimmed priority if it exactly matches one of the three tiers, otherwise null."""
    priority = trimmed("priority")
    return F.when(priority.isin(*PRIORITIES), priority)


@cache
def _repaired_score_columns() -> dict[str, Column]:
    numeric_columns = {
        name: F.zeroifnull(to_number(trimmed(name)))
        for name in ("contact_completeness", "lead_score")
    }
    return numeric_columns | {"priority": F.coalesce(parse_priority(), F.lit("Cold"))}


def repair_leads(saved: DataFrame) -> DataFrame:
    """Prepare string-typed leads for reporting: trim text, default invalid numbers to 0 and unknown tiers to 'Cold'."""
    trimmed_columns = {
        name: trimmed(name)
        for name in saved.columns
        if name in (*TEXT_COLUMNS, *FLAG_COLUMNS)
    }
    return saved.withColumns(trimmed_columns | _repaired_score_columns())


def assign_ids(leads: DataFrame) -> DataFrame:
    """Add `id`, each lead's zero-based row number in `seq` order."""
    return add_row_numbers(leads, ["seq"], "id")


def lookup_lead_ids(leads: DataFrame, subset: DataFrame) -> DataFrame:
    """Return `seq` and `id` for at least the leads in `subset`, keyed by either, without fully sorting a large list."""
    if "id" in leads.columns:
        return leads.select("seq", "id")
    return (
        assign_ids(leads.select("seq"))
        if is_small_input(leads)
        else add_row_numbers_for_subset(leads.select("seq"), "id", subset)
    )


def rescore(saved: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Recompute every saved lead's score and record its tier change in `tier_move` as 'up', 'down' or 'same'."""
    old_values = {
        "old_score": _repaired_score_columns()["lead_score"],
        "old_priority": _repaired_score_columns()["priority"],
    }
    scored = score_leads(
        saved.withColumns(
            old_values | {name: cleaned(name) for name in CONTACT_COLUMNS}
        ),
        rules,
    )
    old_rank, new_rank = (
        F.array_position(F.lit(list(PRIORITIES)), F.col(c))
        for c in ("old_priority", "priority")
    )
    tier_move = (
        F.when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return scored.withColumn("tier_move", tier_move)


def normalize_links(leads: DataFrame) -> DataFrame:
    """Normalize website and social links to URLs a browser can open. Blank links become null."""
    trimmed_links = leads.withColumns({name: trimmed(name) for name in LINK_COLUMNS})
    return trimmed_links.withColumns(
        {name: openable(F.col(name)) for name in LINK_COLUMNS}
    )

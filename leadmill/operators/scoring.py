"""Lead scoring based on which contact fields are populated."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.text import any_of
from leadmill.schemas import PRIORITIES, SOCIAL_NETWORKS

# Points for each non-empty contact field.
WEIGHTS = {
    "phone": 20,
    "website": 20,
    "email": 40,
    "instagram": 10,
    "facebook": 5,
    "linkedin": 5,
}


@dataclass(frozen=True)
class ScoringRules:
    """Per-field weights and the minimum scores for the Hot and Warm tiers."""

    weights: Mapping[str, int] = field(default_factory=WEIGHTS.copy)
    hot_from: int = 70
    warm_from: int = 40


DEFAULT_RULES = ScoringRules()


def _is_filled(name: str) -> Column:
    return F.col(name) != ""


@cache
def presence_flags() -> dict[str, Column]:
    """Return 'Yes'/'No' columns for whether a lead has a website, an email and any social link."""
    conditions = {
        "has_website": _is_filled("website"),
        "has_email": _is_filled("email"),
        "has_social_media": any_of(map(_is_filled, SOCIAL_NETWORKS)),
    }
    return {
        name: F.when(condition, "Yes").otherwise("No")
        for name, condition in conditions.items()
    }


def contact_completeness(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return the percentage of scored fields that are non-empty, rounded to two decimals."""
    field_count = len(rules.weights)
    percentages = F.lit(
        [
            round(100 * filled_count / field_count, 2)
            for filled_count in range(field_count + 1)
        ]
    )
    return F.get(
        percentages, sum(_is_filled(name).cast("int") for name in rules.weights)
    )


def lead_score(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Sum the weights of the non-empty fields."""
    return sum(
        _is_filled(name).cast("int") * weight for name, weight in rules.weights.items()
    )


def priority_tier(score: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Map a score to 'Hot', 'Warm' or 'Cold'."""
    return (
        F.when(score >= rules.hot_from, "Hot")
        .when(score >= rules.warm_from, "Warm")
        .otherwise("Cold")
    )


def score_leads(leads: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add or replace the presence flags, completeness, score and priority. Expects cleaned text columns."""
    score_columns = {
        **presence_flags(),
        "contact_completeness": contact_completeness(rules),
        "lead_score": lead_score(rules),
    }
    return leads.withColumns(score_columns).withColumn(
        "priority", priority_tier(F.col("lead_score"), rules)
    )


def tier_count_columns() -> list[Column]:
    """Return the aggregate expressions for `hot_leads`, `warm_leads` and `cold_leads`."""
    return [
        F.count_if(F.col("priority") == tier).alias(f"{tier.lower()}_leads")
        for tier in PRIORITIES
    ]

"""Approximate statistics for very large tables, computed from sketches with known error bounds.

Sketches of the lead history are merged in two stages so that no task receives one from every input partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join, merge_group
from leadmill.functions.text import cleaned, trimmed
from leadmill.functions.times import seconds_between

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000

MIN_FREQUENT_SHARE = 0.002

_DISTINCT_COUNT_COLUMNS = {
    "names": "business_name",
    "emails": "email",
    "phones": "phone",
}
_FREQUENT_ITEM_COLUMNS = ("email", "phone", "website")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _clean_or_null(name: str) -> Column:
    return F.nullif(cleaned(name), F.lit(""))


def estimate_distinct_contacts(
    raw: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Count rows and estimate distinct names, emails and phones, per country and overall (`scope` 'all')."""
    sketches = (
        raw.withColumn("merge_group", merge_group())
        .groupBy(cleaned("country").alias("country"), "merge_group")
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.hll_sketch_agg(_clean_or_null(column), precision).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )
    merge_aggs = [
        F.sum("raw_rows").alias("raw_rows"),
        *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
    ]
    by_country = (
        sketches.groupBy("country")
        .agg(*merge_aggs)
        .withColumn("scope", F.lit("country"))
    )
    overall = by_country.agg(*merge_aggs).withColumns(
        {"scope": F.lit("all"), "country": F.lit("")}
    )
    estimates = (
        F.hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        by_country.unionByName(overall)
        .select("scope", "country", "raw_rows", *estimates)
        .fillna(0)
    )


def find_frequent_contacts(
    raw: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the emails, phones and websites that occur in at least `min_share` of the rows where the field is set.

    Uses a single-pass frequent-items sketch that is accurate to within a quarter of `min_share`:
    no value at or above `min_share` is missed, and none below half of it is reported.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    accumulate = F.expr(f"approx_top_k_accumulate(contact, {max_items_tracked})")
    combine = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    estimate = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        raw.select(
            merge_group().alias("merge_group"),
            *(_clean_or_null(name).alias(name) for name in _FREQUENT_ITEM_COLUMNS),
        )
        .unpivot("merge_group", list(_FREQUENT_ITEM_COLUMNS), "field", "contact")
        .where(F.col("contact").isNotNull())
        .groupBy("field", "merge_group")
        .agg(F.count("contact").alias("field_rows"), accumulate.alias("sketch"))
        .groupBy("field")
        .agg(F.sum("field_rows").alias("field_rows"), combine.alias("sketch"))
        .select("field", "field_rows", F.inline(estimate).alias("contact", "leads"))
        .where(F.col("leads") >= F.col("field_rows") * 0.75 * min_share)
        .select("field", "contact", "field_rows", "leads")
    )


def estimate_city_durations(
    events: DataFrame, jobs: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return, per business type, the number of timed cities and approximate quantiles of their duration in seconds."""

    def first_event_ts(event_type: str) -> Column:
        return F.min_by(
            "ts", F.when(F.col("event_type") == event_type, F.col("event_seq"))
        )

    durations = (
        events.where(
            F.col("event_type").isin("city_start", "city_done")
            & F.col("city_index").isNotNull()
        )
        .groupBy(F.col("run_id").alias("job_id"), "city_index")
        .agg(
            seconds_between(first_event_ts("city_start"), first_event_ts("city_done"))
            .cast("double")
            .alias("seconds")
        )
        .where(F.col("seconds") >= 0)
    )
    quantiles = F.percentile_approx("seconds", list(_QUANTILES.values()), accuracy)
    return (
        skew_aware_join(durations, jobs.select("job_id", "business_type"), ["job_id"])
        .groupBy(F.lower(trimmed("business_type")).alias("business_type"))
        .agg(
            F.count("*").alias("cities"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )

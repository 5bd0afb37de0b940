"""Evaluate a large batch of dashboard requests in one join, using search term and run as the join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join, prefilter_by_keys
from leadmill.core.scratch import materialize
from leadmill.functions.text import null_to_empty, trimmed
from leadmill.operators.browse import NUMBER_SORT_KEYS, TEXT_SORT_KEYS
from leadmill.operators.screening import find_indexed_matches, with_literals

_JOINED_LEAD_COLUMNS = ("seq", "scraped_at", *TEXT_SORT_KEYS, *NUMBER_SORT_KEYS)


def _normalize_filter_value(value: Column) -> Column:
    """Lowercase a request's tier or run filter, mapping 'all' and null to '' (no filter)."""
    return null_to_empty(F.nullif(F.lower(value), F.lit("all")))


def with_join_keys(requests: DataFrame) -> DataFrame:
    """Add the `term` and `run` join keys ('' if unset) and an `is_joinable` flag.

    A request is not joinable if it sets neither key, or if its term is a pattern without any literal text.
    """
    keys = {
        "term": F.lower(trimmed("search_term")),
        "run": _normalize_filter_value(F.col("spin")),
    }
    is_joinable = F.when(F.col("term") == "", F.col("run") != "").otherwise(
        F.col("literals").isNotNull()
    )
    return with_literals(requests.withColumns(keys)).withColumn(
        "is_joinable", is_joinable
    )


def join_requests(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request and lead that passes all its filters, with the `request` as a struct.

    Requests must be materialized and joinable. Each lead is keyed by its run, by every matching term, and by both.
    A request therefore joins only to leads that match both its term and its run, however common either is alone.
    """
    run, wildcard = F.col("run"), F.lit("")
    terms = materialize(
        requests.where(F.col("term") != "")
        .select("term", "is_pattern", "literals")
        .distinct()
    )
    term_matches = materialize(find_indexed_matches(leads, terms).select("term", "seq"))
    projected_leads = leads.select(*_JOINED_LEAD_COLUMNS, F.lower("spin").alias("run"))
    by_term = term_matches.join(
        prefilter_by_keys(projected_leads, "seq", term_matches.select("seq")), "seq"
    )
    by_term = by_term.withColumn(
        "run", F.explode(F.array_distinct(F.array(run, wildcard)))
    )
    by_run = prefilter_by_keys(
        projected_leads, "run", requests.where(F.col("term") == "").select("run")
    ).withColumn("term", wildcard)
    keyed_requests = requests.select("term", "run", F.struct("*").alias("request"))
    return skew_aware_join(
        materialize(by_term.unionByName(by_run)),
        keyed_requests,
        ["term", "run"],
        "inner",
    ).where(_matches_request_filters())


def _matches_request_filters() -> Column:
    request = F.col("request")
    score = F.col("lead_score")
    scraped_date = F.substring("scraped_at", 1, 10)
    tier = _normalize_filter_value(request["priority"])
    start_date, end_date = (
        null_to_empty(request[name]) for name in ("start_date", "end_date")
    )
    return (
        ((tier == "") | (F.lower("priority") == tier))
        & (request["min_score"].isNull() | (score >= request["min_score"]))
        & (request["max_score"].isNull() | (score <= request["max_score"]))
        & ((start_date == "") | (scraped_date >= start_date))
        & ((end_date == "") | (scraped_date <= end_date))
    )


def requested_sort_keys() -> list[Column]:
    """Return the `text_up`, `text_down` and `number` sort keys for `join_requests` output. Each request sets only one."""
    sort_by = null_to_empty("request.sort_by")
    ascending = F.lower(null_to_empty("request.sort_order")) == "asc"
    text_key = F.coalesce(
        *(F.when(sort_by == name, F.lower(name)) for name in TEXT_SORT_KEYS)
    )
    numeric_key = F.coalesce(
        *(F.when(sort_by == name, F.col(name)) for name in NUMBER_SORT_KEYS),
        "lead_score"
    )
    return [
        F.when(ascending, text_key).alias("text_up"),
        F.when(~ascending, text_key).alias("text_down"),
        F.when(
            ~sort_by.isin(*TEXT_SORT_KEYS),
            F.when(ascending, numeric_key).otherwise(-numeric_key),
        )
        .cast("double")
        .alias("number"),
    ]

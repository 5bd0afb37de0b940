"""Derive a run's live status, history and log from its progress events.

Events are ordered by `event_seq`, regardless of timestamp or arrival order, and may be duplicated.
"""

from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.filling import forward_fill
from leadmill.core.numbering import top_n_per_skewed_key
from leadmill.functions.text import null_to_empty
from leadmill.functions.times import duration_text, seconds_between

MAX_LOG_LINES = 100

# The state a run transitions to on each of these event types.
STATE_BY_EVENT_TYPE = {
    "stop_requested": "stopping",
    "run_cancelled": "completed",
    "run_error": "error",
    "run_done": "completed",
}
END_EVENTS = ("run_done", "run_cancelled", "run_error")

# A long run is split into blocks of this many sequence numbers, which are replayed in parallel.
EVENTS_PER_BLOCK = 1 << 14


class _StatusField(NamedTuple):
    """A status field's update condition, updated value and initial value."""

    is_set: Column
    value: Column
    initial: object


def _is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


@cache
def _status_fields() -> dict[str, _StatusField]:
    is_city_start = _is_event_type("city_start")
    zero_if_null = F.zeroifnull
    cities_done = zero_if_null("city_index").cast("double") - is_city_start.cast("int")
    percent = F.floor(cities_done / F.greatest("total_cities", F.lit(1)) * 100)
    # Cap progress at 99 until the run succeeds, so 100 always means that the leads are available.
    progress = F.when(_is_event_type("run_done"), 100).otherwise(
        F.least(F.greatest(percent, F.lit(0)), F.lit(99)).cast("int")
    )
    return {
        "state": _StatusField(
            _is_event_type(*STATE_BY_EVENT_TYPE),
            F.coalesce(
                *(
                    F.when(_is_event_type(event_type), state)
                    for event_type, state in STATE_BY_EVENT_TYPE.items()
                )
            ),
            "running",
        ),
        "city": _StatusField(is_city_start, null_to_empty("city"), ""),
        "city_index": _StatusField(is_city_start, zero_if_null("city_index"), 0),
        "total_cities": _StatusField(is_city_start, zero_if_null("total_cities"), 0),
        "business_index": _StatusField(
            _is_event_type("city_start", "business_progress"),
            F.when(is_city_start, 0).otherwise(zero_if_null("business_index")),
            0,
        ),
        "total_businesses": _StatusField(
            _is_event_type("city_start", "businesses_found", "business_progress"),
            F.when(is_city_start, 0).otherwise(zero_if_null("total_businesses")),
            0,
        ),
        "cities_completed": _StatusField(
            _is_event_type("city_done"), zero_if_null("city_index"), 0
        ),
        "total_leads": _StatusField(
            _is_event_type("city_done", "run_done"), zero_if_null("total_leads"), 0
        ),
        "progress_pct": _StatusField(
            _is_event_type("city_start", "city_done", "run_done"), progress, 0
        ),
        "error": _StatusField(_is_event_type("run_error"), F.col("message"), None),
    }


def _last_value_where(value: Column | str, condition: Column) -> Column:
    """Return an aggregate expression for the value at the last event that meets the condition."""
    return F.max_by(value, F.when(condition, F.col("event_seq")))


def run_status(events: DataFrame) -> DataFrame:
    """Return the current status of each run. This is a single aggregation, so it also works on a stream."""
    latest_values = (
        F.coalesce(
            _last_value_where(field.value, field.is_set), F.lit(field.initial)
        ).alias(name)
        for name, field in _status_fields().items()
    )
    return events.groupBy("run_id").agg(*latest_values)


def get_run_outcomes(events: DataFrame) -> DataFrame:
    """Return each run's last `end_event` (null if it has none) with its `status`, `error` and progress."""
    end_events = events.groupBy("run_id").agg(
        _last_value_where("event_type", _is_event_type(*END_EVENTS)).alias("end_event")
    )
    status_columns = ("error", "cities_completed", "total_cities", "progress_pct")
    return end_events.join(
        run_status(events).select(
            "run_id", F.col("state").alias("status"), *status_columns
        ),
        "run_id",
    )


def build_status_timeline(
    events: DataFrame, events_per_block: int = EVENTS_PER_BLOCK
) -> DataFrame:
    """Return one row per distinct event with the status of its run after that event."""
    fields = _status_fields()
    changes = {
        name: F.when(field.is_set, field.value) for name, field in fields.items()
    }
    # Wrap the error in an array so that a null message still replaces an earlier one in the forward fill.
    changes["error"] = F.when(fields["error"].is_set, F.array(fields["error"].value))
    updates = (
        events.withColumns(changes)
        .select("run_id", "event_seq", "ts", "event_type", *fields)
        .distinct()
    )
    min_seq, max_seq = events.agg(
        F.zeroifnull(F.min("event_seq")), F.zeroifnull(F.max("event_seq"))
    ).first()
    filled = forward_fill(
        updates,
        "run_id",
        "event_seq",
        list(fields),
        max_seq - min_seq,
        events_per_block,
    )
    with_defaults = {
        name: F.coalesce(name, F.lit(field.initial)) for name, field in fields.items()
    }
    return filled.withColumns(with_defaults | {"error": F.col("error")[0]})


def build_run_history(events: DataFrame, validated_jobs: DataFrame) -> DataFrame:
    """Return each run with its job (from `validate_jobs`), start time, status, lead counts and duration.

    `leads_found` is the size of the whole store when the run ended; `run_leads` counts only this run's leads.
    """
    run_summaries = events.groupBy("run_id").agg(
        F.min_by("ts", "event_seq").alias("started_at"),
        _last_value_where("ts", _is_event_type(*END_EVENTS)).alias("ended_at"),
        _last_value_where(
            _is_event_type("run_error"), _is_event_type(*END_EVENTS)
        ).alias("failed"),
        _last_value_where(
            _is_event_type("run_cancelled"), _is_event_type(*END_EVENTS)
        ).alias("cancelled"),
        _last_value_where("total_leads", _is_event_type("city_done", "run_done")).alias(
            "total_leads"
        ),
    )
    finished_cities = (
        events.where(_is_event_type("city_done"))
        .select("run_id", "event_seq", "city_leads_count")
        .distinct()
    )
    lead_counts = finished_cities.groupBy("run_id").agg(
        F.sum("city_leads_count").alias("run_leads")
    )
    has_ended = F.col("ended_at").isNotNull()
    seconds = F.greatest(
        seconds_between(F.col("started_at"), F.col("ended_at")).cast("bigint"), F.lit(0)
    )
    return (
        run_summaries.join(lead_counts, "run_id", "left")
        .join(validated_jobs.withColumnRenamed("job_id", "run_id"), "run_id", "left")
        .select(
            "run_id",
            "business_type",
            "country",
            "max_cities",
            "started_at",
            F.when(~has_ended, "running")
            .when(F.col("failed"), "error")
            .otherwise("completed")
            .alias("status"),
            (has_ended & F.col("cancelled")).alias("cancelled"),
            F.zeroifnull(F.when(has_ended, F.col("total_leads"))).alias("leads_found"),
            F.zeroifnull("run_leads").alias("run_leads"),
            seconds.alias("seconds"),
            duration_text(seconds).alias("duration"),
        )
    )


def _log_line_expressions() -> dict[str, Column]:
    city, city_index, total_cities = (
        F.coalesce(F.col(name).cast("string"), F.lit("?"))
        for name in ("city", "city_index", "total_cities")
    )
    total_businesses, city_leads, total_leads = map(
        F.zeroifnull, ("total_businesses", "city_leads_count", "total_leads")
    )
    message = null_to_empty("message")
    # Log message for each event type.
    return {
        "run_start": F.lit("Starting scrape"),
        "city_start": F.format_string(
            "Starting city %s/%s: %s", city_index, total_cities, city
        ),
        "businesses_found": F.format_string(
            "Found %s businesses in %s", total_businesses, city
        ),
        "city_done": F.format_string(
            "Completed %s — %s leads found (total: %s)", city, city_leads, total_leads
        ),
        "log": message,
        "stop_requested": F.lit("Stop requested"),
        "run_done": F.format_string("Scraping complete! Total leads: %s", total_leads),
        "run_cancelled": F.lit("Scrape was cancelled by user"),
        "run_error": F.format_string("Error: %s", message),
    }


def get_logged_event_types() -> list[str]:
    """Return the event types that produce a log line."""
    return list(_log_line_expressions())


def tail_log(events: DataFrame, limit: int = MAX_LOG_LINES) -> DataFrame:
    """Return the last `limit` log lines of each run, with `line_no` starting at 1 for the oldest of them."""
    line_exprs = _log_line_expressions()
    tail = top_n_per_skewed_key(
        events.where(_is_event_type(*line_exprs)).distinct(),
        "run_id",
        [F.desc("event_seq")],
        limit,
        "age",
    )
    return tail.select(
        "run_id",
        F.row_number()
        .over(Window.partitionBy("run_id").orderBy("event_seq"))
        .alias("line_no"),
        "event_seq",
        "event_type",
        F.coalesce(
            *(
                F.when(_is_event_type(event_type), line)
                for event_type, line in line_exprs.items()
            )
        ).alias("line"),
    )


def run_monitor(events: DataFrame, validated_jobs: DataFrame) -> DataFrame:
    """Join each run's status and history, adding its log tail as one `log` string and a `log_lines` count."""
    log_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("event_seq", "line")))["line"], "\n"
    )
    logs = (
        tail_log(events)
        .groupBy("run_id")
        .agg(F.count("*").cast("int").alias("log_lines"), log_text.alias("log"))
    )
    runs = run_status(events).join(build_run_history(events, validated_jobs), "run_id")
    return runs.join(logs, "run_id", "left").fillna({"log_lines": 0, "log": ""})


def with_elapsed_seconds(monitor: DataFrame, as_of: datetime) -> DataFrame:
    """Add `elapsed_seconds` to `run_monitor` output: the time up to `as_of` for an active run, else its duration."""
    elapsed = seconds_between(
        F.col("started_at"), F.lit(as_of.isoformat()).cast("timestamp_ntz")
    ).cast("bigint")
    elapsed_if_active = F.when(
        F.col("state").isin("running", "stopping"), F.greatest(elapsed, F.lit(0))
    )
    return monitor.withColumn(
        "elapsed_seconds", F.coalesce(elapsed_if_active, "seconds")
    )

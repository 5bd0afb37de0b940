"""Build the progress events of a harvest, using the schema of the `run_events` table.

Each event also carries its `city_rank` and its `step` within that city. This lets a city's events
be replaced when it is harvested again, so reruns never create duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.operators.jobs import MAX_CITIES

_EVENT_FIELD_TYPES = {
    "city_index": "int",
    "total_cities": "int",
    "business_index": "int",
    "total_businesses": "int",
    "city_leads_count": "int",
    "total_leads": "bigint",
    "message": "string",
}


def _build_event(event_type: str, **fields: Column) -> Column:
    values = (
        fields.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _EVENT_FIELD_TYPES.items()
    )
    return F.struct(F.lit(event_type).alias("event_type"), *values)


def _explode_events(
    df: DataFrame, city_rank: Column, city: Column, events: Column
) -> DataFrame:
    context_columns = (
        F.col("job_id").alias("run_id"),
        city_rank.alias("city_rank"),
        city.cast("string").alias("city"),
    )
    exploded = df.select(*context_columns, F.posexplode(events).alias("step", "event"))
    return exploded.select(
        "run_id", "city_rank", "step", F.localtimestamp().alias("ts"), "city", "event.*"
    )


def build_start_events(jobs: DataFrame) -> DataFrame:
    """Build a 'run_start' event for each job."""
    return _explode_events(
        jobs, F.lit(0), F.lit(None), F.array(_build_event("run_start"))
    )


def build_city_events(search_yields: DataFrame) -> DataFrame:
    """Build the events for each row of `compute_search_yields`. A search without a feed gets only start and done events."""
    city_fields = {
        "city_index": F.col("city_rank"),
        "total_cities": F.col("planned_cities"),
    }
    business_fields = {"total_businesses": F.col("links_found")}
    progress_events = F.transform(
        "links",
        lambda _, index: _build_event(
            "business_progress", business_index=index + 1, **business_fields
        ),
    )
    start_events = F.array(_build_event("city_start", **city_fields))
    done_event = _build_event(
        "city_done",
        city_leads_count=F.col("city_leads"),
        total_leads=F.col("total_leads"),
        **city_fields
    )
    feed_events = F.concat(
        start_events,
        F.array(_build_event("businesses_found", **business_fields)),
        progress_events,
    )
    return _explode_events(
        search_yields,
        F.col("city_rank"),
        F.col("city"),
        F.concat(F.coalesce(feed_events, start_events), F.array(done_event)),
    )


def build_end_events(events: DataFrame, completed_jobs: DataFrame) -> DataFrame:
    """Build a 'run_done' event for each completed job, with the `total_leads` of its last city."""
    city_events_by_job = events.where(F.col("event_type") == "city_done").groupBy(
        F.col("run_id").alias("job_id")
    )
    totals = completed_jobs.join(
        city_events_by_job.agg(F.max_by("total_leads", "city_rank").alias("total")),
        "job_id",
        "left",
    )
    return _explode_events(
        totals,
        F.lit(MAX_CITIES + 1),
        F.lit(None),
        F.array(_build_event("run_done", total_leads=F.col("total"))),
    )


def build_halt_events(halted_jobs: DataFrame) -> DataFrame:
    """Build each halted job's terminal events: 'run_error' if it has an `error`, else 'stop_requested' and 'run_cancelled'.

    A job interrupted during a search, given by `city`, `city_rank` and `planned_cities`, first gets a 'city_start'.
    """
    error = F.col("error")
    cancel_events = F.array(
        _build_event("stop_requested"), _build_event("run_cancelled")
    )
    terminal_events = F.when(error.isNull(), cancel_events).otherwise(
        F.array(_build_event("run_error", message=error))
    )
    if "city" not in halted_jobs.columns:
        return _explode_events(
            halted_jobs, F.lit(MAX_CITIES + 1), F.lit(None), terminal_events
        )
    start_event = _build_event(
        "city_start",
        city_index=F.col("city_rank"),
        total_cities=F.col("planned_cities"),
    )
    events = _explode_events(
        halted_jobs,
        F.lit(MAX_CITIES + 1),
        F.col("city"),
        F.concat(F.array(start_event), terminal_events),
    )
    return events.withColumn("city", F.when(F.col("step") == 0, F.col("city")))


def assign_event_seq(events: DataFrame) -> DataFrame:
    """Add a 1-based `event_seq` within each run. The window is bounded, as a job has at most `MAX_CITIES` searches."""
    run_window = Window.partitionBy("run_id").orderBy("city_rank", "step")
    return events.withColumn(
        "event_seq", F.row_number().over(run_window).cast("bigint")
    )

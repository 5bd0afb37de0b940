"""Create and validate jobs, each of which collects leads for one business type in one country."""

from collections.abc import Iterable
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.scratch import materialize
from leadmill.functions.text import trimmed
from leadmill.functions.times import format_to_minute, format_to_second
from leadmill.schemas import INPUT_TABLES

DEFAULT_CITIES = 30
MAX_CITIES = 200


class JobRequest(NamedTuple):
    """The user-supplied parameters of a job."""

    business_type: str
    country: str
    max_cities: int = DEFAULT_CITIES


def create_job_table(
    spark: SparkSession,
    requests: Iterable[JobRequest | tuple],
    started_at: datetime | None = None,
    first_job_id: int | None = None,
) -> DataFrame:
    """Create a jobs DataFrame with sequential ids from a list of requests.

    `started_at` defaults to now. By default, ids start at that timestamp in microseconds so that
    they do not collide with ledger entries from earlier submissions.
    """
    started_at = started_at or datetime.now()
    if first_job_id is None:
        first_job_id = int(started_at.timestamp() * 1_000_000)
    rows = [
        (job_id, *JobRequest(*request), started_at)
        for job_id, request in enumerate(requests, first_job_id)
    ]
    return materialize(spark.createDataFrame(rows, INPUT_TABLES["scrape_jobs"]))


@cache
def _validation_columns() -> list[Column]:
    business_type = F.col("business_type")
    country = F.col("country")
    max_cities = F.col("max_cities")
    error = (
        F.when(business_type == "", "Business type is required")
        .when(country == "", "Country is required")
        .when(max_cities < 1, "Max cities must be at least 1")
        .when(max_cities > MAX_CITIES, f"Max cities must be at most {MAX_CITIES}")
    )
    is_valid = error.isNull()
    started_at = F.col("started_at")
    run_label = F.format_string(
        "%s in %s (%s)", business_type, country, format_to_minute(started_at)
    )
    run_columns = F.when(is_valid, run_label).alias("spin"), F.when(
        is_valid, format_to_second(started_at)
    ).alias("scraped_at")
    return [is_valid.alias("ok"), error.alias("error"), *run_columns]


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Return every job with its first validation `error` or, if it is `ok`, its run label and start time."""
    normalized_columns = {
        "business_type": trimmed("business_type"),
        "country": trimmed("country"),
        "max_cities": F.coalesce("max_cities", F.lit(DEFAULT_CITIES)),
    }
    return jobs.withColumns(normalized_columns).select(
        "job_id", *normalized_columns, *_validation_columns()
    )


def get_valid_jobs(jobs: DataFrame) -> DataFrame:
    """Return the valid jobs with `job_id`, `business_type`, `country`, `max_cities`, `spin` and `scraped_at`."""
    return validate_jobs(jobs).where("ok").drop("ok", "error")


def refused_jobs(jobs: DataFrame) -> DataFrame:
    """Return the jobs that failed validation, with their `error`."""
    return validate_jobs(jobs).where(~F.col("ok")).drop("ok", "spin", "scraped_at")

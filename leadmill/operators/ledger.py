"""The resume ledger, which records the cities each job has finished so that a restart can skip them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.functions.text import trimmed


def get_finished_cities(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct (`job_id`, `city`) pairs, with cities trimmed and blank ones dropped."""
    return (
        ledger.select("job_id", trimmed("city").alias("city"))
        .where(F.col("city") != "")
        .distinct()
    )


def get_pending_searches(searches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the unfinished searches, numbered within each job as `city_index` of `total_cities`."""
    pending = searches.join(
        get_finished_cities(ledger), ["job_id", "city"], "left_anti"
    )
    # A valid job has at most `jobs.MAX_CITIES` searches, which bounds the window partition size.
    job_window = Window.partitionBy("job_id")
    return pending.withColumns(
        {
            "city_index": F.row_number().over(job_window.orderBy("city_rank")),
            "total_cities": F.count("*").over(job_window).cast("int"),
        }
    )


def apply_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Merge the cities from 'city_done' events into the ledger and drop the jobs that completed successfully.

    `origin` is 'ledger' for an existing city and 'event' for a new one.
    """
    events = events.withColumnRenamed("run_id", "job_id")
    ledger_cities = ledger.select("job_id", "city", F.lit(True).alias("listed"))
    event_cities = events.where(F.col("event_type") == "city_done").select(
        "job_id", "city", F.lit(False).alias("listed")
    )
    cities = (
        ledger_cities.union(event_cities)
        .groupBy("job_id", trimmed("city").alias("city"))
        .agg(F.when(F.bool_or("listed"), "ledger").otherwise("event").alias("origin"))
        .where(F.col("city") != "")
    )
    completed_jobs = (
        events.where(F.col("event_type") == "run_done").select("job_id").distinct()
    )
    return skew_aware_join(cities, completed_jobs, ["job_id"], "left_anti")

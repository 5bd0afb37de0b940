"""Streaming jobs that maintain small materialized views: run progress, dashboard metrics and site contacts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.frames import create_empty_df
from leadmill.core.scratch import Scratch
from leadmill.operators.jobs import validate_jobs
from leadmill.operators.progress import with_elapsed_seconds, run_monitor, run_status
from leadmill.operators.reports import (
    merge_partial_aggregates,
    headline_figures,
    compute_partial_aggregates,
)
from leadmill.operators.saved import repair_leads
from leadmill.operators.sites import latest_per_url, site_contacts
from leadmill.schemas import (
    INPUT_TABLES,
    SCORE_METRIC_COLUMNS,
    SITE_COLUMNS,
    text_schema,
)
from leadmill.sources.tables import BatchedTable, SnapshotTable, KeyedTable
from leadmill.streaming.feeds import StreamingJob
from leadmill.streaming.run_state import compact_run_events

_STATUS_SCHEMA = (
    "run_id BIGINT, state STRING, city STRING, city_index INT, total_cities INT, business_index INT, "
    "total_businesses INT, cities_completed INT, total_leads BIGINT, progress_pct INT, error STRING"
)
_MONITOR_SCHEMA = (
    f"{_STATUS_SCHEMA}, business_type STRING, country STRING, max_cities INT, started_at TIMESTAMP_NTZ, "
    "status STRING, cancelled BOOLEAN, leads_found BIGINT, run_leads BIGINT, seconds BIGINT, duration STRING, "
    "log_lines INT, log STRING"
)


class RunProgressJob(StreamingJob):
    """Aggregates progress events into one status row per run, which is the only streaming state it keeps."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.status = KeyedTable(
            spark, f"{self.folder}/run_status", _STATUS_SCHEMA, key="run_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute the status of runs with new events."""
        return run_status(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the status rows of the updated runs."""
        self.status.upsert(batch_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the status of every run."""
        return self.status.read()


class RunMonitorJob(StreamingJob):
    """Stores each run's job, status, log and history entry in one row, so all four reflect the same events.

    The streaming state holds only the few events needed to build each row. Other events are never retained or reread.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame) -> None:
        super().__init__(spark, folder)
        self.jobs = validate_jobs(jobs)
        self.runs = KeyedTable(
            spark, f"{self.folder}/run_monitor", _MONITOR_SCHEMA, key="run_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute the compacted state of runs with new events."""
        return compact_run_events(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the monitor rows of the updated runs."""
        with Scratch() as scratch:
            run_states = scratch.materialize(batch_df)
            monitor_df = run_monitor(
                run_states.select(F.inline("events")), self.jobs
            ).drop("run_leads")
            self.runs.upsert(
                monitor_df.join(run_states.select("run_id", "run_leads"), "run_id"),
                batch_id=batch_id,
            )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return every run with its `elapsed_seconds` at `as_of`, which defaults to now."""
        return with_elapsed_seconds(self.runs.read(), as_of or datetime.now())


def _sum_leads_per_run(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("spin").agg(F.sum("leads").alias("leads"))


class LiveStatsJob(StreamingJob):
    """Publishes dashboard metrics after each batch of saved leads.

    Each batch merges its partial aggregates into the previous totals and writes counts only for the runs it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.run_sizes = BatchedTable(
            spark,
            f"{self.folder}/run_sizes",
            "spin STRING, leads BIGINT",
            _sum_leads_per_run,
        )
        self.totals = SnapshotTable(spark, f"{self.folder}/totals")
        self.figures = SnapshotTable(spark, f"{self.folder}/headline_figures")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Repair the leads and select their run label and score metrics."""
        return repair_leads(stream_df).select("spin", *SCORE_METRIC_COLUMNS)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a new metrics snapshot. It is written last, and the batch is invisible to readers until then."""
        self.run_sizes.write(
            batch_df.where(F.col("spin") != "").withColumn("leads", F.lit(1)), batch_id
        )
        totals_df = compute_partial_aggregates(batch_df)
        previous_version = self.totals.latest(before=batch_id)
        if previous_version is not None:
            totals_df = merge_partial_aggregates(
                totals_df.unionByName(
                    self.totals.edition(previous_version).read(totals_df.schema)
                )
            )
        self.figures.edition(batch_id).overwrite(
            headline_figures(self.totals.edition(batch_id).overwrite(totals_df))
        )

    def read(self) -> DataFrame:
        """Return the latest metrics as `section`, `label` and `amount`, or zeros if no leads have arrived."""
        latest_version = self.figures.latest()
        if latest_version is None:
            empty_df = self.prepare(
                create_empty_df(self.spark, INPUT_TABLES["saved_leads"])
            )
            return headline_figures(compute_partial_aggregates(empty_df)).drop("ord")
        run_counts = self.run_sizes.read(before=latest_version + 1).select(
            F.lit("runs"), "spin", "leads"
        )
        return self.figures.edition(latest_version).read().drop("ord").union(run_counts)


class SiteContactsJob(StreamingJob):
    """Maintains the contacts from each website's latest successful capture. Older captures that arrive late are ignored."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"url STRING, page_id BIGINT, fetched_at TIMESTAMP_NTZ, {text_schema(SITE_COLUMNS)}"
        self.contacts = BatchedTable(
            spark, f"{self.folder}/site_contacts", schema, latest_per_url
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the contacts found in the new captures."""
        self.contacts.write(site_contacts(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return the contacts for each `url`."""
        return self.contacts.read()

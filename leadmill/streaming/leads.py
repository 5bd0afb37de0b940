"""Streaming jobs that keep raw and scored leads up to date.

Deduplication keeps the lowest `seq` no matter how late it arrives, so there is no watermark, and
Spark's streaming deduplication, which keeps the first row to arrive, cannot be used.
"""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.jobs import get_valid_jobs
from leadmill.operators.runs import (
    first_in_each_run,
    find_orphaned_leads,
    attach_job_metadata,
)
from leadmill.schemas import INPUT_TABLES, SCORED_SCHEMA, TEXT_COLUMNS, text_schema
from leadmill.sources.tables import BatchedTable
from leadmill.streaming.feeds import StreamingJob
from leadmill.streaming.published import PublishedLeads

STAMPED_SCHEMA = f"seq BIGINT, job_id BIGINT, {text_schema(TEXT_COLUMNS)}"


def _deduplicate_leads(leads: DataFrame) -> DataFrame:
    """Deduplicate leads on all columns except `batch_id`."""
    return leads.dropDuplicates([name for name in leads.columns if name != "batch_id"])


class LeadIngestJob(StreamingJob):
    """Writes incoming leads to a raw table, deduplicated by run and business name."""

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame) -> None:
        super().__init__(spark, folder)
        self.jobs = get_valid_jobs(jobs)
        self.raw_leads = BatchedTable(
            spark, f"{self.folder}/raw_leads", STAMPED_SCHEMA, first_in_each_run
        )
        self.quarantine = BatchedTable(
            spark,
            f"{self.folder}/quarantined_leads",
            INPUT_TABLES["incoming_leads"],
            _deduplicate_leads,
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store leads that belong to valid jobs and quarantine the rest."""
        self.quarantine.write(find_orphaned_leads(batch_df, self.jobs), batch_id)
        self.raw_leads.write(
            attach_job_metadata(batch_df, self.jobs).fillna("", ["business_name"]),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the raw leads."""
        return self.raw_leads.read()


class RescoringJob(StreamingJob):
    """Incrementally maintains the scored leads to match a full recompute over all raw leads received so far."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.raw_leads = BatchedTable(
            spark,
            f"{self.folder}/raw_leads",
            INPUT_TABLES["raw_leads"],
            bucket_by="seq",
        )
        self.scored_leads = PublishedLeads(
            spark, f"{self.folder}/scored_leads", f"seq BIGINT, {SCORED_SCHEMA}"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the raw rows and update the affected scored leads."""
        self.raw_leads.write(batch_df, batch_id)
        self.scored_leads.refresh(self.raw_leads, batch_id)

    def read(self) -> DataFrame:
        """Return the scored leads."""
        return self.scored_leads.read()

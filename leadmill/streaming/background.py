"""Background runs started from the dashboard. Leads are stored on arrival and published when their run succeeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadmill.core.buckets import BucketKeyFilter
from leadmill.core.keyed import skew_aware_join
from leadmill.operators.jobs import refused_jobs, get_valid_jobs
from leadmill.schemas import SCORED_SCHEMA
from leadmill.sources.tables import BatchedTable, ParquetTable
from leadmill.streaming.feeds import StreamingJob
from leadmill.streaming.leads import STAMPED_SCHEMA
from leadmill.streaming.monitors import RunProgressJob
from leadmill.streaming.published import PublishedLeads


class _PublishingJob(StreamingJob):
    """Consumes leads and release events as one stream, so a single checkpoint orders both."""

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame) -> None:
        super().__init__(spark, folder)
        self.jobs = get_valid_jobs(jobs)
        raw_schema = f"{STAMPED_SCHEMA}, run STRING"
        self.raw_leads = BatchedTable(
            spark, f"{self.folder}/raw_leads", raw_schema, bucket_by="run"
        )
        self.released = BatchedTable(
            spark, f"{self.folder}/released_jobs", "job_id BIGINT, run STRING"
        )
        self.admitted = BatchedTable(
            spark, f"{self.folder}/released_leads", STAMPED_SCHEMA, bucket_by="seq"
        )
        scored_schema = f"seq BIGINT, job_id BIGINT, {SCORED_SCHEMA}"
        self.scored_leads = PublishedLeads(
            spark, f"{self.folder}/scored_leads", scored_schema
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch, then score the leads of newly released jobs and late leads of previously released jobs."""
        enriched_leads = skew_aware_join(
            batch_df.where(~F.col("is_release")), self.jobs, ["job_id"]
        )
        self.raw_leads.write(enriched_leads.withColumn("run", F.col("spin")), batch_id)
        succeeded_jobs = self.jobs.join(
            batch_df.where("is_release").select("job_id").distinct(), "job_id"
        )
        self.released.write(succeeded_jobs.withColumnRenamed("spin", "run"), batch_id)
        released_jobs = self.released.read()
        newly_released_jobs = self.released.read_batch(batch_id)

        def filter_by_jobs(leads: DataFrame, jobs: DataFrame) -> DataFrame:
            return skew_aware_join(
                leads, jobs.select("job_id"), ["job_id"], "left_semi"
            )

        raw_table = self.raw_leads
        unprocessed_leads = (
            raw_table.read()
            if self.scored_leads.lacks_index(batch_id)
            else raw_table.read_batch(batch_id)
        )
        pending_leads = raw_table.read_touched(
            BucketKeyFilter(newly_released_jobs.select("run").distinct()),
            before=batch_id,
        )
        self.admitted.write(
            filter_by_jobs(unprocessed_leads, released_jobs).unionByName(
                filter_by_jobs(pending_leads, newly_released_jobs)
            ),
            batch_id,
        )
        self.scored_leads.refresh(self.admitted, batch_id)

    def read(self) -> DataFrame:
        """Return the published leads."""
        return self.scored_leads.read()


class BackgroundRuns:
    """Runs two concurrent queries: one stores and publishes leads, the other tracks each run's status.

    A job is released for publishing by its 'run_done' event. Raw leads from cancelled, failed and
    unfinished jobs are retained, but are never published and cannot displace published leads.
    """

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame) -> None:
        self._jobs = jobs
        self._publishing = _PublishingJob(spark, f"{folder}/leads", jobs)
        self._progress = RunProgressJob(spark, f"{folder}/progress")
        self.refused_jobs = ParquetTable(spark, f"{folder}/refused_jobs")
        self.scored_leads = self._publishing.scored_leads
        self.status = self._progress.status

    def raw_leads(self) -> DataFrame:
        """Return all received leads, deduplicated. Leads without a valid job have no run label."""
        return self._publishing.raw_leads.read().drop("run").distinct()

    def start(
        self, leads: DataFrame, events: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start both queries. Without a `trigger_interval`, they process all available data and stop."""
        self.refused_jobs.add_new(refused_jobs(self._jobs), ["job_id"])
        success_events = events.where(F.col("event_type") == "run_done")
        release_events = success_events.select(
            F.col("run_id").alias("job_id"), F.lit(True).alias("is_release")
        )
        combined_stream = leads.withColumn("is_release", F.lit(False)).unionByName(
            release_events, allowMissingColumns=True
        )
        return [
            self._publishing.start(combined_stream, trigger_interval),
            self._progress.start(events, trigger_interval),
        ]

    def catch_up(self, leads: DataFrame, events: DataFrame) -> DataFrame:
        """Process all available data and return the published leads."""
        queries = self.start(leads, events)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.scored_leads.read()

"""The lead store: the root directory for the tables that the batch jobs maintain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.scratch import create_scratch_dir
from leadmill.schemas import INPUT_TABLES, TEXT_COLUMNS, text_schema
from leadmill.sources.run_table import RunTable
from leadmill.sources.search_index import SearchIndex
from leadmill.sources.tables import (
    BatchedTable,
    SnapshotTable,
    KeyedTable,
    ParquetTable,
)

# Sort key for raw leads in arrival order: by load, then by `seq` or, for harvested leads, by job, city and link rank.
ARRIVAL_ORDER = ("load_no", "seq", "job_id", "city_rank", "link_rank")

_RAW_LEADS_SCHEMA = f"load_no BIGINT, seq BIGINT, job_id BIGINT, city_rank INT, link_rank INT, {text_schema(TEXT_COLUMNS)}"

# The ledger has one row per completed city. A job started in this store also has a row with a null city, which
# holds the job definition, the `load_no` of its leads and its `pending_cities` count.
JOB_COLUMNS = (
    "job_id",
    "business_type",
    "country",
    "max_cities",
    "spin",
    "scraped_at",
    "load_no",
)
_LEDGER_SCHEMA = (
    "job_id BIGINT, city STRING, origin STRING, business_type STRING, country STRING, max_cities INT, "
    "spin STRING, scraped_at STRING, load_no BIGINT, pending_cities BIGINT"
)
_RUN_EVENTS_SCHEMA = f"{INPUT_TABLES['run_events']}, city_rank INT, step INT"
_FETCHED_PAGES_SCHEMA = f"{INPUT_TABLES['site_pages']}, charset STRING, failure STRING"


class LeadStore:
    """The tables under one root directory, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.raw_leads = RunTable(spark, self.path("raw_leads"), _RAW_LEADS_SCHEMA)
        self.ledger = KeyedTable(
            spark, self.path("ledger"), _LEDGER_SCHEMA, key="job_id"
        )
        self.run_events = KeyedTable(
            spark, self.path("run_events"), _RUN_EVENTS_SCHEMA, key="run_id"
        )
        self.stop_requests = BatchedTable(
            spark, self.path("stop_requests"), "job_id BIGINT, request_no BIGINT"
        )
        self.fetched_pages = BatchedTable(
            spark, self.path("fetched_pages"), _FETCHED_PAGES_SCHEMA
        )
        self.scored_leads = SnapshotTable(spark, self.path("scored_leads"))
        self.saved_list = SnapshotTable(spark, self.path("saved_list"))
        self.search_index = SearchIndex(spark, self.path("search_index"))
        self.rescored_runs = SnapshotTable(spark, self.path("rescored_runs"))
        self.lead_changes = SnapshotTable(spark, self.path("lead_changes"))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "LeadStore":
        """Create an empty temporary store that lasts for the lifetime of the Spark application."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return the path of the named table or model."""
        return f"{self.root}/{name}"

    def table(self, name: str, large_values: bool = False) -> ParquetTable:
        """Return a plain Parquet table, such as a report or quarantine table."""
        return ParquetTable(self.spark, self.path(name), large_values)

    def lead_list(self) -> DataFrame:
        """Return the scored leads for browsing and export, with their rank as the sort key `seq`."""
        return self.scored_leads.read().withColumn("seq", F.col("id"))

    def replace_runs(self, leads: DataFrame, clear: DataFrame | None = None) -> int:
        """Upsert raw leads by run, replacing those runs' existing rows and deleting those of the runs in `clear`.

        Returns the load number, which is also the default for `load_no` and `owner`. The table is not
        partitioned by run label because run sizes are skewed: most are tiny and one may be huge. Instead, each
        file is sorted by label, so a query for one run can skip the others using Parquet statistics.
        """
        load_no = self.raw_leads.next_batch_id()
        existing_values = {
            name: F.col(name) if name in leads.columns else F.lit(None)
            for name in ("load_no", "owner")
        }
        leads_with_defaults = leads.withColumns(
            {
                name: F.coalesce(value, F.lit(load_no))
                for name, value in existing_values.items()
            }
        )
        return self.raw_leads.upsert(
            leads_with_defaults.sortWithinPartitions("spin"), clear, load_no
        )

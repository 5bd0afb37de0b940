"""The raw lead history table, with a manifest that maps each run to its owning load and data files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.core.frames import create_empty_df
from leadmill.core.keyed import semi_join_keys
from leadmill.sources.tables import KeyedTable, ParquetTable, BatchRange

# Limit on file names collected to the driver. Reads that need more files scan all live directories instead.
MAX_LISTED_FILES = 20_000

_MANIFEST_SCHEMA = (
    "spin STRING, batch_id BIGINT, file STRING, owner BIGINT, leads BIGINT"
)


class RunTable(KeyedTable):
    """A table of leads that is upserted one whole run at a time, keyed by the run label `spin`.

    A run's `owner` is the load that last created or overwrote it; loads that only append leave it unchanged.
    The owner is written atomically with the leads, so a crash cannot leave them inconsistent. Each directory's
    manifest is built from its files on first access and then persisted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, owner BIGINT", key="spin")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire history with `df`, making this load the owner of every run."""
        super().replace_all(df.withColumn("owner", F.lit(self.next_batch_id())))

    def manifest(self) -> DataFrame:
        """Return one row per run and `file`, with its `leads` count, the run's `owner` and the directory's `batch_id`."""
        is_current = F.col("batch_id") == F.max("batch_id").over(
            Window.partitionBy("spin")
        )
        entries = self._entries(self._live()).withColumn("is_current", is_current)
        return entries.where("is_current AND leads > 0").drop("is_current")

    def run_sizes(self) -> DataFrame | None:
        """Return the `manifest` without a shuffle if the history is in a single directory, otherwise None."""
        live_ranges = self._live()
        return (
            self._entries(live_ranges).where("leads > 0")
            if len(live_ranges) == 1
            else None
        )

    def read_runs(self, entries: DataFrame) -> DataFrame:
        """Read the leads and `owner` of the runs in a materialized subset of the `manifest`.

        Only the listed files are opened, unless there are more than `MAX_LISTED_FILES`.
        """
        ranges_by_batch_id = {
            batch_range.last: batch_range for batch_range in self._live()
        }
        files = entries.select("batch_id", "file").distinct().take(MAX_LISTED_FILES + 1)
        if 0 < len(files) <= MAX_LISTED_FILES:
            paths = (
                f"{self._folder(ranges_by_batch_id[batch_id])}/{file}"
                for batch_id, file in files
            )
            df = self.spark.read.schema(self.schema).parquet(*paths)
        else:
            df = self._load(list(ranges_by_batch_id.values()) if files else [])
        # Wrap the join key in a struct to make the comparison null-safe.
        version = F.struct("spin", "batch_id").alias("version")
        leads = df.where(F.col("cleared").isNull()).select("*", version)
        return semi_join_keys(leads, entries.select(version).distinct()).drop(
            "version", "cleared", "batch_id"
        )

    def rewritten_since(self, batch_id: int) -> DataFrame | None:
        """Return a superset of the run labels replaced or deleted from `batch_id` onward, or None if all may have been."""
        recent_ranges = [
            batch_range for batch_range in self._live() if batch_range.last >= batch_id
        ]
        return (
            None
            if recent_ranges and recent_ranges[0].first == 0
            else self._entries(recent_ranges).select("spin")
        )

    def obsolete_folders(self) -> list[str]:
        """Return the directories that new readers no longer need, along with their manifests."""
        folders = super().obsolete_folders()
        manifests = (
            self._manifest_of(batch_range)
            for batch_range in self._spans()
            if self._folder(batch_range) in folders
        )
        return [
            *folders,
            *(manifest.path for manifest in manifests if manifest.exists()),
        ]

    def _content(self, batch_ranges: Sequence[BatchRange]) -> DataFrame:
        return super()._content(batch_ranges).drop("owner")

    def _manifest_of(self, batch_range: BatchRange) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.path}/manifest-{batch_range.first:08d}-{batch_range.last:08d}",
        )

    def _entries(self, batch_ranges: Sequence[BatchRange]) -> DataFrame:
        if not batch_ranges:
            return create_empty_df(self.spark, _MANIFEST_SCHEMA)
        for batch_range in batch_ranges:
            if not self._manifest_of(batch_range).exists():
                by_file = self._load([batch_range]).groupBy(
                    "spin", "batch_id", F.col("_metadata.file_name").alias("file")
                )
                lead_count = F.count_if(F.col("cleared").isNull()).alias("leads")
                self._manifest_of(batch_range).overwrite(
                    by_file.agg(F.max("owner").alias("owner"), lead_count)
                )
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            *(self._manifest_of(batch_range).path for batch_range in batch_ranges)
        )

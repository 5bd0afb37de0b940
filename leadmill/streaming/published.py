"""The scored leads table for streaming jobs, updated incrementally at row level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.core.buckets import BucketKeyFilter
from leadmill.core.scratch import Scratch
from leadmill.operators.cleaning import normalize_text
from leadmill.operators.scoring import score_leads
from leadmill.sources.tables import BatchedTable, BatchRange
from leadmill.streaming.rule_index import RuleIndex, compute_net_changes


class PublishedLeads(BatchedTable):
    """Scored leads keyed by `seq`. Each batch holds only newly published leads and tombstones for `withdrawn` ones.

    A late row can supersede a published lead, which may restore another that was dropped as that lead's duplicate.
    The `index` finds only the affected leads, so a batch's I/O scales with its own size, not the size of its runs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, withdrawn BOOLEAN")
        self.index = RuleIndex(spark, f"{path}_index")

    def lacks_index(self, batch_id: int) -> bool:
        """Return whether earlier batches were published without an index, in which case this batch builds it."""
        return self.index.is_empty(before=batch_id) and not self.is_empty(
            before=batch_id
        )

    def refresh(self, raw_table: BatchedTable, batch_id: int) -> None:
        """Apply the latest batch of `raw_table`, which must be bucketed by `seq` and may contain duplicates."""
        with Scratch() as scratch:
            if self.lacks_index(batch_id):
                raw_table.compact()
                incoming_leads = raw_table.read()
                insertions = self.index.update(
                    normalize_text(incoming_leads), batch_id, scratch
                )
                retractions = self.read(before=batch_id).select("seq", F.lit(-1))
                changes = scratch.materialize(
                    compute_net_changes(insertions.union(retractions), "seq")
                )
            else:
                incoming_leads = raw_table.read_batch(batch_id)
                changes = self.index.update(
                    normalize_text(incoming_leads), batch_id, scratch
                )
            added_keys = changes.where(F.col("change") > 0).select("seq")
            restored_keys = scratch.materialize(
                added_keys.join(
                    incoming_leads.select("seq").distinct(), "seq", "left_anti"
                )
            )
            restored_leads = raw_table.read_touched(
                BucketKeyFilter(restored_keys)
            ).distinct()
            # Incoming and restored leads share no `seq`. Deduplicating before the union reuses the join's partitioning.
            added_leads = (
                incoming_leads.join(added_keys, "seq", "left_semi")
                .distinct()
                .unionByName(restored_leads)
            )
            tombstones = changes.where(F.col("change") < 0).withColumn(
                "withdrawn", F.lit(True)
            )
            self.write(
                score_leads(normalize_text(added_leads)).unionByName(
                    tombstones, allowMissingColumns=True
                ),
                batch_id,
            )

    def _merged(self, spans: Sequence[BatchRange]) -> DataFrame:
        """Return each lead's net change. Inserts and tombstones alternate, so an even count cancels out and an odd count keeps the latest."""
        lead_window = Window.partitionBy("seq")
        is_net_change = (F.count("*").over(lead_window) % 2 == 1) & (
            F.col("batch_id") == F.max("batch_id").over(lead_window)
        )
        return (
            self._load(spans)
            .withColumn("counts", is_net_change)
            .where("counts")
            .drop("counts")
        )

    def _content(self, spans: Sequence[BatchRange]) -> DataFrame:
        changelog = self._load(spans)
        leads = changelog.where(F.col("withdrawn").isNull()).drop("withdrawn")
        latest_tombstones = (
            changelog.where("withdrawn")
            .groupBy("seq")
            .agg(F.max("batch_id").alias("withdrawn_in"))
        )
        is_active = F.col("withdrawn_in").isNull() | (
            F.col("withdrawn_in") < F.col("batch_id")
        )
        return (
            leads.join(latest_tombstones, "seq", "left")
            .where(is_active)
            .drop("withdrawn_in")
        )

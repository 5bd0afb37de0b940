"""Secondary index from each run's names, emails and phones to its leads, used to deduplicate incrementally."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.buckets import BucketKeyFilter
from leadmill.core.keyed import first_row_per_key
from leadmill.core.scratch import Scratch
from leadmill.operators.cleaning import DUPLICATE_RULES
from leadmill.schemas import text_schema
from leadmill.sources.tables import BatchedTable, BatchRange

_EMPTY_MATCHES = {column: empty_matches for column, _, empty_matches in DUPLICATE_RULES}
_RULE_COLUMNS = tuple(_EMPTY_MATCHES)
_KEY_COLUMNS = ("spin", *_RULE_COLUMNS)
_INDEXED_LEAD_COLUMNS = ("seq", *_KEY_COLUMNS)


def compute_net_changes(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the `change` values (1 or -1) per key and drop the keys that net to zero."""
    return (
        entries.groupBy(*keys)
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
    )


def _group(column: str, role: str) -> Column:
    return F.xxhash64(F.lit(f"{column} {role}"), "spin", column).alias("group")


def _is_dedup_candidate(column: str) -> Column:
    return F.lit(_EMPTY_MATCHES[column]) | (F.col(column) != "")


def _entries(changes: DataFrame, rule_idx: int) -> DataFrame:
    """Build index entries for a rule's winners and the next rule's members in one scan of its output changes."""
    role_structs = (
        F.struct(
            _group(column, role),
            F.lit(f"{column} {role}").alias("role"),
            _is_dedup_candidate(column).alias("competes"),
        )
        for column, role in zip(_RULE_COLUMNS[rule_idx:], ("winner", "member"))
    )
    return (
        changes.select(
            F.inline(F.array(*role_structs)), *_INDEXED_LEAD_COLUMNS, "change"
        )
        .where("competes")
        .drop("competes")
    )


class RuleIndex(BatchedTable):
    """Changelog of the leads that gain or lose the 'member' or 'winner' role, per deduplication rule and group.

    Each rule's members are the previous rule's winners, so a batch propagates changes through the rules in order.
    A new lead only needs to be compared with its group's current winner. Members are read only when that winner
    is retracted, so even a skewed group holding a third of all leads adds little cost to a batch.
    """

    # Each lookup filters on one role, so sorting by role lets it skip the other roles' pages.
    _file_order = ("role", "bucket")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"group BIGINT, role STRING, seq BIGINT, {text_schema(_KEY_COLUMNS)}, change BIGINT"
        super().__init__(spark, path, schema, bucket_by="group")

    def update(
        self, new_leads: DataFrame, batch_id: int, scratch: Scratch
    ) -> DataFrame:
        """Index new leads and return `seq` and `change` for each lead that enters or leaves the deduplicated set.

        The input must have cleaned text and may contain repeated rows. Only earlier batches are read, so a
        retried batch does not count the output of its first attempt.
        """
        changes = new_leads.select(*_INDEXED_LEAD_COLUMNS, F.lit(1).alias("change"))
        entries = []
        for rule_idx, column in enumerate(_RULE_COLUMNS):
            is_candidate = _is_dedup_candidate(column)
            # Members of the first rule's groups are never retracted.
            member_changes = changes.where(is_candidate)
            can_retract = rule_idx > 0
            winner_changes = self._new_winners(
                member_changes, column, can_retract, batch_id, scratch
            )
            changes = scratch.materialize(
                winner_changes.unionByName(changes.where(~is_candidate))
            )
            entries.append(_entries(changes, rule_idx))
        self.write(reduce(DataFrame.union, entries), batch_id)
        return changes.where(F.col("business_name") != "").select("seq", "change")

    def _new_winners(
        self,
        changes: DataFrame,
        column: str,
        can_retract: bool,
        batch_id: int,
        scratch: Scratch,
    ) -> DataFrame:
        """Compute the changes to a rule's winners from the changes to its members."""

        def read_entries(role: str, leads: DataFrame) -> DataFrame:
            group_filter = BucketKeyFilter(
                leads.select(_group(column, role)).distinct()
            )
            entries = self.read_touched(
                group_filter, before=batch_id, where=F.col("role") == f"{column} {role}"
            )
            return entries.select(*_INDEXED_LEAD_COLUMNS, F.col("change").alias(role))

        if self.is_empty(before=batch_id):
            # The index is empty, so every change is an insert.
            return first_row_per_key(changes, [column, "spin"], _INDEXED_LEAD_COLUMNS)
        winners = read_entries("winner", changes)
        if can_retract:
            winners = scratch.materialize(winners)
        candidates = changes.unionByName(winners, allowMissingColumns=True).withColumn(
            "member", F.lit(0)
        )
        if can_retract:
            retracted_winners = scratch.materialize(
                changes.where(F.col("change") < 0).join(winners, "seq", "left_semi")
            )
            candidates = candidates.unionByName(
                read_entries("member", retracted_winners), allowMissingColumns=True
            )
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("change", "winner", "member")
        )
        change = F.col("change")
        was_winner = F.col("winner") > 0
        is_member = (change > 0) | (
            (change == 0) & (was_winner | (F.col("member") > 0))
        )

        def pick_first_lead(condition: Column, delta: int) -> Column:
            return F.min(
                F.when(
                    condition,
                    F.struct(*_INDEXED_LEAD_COLUMNS, F.lit(delta).alias("change")),
                )
            )

        # Many groups share a run label (`spin`). Sorting on a hash first avoids those string comparisons.
        grouped = (
            candidates.groupBy(*_INDEXED_LEAD_COLUMNS)
            .agg(*sums)
            .groupBy(_group(column, "winner"), "spin", column)
        )
        group_winners = grouped.agg(
            pick_first_lead(is_member, 1).alias("new"),
            pick_first_lead(was_winner, -1).alias("old"),
            F.bool_or(change != 0).alias("stirred"),
        )
        changed_winners = group_winners.where(
            F.col("stirred") & ~F.col("new.seq").eqNullSafe(F.col("old.seq"))
        )
        return changed_winners.select(F.inline(F.array_compact(F.array("new", "old"))))

    def _merged(self, batch_ranges: Sequence[BatchRange]) -> DataFrame:
        return compute_net_changes(
            self._load(batch_ranges), "group", "role", *_INDEXED_LEAD_COLUMNS
        )

"""Mix data sources to target weights, where a document may belong to several sources.

Documents with the same set of sources (a membership pattern) are interchangeable. The mix is therefore
planned as a minimum-cost flow from patterns to sources, and documents are then sampled to match the plan.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from leadmill.core.scratch import materialize
from leadmill.llm.documents import column, pack_row_struct

Source = str | None

# The plan is computed on the driver, so the number of patterns is capped.
MAX_PATTERNS = 200_000

SLICE_ROWS = 4096

_COST_STEPS_PER_EPOCH = 4


class Pattern(NamedTuple):
    """Count and total size of the documents that belong to exactly this set of sources."""

    sources: tuple[Source, ...]
    documents: int
    size: int


def collect_membership_patterns(
    docs: DataFrame, sources_col: str = "source", size_col: str = "size"
) -> list[Pattern]:
    """Collect all membership patterns. `sources_col` holds one source or an array of them; null is a valid source."""
    grouped = docs.groupBy(_normalize_sources(docs, sources_col)).agg(
        F.count("*"), F.sum(_size(size_col))
    )
    rows = grouped.orderBy("sources").take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} combinations of sources; group the sources more coarsely"
        )
    return [
        Pattern(tuple(sources), doc_count, size) for sources, doc_count, size in rows
    ]


def compute_source_sizes(patterns: Sequence[Pattern]) -> dict[Source, int]:
    """Return the total document size per source, with sources sorted by code point and null last."""
    sizes = Counter()
    for pattern in patterns:
        sizes.update(dict.fromkeys(pattern.sources, pattern.size))
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source))
    }


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int = 3,
) -> dict[Source, Fraction]:
    """Split the budget in proportion to the weights, capping each target at `max_epochs` times the source's size.

    Any excess over a cap is redistributed among the other sources. A source without a weight gets a target of zero.
    """
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining_budget * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def solve_min_cost_allocation(
    patterns: Sequence[Pattern], targets: Mapping[Source, float], max_epochs: int = 3
) -> list[dict[Source, int]]:
    """Return the flow from each pattern to each of its sources, meeting the targets as far as possible at minimum cost.

    Each pattern supplies up to `max_epochs` times its size through parallel arcs of increasing cost, each
    with a capacity of a quarter epoch. This convex cost spreads repetition evenly. All other arcs have zero
    cost, so the cheapest augmenting paths are those through the cheapest available supply. Supply arcs
    are therefore added in order of cost, and the flow is maximised after each step.
    """
    flows = [dict.fromkeys(pattern.sources, 0) for pattern in patterns]
    patterns_by_source = defaultdict(list)
    for index, pattern in enumerate(patterns):
        for source in pattern.sources:
            patterns_by_source[source].append(index)
    demand = {source: round(target) for source, target in targets.items()}
    supply = [0] * len(patterns)

    def find_augmenting_path(sink: Source) -> list[tuple[int, Source]]:
        """Return the forward arcs (pattern, source) of a path from unused supply to `sink`, or [] if there is none.

        Increasing the flow on one arc frees up supply in the pattern of the next.
        """
        paths, queue = {sink: []}, deque([sink])
        while queue:
            source = queue.popleft()
            for index in patterns_by_source[source]:
                path = [(index, source), *paths[source]]
                if supply[index]:
                    return path
                for neighbour in (
                    other
                    for other, flow in flows[index].items()
                    if flow and other not in paths
                ):
                    paths[neighbour] = path
                    queue.append(neighbour)
        return []

    for step in range(max_epochs * _COST_STEPS_PER_EPOCH):
        for index, pattern in enumerate(patterns):
            supply[index] += (
                pattern.size + step % _COST_STEPS_PER_EPOCH
            ) // _COST_STEPS_PER_EPOCH
        for sink in demand:
            while demand[sink] and (forward_arcs := find_augmenting_path(sink)):
                backward_arcs = [
                    (index, source)
                    for (_, source), (index, _) in zip(forward_arcs, forward_arcs[1:])
                ]
                bottleneck = min(
                    demand[sink],
                    supply[forward_arcs[0][0]],
                    *(flows[index][source] for index, source in backward_arcs),
                )
                for arcs, delta in (
                    (forward_arcs, bottleneck),
                    (backward_arcs, -bottleneck),
                ):
                    for index, source in arcs:
                        flows[index][source] += delta
                supply[forward_arcs[0][0]] -= bottleneck
                demand[sink] -= bottleneck
    return flows


def mix_sources(
    docs: DataFrame,
    patterns: Sequence[Pattern],
    targets: Mapping[Source, float],
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    sources_col: str = "source",
    size_col: str = "size",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add or replace `drawn_for`, an array with one source for each time the whole document is sampled.

    `patterns` must be the result of `collect_membership_patterns` for `docs`. Each pattern's flows consume its
    documents in a seeded order, epoch by epoch. At the end of a flow, documents that would overshoot are
    skipped, so the flow is met to within half a document and usually much more closely. The order is split into
    independently sampled slices, so one large source parallelises as well as many small ones.

    All rows are returned. Rows with a null, zero or negative size are never sampled. Null ids and duplicate
    rows are treated as ordinary documents. The result is deterministic for a given seed regardless of
    partitioning, except that rows with the same id, size and sources may be swapped. Empty input returns no rows.
    """
    spark = docs.sparkSession
    flows = solve_min_cost_allocation(patterns, targets, max_epochs)
    plan = spark.sparkContext.broadcast(
        [
            (pattern.size, pattern_flows)
            for pattern, pattern_flows in zip(patterns, flows)
        ]
    )
    # For very large patterns, slice size grows with the square root of the row count, bounding both slice size and count.
    slice_counts = [
        math.ceil(pattern.documents / max(slice_rows, math.isqrt(pattern.documents)))
        for pattern in patterns
    ]
    pattern_lookup = {
        "sources": pa.array(
            [pattern.sources for pattern in patterns], pa.list_(pa.string())
        ),
        "pattern": pa.array(range(len(patterns)), pa.int32()),
        "slices": pa.array(slice_counts, pa.int64()),
    }
    sample_key = F.xxhash64(F.lit(seed), column(id_col), _size(size_col)).alias("draw")
    keyed_docs = docs.select(
        pack_row_struct(docs, ["drawn_for"]),
        _normalize_sources(docs, sources_col),
        _size(size_col),
        sample_key,
    )
    sliced = keyed_docs.join(
        F.broadcast(spark.createDataFrame(pa.table(pattern_lookup))), "sources"
    ).select("row", "pattern", F.pmod("draw", "slices").alias("slice"), "draw", "size")
    slice_totals = sliced.groupBy("pattern", "slice").agg(F.sum("size").alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy("pattern").orderBy("slice")
    ) - F.col("total")
    slice_offsets = materialize(
        slice_totals.select("pattern", "slice", offset.alias("before"))
    )

    def sample_slice(rows: pa.Table, offset_row: pa.Table) -> pa.Table:
        epoch_size, pattern_flows = plan.value[offset_row["pattern"][0].as_py()]
        rows = rows.sort_by("draw")
        draws = _draw_slice(
            rows["size"].to_numpy(),
            offset_row["before"][0].as_py(),
            epoch_size,
            pattern_flows,
            max_epochs,
        )
        return pa.table(
            {"row": rows["row"], "drawn_for": pa.array(draws, pa.list_(pa.string()))}
        )

    schema = StructType([sliced.schema["row"]]).add(
        "drawn_for", ArrayType(StringType())
    )
    cogrouped = sliced.groupBy("pattern", "slice").cogroup(
        slice_offsets.groupBy("pattern", "slice")
    )
    return cogrouped.applyInArrow(sample_slice, schema).select("row.*", "drawn_for")


def explode_draws(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per draw, with a single source in `drawn_for`."""
    return mixed_docs.withColumn("drawn_for", F.explode("drawn_for"))


def _normalize_sources(docs: DataFrame, sources_col: str) -> Column:
    if not isinstance(docs.schema[sources_col].dataType, ArrayType):
        return F.array(column(sources_col).cast("string")).alias("sources")
    return F.sort_array(
        F.array_distinct(
            F.coalesce(column(sources_col), F.array()).cast("array<string>")
        )
    ).alias("sources")


def _size(size_col: str) -> Column:
    return F.greatest(column(size_col).cast("long"), F.lit(0)).alias("size")


def _draw_slice(
    sizes: np.ndarray,
    slice_offset: int,
    epoch_size: int,
    flows: Mapping[Source, int],
    epochs: int,
) -> list[list]:
    """Return the sources each document in a slice is sampled for. `slice_offset` is the total size of earlier slices."""
    draws = [[] for _ in sizes]
    slice_size = int(sizes.sum())
    for epoch in range(epochs):
        available = sizes > 0
        slice_start = epoch * epoch_size + slice_offset
        flow_start = 0
        for source, flow in flows.items():
            quota = min(flow_start + flow, slice_start + slice_size) - max(
                flow_start, slice_start
            )
            flow_start += flow
            for index in _greedy_fill(sizes, available, quota) if quota > 0 else ():
                draws[index].append(source)
                available[index] = False
    return draws


def _greedy_fill(sizes: np.ndarray, available: np.ndarray, quota: int) -> list[int]:
    """Select the available documents that fit the quota, in order, plus the smallest skipped one if it reduces the error."""
    selected, skipped = [], []
    for index, size in zip(
        np.flatnonzero(available).tolist(), sizes[available].tolist()
    ):
        if size <= quota:
            selected.append(index)
            quota -= size
        else:
            skipped.append((size, index))
    return (
        [*selected, min(skipped)[1]]
        if skipped and min(skipped)[0] < 2 * quota
        else selected
    )

"""Test source mixing: per-source targets, min-cost flow against exhaustive search, and sampling."""

import random
from collections import Counter
from itertools import product

import pytest

from leadmill.llm import mixing
from leadmill.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS
from tests.support import assert_same_rows, rows


def test_query_meets_targets_on_edge_cases(spark, corpus_dir):
    sizes = Counter()
    for document in DOCUMENTS:
        sizes[document.source] += len(brute_force.words(document.text))
    weights, capped = dict(zip(["", "a", "b", "c", "É", None], [1, 2, 3, 1, 2, 3])), {}
    while True:
        rate = (sizes.total() - sum(capped.values())) / sum(
            w for source, w in weights.items() if source not in capped
        )
        targets = {source: rate * weight for source, weight in weights.items()} | capped
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in sizes
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    assert capped

    actual = source_mix(spark, corpus_dir).collect()
    expected = [
        (d.doc_id, len(brute_force.words(d.text)), sizes[d.source], targets[d.source])
        for d in DOCUMENTS
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


@pytest.mark.parametrize("seed", range(12))
def test_allocation_is_a_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [
        mixing.Pattern(tuple(sources), 1, 4)
        for sources in rng.sample(["a", "b", "ab", "bc", "ac"], 3)
    ]
    targets = {source: rng.randrange(10) for source in "abc"}

    def score_allocation(flows):
        totals = [sum(flow.values()) for flow in flows]
        is_feasible = max(totals) <= 8 and all(
            sum(flow.get(source, 0) for flow in flows) <= targets[source]
            for source in "abc"
        )
        return is_feasible, sum(totals), -sum(amount**2 for amount in totals)

    def enumerate_splits(sources):
        return [
            dict(zip(sources, split))
            for split in product(range(9), repeat=len(sources))
            if sum(split) <= 8
        ]

    best_score = max(
        map(
            score_allocation,
            product(*(enumerate_splits(pattern.sources) for pattern in patterns)),
        )
    )
    assert (
        score_allocation(
            mixing.solve_min_cost_allocation(patterns, targets, max_epochs=2)
        )
        == best_score
    )


def test_sliced_sampling_of_overlapping_sources_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    memberships = [
        ["web"],
        ["web"],
        ["web", "code"],
        ["code", "web", "web"],
        ["code", None],
        [],
        None,
    ]
    records = [
        (doc_id, rng.choice(memberships), rng.randint(1, 40)) for doc_id in range(900)
    ]
    records += [(None, ["web"], None), (901, ["web"], -3), records[0]]
    docs_df = spark.createDataFrame(
        records, "doc_id LONG, source ARRAY<STRING>, size LONG"
    )
    patterns = mixing.collect_membership_patterns(docs_df)
    targets = {"web": 9000, "code": 11_000, None: 500}

    def draw_sample(df, seed=0):
        mixed_df = mixing.mix_sources(df, patterns, targets, seed=seed, slice_rows=50)
        return rows(mixing.explode_draws(mixed_df), "doc_id", "size", "drawn_for")

    sample = draw_sample(docs_df)
    assert sample == draw_sample(docs_df.repartition(5)) != draw_sample(docs_df, seed=1)
    assert all(source in records[doc_id][1] for doc_id, _, source in sample)
    for source, target in targets.items():
        assert sum(
            size for _, size, drawn_for in sample if drawn_for == source
        ) == pytest.approx(target, abs=40)

"""Test near-duplicate document detection against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from leadmill.core.scratch import Scratch, session_settings
from leadmill.llm import hamming
from leadmill.llm.queries import near_duplicates
from leadmill.llm.simhash import drop_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, create_documents_df, generate_prose
from tests.support import (
    as_if_large,
    assert_same_rows,
    create_df,
    rows,
    count_shuffled_rows,
)


def clustered_fingerprints(rng, count):
    centres = [rng.getrandbits(64) for _ in range(3)]
    flips = (
        [1 << bit for bit in rng.sample(range(3, 64, 4), rng.randrange(7))]
        for _ in range(count)
    )
    return np.array(
        [rng.choice(centres) ^ sum(bits) for bits in flips], np.uint64
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = clustered_fingerprints(random.Random(radius), 330)
    bucket_ends = np.repeat([1, 64, 200, 330], [1, 63, 136, 130])
    actual = [
        pair
        for left, right in hamming.close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left, right)
    ]
    values = fingerprints.tolist()
    candidate_pairs = (
        (i, j) for i, j in combinations(range(330), 2) if j < bucket_ends[i]
    )
    assert sorted(actual) == [
        (i, j)
        for i, j in candidate_pairs
        if brute_force.hamming_distance(values[i], values[j]) <= radius
    ]


def test_splitting_oversized_buckets_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(hamming, "LINKS_PER_TASK", 50)
    values = set(clustered_fingerprints(random.Random(0), 200).tolist())
    with as_if_large(spark), Scratch() as scratch:
        fingerprints_df = create_df(
            spark, "fingerprint BIGINT", [{"fingerprint": value} for value in values]
        )
        clusters_df = scratch.materialize(
            hamming.find_hamming_clusters(
                fingerprints_df, 2, scratch, bucket_rows=16
            ).distinct()
        )
        assert max(rows(clusters_df.groupBy("neighbourhood").count(), "count")) <= 16
        actual = rows(
            hamming.find_linked_components(clusters_df.select("fingerprint", "hub"))
        )
    components = brute_force.connected_components(
        values, lambda a, b: brute_force.hamming_distance(a, b) <= 2
    )
    assert actual == sorted(
        (value, min(component))
        for value, component in components.items()
        if value != min(component)
    )


def test_near_duplicates_match_brute_force_on_edge_cases(spark, corpus_dir):
    fingerprints = [
        (document.doc_id, brute_force.simhash(document.text)) for document in DOCUMENTS
    ]
    components = brute_force.connected_components(
        [value for _, value in fingerprints],
        lambda a, b: brute_force.hamming_distance(a, b) <= 2,
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints
                    if other_value in components[value]
                ),
                key=brute_force.rank,
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert_same_rows(near_duplicates(spark, corpus_dir).collect(), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rng = random.Random(4)
    long_text = generate_prose(rng, 20_000)
    short_text = generate_prose(rng, 50)
    documents = [
        (5, long_text),
        (3, long_text.upper() + " end"),
        (None, long_text),
        (8, short_text),
        (8, short_text),
        (9, None),
        (10, " "),
    ]
    assert rows(
        drop_near_duplicates(create_documents_df(spark, documents)), "doc_id"
    ) == [3, 8, 9]


def test_drop_near_duplicates_shuffles_texts_once(spark):
    documents = [
        (doc_id, generate_prose(random.Random(doc_id % 5), 30)) for doc_id in range(100)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                drop_near_duplicates(create_documents_df(spark, documents))
            )
            == 100 + 5
        )

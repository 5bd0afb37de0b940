"""Test suffix-array deduplication against a brute-force index of all byte windows."""

import hashlib
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from leadmill.llm.queries import repeated_passages
from leadmill.llm.repeats import group_equal_windows, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, create_documents_df, generate_prose
from tests.support import assert_same_rows


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 20])
def test_radix_sort_returns_duplicate_windows_in_order(depth):
    data = bytes(random.Random(depth).choices(b"\x00\x00\x00\x00\x00\xff", k=3000))
    offsets_by_window = defaultdict(list)
    for offset in range(len(data) - depth + 1):
        offsets_by_window[data[offset : offset + depth]].append(offset)
    order, bounds = group_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(data) - depth + 1), depth
    )
    actual = [sorted(order[start:stop].tolist()) for start, stop in pairwise(bounds)]
    assert actual == [
        group for _, group in sorted(offsets_by_window.items()) if len(group) > 1
    ]


def test_query_matches_brute_force_on_edge_cases(spark, corpus_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force.repeats(DOCUMENTS, 50)
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(
    ("threshold", "block_bytes"),
    [(1, 3000), (6, 500), (50, 2000), (50, 30_000), (90, 6000)],
)
def test_matches_brute_force_with_small_blocks_and_frequent_passages(
    spark, threshold, block_bytes
):
    rng = random.Random(threshold)
    passages = [generate_prose(rng, 25) for _ in range(3)] + ["ab" * 150, "é" * 40]
    documents = [
        (
            rng.randrange(100),
            "".join(
                generate_prose(rng, 4) + rng.choice(passages)[rng.randrange(30) :]
                for _ in range(2)
            ),
        )
        for _ in range(80)
    ]
    documents += [
        (200, "x" * 30),
        (201, "x" * 30),
        (202, "x" * 60),
        (203, None),
        (None, passages[0]),
    ]
    result = remove_repeats(
        create_documents_df(spark, documents), threshold, block_bytes=block_bytes
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in result
    ]
    assert_same_rows(actual, brute_force.repeats(documents, threshold))


def test_handles_null_and_empty_text(spark):
    actual = remove_repeats(create_documents_df(spark, [(1, None), (2, "")])).collect()
    assert sorted(map(tuple, actual)) == [(1, 0, [], b""), (2, 0, [], b"")]

"""Test near-duplicate line removal against all-pairs comparison. All lines are synthetic and deliberately corrupted."""

import random
import time
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import arrays, edits, line_join, line_links, line_prints, lines
from leadmill.llm.edits import PreparedTexts, edit_distance, is_similar
from leadmill.llm.lines import SimilarityConfig, dedup_lines
from leadmill.llm.queries import deduplicated_lines
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, create_documents_df, generate_prose
from tests.support import assert_same_rows, rows, count_scanned_rows

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def random_letters(rng, length):
    return "".join(rng.choices(LETTERS, k=length))


def add_typos(rng, line, count):
    characters = list(line)
    for i in rng.sample(range(len(line)), count):
        characters[i] = rng.choice(
            ["", random_letters(rng, 1), random_letters(rng, 1) + line[i]]
        )
    return "".join(characters)


@settings(deadline=None, derandomize=True)
@given(st.text("aé ", max_size=90), st.text("aé ", max_size=90))
def test_edit_distance(left, right):
    distance = brute_force.levenshtein(left, right)
    similarity = 1 - distance / max(len(left), len(right), 1)
    assert edit_distance(left, right) == distance
    with patch.multiple(edits, COLUMNS_PER_CHECK=7, ANCHOR_CHARS=3):
        for limit in (0, distance // 2, distance, distance + 5):
            assert edit_distance(left, right, limit) == min(distance, limit + 1)
        assert is_similar(left, right, similarity) and not (
            distance and is_similar(left, right, similarity + 0.001)
        )
    assert is_similar(left, right, similarity) and not (
        distance and is_similar(left, right, similarity + 0.001)
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.text("aš\0 ", max_size=70)] * 3)),
    st.sampled_from([0.3, 0.8, 1.0]),
)
def test_batched_similarity_matches_single_pair_results(parts, min_similarity):
    left_texts = [prefix + shared * 5 for prefix, shared, _ in parts]
    right_texts = [shared * 5 + suffix for _, shared, suffix in parts]
    expected = [
        is_similar(*pair, min_similarity) for pair in zip(left_texts, right_texts)
    ]
    for repeats in (1, 600):
        left_indices = np.tile(np.arange(len(parts)), repeats)
        assert (
            PreparedTexts(left_texts + right_texts)
            .are_similar(left_indices, left_indices + len(parts), min_similarity)
            .tolist()
            == expected * repeats
        )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.text("aš\0 ", max_size=20)] * 3), max_size=5),
    st.sampled_from([0, 300]),
)
def test_greedy_alignment_never_underestimates_distance(parts, num_extra_chars):
    left, right = (
        "".join(part[side] + part[2] * 4 for part in parts) for side in (0, 1)
    )
    prepared = PreparedTexts([left, right, "".join(map(chr, range(num_extra_chars)))])
    max_edits = np.arange(len(left) + len(right) + 1)
    within_limit = prepared.fit_by_walking(
        np.zeros_like(max_edits), np.ones_like(max_edits), max_edits
    )
    assert (
        within_limit[-1]
        and not within_limit[: brute_force.levenshtein(left, right)].any()
    )


def test_greedy_alignment_accepts_duplicates_with_few_changed_words():
    rng, texts = random.Random(11), []
    for num_words in [40, 200, 1000] * 20:
        words = [random_letters(rng, rng.randint(2, 9)) for _ in range(num_words)]
        texts.append(" ".join(words))
        for i in range(num_words - 1, 0, -20):
            words[i : i + 1] = rng.choice(
                [[], [random_letters(rng, 6)], [words[i], random_letters(rng, 6)]]
            )
        texts.append(" ".join(words))
    prepared = PreparedTexts(texts)
    original_indices = np.arange(0, len(texts), 2)
    max_edits = edits.max_allowed_edits(prepared.lengths[original_indices], 0.8)
    assert prepared.fit_by_walking(
        original_indices, original_indices + 1, max_edits
    ).all()
    assert not prepared.fit_by_walking(
        original_indices, np.roll(original_indices, 3), max_edits
    ).any()


def test_very_long_shifted_duplicates_are_compared_in_linear_time():
    rng = random.Random(3)
    line = random_letters(rng, 1_000_000)
    start_time = time.process_time()
    assert is_similar(
        line, random_letters(rng, 50_000) + add_typos(rng, line, 500)[:-50_000], 0.8
    )
    assert time.process_time() - start_time < 20


def test_fingerprints_within_seven_bits_share_a_block():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (500, line_prints.FINGERPRINT_BITS)).astype(bool)
    flips = rng.permuted(
        np.tile(np.arange(line_prints.FINGERPRINT_BITS) < 7, (500, 1)), axis=1
    )
    left, right = (
        line_prints.hash_fingerprint_blocks(np.packbits(side, axis=1))
        for side in (bits, bits ^ flips)
    )
    assert (left == right).any(axis=1).all() and len(np.unique(left)) == left.size


def edit_distance_lower_bounds(pairs):
    sides = (
        line_prints.symbols(pa.array([f" {line} " for line in side]))
        for side in zip(*pairs)
    )
    length_diffs = np.array([len(left) - len(right) for left, right in pairs])
    return line_prints.edit_distance_lower_bound(
        *(line_prints.count_character_classes(*side) for side in sides), length_diffs
    )


@settings(deadline=None, derandomize=True)
@given(
    st.text("aq1é東 ", max_size=90),
    st.text("aq1é東 ", max_size=90),
    st.integers(0, 300),
)
def test_character_count_bound_never_overestimates_distance(left, right, padding):
    assert edit_distance_lower_bounds([(left + "a" * padding, right + "a" * padding)])[
        0
    ] <= brute_force.levenshtein(left, right)


def test_character_count_bound_prunes_short_lines_sharing_only_a_substring():
    rng = random.Random(4)
    pairs = [
        ["one shared passage " + random_letters(rng, 31) for _ in range(2)]
        for _ in range(500)
    ]
    assert (
        edit_distance_lower_bounds(pairs) > edits.max_allowed_edits(50, 0.8)
    ).mean() > 0.9
    assert edit_distance_lower_bounds(
        [("abc", "xyz"), ("abc", "abcde"), ("abc", "cba")]
    ).tolist() == [3, 2, 0]


def test_fingerprint_is_independent_of_other_lines_in_batch():
    texts = [
        f" {generate_prose(random.Random(num_words), num_words)} "
        for num_words in range(1, 40)
    ]
    batched, _ = line_prints.compute_fingerprints(*line_prints.symbols(pa.array(texts)))
    unbatched = [
        line_prints.compute_fingerprints(*line_prints.symbols(pa.array([text])))[0][0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)
    assert 85 < np.bitwise_count(batched[1:] ^ batched[:-1]).sum(axis=1).mean() < 105


@pytest.mark.parametrize(
    ("closeness", "records_per_wave"),
    [(SimilarityConfig(), 1_000_000), (SimilarityConfig(0.97), 2000)],
)
def test_dedup_lines_matches_brute_force(
    spark, monkeypatch, closeness, records_per_wave
):
    monkeypatch.setattr(line_join, "RECORDS_PER_WAVE", records_per_wave)
    monkeypatch.setattr(line_join, "RECORDS_PER_SHARD", 500)
    rng = random.Random(5)
    originals = [
        generate_prose(rng, num_words).replace("\n", " ")
        for num_words in (2, 12, 18, 20)
    ] + ["la " * 30, "x", "--", ""]

    def generate_variant():
        line = rng.choice(originals)
        for _ in range(rng.randrange(3)):
            position = rng.randint(len(line) * 2 // 3, len(line))
            line = (
                line[:position]
                + rng.choice(["q", "", "!", " ", "zz"])
                + line[position + 1 :]
            )
        return rng.choice([str, str.upper, "  {}.\r".format])(line)

    documents = [
        (doc_id, "\n".join(generate_variant() for _ in range(4)))
        for doc_id in rng.sample(range(500), 50)
    ]
    documents += [
        documents[0],
        (None, f"{originals[1]}\nonly here"),
        (600, None),
        (601, ""),
    ]
    expected = list(brute_force.deduplicate_lines(documents, closeness))
    assert expected != list(
        brute_force.deduplicate_lines(documents, SimilarityConfig(1.0))
    )

    actual = dedup_lines(create_documents_df(spark, documents), closeness).collect()
    assert_same_rows(
        [(row.doc_id, row.text, tuple(row.removed_lines)) for row in actual], expected
    )


def test_removes_duplicates_near_similarity_threshold(spark):
    # Corrupt synthetic lines by replacing words, keeping each edit only if the pair still meets the threshold.
    rng = random.Random(6)
    pairs = [("plain", "plein"), ("東京都の天気", "東京府の天気")]
    for num_words in [4, 8, 12, 20, 40, 80] * 5:
        original = duplicate = brute_force.normalize_line(
            generate_prose(rng, num_words, rng.choice(["north", "south", "east"]))
        )
        for i in rng.sample(range(num_words), num_words):
            words = duplicate.split()
            candidate = " ".join(
                [
                    *words[:i],
                    brute_force.normalize_line(generate_prose(rng, 1)),
                    *words[i + 1 :],
                ]
            )
            if 5 * edit_distance(original, candidate) <= max(
                len(original), len(candidate)
            ):
                duplicate = candidate
        pairs.append((original, duplicate))
    originals, duplicates = map("\n".join, zip(*pairs))
    result_df = dedup_lines(
        create_documents_df(spark, [(1, originals), (2, duplicates)])
    )
    assert rows(result_df, "doc_id", "text") == [(1, originals), (2, "")]


def test_recall_by_length_and_edit_type(spark):
    rng, pairs = random.Random(8), {}
    mutations = {
        "a typo in ten": lambda line: add_typos(rng, line, len(line) // 10),
        "a typo in seven": lambda line: add_typos(rng, line, len(line) // 7),
        "added in front": lambda line: random_letters(rng, len(line) // 5) + line,
        "replaced within": lambda line: line[:9]
        + random_letters(rng, len(line) // 5)
        + line[9 + len(line) // 5 :],
    }
    for edit_type, mutate in mutations.items():
        for length in (20, 60, 150, 400, 1000, 3000):
            pairs[edit_type, length] = [
                (line := random_letters(rng, length), mutate(line)) for _ in range(100)
            ]
    periodic_lines = (random_letters(rng, 25) * 12 for _ in range(100))
    pairs["periodic", 300] = [
        (line, add_typos(rng, line, 3)) for line in periodic_lines
    ]
    texts = [
        "\n".join(side) for case_pairs in pairs.values() for side in zip(*case_pairs)
    ]
    result_df = dedup_lines(create_documents_df(spark, list(enumerate(texts))))
    removed_counts = [
        len(line_numbers)
        for _, line_numbers in rows(result_df, "doc_id", "removed_lines")
    ]
    assert not any(removed_counts[::2])
    assert {
        case: count for case, count in zip(pairs, removed_counts[1::2]) if count < 85
    } == {}
    assert sum(removed_counts) >= 97 * len(pairs)


@pytest.mark.parametrize("hot_lines", [10_000, 16])
def test_tiling_dense_buckets_preserves_all_links(spark, hot_lines):
    rng = random.Random(9)
    prefix = random_letters(rng, 30)
    suffixes = [random_letters(rng, 14) for _ in range(25)]
    similar_lines = [prefix + add_typos(rng, suffixes[0], 2) for _ in range(60)]
    similar_lines += [
        prefix + add_typos(rng, rng.choice(suffixes), 1) for _ in range(50)
    ]
    documents = list(enumerate(rng.sample(similar_lines, len(similar_lines))))
    expected = list(brute_force.deduplicate_lines(documents, SimilarityConfig()))
    assert 15 < sum(text != "" for _, text, _ in expected) <= 25
    with patch.object(line_join, "HOT_LINES", hot_lines), patch.object(
        line_links, "SLICE_LINES", 8
    ):
        actual = dedup_lines(create_documents_df(spark, documents)).collect()
    assert_same_rows(
        [(row.doc_id, row.text, tuple(row.removed_lines)) for row in actual], expected
    )


def test_candidate_count_is_linear_for_templated_lines(spark, monkeypatch):
    rng, candidate_counts = random.Random(10), []

    def spy_meetings(*args):
        candidates_df = line_join.meetings(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(lines, "meetings", spy_meetings)
    prefix = random_letters(rng, 120)
    result_df = dedup_lines(
        create_documents_df(
            spark, [(doc_id, prefix + random_letters(rng, 60)) for doc_id in range(600)]
        )
    )
    assert result_df.where("text = ''").isEmpty()
    assert 600 <= candidate_counts[0] < 10 * 600


def test_removes_shifted_duplicates_of_long_lines(spark):
    rng = random.Random(7)
    originals = [
        generate_prose(rng, num_words).replace("\n", " ")
        for num_words in (400, 1500, 8000)
    ]
    shifted = [
        generate_prose(rng, len(line.split()) // 7).replace("\n", " ") + " " + line
        for line in originals
    ]
    result_df = dedup_lines(
        create_documents_df(spark, [(1, "\n".join(originals)), (2, "\n".join(shifted))])
    )
    assert {row.doc_id: row.removed_lines for row in result_df.collect()} == {
        1: [],
        2: [0, 1, 2],
    }


def test_query_handles_edge_cases(spark, corpus_dir):
    actual = deduplicated_lines(spark, corpus_dir).collect()
    texts = {row.doc_id: row.text for row in actual}
    assert len(actual) == len(DOCUMENTS)
    assert [texts[doc_id] for doc_id in (1000, 1001, 1002, 1011, 9)] == [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "",
        "",
    ]
    assert texts[-4] == DOCUMENTS[9].text
    assert "\n" not in texts[1010] and len(texts[1009]) > 200_000


def test_large_bucket_yields_close_pairs_without_enumerating_all_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    config = SimilarityConfig()
    num_records = 3000
    enumerated_counts = []
    records = np.zeros(num_records, line_join._RECORD)
    records["key"], records["line"] = np.maximum(
        np.arange(num_records) - 2800, 0
    ) // 20, np.arange(num_records)
    records["fingerprint"] = rng.integers(0, 2**64, (num_records, 3), np.uint64)
    records["fingerprint"][:100] = records["fingerprint"][100::3] = 0
    before = rng.integers(0, 200, num_records)
    after = rng.integers(10, 200, num_records)
    before[:100] = after[:100] = 100
    is_periodic = rng.random(num_records) < 0.01
    records["before"], records["after"] = (
        before * 2.0**-15,
        np.where(is_periodic, -after, after) * 2.0**-15,
    )

    def pairwise_diffs(values):
        return np.abs(values[:, None] - values)

    hamming_distances = sum(
        np.bitwise_count(word[:, None] ^ word) for word in records["fingerprint"].T
    )
    is_close = (
        (hamming_distances <= config.radius()) | is_periodic | is_periodic[:, None]
    ) & (pairwise_diffs(records["key"]) == 0)
    is_close &= (
        pairwise_diffs(before) + pairwise_diffs(after)
        <= 0.203 * np.maximum.outer(*[before + after] * 2)
    ) & ~np.eye(num_records, dtype=bool)
    expected_dense = is_close.sum(axis=1) > line_join.LISTED_PARTNERS
    expected = np.argwhere(
        np.triu(is_close & ~np.outer(expected_dense, expected_dense))
    )

    original_ranges = line_join.ranges
    monkeypatch.setattr(
        line_join,
        "ranges",
        lambda starts, counts: enumerated_counts.append(counts.sum())
        or original_ranges(starts, counts),
    )
    left, right, is_dense = line_join._SortedBuckets(records, config).close_pairs()
    assert sorted(map(sorted, zip(left, right))) == expected.tolist() != []
    assert np.array_equal(is_dense, expected_dense)
    assert sum(enumerated_counts) < 50 * num_records


def test_lines_sharing_only_a_common_phrase_are_not_flagged_as_dense(
    spark, monkeypatch
):
    rng, candidates_per_run = random.Random(12), []

    def spy_meetings(*args):
        candidates_df = line_join.meetings(*args)
        candidates_per_run.append(rows(candidates_df))
        return candidates_df

    monkeypatch.setattr(lines, "meetings", spy_meetings)
    texts = [
        f"{random_letters(rng, 60)} as has been said many times before {random_letters(rng, 60)}"
        for _ in range(300)
    ]
    docs_df = create_documents_df(
        spark,
        list(enumerate(texts + [add_typos(rng, text, 12) for text in texts[:40]])),
    )
    for hot_lines in (10_000, 60):
        monkeypatch.setattr(line_join, "HOT_LINES", hot_lines)
        assert rows(dedup_lines(docs_df).where("text = ''"), "doc_id") == list(
            range(300, 340)
        )
    assert sum(is_dense for _, _, is_dense in candidates_per_run[1]) < 30
    assert {pair for pair in candidates_per_run[0] if not pair[2]} <= set(
        candidates_per_run[1]
    )


def test_splitting_a_hot_block_keeps_every_pair_in_some_bucket():
    records = np.zeros(200, line_join._RECORD)
    hashes = np.full(200, 7, np.uint64)
    records["line"], hashes[0] = np.arange(-100, 100), 8
    hot_blocks = line_join._HotBlocks(common=hashes[1:2], slices=np.array([5]))
    (unsplit_hashes, _), (split_hashes, replicas) = line_join._split_common_blocks(
        hashes, records, hot_blocks
    )
    buckets = [
        replicas["line"][split_hashes == block_hash].tolist()
        for block_hash in np.unique(split_hashes)
    ]
    assert unsplit_hashes.tolist() == [8] and max(map(len, buckets)) <= 80
    assert (
        len(
            {(left, right) for bucket in buckets for left in bucket for right in bucket}
        )
        == 199**2
    )


def test_length_filter_skips_other_lines_at_scan_time(spark, monkeypatch):
    rng, scanned_counts = random.Random(13), []

    def spy_meetings(lines_df, *args):
        scanned_counts.append(
            count_scanned_rows(lines_df.where("length > 60").select("line"))
        )
        return line_join.meetings(lines_df, *args)

    monkeypatch.setattr(lines, "meetings", spy_meetings)
    text = "\n".join(
        random_letters(rng, 80 if i % 20 == 0 else 30) for i in range(10_000)
    )
    assert rows(dedup_lines(create_documents_df(spark, [(1, text)])), "text") == [text]
    assert 500 <= scanned_counts[0] < 2500


@pytest.mark.parametrize("length", [9, 16, 21])
def test_ngram_hash_is_independent_of_position(length):
    data = np.random.default_rng(2).integers(0, 256, 1000, np.uint8)
    hashes = arrays.hash_ngrams(np.tile(data, 40), length).reshape(40, -1)
    assert (hashes[:-1] == hashes[0]).all() and len(set(hashes[0])) == len(data)


def test_comparison_exits_early_once_edit_limit_is_exceeded(monkeypatch):
    rng = random.Random(14)
    original_places_in = edits._places_in
    row_counts = []
    monkeypatch.setattr(
        edits,
        "_places_in",
        lambda *args: row_counts.append(len(args[0])) or original_places_in(*args),
    )
    assert not is_similar(random_letters(rng, 1000), random_letters(rng, 1000), 0.9)
    assert 0 < sum(row_counts) < 500


@pytest.mark.parametrize("wave_bytes", [10**9, 100_000, 7000])
def test_waves_cover_every_block_once_with_minimal_splits(wave_bytes):
    kinds = [line_join._WHOLE_LINES, *SimilarityConfig().passages()]
    counts = [1800, 0, 1, 30, 550, 1200, 2400, 4500, 3300, 190]
    waves = line_join._plan_waves(kinds, counts, wave_bytes, SimilarityConfig())
    assert max(wave.records * wave.layout.itemsize for wave in waves) <= wave_bytes
    for kind, count in zip(kinds, counts):
        bounds = [
            bound
            for wave in waves
            for share in wave.shares
            if share.kind == kind
            for bound in share[1:]
        ]
        assert (
            bounds[:1] + bounds[-1:] == ([0, kind.share] if count else [])
            and bounds[1:-1:2] == bounds[2::2]
        )
        assert (len(bounds) // 2 - 1) * wave_bytes < count * line_join._RECORD.itemsize


def test_long_lines_are_shuffled_as_compact_records_in_few_partitions(
    spark, monkeypatch
):
    rng = random.Random(15)
    original_dealt = line_join._dealt
    partition_counts = []
    payload_sizes = []

    def spy_dealt(*args):
        shuffled_df = original_dealt(*args)
        partition_counts.append(shuffled_df.rdd.getNumPartitions())
        payload_sizes.extend(len(row.records) for row in shuffled_df.collect())
        return shuffled_df

    monkeypatch.setattr(line_join, "_dealt", spy_dealt)
    monkeypatch.setattr(line_join, "RECORDS_PER_WAVE", 5000)
    texts = [random_letters(rng, 400) + rng.choice(["", "é東"]) for _ in range(200)]
    docs_df = create_documents_df(
        spark,
        list(enumerate(texts + [add_typos(rng, text, 30) for text in texts[:50]])),
    )
    assert rows(
        dedup_lines(docs_df.repartition(8)).where("text = ''"), "doc_id"
    ) == list(range(200, 250))
    assert len(partition_counts) > 2 and set(partition_counts) == {1}
    assert sum(payload_sizes) < 250 * (line_prints.FINGERPRINT_BLOCKS + 400 * 0.14) * 45

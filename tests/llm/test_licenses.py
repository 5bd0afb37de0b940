"""Test license scanning against brute-force word sequence matching. License notices are deliberately altered."""

from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.license_texts import (
    LICENSE_TEMPLATES,
    FULL_TEXT_LICENSES,
    load_license_text,
)
from leadmill.llm.licenses import SuffixAutomaton, find_best_chains, scan_licenses
from leadmill.llm.queries import license_findings
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, create_documents_df
from tests.support import assert_same_rows


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=30),
    st.integers(1, 3),
)
def test_automaton_finds_all_maximal_matches(templates, text, min_length):
    expected = set()
    for index, template in enumerate(templates):
        for start in range(len(text)):
            for offset in range(len(template)):
                is_equal = [a == b for a, b in zip(text[start:], template[offset:])]
                length = [*is_equal, False].index(False)
                if length >= min_length and not (
                    start and offset and text[start - 1] == template[offset - 1]
                ):
                    expected.add(
                        (index, start, start + length, offset + length, length)
                    )
    actual = SuffixAutomaton(templates, [min_length] * len(templates)).maximal_matches(
        text
    )
    assert {
        (index, *match) for index, matches in actual.items() for match in matches
    } == expected


def test_query_matches_brute_force_on_edge_cases(spark, corpus_dir):
    actual = license_findings(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(d.doc_id, *brute_force.license_mentions(d.text)) for d in DOCUMENTS],
    )
    assert {(row.labels, row.score) for row in actual} == {("", 0.0), ("gpl,mit", 0.5)}


def test_each_template_is_distinguished_from_similar_licenses(spark):
    docs_df = create_documents_df(
        spark,
        [
            (i, f"Some words. {text} More words.")
            for i, (_, text) in enumerate(LICENSE_TEMPLATES)
        ],
    )
    for row in scan_licenses(docs_df).collect():
        assert [(span.label, span.start, span.coverage) for span in row.spans] == [
            (LICENSE_TEMPLATES[row.doc_id][0], 2, 1.0)
        ]


def test_matches_are_chained_across_small_edits_only(spark):
    words = LICENSE_TEMPLATES[0][1].split()
    with_small_edits = [*words[:20], "an", "insertion", *words[20:40], *words[43:]]
    with_large_gap = [*words[:40], *["filler"] * 30, *words[40:]]
    texts = [with_small_edits, with_large_gap, [*words[40:], *words[:40]], words * 2]
    actual = (
        scan_licenses(create_documents_df(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.label for span in row.spans] for row in actual] == [
        ["mit"],
        [],
        [],
        ["mit", "mit"],
    ]
    assert 0.9 < actual[0].spans[0].coverage < 1


def test_full_license_match_suppresses_licenses_it_mentions(spark):
    def drop_every_50th_word(text):
        return " ".join(word for i, word in enumerate(text.split()) if i % 50 != 49)

    docs_df = create_documents_df(
        spark,
        enumerate(
            drop_every_50th_word(load_license_text(name)) for name in FULL_TEXT_LICENSES
        ),
    )
    actual = [row.spans for row in scan_licenses(docs_df).orderBy("doc_id").collect()]
    assert [[span.label for span in spans] for spans in actual] == [
        [label] for label in FULL_TEXT_LICENSES.values()
    ]
    assert all(0.95 < span.coverage == span.score < 1 for (span,) in actual)


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    st.text("abc", min_size=6, max_size=12),
    st.text("abcd", min_size=8, max_size=16),
    st.integers(0, 3),
)
def test_best_chain_maximizes_coverage(template, text, max_gap):
    def compute_coverage(chain):
        total = chain[0].covered
        for previous, match in pairwise(chain):
            gaps = (
                match.start - previous.stop,
                match.wording_stop - match.covered - previous.wording_stop,
            )
            if max(gaps) > max_gap or min(gaps) <= -match.covered:
                return 0
            total += match.covered + min(*gaps, 0)
        return total

    matches = SuffixAutomaton([template], [2]).maximal_matches(text)[0][:10]
    for i, best_chain in enumerate(find_best_chains(matches, max_gap)):
        chains = (
            (*prefix, matches[i])
            for size in range(i + 1)
            for prefix in combinations(matches[:i], size)
        )
        assert best_chain.covered == max(map(compute_coverage, chains))

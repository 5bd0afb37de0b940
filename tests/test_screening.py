"""Tests for bulk term matching against a brute-force search. All terms and leads are synthetic."""

import random
import re

from leadmill.core.substrings import find_substring_matches
from leadmill.operators import requests
from leadmill.operators.browse import SEARCH_FIELDS
from leadmill.operators.screening import with_literals
from tests.support import as_if_large, assert_same_rows, create_df

EXPECTED_LITERALS = {
    "plain text": ["plain text"],
    "+44 (north": ["+44 (north"],
    "caf.|^gym$": ["caf", "gym"],
    r"\d{3}-5555?": ["-555"],
    "ab+cdef*g": ["cde"],
    r"www\.(foo|bar)\.test": ["test"],
    "[a|b]kery": ["kery"],
    "abcx+{0}": ["abc"],
    "gym|": None,
    r"\x67ym": None,
    "((ab))?c": None,
    "(?x)g y m": None,
    "[^]gym]": None,
}


def single_column_df(spark, name, values):
    return create_df(spark, f"{name} STRING", ({name: value} for value in values))


def test_finds_substring_matches_of_any_length(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abé🏠", k=rng.randrange(30))) for _ in range(200)] + [
        "a" * 3000
    ]
    terms = [
        text[(start := rng.randrange(9)) : start + rng.randrange(25)] for text in texts
    ] + ["a" * 2000, "z"]
    with as_if_large(spark):
        matches_df = find_substring_matches(
            single_column_df(spark, "term", [*terms, None]),
            single_column_df(spark, "text", [*texts, *texts, None]),
        )
    assert_same_rows(
        matches_df.collect(),
        {(term, text) for term in terms for text in texts if term and term in text},
    )


def test_extracts_required_literals_from_patterns(spark):
    actual = dict(
        with_literals(single_column_df(spark, "term", EXPECTED_LITERALS))
        .select("term", "literals")
        .collect()
    )
    assert actual == EXPECTED_LITERALS


def test_ten_thousand_terms_need_only_one_scan_besides_index_lookup(spark, monkeypatch):
    rng, scans = random.Random(1), []

    def random_word(length):
        return "".join(rng.choices("abcdefgym", k=length))

    leads = [
        {"seq": seq} | {name: random_word(12).title() for name in SEARCH_FIELDS}
        for seq in range(60)
    ]
    templates = ["{}{}", "{}.{}", "{}?{}", "^{}|{}a$", "{}[a-c]+{}", "({})*{}g"]
    terms = {
        rng.choice(templates).format(random_word(2), random_word(3))
        for _ in range(10_300)
    } | {r"\x67y", "(", "^.{12}$"}
    original_fan_out = requests._fan_out
    monkeypatch.setattr(
        requests, "_fan_out", lambda *args: scans.append(1) or original_fan_out(*args)
    )
    matches_df = requests.search_matches(
        create_df(spark, "saved_leads", leads),
        single_column_df(spark, "search_term", terms),
    )

    all_text = "\n".join(lead[name].lower() for lead in leads for name in SEARCH_FIELDS)
    expected = []
    for pattern in filter(
        lambda pattern: pattern.search(all_text),
        (re.compile(t, re.M) for t in terms - {"("}),
    ):
        for lead in leads:
            if fields := [
                name for name in SEARCH_FIELDS if pattern.search(lead[name].lower())
            ]:
                expected.append((pattern.pattern, lead["seq"], ",".join(fields)))
    assert len(terms) > 10_000 and len(expected) > 1000 and len(scans) == 1
    assert_same_rows(matches_df.collect(), expected)

"""License detection: stream texts through a suffix automaton of license tokens and chain the long matches."""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from leadmill.llm.documents import add_text_features, column
from leadmill.llm.license_texts import LICENSE_NAME_PHRASES, LICENSE_TEMPLATES

# Templates of up to this many words are just license names, which are weaker evidence than the license terms.
NAME_WORDS = 8
NAME_SCORE = 0.5

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_FINDINGS_SCHEMA = """
    n_words LONG,
    mentions ARRAY<STRUCT<label: STRING, start: LONG>>,
    spans ARRAY<STRUCT<label: STRING, start: LONG, stop: LONG, coverage: DOUBLE, score: DOUBLE>>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Sequence[tuple[str, str]] = LICENSE_NAME_PHRASES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text and add `n_words`, `mentions` (phrase matches) and `spans` (template matches).

    Text is tokenized on ASCII punctuation, whitespace and control characters, with A-Z lowercased.
    Word offsets are zero-based. Matches of at least `min_match` words are chained if they are in order
    and skip at most `max_gap` words in both the text and the template. A chain that covers `min_coverage`
    of its template becomes a span. When spans overlap, the one with the highest matched minus missed word
    count is kept, with ties going to the earlier template. A license text therefore suppresses the spans
    of other licenses it names. A span's `score` is its `coverage`, times `NAME_SCORE` for name-only templates.

    Null text is treated as empty and has no mentions or spans. Rows are scanned independently, including
    duplicates. Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    labels = [label for label, _ in (*templates, *phrases)]
    patterns = [_tokenize(text.encode()) for _, text in (*templates, *phrases)]
    min_lengths = [
        min(min_match, len(words)) if i < len(templates) else len(words)
        for i, words in enumerate(patterns)
    ]
    automaton = SuffixAutomaton(patterns, min_lengths)

    def scan_text(text: bytes) -> tuple[int, list, list]:
        words, mentions, chains = _tokenize(text), [], []
        for pattern_id, matches in automaton.maximal_matches(words).items():
            pattern_len = len(patterns[pattern_id])
            if pattern_id >= len(templates):
                mentions += [(match.start, labels[pattern_id]) for match in matches]
                continue
            valid_chains = (
                chain
                for chain in find_best_chains(matches, max_gap)
                if chain.covered / pattern_len >= min_coverage
            )
            chains += [
                (pattern_len - 2 * chain.covered, pattern_id, chain)
                for chain in valid_chains
            ]
        spans, span_mask = [], bytearray(len(words))
        for _, pattern_id, chain in sorted(chains):
            if not any(span_mask[chain.start : chain.stop]):
                span_mask[chain.start : chain.stop] = b"\x01" * (
                    chain.stop - chain.start
                )
                coverage = chain.covered / len(patterns[pattern_id])
                weight = NAME_SCORE if len(patterns[pattern_id]) <= NAME_WORDS else 1
                spans.append(
                    (
                        labels[pattern_id],
                        chain.start,
                        chain.stop,
                        coverage,
                        coverage * weight,
                    )
                )
        return (
            len(words),
            [mention[::-1] for mention in sorted(mentions)],
            sorted(spans, key=lambda span: span[1]),
        )

    def scan_batch(texts: pa.Array) -> list:
        return list(zip(*map(scan_text, texts.to_pylist())))

    return add_text_features(docs, column(text_col), _FINDINGS_SCHEMA, scan_batch)


class Match(NamedTuple):
    """A word range [`start`, `stop`) in which `covered` words match a pattern, ending at pattern offset `wording_stop`."""

    start: int
    stop: int
    wording_stop: int
    covered: int


class SuffixAutomaton:
    """Generalized suffix automaton that recognizes every word-level substring of the patterns (Blumer et al., 1987)."""

    def __init__(self, patterns: Sequence[Sequence[bytes]], min_lengths: Sequence[int]):
        """Build the automaton. `min_lengths` is the minimum match length to report for each pattern, in words."""
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        self._needed = min_lengths
        self._shortest = min(min_lengths, default=1)
        prefixes = []
        for pattern_id, words in enumerate(patterns):
            state = 0
            for stop, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, (pattern_id, stop)))

        end_positions = [[] for _ in self._moves]
        for state, position in prefixes:
            for suffix in self._suffixes(state):
                end_positions[suffix].append(position)
        # For each state, map the pattern positions where one of its suffixes ends to the longest such suffix's length.
        self._places = [
            {
                position: self._longest[suffix]
                for suffix in reversed(list(self._suffixes(state)))
                for position in end_positions[suffix]
                if self._longest[suffix] >= min_lengths[position[0]]
            }
            for state in range(len(self._moves))
        ]

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (stop, length, state) for the longest match ending at each word, skipping those too short to report."""
        transitions = self._moves
        min_length = self._shortest
        state = length = prev_stop = 0
        for stop, word in compress(
            enumerate(words, 1), map(transitions[0].__contains__, words)
        ):
            if stop != prev_stop + 1:
                state = length = 0
            while word not in transitions[state]:
                state = self._links[state]
                length = self._longest[state]
            state = transitions[state][word]
            length = length + 1
            prev_stop = stop
            if length >= min_length:
                yield stop, length, state

    def maximal_matches(self, words: Sequence[bytes]) -> dict[int, list[Match]]:
        """Return the maximal exact matches that meet the minimum length, grouped by pattern and in text order."""
        matches = {}
        for stop, length, state in self.matching_statistics(words):
            for (pattern_id, pattern_stop), max_length in self._places[state].items():
                if (size := min(length, max_length)) >= self._needed[pattern_id]:
                    matches[stop - size, pattern_id, pattern_stop - size] = Match(
                        stop - size, stop, pattern_stop, size
                    )
        by_pattern = defaultdict(list)
        for (_, pattern_id, _), match in sorted(matches.items()):
            by_pattern[pattern_id].append(match)
        return by_pattern

    def _suffixes(self, state: int) -> Iterator[int]:
        """Yield `state` and its suffix-link ancestors until they are too short for any pattern to report."""
        while state > 0 and self._longest[state] >= self._shortest:
            yield state
            state = self._links[state]

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._successor(state, word)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._successor(state, word)
        return new_state

    def _successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def find_best_chains(matches: list[Match], max_gap: int) -> Iterator[Match]:
    """Yield the highest-coverage chain ending at each match."""
    active_chains: list[Match] = []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.stop <= max_gap
        ]
        best = match
        for chain in active_chains:
            gain = min(
                match.covered,
                match.stop - chain.stop,
                match.wording_stop - chain.wording_stop,
            )
            pattern_gap = match.wording_stop - match.covered - chain.wording_stop
            if (
                gain > 0
                and pattern_gap <= max_gap
                and chain.covered + gain > best.covered
            ):
                best = Match(
                    chain.start, match.stop, match.wording_stop, chain.covered + gain
                )
        active_chains.append(best)
        yield best

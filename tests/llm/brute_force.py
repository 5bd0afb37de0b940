"""Brute-force reference implementations of the corpus operators."""

import bisect
import hashlib
import math
import re
import string
import zlib
from collections import Counter
from itertools import combinations, groupby
from operator import mul

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def repeats(documents, min_length):
    """Remove substrings seen in earlier documents. Yield (id, size, removed spans, remaining bytes) per document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    first_seen = {}
    for doc_id, data in sorted(encoded, key=lambda document: rank(document[0])):
        for offset in range(len(data) - min_length + 1):
            first_seen.setdefault(data[offset : offset + min_length], rank(doc_id))
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if first_seen[data[offset : offset + min_length]] < rank(doc_id):
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def evaluate_base_rules(text):
    tokens = words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    duplicate_lines = sum(
        count - 1 for line, count in Counter(lines).items() if words(line)
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        duplicate_lines,
        repeated_words,
        failed,
    )


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) & (2**64 - 1)).bit_count()


def connected_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def normalize_line(line):
    return re.sub(
        f"[{re.escape(string.punctuation + string.whitespace)}]+", " ", line.lower()
    ).strip(" ")


def deduplicate_lines(documents, config):
    """Deduplicate lines by all-pairs edit similarity. Yield (id, remaining text, removed line numbers) per document."""

    def is_similar(left, right):
        return (
            1 - levenshtein(left, right) / max(len(left), len(right))
            >= config.min_similarity - 1e-12
        )

    lines = {
        normalize_line(line)
        for _, text in documents
        for line in (text or "").split("\n")
    }
    clusters = connected_components(sorted(lines - {""}), is_similar)
    first_seen = {}
    for doc_id, text in sorted(documents, key=lambda document: rank(document[0])):
        retained_lines, removed_line_nos = [], []
        for line_no, line in enumerate((text or "").split("\n")):
            position = (doc_id, line_no)
            if (
                not normalize_line(line)
                or first_seen.setdefault(id(clusters[normalize_line(line)]), position)
                == position
            ):
                retained_lines.append(line)
            else:
                removed_line_nos.append(line_no)
        yield doc_id, text and "\n".join(retained_lines), tuple(removed_line_nos)


def license_mentions(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = [
        (i, label)
        for label, phrase in phrases.items()
        for i in range(len(tokens))
        if tokens[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def top_inner_products(queries, corpus, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        for position, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, position, vec_id, -score


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(record):
    fields = (record[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: its sibling group per level, with '*' for the node on its path."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for proof, pos in zip(proofs, positions):
            proof.append(
                "".join(
                    "*" if i == pos % fanout else n
                    for i, n in enumerate(groups[pos // fanout])
                )
            )
        nodes, positions = [sha256("".join(group)) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def manifest(records, fanout=2):
    """Yield (record, leaf hash, subroot, root, proof) for each document."""
    ordered = sorted(
        records,
        key=lambda r: (
            r["lang"] is not None,
            r["lang"] or "",
            rank(r["doc_id"]),
            leaf(r),
        ),
    )
    by_lang = [
        list(members) for _, members in groupby(ordered, lambda record: record["lang"])
    ]
    trees = [merkle_tree(list(map(leaf, members)), fanout) for members in by_lang]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    for members, (subroot, proofs), subroot_proof in zip(
        by_lang, trees, subroot_proofs
    ):
        for record, proof in zip(members, proofs):
            yield record, leaf(record), subroot, root, (*proof, *subroot_proof)


def splitmix64(value):
    """Apply the output function of the SplitMix64 generator."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def ngram_probability(model, text):
    data = (text or "").encode()
    word_hashes = [zlib.crc32(word) for word in data.split()]
    ngram_groups = [
        [int.from_bytes(data[i : i + n], "big") for i in range(len(data) - n + 1)]
        for n in (2, 4)
    ]
    ngram_groups += [
        word_hashes,
        [splitmix64(left) + right for left, right in zip(word_hashes, word_hashes[1:])],
    ]
    margin = sum(
        model.weights[splitmix64(ngram) % len(model.weights)] / size
        for ngrams, size in zip(
            ngram_groups, (len(data), len(data), len(word_hashes), len(word_hashes))
        )
        for ngram in ngrams
    )
    return 1 / (1 + math.exp(-model.slope * margin - model.intercept))


def gru_logits(layer, data):
    """Yield the logits of a gated recurrent unit (GRU) for each byte, using scalar arithmetic."""
    inputs, recurrent, outputs = (weights.tolist() for weights in vars(layer).values())
    state = [0.0] * len(recurrent[0])
    for byte in data:
        prev_state = list(state)
        for unit in range(len(state)):
            hidden_terms = [
                sum(value * row[unit] for value, row in zip(prev_state, gate))
                for gate in recurrent
            ]
            update, reset = (
                min(max(inputs[gate][byte][unit] + hidden_terms[gate], 0), 1)
                for gate in (0, 1)
            )
            state[unit] = (1 - update) * prev_state[unit] + update * math.tanh(
                inputs[2][byte][unit] + reset * hidden_terms[2]
            )
        yield [sum(map(mul, weights, state)) for weights in outputs]


def language_shares(tagger, text, window_size):
    data, probabilities = text.lower().encode(), []
    for chunk in (data[i : i + window_size] for i in range(0, len(data), window_size)):
        backward_logits = reversed(list(gru_logits(tagger.backward, chunk[::-1])))
        for logit_pair in zip(gru_logits(tagger.forward, chunk), backward_logits):
            exp_logits = [
                math.exp(forward + backward) for forward, backward in zip(*logit_pair)
            ]
            probabilities.append([value / sum(exp_logits) for value in exp_logits])
    return [sum(language_probs) / len(data) for language_probs in zip(*probabilities)]


def quality_statistics(text):
    data = (text or "").encode()
    tokens = words(text)
    lines = (text or "").split("\n")
    token_count = max(len(tokens), 1)
    char_classes = (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,]",
        rb"[!?]",
        rb"[#*$%&|<>{}\[\]\\^~=+_]",
        rb"[\x80-\xff]",
    )
    ratios = [
        (len(tokens) - len(set(tokens))) / token_count,
        sum(left == right for left, right in zip(tokens, tokens[1:])) / token_count,
        1 - len(set(lines)) / len(lines),
        *(
            len(re.findall(pattern, data)) / max(len(data), 1)
            for pattern in char_classes
        ),
    ]
    log_sizes = map(
        math.log1p, (len(tokens), len(data) / token_count, len(tokens) / len(lines))
    )
    return [
        *log_sizes,
        *(math.log((ratio + 0.02) / (1.02 - ratio)) for ratio in ratios),
    ]

"""Test tokenization against the reference tokenizer and packing against sequential best-fit decreasing."""

import os
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from leadmill.llm.packing import assemble_sequences, pack_best_fit
from leadmill.llm.queries import TOKENIZER_FILE, packed_pieces
from leadmill.llm.tokens import tokenize_chunks
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, create_documents_df
from tests.support import assert_same_rows, create_df


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(documents, max_tokens, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text, *_ in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_query_matches_reference_on_edge_cases(spark, corpus_dir):
    actual = packed_pieces(spark, corpus_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(DOCUMENTS, 2048)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert (
        count_sequences(actual, 2048)
        <= brute_force.best_fit_decreasing([row.length for row in actual], 2048) + 1
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_random_text(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aAzZéÉßÿ×Σİǰ9 .,!)*'\n\x1c\xa0̌ 😀",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(3000)
    ]
    actual = tokenize_chunks(
        create_documents_df(spark, documents), tokenizer_path(name), max_tokens=8
    ).collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in actual],
        expected_pieces(documents, 8, name),
    )


@pytest.mark.parametrize("sizes", [range(1, 201), range(1, 6), [67], [101, 1]])
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, sizes):
    lengths = random.Random(0).choices(sizes, k=2000)
    records = [
        {"doc_id": i // 2, "length": length}
        for i, length in enumerate([*lengths, None, 0, 201])
    ]
    actual = pack_best_fit(
        create_df(spark, "doc_id BIGINT, piece INT, length INT", records), capacity=200
    ).collect()
    packed_rows = [row for row in actual if row.sequence_id is not None]
    assert (len(actual), sorted(row.length for row in packed_rows)) == (
        2003,
        sorted(lengths),
    )
    assert count_sequences(packed_rows, 200) <= 1.01 * brute_force.best_fit_decreasing(
        lengths, 200
    )


def test_assembled_sequences_contain_token_ids_at_piece_offsets(spark):
    packed_df = pack_best_fit(
        tokenize_chunks(
            create_documents_df(spark, DOCUMENTS[:30]), tokenizer_path(), 256
        ),
        256,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets

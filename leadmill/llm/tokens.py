"""Tokenize documents into chunks of token ids that each fit in a training sequence."""

import json
import re
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadmill.llm.arrays import (
    to_large_binary,
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    ranges,
    iter_slices_by_size,
)
from leadmill.llm.documents import column

# Storage format of a token id.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each distinct word is encoded once per text slice of this size.
_SLICE_BYTES = 8 << 20
_OUTPUT_WORDS = 1 << 18
_WHOLE_TEXT_BYTES = 1 << 18

# Configuration of tokenizers that lowercase, drop whitespace and never merge letters with punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+$"
_TRAILING_PUNCTUATION = '.,;:!?)"*#$%&'


def tokenize_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result into chunks of at most `max_tokens`.

    Returns one row per chunk: the document id, 0-based chunk index `piece`, token offset `start`, `length`,
    and `ids` as binary. Null or empty text yields only `end_id`. Rows with null ids and duplicate rows are
    processed like any others. Other columns are ignored. The tokenizer file only needs to exist on the
    machine that submits the job. Empty input produces empty output.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    is_word_level = _supports_word_level_encoding(json.loads(tokenizer_json.value))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            texts = to_large_binary(batch["text"]).cast(pa.large_string())
            row_offset = 0
            for ids, offsets in (
                _encode_by_word if is_word_level else _encode_full_texts
            )(tokenizer, texts):
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                chunk_counts = -(-np.diff(offsets) // max_tokens)
                doc_ids = batch["id"].take(
                    row_offset + np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                )
                chunks = to_binary_array(
                    ids,
                    np.append(ranges(offsets[:-1], chunk_counts, max_tokens), len(ids)),
                )
                chunk_indices = ranges(
                    np.zeros_like(chunk_counts), chunk_counts
                ).astype(np.int32)
                yield pa.record_batch(
                    [doc_ids, chunk_indices, chunks], ["id", "piece", "ids"]
                )
                row_offset += len(chunk_counts)

    text = F.make_valid_utf8(column(text_col)).cast("binary")
    input_df = docs.select(column(id_col).cast("long").alias("id"), text.alias("text"))
    return input_df.mapInArrow(
        tokenize_partition, "id LONG, piece INT, ids BINARY"
    ).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def _supports_word_level_encoding(config: dict) -> bool:
    """Return whether encoding a text is equivalent to concatenating the token ids of its words."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(
        chain.from_iterable(id_lists), TOKEN_ID_DTYPE
    ), counts_to_offsets(np.fromiter(map(len, id_lists), np.int64))


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and per-text offsets for each slice of texts."""
    for text_slice in iter_slices_by_size(
        np.diff(flatten_bytes(texts)[1]), _WHOLE_TEXT_BYTES
    ):
        yield _flatten_ids(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts[text_slice].to_pylist()
            ]
        )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the same token ids as `_encode_full_texts`, encoding each distinct word only once per slice."""
    for text_slice in iter_slices_by_size(
        np.diff(flatten_bytes(texts)[1]), _SLICE_BYTES
    ):
        words = pc.ascii_split_whitespace(texts[text_slice])
        word_offsets = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        ids_by_word = _encode_words(tokenizer, words.dictionary)
        # Arrow's memory pool retains freed memory, and Python workers are reused across tasks.
        pa.default_memory_pool().release_unused()
        for output_slice in iter_slices_by_size(np.diff(word_offsets), _OUTPUT_WORDS):
            slice_offsets = word_offsets[output_slice.start : output_slice.stop + 1]
            data, offsets = flatten_bytes(
                ids_by_word.take(words.indices[slice_offsets[0] : slice_offsets[-1]])
            )
            yield data.view(TOKEN_ID_DTYPE), offsets[
                slice_offsets - slice_offsets[0]
            ] // TOKEN_ID_DTYPE.itemsize


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
    """Return the token ids of each word.

    Most words consist of Latin letters and optional trailing punctuation. These letters normalise
    independently, so they can be passed directly to the tokenizer's model, which takes a third of the
    time of the full pipeline. Trailing punctuation and all other words use the full pipeline.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
    stems = pc.utf8_lower(pc.if_else(is_plain, stems, "")).dictionary_encode()
    remainders = pc.if_else(
        is_plain, pc.utf8_ltrim(words, _LETTERS), words
    ).dictionary_encode()

    byte_level_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _LETTERS
    }
    byte_level_stems = (
        stem if stem.isascii() else stem.translate(byte_level_map)
        for stem in stems.dictionary.to_numpy(False)
    )
    ids, offsets, get_id = [], [0], attrgetter("id")
    for tokens in map(tokenizer.model.tokenize, byte_level_stems):
        ids += map(get_id, tokens)
        offsets.append(len(ids))
    stem_ids = to_binary_array(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))
    remainder_ids = pa.concat_arrays(
        [
            to_binary_array(*encoded)
            for encoded in _encode_full_texts(tokenizer, remainders.dictionary)
        ]
    )
    return pc.binary_join_element_wise(
        stem_ids.take(stems.indices), remainder_ids.take(remainders.indices), b""
    )

"""Fuzzy line deduplication: keep the first occurrence of each group of near-duplicate lines in a corpus.

Lines are normalised and fingerprinted with SimHash (`line_prints`), joined on pigeonhole blocking keys to find
candidate pairs (`line_join`), and linked if their edit similarity meets the threshold (`line_links`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join, prefilter_by_keys
from leadmill.core.scratch import Scratch, materialize, session_settings
from leadmill.functions.evaluation import let
from leadmill.llm.arrays import (
    to_binary_array,
    coalesce_batches,
    ranges,
    enable_allocator_reuse,
    iter_slices_by_size,
)
from leadmill.llm.documents import column, document_key, pack_row_struct
from leadmill.llm.hamming import find_linked_components
from leadmill.llm.line_join import meetings
from leadmill.llm.line_links import build_verified_links
from leadmill.llm.line_prints import (
    SimilarityConfig,
    count_character_classes,
    compute_fingerprints,
    normalise_lines,
    symbols,
)

_DOCUMENT = ["id", "text_hash"]
_PLACE = [*_DOCUMENT, "number"]
# Lines are identified by a 128-bit digest. The first half suffices as a lookup key because texts are compared later.
_DIGEST = ["address", "check"]
_DESCRIPTION = ["length", "fingerprint", "counts", "periodic", "line"]
_OCCURRENCE = (
    "id LONG, text_hash LONG, number INT, address LONG, check LONG, "
    "length INT, fingerprint BINARY, counts BINARY, periodic BOOLEAN, line BINARY"
)

_SLICE_BYTES = 1 << 17
_LINES_AT_ONCE = 1024
_REMEMBERED_LINES = 200_000

_SORTED_BYTES = 8 << 20
# Small Parquet pages allow page skipping, and compressing the text frees disk space so the join needs fewer passes.
_LINE_FILES = {
    "parquet.page.row.count.limit": "1024",
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# The JVM and Python both reuse memory for small Arrow batches, whereas each large batch needs a new memory mapping.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def dedup_lines(
    docs: DataFrame,
    closeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence in each group by id and line number.

    Texts are split on line feeds. Lines are compared in lower case, with each run of ASCII punctuation and
    whitespace collapsed to one space. Two lines are linked if `1 - edit_distance / max_length` is at least
    `min_similarity`, and each connected component forms a group. Lines that are empty after normalisation
    are always kept. Lines are never truncated for comparison.

    Every link is verified, but candidate generation may miss a pair. Misses are rare when words were changed,
    added or dropped, and more common when nearly every word contains a typo.

    Returns every row with all its columns, the deduplicated text, and the zero-based line numbers in
    `removed_lines`, which replaces any existing column of that name. Null text stays null, and text with all
    lines removed becomes empty. Null ids sort last. Rows with the same id and text are treated as one document
    and get the same result. Empty input returns no rows.
    """
    key = document_key(id_col, text_col)
    keyed_docs = docs.select(key, pack_row_struct(docs, ["removed_lines"])).select(
        "document.*", "row"
    )
    texts = docs.select(key, F.make_valid_utf8(column(text_col)).alias("text")).select(
        "document.*", "text"
    )
    with Scratch() as scratch, session_settings(docs.sparkSession, _SMALL_BATCHES):
        with session_settings(docs.sparkSession, _LINE_FILES):
            occurrences = scratch.materialize(
                texts.mapInArrow(_occurrences_sorted_by_length, _OCCURRENCE),
                large_values=True,
            )
        groups = scratch.materialize(
            _assign_duplicate_groups(occurrences, closeness, scratch)
        )
        candidates = prefilter_by_keys(
            occurrences.select(*_PLACE, *_DIGEST), "address", groups.select("address")
        )
        group_members = scratch.materialize(
            skew_aware_join(candidates, groups, _DIGEST, "inner").drop(*_DIGEST)
        )
        scratch.keep_only(group_members)
        first_occurrences = group_members.groupBy("group").agg(
            F.min(F.struct(*_PLACE)).alias("keeper")
        )
        duplicates = skew_aware_join(group_members, first_occurrences, ["group"]).where(
            F.struct(*_PLACE) != F.col("keeper")
        )
        removed = materialize(
            duplicates.groupBy(*_DOCUMENT).agg(
                F.sort_array(F.collect_set("number")).alias("removed")
            )
        )

    text = F.col("row")[text_col]
    deduped_text = F.when(F.col("removed").isNull(), text).otherwise(
        _remove_lines(text, F.col("removed"))
    )
    row = F.col("row").withField("`" + text_col.replace("`", "``") + "`", deduped_text)
    line_numbers = F.coalesce("removed", F.array().cast("array<int>")).alias(
        "removed_lines"
    )
    return (
        keyed_docs.join(removed, _DOCUMENT, "left")
        .select(row.alias("row"), line_numbers)
        .select("row.*", "removed_lines")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def _occurrences_sorted_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield line occurrences in batches sorted by length, so each join pass can skip pages of lengths it does not need."""
    return (
        batch.sort_by("length")
        for batch in coalesce_batches(_extract_line_occurrences(batches), _SORTED_BYTES)
    )


def _extract_line_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per non-empty normalised line. Lines this task has seen recently get a digest but null features."""
    enable_allocator_reuse()
    seen_digests: set[bytes] = set()
    for batch in batches:
        texts = batch["text"].fill_null("")
        for row_slice in iter_slices_by_size(
            pc.binary_length(texts).to_numpy() + 1, _SLICE_BYTES
        ):
            split_texts = pc.split_pattern(texts[row_slice], "\n")
            line_counts, lines = (
                split_texts.value_lengths().to_numpy(),
                split_texts.flatten(),
            )
            location_columns = [
                np.repeat(batch[name][row_slice].to_numpy(), line_counts)
                for name in _DOCUMENT
            ]
            location_columns.append(
                ranges(np.zeros_like(line_counts), line_counts).astype(np.int32)
            )
            for start in range(0, len(lines), _LINES_AT_ONCE):
                if len(seen_digests) > _REMEMBERED_LINES:
                    seen_digests.clear()
                data, offsets = normalise_lines(lines[start : start + _LINES_AT_ONCE])
                non_empty_indices = np.flatnonzero(np.diff(offsets) > 1)
                columns = [
                    values[start + non_empty_indices] for values in location_columns
                ]
                columns += _compute_line_features(
                    to_binary_array(data, offsets).take(non_empty_indices), seen_digests
                )
                yield pa.record_batch(columns, [*_PLACE, *_DIGEST, *_DESCRIPTION])


def _compute_line_features(lines: pa.BinaryArray, seen_digests: set[bytes]) -> list:
    digests = list(map(xxhash.xxh3_128_digest, lines.to_numpy(False)))
    is_new = np.array(
        [
            not (digest in seen_digests or seen_digests.add(digest))
            for digest in digests
        ],
        bool,
    )
    new_lines = lines.filter(is_new)
    data, offsets = symbols(new_lines)
    fingerprints, is_periodic = compute_fingerprints(data, offsets)
    sketches = (fingerprints, count_character_classes(data, offsets))
    packed = (
        to_binary_array(sketch.ravel(), np.arange(len(new_lines) + 1) * sketch.shape[1])
        for sketch in sketches
    )
    features = [
        pa.array(np.diff(offsets).astype(np.int32) - 2),
        *packed,
        pa.array(is_periodic),
        new_lines,
    ]
    indices = pa.array(np.cumsum(is_new) - 1, mask=~is_new)
    return [
        *np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T,
        *(values.take(indices) for values in features),
    ]


def _assign_duplicate_groups(
    occurrences: DataFrame, closeness: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the digest and `group` id of every line that has an exact or near duplicate."""
    lines = occurrences.where(F.col("length").isNotNull())
    candidate_pairs = meetings(
        lines.select("address", *_DESCRIPTION), closeness, scratch
    )
    addresses = candidate_pairs.select(
        F.explode(F.array("one", F.when(~F.col("crowded"), F.col("other")))).alias(
            "address"
        )
    )
    candidate_lines = first_row_per_key(
        prefilter_by_keys(lines.select(*_DIGEST, *_DESCRIPTION), "address", addresses),
        _DIGEST,
        ["length"],
    )
    node_columns = {
        "line": F.trim(F.col("line").cast("string")),
        "node": F.monotonically_increasing_id(),
    }
    nodes = scratch.materialize(
        candidate_lines.withColumns(node_columns), large_values=True
    )
    roots = find_linked_components(
        build_verified_links(candidate_pairs, nodes, closeness, scratch)
    )

    component_members = roots.union(roots.select("root", "root").distinct())
    near_duplicates = nodes.select(*_DIGEST, "node").join(component_members, "node")
    exact_duplicates = occurrences.groupBy(*_DIGEST).count().where(F.col("count") > 1)
    group_id = F.coalesce("root", -1 - F.monotonically_increasing_id())
    return near_duplicates.join(exact_duplicates, _DIGEST, "full").select(
        *_DIGEST, group_id.alias("group")
    )

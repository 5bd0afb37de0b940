"""Near-duplicate document detection using SimHash (Charikar, 2002), with fingerprints compared in bit slices."""

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch, materialize
from leadmill.llm.arrays import (
    count_set_bits,
    simhash_from_bit_counts,
    counts_to_offsets,
)
from leadmill.llm.documents import (
    MAX_ID,
    add_text_features,
    column,
    document_key,
    pack_row_struct,
)
from leadmill.llm.hamming import (
    BUCKET_ROWS,
    find_linked_components,
    find_hamming_clusters,
)

HASH_SEED = 42


def fingerprint_texts(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add or replace `fingerprint`, a 64-bit SimHash with each bit set if over half of the shingles' XXH64 hashes set it.

    Shingles are all runs of `shingle_words` words, ASCII-lowercased and joined by spaces. A shorter
    text forms a single shingle. Texts that are null or contain no words have fingerprint 0.
    """

    def build_shingles(text: bytes) -> list[bytes]:
        words = text.lower().split()
        return list(
            map(
                b" ".join,
                zip(
                    *(words[shift:] for shift in range(min(shingle_words, len(words))))
                ),
            )
        )

    def compute_fingerprints(texts: pa.Array) -> list:
        shingles = [build_shingles(text) for text in texts.to_pylist()]
        shingle_counts = np.fromiter(map(len, shingles), np.int64)
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, chain.from_iterable(shingles), repeat(HASH_SEED)
            ),
            np.uint64,
        )
        return [
            simhash_from_bit_counts(
                count_set_bits(hashes, counts_to_offsets(shingle_counts)),
                shingle_counts,
            )
        ]

    return add_text_features(
        docs, column(text_col), "fingerprint LONG", compute_fingerprints
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the lowest id in its connected component.

    Rows are connected if their fingerprints are within Hamming distance `max_bits`. Fingerprints are deduplicated
    first, so exact copies add no comparisons. Texts without words are linked like any others, and duplicate rows
    are preserved. Null ids sort last, so `component_id` is null only if the group has no other id. Texts are
    never truncated. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _assign_near_duplicate_groups(
        docs, shingle_words, max_bits, id_col, text_col, bucket_rows
    )
    component_id = F.nullif(F.col("keeper.id"), F.lit(MAX_ID))
    return grouped.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce(component_id, "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the lowest id and all its columns, per group from `find_near_duplicate_groups`."""
    grouped = _assign_near_duplicate_groups(
        docs, shingle_words, max_bits, id_col, text_col, BUCKET_ROWS
    )
    canonical_keys = materialize(
        grouped.where(F.col("document") == F.col("keeper"))
        .select("document.*")
        .distinct()
    )
    keyed = docs.select(document_key(id_col, text_col), pack_row_struct(docs)).select(
        "document.*", "row"
    )
    # Duplicates are dropped map-side and the join reuses the window's shuffle, so the texts are shuffled only once.
    key_window = Window.partitionBy(*canonical_keys.columns).orderBy(F.lit(0))
    deduplicated = keyed.withColumn("copy", F.row_number().over(key_window)).where(
        "copy = 1"
    )
    return deduplicated.join(canonical_keys, canonical_keys.columns).select("row.*")


def _assign_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_bits: int,
    id_col: str,
    text_col: str,
    bucket_rows: int,
) -> DataFrame:
    """Return each row's `id`, `document` key and `fingerprint`, with its group's lowest document key as `keeper`."""
    texts = docs.select(
        column(id_col).alias("id"),
        document_key(id_col, text_col),
        column(text_col).alias("text"),
    )
    fingerprinted = materialize(fingerprint_texts(texts, shingle_words).drop("text"))
    with Scratch() as scratch:
        distinct_fingerprints = scratch.materialize(
            fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("first"))
        )
        clusters = find_hamming_clusters(
            distinct_fingerprints, max_bits, scratch, bucket_rows
        )
        roots = find_linked_components(
            clusters.select("fingerprint", "hub")
        ).withColumnRenamed("node", "fingerprint")
        with_roots = distinct_fingerprints.join(
            roots, "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
        with_roots = scratch.materialize(with_roots)
        canonical_keys = with_roots.groupBy("root").agg(F.min("first").alias("keeper"))
        canonical_by_fingerprint = materialize(
            skew_aware_join(with_roots, canonical_keys, ["root"]).select(
                "fingerprint", "keeper"
            )
        )
    return skew_aware_join(fingerprinted, canonical_by_fingerprint, ["fingerprint"])

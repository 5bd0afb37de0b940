"""Queries that run each operator with its production settings on a full table from a data directory."""

import os
from collections.abc import Mapping
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.scratch import materialize, create_scratch_dir
from leadmill.functions.evaluation import with_pushdown_barrier, collection_literal
from leadmill.llm import mixing
from leadmill.llm.documents import WORD_PATTERN, is_finite_vector
from leadmill.llm.exact import DigestIndex, flag_exact_duplicates
from leadmill.llm.language import fit_language_model, identify_language
from leadmill.llm.licenses import scan_licenses
from leadmill.llm.lines import dedup_lines
from leadmill.llm.manifest import MerkleTreeShape, build_manifest, leaf_digest
from leadmill.llm.packing import pack_best_fit
from leadmill.llm.quality_classifier import (
    classify_quality,
    add_document_statistics,
    fit_discriminant,
)
from leadmill.llm.quality_rules import apply_quality_rules, fit_ngram_model
from leadmill.llm.repeats import remove_repeats
from leadmill.llm.search import top_inner_products
from leadmill.llm.simhash import find_near_duplicate_groups
from leadmill.llm.tokens import tokenize_chunks
from leadmill.llm.whitening import fit_whitening, identity_error, whiten
from leadmill.sources.inputs import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`. Extra columns in the files are ignored."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def held_out() -> Column:
    """Return a predicate for the 25% of ids held out from model training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the bytes covered by 50-byte substrings of earlier documents and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir), threshold=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, base rule and keep flags, and n-gram model probability."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_ngram_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on the labelled documents."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good quality using quadratic discriminant analysis."""
    features_df = materialize(
        add_document_statistics(read_corpus_table(spark, data_dir)).select(
            "doc_id", "statistics"
        )
    )
    model = fit_discriminant(
        features_df, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )
    return classify_quality(features_df, model, threshold=0.7).select(
        "doc_id", held_out(), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    deduped_df = dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join("removed_lines", ",").alias("removed_lines"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, detected licenses and highest match score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th `vec_id`, after quantising to steps of 1/64."""

    def quantize(value: Column) -> Column:
        # Doubles of magnitude 2**52 or more are already integral and may overflow a long.
        scaled = value.cast("double") * 64
        return F.when(F.abs(scaled) < 2**52, F.floor(scaled)).otherwise(scaled)

    vectors_df = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_inner_products(
        vectors_df.where(F.col("vec_id") % 20 == 0), vectors_df, k=20, whole=True
    )


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add or replace `size`, the number of words in `text`."""
    return docs.withColumn(
        "size",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
    )


def draw_weighted_mix(
    sized_df: DataFrame,
) -> tuple[DataFrame, dict[mixing.Source, tuple[int, Fraction]]]:
    """Sample a corpus-sized mix, assigning `SOURCE_WEIGHTS` round-robin. Also return each source's size and target."""
    patterns = mixing.collect_membership_patterns(sized_df)
    sizes = mixing.compute_source_sizes(patterns)
    targets = mixing.allocate_budget(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), sum(sizes.values()), MAX_EPOCHS
    )
    plan = {source: (size, targets[source]) for source, size in sizes.items()}
    return mixing.mix_sources(sized_df, patterns, targets, MAX_EPOCHS), plan


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, with its source's size and target."""
    sized_df = materialize(
        with_word_count(read_corpus_table(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mixed_df, plan = draw_weighted_mix(sized_df)
    plan_columns = {
        "planned": pa.array(plan, pa.string()),
        "source_size": pa.array([size for size, _ in plan.values()], pa.int64()),
        "target": pa.array(
            [float(target) for _, target in plan.values()], pa.float64()
        ),
    }
    plan_df = F.broadcast(spark.createDataFrame(pa.table(plan_columns)))
    sampled_words = F.size("drawn_for") * F.col("size")
    return mixed_df.join(plan_df, F.col("source").eqNullSafe(F.col("planned"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of token ids. `tokenizer_dir` defaults to the TOKENIZER_DIR env variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_chunks(docs, path, SEQUENCE_TOKENS, end_id=0)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's token id checksum and its position in the packed training sequences."""
    chunks_df = token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(
        chunks_df, SEQUENCE_TOKENS, key_cols=["doc_id", "piece", "ids_crc32"]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_layout` on all documents."""
    return build_packing_layout(read_corpus_table(spark, data_dir))


def document_manifest(
    docs: DataFrame,
    claimed: Mapping[str, str] | None = None,
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Build the document manifest by language. `claimed` maps fields to the columns to verify in their place."""

    def build_leaf_digest(overrides: Mapping[str, str]) -> Column:
        return leaf_digest(*(F.col(overrides.get(name, name)) for name in LEAF_FIELDS))

    return build_manifest(
        docs,
        build_leaf_digest({}),
        build_leaf_digest(claimed) if claimed else None,
        shape=shape,
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings to steps of 1/256 and project them onto four principal components with unit variance.

    The components are the top four fitted on the distinct vectors. `deviation` is the exact squared distance
    from the mean multiplied by `n` squared, where `n` is the number of distinct vectors, or null if it overflows
    a long. Zero-variance components yield zeros. Vectors of different lengths count as distinct, and shorter
    ones are zero-padded.
    """
    valid_df = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    vectors_df = valid_df.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    )
    distinct_df = materialize(vectors_df.select("embedding").distinct())
    model = fit_whitening(distinct_df, components=4)
    deviation = with_pushdown_barrier(
        deviation=_scaled_squared_deviation(distinct_df, model.count)
    )
    whitened_df = whiten(vectors_df, model).select("vec_id", "whitened", deviation)
    return whitened_df.select(
        "*", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(
            collection_literal(model.explained.tolist(), "array<double>"), "place"
        ).alias("explained"),
        F.lit(identity_error(distinct_df, model)).alias("identity_error"),
    )


def _scaled_squared_deviation(train_df: DataFrame, count: int) -> Column:
    """Sum (count * x - total)^2 over the dimensions of `embedding`, using per-dimension totals from `train_df`."""
    totals_df = (
        train_df.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28, 0)")))
    )
    means = [
        dict(zip(("whole", "rest"), divmod(int(total), count)))
        for _, total in sorted(totals_df.collect())
    ]

    def scaled_diff(x: Column, mean: Column) -> Column:
        centered = F.try_subtract(F.zeroifnull(x), mean["whole"])
        return F.try_subtract(F.try_multiply(centered, F.lit(count)), mean["rest"])

    diffs = F.zip_with(
        "embedding",
        collection_literal(means, "array<struct<whole: long, rest: long>>"),
        scaled_diff,
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum id among each document's exact duplicates, using a new digest index loaded in two batches."""
    with DigestIndex(spark, create_scratch_dir(spark)) as index:
        return flag_exact_duplicates(read_corpus_table(spark, data_dir), index, loads=2)

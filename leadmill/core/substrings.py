"""Large-scale substring matching of terms against texts, using an n-gram join instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join, prefilter_by_keys
from leadmill.core.scratch import Scratch, materialize

# N-gram sizes in bytes. Each term is looked up with the largest size that fits. Trigrams alone are not selective
# enough: all phone numbers share the same thousand trigrams.
NGRAM_BYTE_SIZES = (1, 2, 3, 6, 10, 16)

# A persistent index must support arbitrary terms, so it samples n-gram positions to save space.
# Each entry is (size in bytes, step between consecutive n-grams).
NGRAM_SAMPLING_SPECS = ((3, 1), (5, 3), (8, 3), (16, 5))
MIN_SAMPLED_BYTES = 3


def _explode_ngrams(
    df: DataFrame, text_col: str, size: Column, step: Column | int = 1
) -> DataFrame:
    """Explode the text into n-grams `step` bytes apart, adding each one's position (`place`) and hash (`gram`)."""
    bytes_df = df.select(
        "*", size.alias("_size"), F.col(text_col).cast("binary").alias("_bytes")
    )
    num_positions = F.length("_bytes") - F.col("_size") + 1
    positions_df = bytes_df.where(num_positions > 0).withColumn(
        "place", F.explode(F.sequence(F.lit(1), num_positions, F.lit(step)))
    )
    return positions_df.select(
        *df.columns,
        "place",
        F.xxhash64(F.substr("_bytes", "place", "_size")).alias("gram")
    )


def _sampling_struct(size: int, step: int) -> Column:
    return F.struct(F.lit(size).alias("size"), F.lit(step).alias("step"))


def explode_sampled_ngrams(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per n-gram hash (`gram`), sampled according to `NGRAM_SAMPLING_SPECS`."""
    with_specs_df = texts.select(
        "*",
        F.inline(F.array(*(_sampling_struct(*spec) for spec in NGRAM_SAMPLING_SPECS))),
    )
    return _explode_ngrams(with_specs_df, "text", F.col("size"), F.col("step")).select(
        *texts.columns, "gram"
    )


def explode_ngrams_by_phase(terms: DataFrame) -> DataFrame:
    """Explode `term` into one row per n-gram hash (`gram`), with its `phase` (position modulo the sampling step).

    If a text contains the term, its `explode_sampled_ngrams` output includes all n-grams of at least one phase.
    Each term uses the largest size that gives it an n-gram in every phase.
    Terms shorter than `MIN_SAMPLED_BYTES` produce no rows.
    """
    term_length = F.octet_length("term")
    eligible_specs = (
        F.when(term_length >= size + step - 1, _sampling_struct(size, step))
        for size, step in reversed(NGRAM_SAMPLING_SPECS)
    )
    ngrams_df = _explode_ngrams(
        terms.select("*", F.coalesce(*eligible_specs).alias("sampling")),
        "term",
        F.col("sampling.size"),
    )
    return ngrams_df.select(
        *terms.columns, (F.col("place") % F.col("sampling.step")).alias("phase"), "gram"
    )


def find_substring_matches(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct (`term`, `text`) pairs where the text contains the term.

    Each input has a single column and may contain duplicates. Builds an inverted index from n-gram to text,
    restricted to n-grams that occur in some term. Each term is joined only to the texts containing its rarest
    n-gram, and those candidates are then verified. Null and empty terms never match.
    """
    term = F.col("term")
    ngram_size = F.greatest(
        *(F.when(F.octet_length(term) >= size, size) for size in NGRAM_BYTE_SIZES)
    )
    with Scratch() as scratch:
        distinct_terms = terms.toDF("term").where(term != "").distinct()
        terms = scratch.materialize(
            distinct_terms.withColumn("number", F.monotonically_increasing_id())
        )
        texts = scratch.materialize(texts.toDF("text").distinct())
        (sizes,) = terms.agg(F.collect_set(ngram_size)).first()

        def build_postings(query_ngrams: DataFrame) -> DataFrame:
            text_ngrams = _explode_ngrams(
                texts, "text", F.explode(F.lit(sorted(sizes)).cast("array<int>"))
            )
            return prefilter_by_keys(
                text_ngrams.drop("place"), "gram", query_ngrams.select("gram")
            )

        term_ngrams = scratch.materialize(
            _explode_ngrams(terms, "term", ngram_size).select("number", "gram")
        )
        ngram_counts = skew_aware_join(
            term_ngrams, build_postings(term_ngrams).groupBy("gram").count(), ["gram"]
        ).fillna(0, ["count"])
        rarest_ngrams = ngram_counts.groupBy("number").agg(
            F.min_by("gram", "count").alias("gram"), F.min("count").alias("count")
        )
        probes = scratch.materialize(
            terms.join(rarest_ngrams.where(F.col("count") > 0), "number").select(
                "gram", "term"
            )
        )
        candidates = skew_aware_join(
            scratch.materialize(build_postings(probes).distinct()),
            probes,
            ["gram"],
            "inner",
        )
        return materialize(
            candidates.where(F.col("text").contains(term)).select("term", "text")
        )

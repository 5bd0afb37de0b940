"""Bulk search of a lead list for tables of terms, taken from saved searches or the contacts of incoming leads."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join, prefilter_by_keys
from leadmill.core.scratch import materialize
from leadmill.core.substrings import find_substring_matches
from leadmill.functions.evaluation import let
from leadmill.functions.text import cleaned
from leadmill.operators.browse import PATTERN_FLAGS, PATTERN_SYNTAX, SEARCH_FIELDS

# Lookup fields of an incoming lead, mapped to their match count columns.
SCREENED_FIELDS = {
    "business_name": "name_matches",
    "phone": "phone_matches",
    "email": "email_matches",
}

# Regex constructs that guarantee no literal text, each with a simpler replacement that adds no required text:
# escapes without an operand, simple character classes, non-nested groups, counted quantifiers and optional tokens.
_REGEX_SIMPLIFICATIONS = (
    (r"\\(?:[^a-z0-9]|[bdsw])", "."),
    (r"\[\^?+[^\[\]\\]+\]", "."),
    (r"\((?!\?)[^()\[\]\\]*\)", "."),
    (r"\+?\{[0-9,]+\}", "*"),
    (r"[^|()\[\]{}\\][*?]+", "."),
)


def with_literals(terms: DataFrame) -> DataFrame:
    """Add `is_pattern` and `literals` to lowercase search terms. Every match contains at least one of the literals.

    `literals` is null for a pattern that is too complex to analyze or that requires no literal text.
    """
    term = simplified = F.col("term")
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), term)
    for construct, replacement in _REGEX_SIMPLIFICATIONS:
        simplified = F.regexp_replace(simplified, construct, replacement)

    def get_longest_literal(branch: Column) -> Column:
        literals = F.transform(
            F.split(branch, r"[.^$+*?]"),
            lambda text: F.struct(F.length(text), text.alias("text")),
        )
        return F.array_max(literals)["text"]

    def extract_required_literals(pattern: Column) -> Column:
        literals = F.transform(F.split(pattern, r"\|"), get_longest_literal)
        return F.when(
            ~pattern.rlike(r"[()\[\]{}\\]") & ~F.array_contains(literals, ""), literals
        )

    classified = terms.withColumn(
        "is_pattern", term.rlike(PATTERN_SYNTAX.pattern) & compiled.isNotNull()
    )
    return classified.withColumn(
        "literals",
        F.when(
            F.col("is_pattern"), let(simplified, extract_required_literals)
        ).otherwise(F.array(term)),
    )


def unpivot_search_fields(leads: DataFrame) -> DataFrame:
    """Return one row per lead and non-null search field, with its `field` index and lowercase `text`."""
    exploded_fields = F.posexplode(F.array(*map(F.lower, SEARCH_FIELDS))).alias(
        "field", "text"
    )
    return leads.select("seq", "business_name", "lead_score", exploded_fields).where(
        F.col("text").isNotNull()
    )


class SearchFields(ABC):
    """Searchable view of the `unpivot_search_fields` rows of a lead list.

    Terms are matched against the distinct texts first, then joined back to the leads.
    """

    @abstractmethod
    def all_texts(self) -> DataFrame:
        """Return every distinct `text`."""

    @abstractmethod
    def containing(self, terms: DataFrame) -> DataFrame:
        """For a column of literal terms, return materialized, distinct pairs of a `term` and a `text` containing it."""

    @abstractmethod
    def with_terms(self, hits: DataFrame) -> DataFrame:
        """Join the fields to materialized hits on `text`, returning one row per field and matching `term`."""


class UnindexedSearchFields(SearchFields):
    """Search fields that are read directly from the lead list for every table of terms."""

    def __init__(self, leads: DataFrame) -> None:
        self._fields = unpivot_search_fields(leads)

    def all_texts(self) -> DataFrame:
        return self._fields.select("text").distinct()

    def containing(self, terms: DataFrame) -> DataFrame:
        return find_substring_matches(terms, self.all_texts())

    def with_terms(self, hits: DataFrame) -> DataFrame:
        return skew_aware_join(
            materialize(prefilter_by_keys(self._fields, "text", hits.select("text"))),
            hits,
            ["text"],
            "inner",
        )


def find_matching_texts(fields: SearchFields, terms: DataFrame) -> DataFrame:
    """Return every matching (`term`, `text`) pair for distinct terms prepared by `with_literals`.

    A pattern is evaluated only on texts that contain one of its literals, which avoids scanning the leads per term.
    """
    term_literals = terms.select(
        "term", "is_pattern", F.explode("literals").alias("literal")
    )
    candidates = fields.containing(term_literals.select("literal")).withColumnRenamed(
        "term", "literal"
    )
    is_match = F.when(
        F.col("is_pattern"), F.rlike("text", F.concat(F.lit(PATTERN_FLAGS), "term"))
    ).otherwise(True)
    return (
        skew_aware_join(candidates, term_literals, ["literal"], "inner")
        .where(is_match)
        .select("term", "text")
        .distinct()
    )


def matched_fields(fields: SearchFields, hits: DataFrame) -> DataFrame:
    """Join the hits back to the leads and return the comma-separated `matched_fields` per `term` and lead."""
    field_names = (
        F.when(F.bool_or(F.col("field") == field_index), name)
        for field_index, name in enumerate(SEARCH_FIELDS)
    )
    by_lead = fields.with_terms(materialize(hits)).groupBy("term", "seq")
    return by_lead.agg(F.concat_ws(",", *field_names).alias("matched_fields"))


def find_indexed_matches(leads: DataFrame, terms: DataFrame) -> DataFrame:
    """Return `matched_fields` for distinct terms prepared by `with_literals`, on a list with no persisted index."""
    fields = UnindexedSearchFields(leads)
    return matched_fields(fields, find_matching_texts(fields, terms))


def screen_leads(incoming: DataFrame, saved: DataFrame | SearchFields) -> DataFrame:
    """For each incoming `seq`, count the saved leads matching its name, phone and email, and pick the best match.

    Terms are cleaned and matched as case-insensitive literal substrings of any search field. The best match has
    the highest score, with ties broken by lowest `seq`. Each distinct term is looked up and aggregated once, however
    many leads share it. `saved` is the repaired lead list or a persisted index of it.
    """
    exploded_terms = F.posexplode(
        F.array(*(F.lower(cleaned(name)) for name in SCREENED_FIELDS))
    ).alias("kind", "term")
    lead_terms = incoming.select("seq", exploded_terms)
    fields = saved if isinstance(saved, SearchFields) else UnindexedSearchFields(saved)
    hits = fields.containing(lead_terms.select("term"))
    # Bitwise NOT reverses integer ordering without overflowing.
    rank_key = F.struct(
        "lead_score", F.bitwise_not("seq").alias("earliness"), "seq", "business_name"
    )
    matches = (
        fields.with_terms(hits)
        .select("term", "seq", "business_name", "lead_score")
        .distinct()
    )
    term_stats = materialize(
        matches.groupBy("term").agg(
            F.count("*").alias("matches"), F.max(rank_key).alias("best")
        )
    )

    count_columns = {
        name: F.zeroifnull(
            F.max(F.when(F.col("kind") == field_index, F.col("matches")))
        ).alias(name)
        for field_index, name in enumerate(SCREENED_FIELDS.values())
    }
    screened = (
        skew_aware_join(lead_terms, term_stats, ["term"])
        .groupBy("seq")
        .agg(*count_columns.values(), F.max("best").alias("best"))
    )
    return screened.select(
        "seq",
        *count_columns,
        F.col("best.seq").alias("saved_seq"),
        F.col("best.business_name").alias("saved_name"),
        F.col("best.lead_score").alias("saved_score"),
    )

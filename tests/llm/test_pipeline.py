"""Test behavior shared by all pipeline stages: handling of empty tables and conflicting column names."""

import random

import pytest
from pyspark.sql import functions as F
from leadmill.core.scratch import materialize, create_scratch_dir
from leadmill.llm import mixing, queries
from leadmill.llm.exact import DigestIndex, drop_exact_duplicates
from leadmill.llm.language import fit_language_model, identify_language
from leadmill.llm.licenses import scan_licenses
from leadmill.llm.lines import dedup_lines
from leadmill.llm.packing import pack_best_fit
from leadmill.llm.quality_classifier import (
    classify_quality,
    add_document_statistics,
    fit_discriminant,
)
from leadmill.llm.quality_rules import apply_quality_rules, fit_ngram_model
from leadmill.llm.repeats import remove_repeats
from leadmill.llm.search import top_inner_products
from leadmill.llm.simhash import drop_near_duplicates
from leadmill.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import DOCUMENTS, create_documents_df, write_corpus
from tests.support import rows

QUERIES = [
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.document_languages,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.license_findings,
    queries.best_matching_vectors,
    queries.source_mix,
    queries.packed_pieces,
    queries.whitened_embeddings,
    queries.exact_copies,
]

CONFLICTING_COLUMNS = """row id ID_ data block spans kept score probability label draw rank statistics predicted lang_pred document
    line number digest Fingerprint removed removed_lines keeper copy n_words mentions vector shard floor query_id
    sources pattern slice drawn_for tie sequence_id offset ids piece start col pos a.b text_hash group tree position
    leaf proof claimed whitened part keep_id repeated""".split()


def without_exact_copies(docs):
    with DigestIndex(docs.sparkSession, create_scratch_dir(docs.sparkSession)) as index:
        return drop_exact_duplicates(docs, index)


OPERATORS = {
    "repeats": remove_repeats,
    "rules": lambda docs: apply_quality_rules(docs, fit_ngram_model(docs, docs)),
    "language": lambda docs: identify_language(docs, fit_language_model(docs, steps=3)),
    "quality": lambda docs: classify_quality(
        stats := add_document_statistics(docs), fit_discriminant(stats, docs)
    ),
    "lines": dedup_lines,
    "near copies": drop_near_duplicates,
    "licenses": scan_licenses,
    "search": lambda docs: top_inner_products(docs, docs, 2, "doc_id"),
    "mixing": lambda docs: mixing.mix_sources(
        docs, mixing.collect_membership_patterns(docs), {"a": 100}
    ),
    "tokens": queries.token_pieces,
    "packing": lambda docs: pack_best_fit(docs, 50, "size", ["doc_id"]),
    "manifest": queries.document_manifest,
    "whitening": lambda docs: whiten(docs, fit_whitening(docs)),
    "exact copies": without_exact_copies,
}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(spark, name):
    inputs = {
        "quality": F.col("doc_id") % 2,
        "size": F.col("doc_id") + 20,
        "embedding": F.array("doc_id", "n_chars"),
    }
    docs = create_documents_df(
        spark, [*DOCUMENTS[:8], DOCUMENTS[0]._replace(doc_id=8)]
    ).withColumns(inputs)
    expected_df = OPERATORS[name](docs)
    actual_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )
    assert len({column.lower() for column in actual_df.columns}) == len(
        actual_df.columns
    )
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)

"""Test the three trained classifiers: exact computations against brute force, predictions by held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadmill.llm import queries
from leadmill.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_language,
)
from leadmill.llm.quality_classifier import (
    classify_quality,
    add_document_statistics,
    fit_discriminant,
)
from leadmill.llm.quality_rules import NgramModel, apply_quality_rules, fit_ngram_model
from leadmill.llm.recurrent import PAD_ID, ByteTagger, Direction
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    create_documents_df,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, rows

REGULAR_DOCUMENTS = {document.doc_id: document for document in DOCUMENTS[10:420]}
QUALITY_LABELS = dict(LABELS)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def held_out_rows(results):
    return [
        row
        for row in results
        if row.doc_id in REGULAR_DOCUMENTS and is_held_out(row.doc_id)
    ]


def test_quality_rules(spark, corpus_dir):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(d.doc_id, *brute_force.evaluate_base_rules(d.text)) for d in DOCUMENTS],
    )
    assert not any(row.kept for row in actual if row.base_failed)
    held_out = held_out_rows(actual)
    assert np.mean([row.kept == QUALITY_LABELS[row.doc_id] for row in held_out]) > 0.95
    assert (
        abs(np.mean([row.probability - QUALITY_LABELS[row.doc_id] for row in held_out]))
        < 0.1
    )


def test_ngram_model_trains_on_untruncated_texts(spark):
    words = [f"w{i}" for i in range(3000)]
    docs_df = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id in range(8)]
    )
    model = fit_ngram_model(docs_df, docs_df.selectExpr("doc_id", "1 AS quality"))
    assert (
        model.margins(pa.array([b""] * len(words)), [[word.encode()] for word in words])
        > 0
    ).all()


def test_margin_is_independent_of_other_texts_in_batch():
    model = NgramModel(
        np.concatenate([[0], np.random.default_rng(0).normal(size=(1 << 18) - 1)])
    )
    texts = [b"one two three", b"", b"a", b" ", b"four five", b""]
    unbatched = [model.margins(pa.array([text]), [text.split()])[0] for text in texts]
    assert (
        model.margins(pa.array(texts), [text.split() for text in texts]).tolist()
        == unbatched
    )


def test_quality_scores(spark, corpus_dir):
    actual = queries.quality_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(d.doc_id, is_held_out(d.doc_id)) for d in DOCUMENTS],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert (
        np.mean(
            [
                row.predicted == QUALITY_LABELS[row.doc_id]
                for row in held_out_rows(actual)
            ]
        )
        > 0.95
    )


def test_ngram_probabilities_match_brute_force(spark):
    model = NgramModel(
        np.append(0, np.random.default_rng(0).normal(size=2**18 - 1)),
        slope=1.5,
        intercept=-0.2,
    )
    for row in apply_quality_rules(
        create_documents_df(spark, DOCUMENTS[410:429]), model
    ).collect():
        assert row.probability == pytest.approx(
            brute_force.ngram_probability(model, row.text)
        )


def test_tagger_matches_scalar_implementation(spark):
    rng = np.random.default_rng(0)
    tagger = ByteTagger(Direction.initial(4, 3, rng), Direction.initial(4, 3, rng))
    docs_df = create_documents_df(spark, [*DOCUMENTS[:4], *DOCUMENTS[424:426]])
    for row in identify_language(
        docs_df, LanguageModel(("a", "b", "c"), tagger)
    ).collect():
        expected = brute_force.language_shares(tagger, row.text, WINDOW_BYTES)
        assert (
            row.lang_shares == pytest.approx(expected, abs=1e-5)
            and row.lang_pred == "abc"[np.argmax(expected)]
        )


def test_statistics_match_brute_force_on_edge_cases(spark):
    for row in add_document_statistics(
        create_documents_df(spark, DOCUMENTS[400:])
    ).collect():
        assert row.statistics == pytest.approx(brute_force.quality_statistics(row.text))


@pytest.mark.parametrize(("pooling", "shrinkage"), [(0, 0), (0.1, 0.05)])
def test_discriminant_matches_regularized_qda_formula(
    spark, corpus_dir, pooling, shrinkage
):
    stats_df = add_document_statistics(
        create_documents_df(spark, REGULAR_DOCUMENTS.values())
    )
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    model = fit_discriminant(stats_df, labels_df, pooling=pooling, shrinkage=shrinkage)
    ids, features = zip(*stats_df.select("doc_id", "statistics").collect())
    features, labels = np.array(features), np.array(
        [QUALITY_LABELS[doc_id] for doc_id in ids]
    )
    pooled = sum(
        np.cov(features[labels == label].T, bias=True) * np.mean(labels == label)
        for label in (0, 1)
    )
    for label, class_model in enumerate([model.poor, model.good]):
        class_features = features[labels == label]
        blended = (1 - pooling) * np.cov(class_features.T, bias=True) + pooling * pooled
        centred = features - class_features.mean(axis=0)
        covariance = (1 - shrinkage) * blended + (shrinkage * pooled + 1e-4) * np.eye(
            class_features.shape[1]
        )
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = (
            np.log((len(class_features) + 1) / (len(features) + 2))
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert np.allclose(class_model.log_density(features), expected, rtol=1e-5)


def test_language_identification(spark, corpus_dir):
    actual = queries.document_languages(spark, corpus_dir).collect()
    expected = [
        (d.doc_id, is_held_out(d.doc_id), not any(map(str.isalpha, d.text or "")))
        for d in DOCUMENTS
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred == "und") for row in actual], expected
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean(
            [
                row.lang_pred == REGULAR_DOCUMENTS[row.doc_id].lang
                for row in held_out_rows(actual)
            ]
        )
        > 0.98
    )


def test_tagger_trains_on_untruncated_texts(spark, monkeypatch):
    captured = []
    text = generate_prose(random.Random(8), 1000)
    monkeypatch.setattr(
        "leadmill.llm.language.train_tagger",
        lambda windows, *_: captured.append(windows.T),
    )
    fit_language_model(create_documents_df(spark, [(1, text, "north")]))
    assert bytes(captured[0][captured[0] != PAD_ID].tolist()) == text.encode()


def test_mixed_language_shares_match_byte_proportions(spark):
    rng = random.Random(3)
    model = fit_language_model(create_documents_df(spark, DOCUMENTS), steps=80)
    north_text = generate_prose(rng, 2000, "north")
    south_text = generate_prose(rng, 9000, "south")
    actual = identify_language(
        create_documents_df(spark, [(1, north_text + south_text)]), model
    ).first()
    assert actual.lang_pred == "south"
    expected_share = len(north_text.encode()) / len((north_text + south_text).encode())
    assert actual.lang_shares[model.languages.index("north")] == pytest.approx(
        expected_share, abs=0.03
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    directions = [Direction.initial(3, 2, rng) for _ in range(2)]
    tagger = ByteTagger(
        *(
            Direction(*(weights.astype(float) for weights in vars(direction).values()))
            for direction in directions
        )
    )
    windows = rng.integers(0, 3, (7, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 1] = PAD_ID

    def compute_loss():
        label_probs = np.take_along_axis(
            tagger.probabilities(windows), labels[None, None, :], 0
        )[0]
        return -np.log(label_probs[windows != PAD_ID]).mean()

    for weights, gradient in zip(tagger.weights(), tagger.gradients(windows, labels)):
        perturbation = rng.normal(size=weights.shape) * 1e-7
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation
    assert np.allclose(
        tagger.probabilities(windows)[:, :4, 1],
        tagger.probabilities(windows[:4, 1:2])[..., 0],
    )


@pytest.mark.parametrize("query", [queries.document_languages, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path, query):
    documents = [
        d._replace(lang="other", source="x") if is_held_out(d.doc_id) else d
        for d in DOCUMENTS
    ]
    labels = [(doc_id, 0 if is_held_out(doc_id) else label) for doc_id, label in LABELS]
    relabelled_dir = write_corpus(tmp_path, documents, labels, [])
    assert_same_rows(
        query(spark, relabelled_dir).collect(), query(spark, corpus_dir).collect()
    )


def test_models_return_defaults_without_training_data(spark, empty_corpus_dir):
    docs_df = create_documents_df(
        spark, [(1, "ten words are just enough for the base rules here"), (2, None)]
    )
    labels_df = queries.read_corpus_table(spark, empty_corpus_dir, "labels")
    stats_df = add_document_statistics(docs_df)
    assert (
        rows(
            identify_language(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("und", 0.0)] * 2
    )
    assert rows(
        classify_quality(stats_df, fit_discriminant(stats_df, labels_df)), "score"
    ) == [0.5, 0.5]
    result_df = apply_quality_rules(docs_df, fit_ngram_model(docs_df, labels_df))
    assert rows(result_df, "probability", "kept") == [(0.5, False), (0.5, True)]

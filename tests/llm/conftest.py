"""Data directory fixtures: a small corpus of edge-case rows and an empty corpus."""

import pytest

from tests.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), DOCUMENTS, LABELS, EMBEDDINGS
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])

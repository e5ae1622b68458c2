"""Shared table directory fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return corpora.write(
        tmp_path_factory.mktemp("awkward_corpus"), corpora.awkward_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"), {})

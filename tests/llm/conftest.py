"""Shared input fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """A data directory containing the edge-case corpus tables."""
    return corpus.write(
        tmp_path_factory.mktemp("odd_corpus"), corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    """A data directory of empty tables with the same schemas as the edge-case corpus."""
    tables = {
        name: table.slice(0, 0)
        for name, table in corpus.make_edge_case_tables().items()
    }
    return corpus.write(tmp_path_factory.mktemp("empty_corpus"), tables)


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    """A data directory, parametrized over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def labelled_dir(request, tmp_path_factory):
    """Like ``corpus_dir``, for the jobs that also read each document's language and source."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    table = corpus.make_edge_case_labelled_table().slice(
        0, None if request.param == "odd" else 0
    )
    return corpus.write(tmp_path_factory.mktemp("labelled"), {"documents": table})

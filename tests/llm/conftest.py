"""Corpus fixtures shared by the operator tests."""

import pytest

from tests.llm.corpora import make_edge_case_rows, make_documents_table, write_source


@pytest.fixture(scope="session")
def corpus_rows() -> list[dict]:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def corpus(tmp_path_factory: pytest.TempPathFactory, corpus_rows: list[dict]) -> str:
    return write_source(
        tmp_path_factory.mktemp("corpus"),
        make_documents_table(corpus_rows, clashing=True),
    )


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("no_corpus"), make_documents_table([]))

"""Fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from cupel.llm.tokenizer import default_path
from tests.llm import corpus


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the default tokenizer with the ``tokenizers`` library for use as a reference."""
    return Tokenizer.from_file(default_path())


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Create a DataFrame from ``corpus.make_edge_case_rows`` with conflicting extra columns."""
    return corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    """Create an empty documents DataFrame."""
    return corpus.create_documents_df(spark, [])

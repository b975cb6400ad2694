"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents: nulls in every column, duplicate rows and ids, extreme texts, and column name collisions."""
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])

"""Corpus and tokenizer fixtures shared by the training data tests."""

import os

import pytest
from tokenizers import Tokenizer

from clinicmart.llm.pretokens import DEFAULT_TOKENIZER
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    return documents(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that computes reference token ids by encoding a full text directly with the tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

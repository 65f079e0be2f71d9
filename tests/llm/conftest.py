"""Shared tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from sanmetrics.llm.tokenization import DEFAULT_FILE, END_ID, Encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls ``tokenizers`` directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]

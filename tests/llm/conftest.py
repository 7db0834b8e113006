"""Fixtures for the tests that count tokens."""

import os
from pathlib import Path

import pytest
import tokenizers


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    """Return the path to the default vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file) -> tokenizers.Tokenizer:
    """Load the Hugging Face tokenizer as an independent reference implementation."""
    return tokenizers.Tokenizer.from_file(str(tokenizer_file))

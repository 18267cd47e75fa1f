"""Skip tests that need vocabulary files when ``TOKENIZER_DIR`` is not set."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the vocabulary files")

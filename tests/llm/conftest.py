"""Fixtures for the corpus tests."""

import os

import pytest

from marketlens.llm.plans import load_default_ranks


@pytest.fixture(scope="session")
def ranks():
    """Load the merge ranks of the multilingual byte-level BPE vocabulary."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return load_default_ranks()

"""Small document tables with odd rows; their texts are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture()
def documents(spark):
    """Make documents with an extra column whose name the operators might use themselves."""

    def make(*texts: str | None):
        rows = [(i, text, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, component string")

    return make

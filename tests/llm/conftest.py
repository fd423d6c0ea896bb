from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from fleetgauge.llm.tokens import default_tokenizer_file
from tests.llm.corpora import frame


@pytest.fixture(scope="session")
def documents(spark):
    """Build a DataFrame from (doc_id, text) rows, adding a constant column for each extra name."""
    return lambda rows, *extra_columns: frame(
        spark, {"doc_id": "int64", "text": "string"}, rows, extra_columns
    )


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())

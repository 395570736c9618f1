"""Fixtures of the corpus tests."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpus_rows import documents, odd_rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows of a table with odd ones among them, and the table."""
    rows = odd_rows()
    return rows, documents(spark, rows).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])

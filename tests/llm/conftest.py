"""Small text tables with odd rows for the corpus operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, n long, words string"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (id, text) pairs; the other columns clash with names that operators use."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", 0, "x", 1, "y") for i, t in rows], DOCS)
    return make

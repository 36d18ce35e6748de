"""Small tables that the tests build; every text in them is made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, id string, text2 string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, with extra columns whose names operators use too."""

    def make(texts, lang="en"):
        rows = [(number, text, lang, None, len(text or ""), "x", "y", None) for number, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


ODD = [None, "", " \n\t ", "word", "one two", "one two", "a" * 50_000, "one two three four five six seven eight nine ten " * 300, "é ß 日本語 \x00 \x1c ٣", "🙂"]

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, stored so that rows keep their order; all texts are made up."""
    from roster.session import stored

    def make(*rows, source="a"):
        full = [(i, text, "en", source if i is None or i % 2 else None, None if text is None else len(text)) for i, text in rows]
        return stored(spark.createDataFrame(full, DOCUMENTS), "test-documents")

    return make

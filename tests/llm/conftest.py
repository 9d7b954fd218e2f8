"""Fixtures for small test corpora. All texts and addresses in these tests are synthetic."""

import pytest

from riskloom.sources.tables import create_local_dataframe


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds documents from texts (IDs from 0) or ``(doc_id, text[, lang[, source]])``."""

    def create_documents(rows, partitions=2):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        rows = [row + ("en", "web")[len(row) - 2 :] for row in rows]
        df = create_local_dataframe(
            spark, rows, "doc_id long, text string, lang string, source string"
        )
        return df.repartition(partitions)

    return create_documents

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text) pairs or full rows, over several partitions."""

    def make(rows):
        full = [r if len(r) == 5 else (*r, None, None, None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make

"""Small document tables that the tests build."""

import pytest

DOCS = "doc_id long, text string, fingerprint string, score double, text_length int"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents with columns whose names some operators use themselves."""

    def make(texts):
        return spark.createDataFrame([(i, t, "own", 0.5, 1) for i, t in enumerate(texts)], DOCS)

    return make

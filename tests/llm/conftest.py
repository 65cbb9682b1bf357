import pytest


@pytest.fixture(scope="module")
def docs_of(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source) rows."""
    def build(*rows):
        return spark.createDataFrame(
            [(*r, None)[:3] for r in rows], "doc_id long, text string, source string")

    return build

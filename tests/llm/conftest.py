import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row_key int, row string"


@pytest.fixture
def documents(spark):
    """A document table with extra columns whose names an operator might use itself."""

    def build(texts, ids=None, sources=None):
        ids = list(range(len(texts))) if ids is None else ids
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, None, s, None, "x", 1, None) for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows; all texts in these tests are made up."""
    def build(rows):
        full = [(i, t, "en", s[0] if s else "a", None if t is None else len(t)) for i, t, *s in rows]
        return spark.createDataFrame(full, DOCS)
    return build

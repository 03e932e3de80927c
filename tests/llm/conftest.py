import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, hash string, label string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (doc_id, text, lang, source); further columns clash with names that operators use."""
    def make(rows):
        full = [(i, t, lang, source, None if t is None else len(t), "s", "h", "l") for i, t, lang, source in rows]
        return spark.createDataFrame(full, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Made-up documents with nulls, blanks, a repeated row, equal texts and one very long word and text."""
    text = "One two three four five six.\nSeven eight nine ten eleven twelve."
    rows = [(1, text, "en", "a"), (2, text, None, "b"), (2, text, None, "b"), (3, None, "en", None), (4, "", "en", "a"),
            (5, " \n\n ", None, None), (None, "No id is known for this one", "en", "a"), (6, "x" * 50_000, "de", "b"),
            (7, "word " * 20_000, "de", "c"), (8, "漢字 é 😀 \u0000 <s> ▁", None, "c")]
    return make_docs(rows)

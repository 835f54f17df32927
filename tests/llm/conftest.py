import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank and long texts, a repeated row, and extra columns whose names clash."""
    long_text = " ".join(f"word{i}" for i in range(3000))
    texts = [None, "", " \t\n", long_text, long_text + " end", "one two three", "one two three", "a " * 200, None]
    rows = [(i if i < 8 else None, t, -1, "x", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, n_words int, text_id string, row int")

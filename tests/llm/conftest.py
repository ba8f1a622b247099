import pytest

ODD_TEXTS = [None, "", " \t\n", "a", "Ünï ©ode –   x", "x" * 50_000, "of the " * 4_000, "1 2 3", "!!! ???"]


@pytest.fixture()
def odd_docs(spark):
    """Null, empty, blank, short and very long texts, a repeated row, a null key, and columns with names that operators use."""
    rows = [(i, text, "en", "a", 1, 1.0) for i, text in enumerate(ODD_TEXTS)] + [(3, "a", "en", "a", 1, 1.0), (None, "null key", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string, n_words int, score double")


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for files a test writes."""
    return str(tmp_path)

import pytest

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the quiet river bank today."),
    (2, "The quick brown fox jumps over the lazy dog near the quiet river bank today."),
    (3, None),
    (4, ""),
    (5, "Grüße aus Köln, 日本語 🙂"),
    (6, "x" * 5000),
    (7, " leading  double spaces\n\nand lines "),
    (None, "a row without an id"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: copies, null and empty texts, a long word, a null id and columns with clashing names."""
    return spark.createDataFrame([(i, t, "en", 0.5, 7) for i, t in TEXTS], "doc_id long, text string, lang string, score double, length int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

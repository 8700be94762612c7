import pytest

TEXTS = [
    # Made-up texts, odd ones among them.
    (5, "The cat sat on the mat and looked at the old dog by the door all day long.", "en", "a"),
    (3, "The cat  sat on the\tmat and looked at the old dog by the door all day long.", "en", "a"),
    (3, "The cat  sat on the\tmat and looked at the old dog by the door all day long.", "en", "a"),
    (7, None, "en", None), (8, "", None, "b"), (9, " \n ", "de", "b"), (10, "42 17", "en", "c"),
    (11, "é" * 3000 + " 🙂 " + "x1" * 4000, "fr", "c"), (None, "A text without id, but with words.", "en", "d"),
]
COLUMNS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows, a long text and columns that operators also use."""
    rows = [(*t, "x", 1, 2) for t in TEXTS]
    return spark.createDataFrame(rows, COLUMNS + ", mix string, row int, copy int")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)

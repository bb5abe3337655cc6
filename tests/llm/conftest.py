import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, key long, gone int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty and long texts, copies, repeated rows, clashing names."""
    long = " ".join(f"word{i % 977}x{i % 53}" for i in range(30_000))
    rows = [
        (1, "a menu line\nFirst text of its own, with seven words more", "en", "s1", 5, "x", 1, 1),
        (2, None, None, None, None, None, None, None),
        (3, "", "en", "s1", 0, "x", 1, 1),
        (4, long, "en", "s2", len(long), "x", 1, 1),
        (5, long, "en", "s3", len(long), "x", 1, 1),
        (None, " \n\t ", "de", None, 4, "x", 1, 1),
        (7, "same words here", None, "s1", 15, "x", 1, 1),
        (7, "same words here", None, "s1", 15, "x", 1, 1),
        (8, "Same, words: HERE!", "en", "s2", 18, "x", 1, 1),
        (9, "12 34 \U0001f600", "en", "s2", 7, "x", 1, 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

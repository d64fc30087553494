import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up documents: null, empty, blank, very long, repeated rows and a clashing column."""
    prose = "the river ran past the old mill and nobody came to see it " * 3
    rows = [
        (1, None, "a", 5),
        (2, "", "a", 5),
        (3, " \n\t ", None, 5),
        (4, prose, "a", 5),
        (4, prose, "a", 5),
        (5, "x" * 300_000, "b", 5),
        (6, "é😀 password=hunter2abc \n" + prose, "b", None),
        (None, "one two three", None, 5),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")

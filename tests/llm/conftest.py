import pytest

#: Rows made up for the tests, with nulls, repeated rows, empty and odd texts, and one extra column.
ODD_ROWS = [
    (1, "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", "x"),
    (2, "zero one two three four five six seven eight nine ten eleven twelve thirteen end", "x"),
    (2, "another text with the same id", None),
    (3, None, "x"),
    (4, "", "x"),
    (5, " \t\n\x0b\x0c\r ", "x"),
    (6, "word", "x"),
    (7, "word", "x"),
    (7, "word", "x"),
    (None, "a row without id  and  double  spaces\n\nand lines\n", "x"),
    (None, None, None),
    (8, "été ÉTÉ 日本 😀 don't x² ≮ á   nbsp", "x"),
    (9, "long " * 30_000, "x"),
    (10, "long " * 29_000 + "tail", "x"),
    (11, "eight words make four shingles of five each", "x"),
    (12, "eight words make four shingles of five each time", "x"),
]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")

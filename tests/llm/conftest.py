import pytest

TEXT = "the cat sat on the mat and looked at the dog while it was raining in the town that night"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: NULLs, an empty and a long text, ties, repeats and clashing column names."""
    rows = [
        (1, TEXT, "en", "src0"),
        (2, TEXT.upper(), "en", "src1"),
        (2, TEXT.upper(), "en", "src1"),
        (3, None, None, None),
        (4, "", "de", "src0"),
        (5, " \t\n ", "de", "src0"),
        (6, "word " * 30_000, "en", "src2"),
        (7, "x" * 200_000, "en", "src2"),
        (None, "une ligne\nune ligne\nune autre ligne, é漢😀", "fr", "src1"),
        (8, TEXT + " again", "en", "src0"),
    ]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return plain.selectExpr("*", "1 AS row_number", "'a' AS kept", "2 AS n_words", "3 AS leaf", "4 AS shard", "5 AS path")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)

import pytest

from loanbook.llm import tokens


@pytest.fixture(scope="session")
def tokenizer():
    return tokens.tokenizer_path()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, empty and long texts, repeated rows and columns with the names that operators add."""
    prose = "the cat sat on the mat while it rained and nobody came to see it all day long"
    rows = [
        (1, prose, "a"), (2, prose, "a"), (2, prose, "a"), (3, None, None), (4, "", ""), (5, " \n\t\n", "b"), (None, prose, "b"),
        (None, None, None), (6, "x" * 300_000, "b"), (7, "word " * 60_000, "c"), (8, "Été — naïve ＡＢＣ 🙂\n" * 3, "c"), (9, "one", "c"),
    ]
    extra = [(*row, 0.5, "k", 1, 2) for row in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, source string, score double, code string, length int, slot int")

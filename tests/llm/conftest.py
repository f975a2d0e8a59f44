"""A local session for the corpus operators and small documents that the tests make up."""

import os

import pytest

# Invented texts: copies, empty, null, white space only, one long repeated word, other scripts.
PASSAGE = " ".join(f"w{i % 41}x{i % 7}" for i in range(60))
TEXTS = [
    PASSAGE, PASSAGE, "intro words " + PASSAGE + " outro words", "", None, "  \t\n ",
    "same " * 300, "Größe  naïve café \U0001f600 " * 3, " ".join(f"u{i}" for i in range(90)),
    "start " + " ".join(f"u{i}" for i in range(20, 70)), "don't  stop,\nIT'S 2024!  ", "a", "A b", "a B",
]


@pytest.fixture
def texts() -> list:
    return list(TEXTS)


@pytest.fixture
def documents(spark):
    """Texts as a documents table with columns whose names clash with those of the operators."""
    def make(texts, first=0):
        rows = [(first + i, t, "x", i, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, block string, id int, start double")
    return make


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]

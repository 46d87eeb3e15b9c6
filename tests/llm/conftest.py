"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from tests.llm.corpora import generate_words, sentences
from tests.support import make_dataframe

CONFLICTING_COLUMNS = (
    "size score label fold draw token ids length piece kept strata x0 n_words removed row digest "
    "shared metadata component_id source_id offset"
).split()


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return vocabulary_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def hostile(spark) -> DataFrame:
    """Return seven rows with nulls, duplicates, a very long text and conflicting column names.

    Every document column contains a null. Document 2, which appears twice, and the row with a null
    ID have the same text as document 1.
    """
    text = sentences(generate_words(1, 80))
    rows = [
        (1, text, "en", "web", len(text)),
        (2, text, None, None, None),
        (2, text, None, None, None),
        (None, text, "en", None, 0),
        (3, None, None, "web", None),
        (4, "", "", "", -1),
        (5, sentences(generate_words(2, 200_000)), "en", "web", 1),
    ]
    df = make_dataframe(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    return df.coalesce(2).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


@pytest.fixture(scope="session")
def no_documents(hostile) -> DataFrame:
    return hostile.limit(0)

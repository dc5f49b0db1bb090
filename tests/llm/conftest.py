import os

import pytest

# Made-up texts for the tests: odd rows of every kind, and columns whose names clash with the operators' own.
ODD_TEXTS = [None, "", "   \n\t ", "one", "one", "Ünïcode – straße  　x  y", "<|endoftext|> it's 12,5 <|endoftext|>",
             "a a a a a a a a " * 30, "z" * 5000, "\x85\x1f tabs\tand\r\nends \n\n\n", "漢字 かな 한국어 😀 ' quoted' "]


@pytest.fixture
def odd_docs(spark):
    rows = [(k, text, "en", k, "x", 1.5) for k, text in enumerate(ODD_TEXTS)]
    rows += [(None, "a row without an id", None, None, None, None), (99, "long " + "word and more " * 40_000, "en", 1, "y", 0.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, id bigint, component string, score double")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)

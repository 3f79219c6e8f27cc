import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score string, bits string, bucket string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


#: Made-up rows: nulls in every column, empty and blank texts, repeated rows, one id with two texts, control
#: characters, signs that tokenizers treat specially, and a long text. Columns beside the usual ones have names
#: that operators use for their own results.
TEXTS = [
    None, "", "   \t\n", "word", "one two three", "one two three", "Ünïcode ß ﬁ Σ ΑΣ é 中文 🙂 text", "a\x1cb \x1d c\x85d\xa0e f",
    "<|endoftext|> in<|startoftext|>side  double  spaces\r\n\ttabs ", "it's they'll WE'RE 12345 1,234.5 -- !!", "x" * 5000,
    "long text of many words, " * 3000, "tail ", "\n\nlines\n\nlines\n", "ab" * 40 + " " + "cd " * 40,
    "ends\n\n<|endoftext|>  <|endoftext|> The\x1c'll \x1f\x1f İ, İstanbul. é",
]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, i, i, "x", None, "y") for i, t in enumerate(TEXTS)]
    return [*rows, rows[4], rows[4], (4, "another text of this id", None, None, None, None, None, None, None), (None, None, *[None] * 7), (None, "no id", *[None] * 7)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")

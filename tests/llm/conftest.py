"""A small corpus, made up for the tests, with the rows that break naive code."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, kept boolean, rank int"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice(["ba", "ru", "ti", "lon", "mes"]) for _ in range(chosen.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    long = prose(1, 300)
    near = long.split()
    near[150] = "changed"
    return {
        1: None, 2: "", 3: " \t\n", 4: "one two", 5: "one two", 6: long, 7: long + "\n", 8: " ".join(near), 9: long.upper(),
        10: "again and again " * 60, 11: prose(2, 250) + "\n" + long[:400] + "\n" + prose(3, 50), 12: prose(4, 20_000),
        13: "Ünïcode — 漢字 <|endoftext|> it's ﬁne é İ Σ 42", 14: "one line\nand more\none line\n\n\n" + prose(5, 80), 15: prose(6, 400),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with null fields and with columns named like those that operators make."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "b", "a", "B"][i % 4], None, "own", None, i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder

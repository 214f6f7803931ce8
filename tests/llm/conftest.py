import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Makes up a text of so many words from a seed."""

    def make(seed: int, words: int) -> str:
        source = random.Random(seed)
        made = ["".join(source.choice("abcdefghij") for _ in range(source.randint(2, 7))) for _ in range(words)]
        return " ".join(made)

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Documents with every awkward case; all texts are made up.

    NULLs in each column, empty, blank and very long texts, copies, repeated rows,
    one id with two texts, and columns named like those that operators add.
    """
    long_text = prose(99, 30_000)
    rows = [
        (1, "One two three four five six seven eight nine ten eleven.", "en", "a"),
        (2, "One two\tthree four five  six seven eight nine ten eleven.", "en", "a"),
        (3, None, None, "b"),
        (4, "", "en", None),
        (5, " \n\t ", "en", "b"),
        (6, long_text, "en", "b"),
        (7, long_text + " tail", "en", None),
        (8, "short", "en", "a"),
        (8, "short", "en", "a"),
        (8, "another text of the same id", "en", "a"),
        (None, "no id here at all", "en", "c"),
        (None, None, None, None),
        (9, "short", "de", "c"),
    ] + [(100 + k, prose(k, 60), "en", "a") for k in range(20)]
    names = ("size", "shard", "slot", "key", "mix", "kept", "quality", "text_hash", "component", "dedup", "lines", "id", "first")
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names)
    return spark.createDataFrame([(*r, *range(len(names))) for r in rows], schema)

"""Small made-up documents for the tests of corpus preparation."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, kept string, n_words int"


def invented_texts() -> dict[int, str | None]:
    """Random sentences, copies, near copies, shared passages and odd texts."""
    choose = random.Random(5)
    words = ["".join(choose.choices("abcdeéß", k=choose.randint(1, 7))) for _ in range(600)]

    def prose(n: int) -> str:
        return "".join(choose.choice(words) + choose.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))

    passage, texts = prose(60), {i: prose(choose.randint(5, 200)) for i in range(60)}
    for i in range(60, 70):
        texts[i] = prose(30) + passage + prose(30)
    for i in range(70, 90):
        edited = texts[i % 7].split(" ")
        edited[choose.randrange(len(edited))] = "EDITED"
        texts[i] = " ".join(edited)
    odd = [None, "", " \n\t ", "one", "One", "two words", "aa " * 300, "x" * 500, "x" * 500, "日本語 テキスト 😀", "a\x00b  c \n d", "�" * 60]
    return texts | {200 + i: t for i, t in enumerate(odd)} | {300: texts[3], 301: texts[3]}


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns that share names with results."""
    return spark.createDataFrame([(i, t, None, "x", "y", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

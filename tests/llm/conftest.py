"""A small corpus, invented for the tests, with the odd rows that every operator has to take."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SCHEMA = "doc_id long, text string, source string, page string, row int, words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    base, shared = sentence(rng, 200), sentence(rng, 12)
    found = {i: f"{sentence(rng, 60)}\n{sentence(rng, 30)}" for i in range(12)}
    found |= {20 + i: f"{sentence(rng, 40)}\n {shared.upper() if i % 2 else shared}\t\n{sentence(rng, 9)}" for i in range(6)}
    words = base.split()
    for i in range(5):  # variants of one text
        changed = list(words)
        changed[30 * i + 3] = f"changed{i}"
        found[30 + i] = " ".join(changed)
    found |= {40: found[0], 41: found[0], 50: None, 51: "", 52: " \n\t\n", 53: "x", 54: "\U0001f600 é \n" * 40}
    found[55] = sentence(rng, 6000)
    found[56] = "a.b@c.de_f@g.hi mail x@y 10.0.0.1.5.6.7.8 300.1.1.1 4111 1111 1111 1111 +1 (269) 555-3296 1 2 é 4111-1111-1111-1112"
    found[57] = "7" * 3000 + " " + "a" * 3000 + " " + "+1" + "(" * 3000 + ".1" * 2000
    found[58] = "Cc by cc BY. Apache\nLicense, mit-license é gnu general public license " + found[1]
    found[59] = "Licensed under terms: the Apache software License Version 2.0 " + found[2]
    found[60] = "*** ## same words same words same words same words"
    found[61] = "double  spaces \n and odd   blanks <|endoftext|> it's 12,5 "
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else f"host{k % 3}", "page", 1, "w") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")

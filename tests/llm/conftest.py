"""Small documents for the corpus operators, all invented for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, digest string, _doc_id int, cell int, place int"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(["ka", "to", "mi", "re", "su", "lo", "én", "ba"], k=chosen.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, a null id, repeated rows, near copies, one long text, a text without spaces."""
    base = prose(1, 120)
    near = base.split(" ")
    near[60] = "other"
    shared = prose(2, 70)
    rows = [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "), (7, "One."), (7, "One."), (None, prose(3, 40)),
            (8, prose(4, 90) + " " + shared + " " + prose(5, 90)), (9, prose(6, 50) + " " + shared + " " + prose(7, 60)),
            (10, prose(8, 30_000)), (11, "x" * 50_000), (12, "Été 漢字 — !!! ***\nÉté 漢字 — !!! ***\n"), (13, "... 123 — …"), (14, prose(9, 2)),
            (20, "Licensed under CC BY 4.0. Licensed under the Apache License, Version 2.0. " + prose(10, 40))]
    return rows


@pytest.fixture(scope="session")
def documents(spark, odd_rows):
    """The odd rows, with further columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, "d", 1, 2, 3) for i, t in odd_rows], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)

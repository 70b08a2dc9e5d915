"""A small corpus made up for these tests, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, row string, w int"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("bcdfglmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Texts with near and exact copies, shared lines and passages, nulls, empty texts and a long one."""
    texts = [" ".join(prose(i, 60 + i)) for i in range(12)]
    passage = " ".join(prose(100, 50))
    texts += [texts[0], texts[1].replace(texts[1].split()[30], "changed", 1), f"{texts[2]} {passage}", f"{passage}\n{texts[3]}"]
    texts += [f"Shared LINE \t\n{text}\n\n shared line" for text in texts[:11]]
    texts += [None, None, "", " \n\t", "two words", "two words", "1 2 3", "É " * 40, " ".join(prose(7, 9000)), f"{passage} {passage}"]
    out = [(i, t, ["en", None, "fr"][i % 3], ["a", "b", None][i % 3], None, "x", "y", 1) for i, t in enumerate(texts)]
    return [*out, (None, texts[4], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)

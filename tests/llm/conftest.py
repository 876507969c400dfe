"""Small documents with everything that real tables hold now and then."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, row string, size long, batch string"
WORDS = "the quick brown fox of the north runs to a river and rests in the shade with its young by night".split()


def sentence(k: int, n: int = 24) -> str:
    return " ".join(WORDS[(k * 7 + i * (k % 5 + 1)) % len(WORDS)] + (str(k) if i % 6 == 0 else "") for i in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null and empty texts, a very long one, exact copies, a repeated row, missing ids and sources."""
    long_text = "\n".join(sentence(k) for k in range(3000))
    rows = [(k, sentence(k) + "\nA line that many documents share.", f"s{k % 3}") for k in range(30)]
    rows += [(100, None, "s0"), (101, "", None), (102, " \n\t", "s1"), (103, long_text, "s2"), (104, long_text, "s2"),
             (105, sentence(1) + "\nA line that many documents share.", "s1"), (3, *rows[3][1:]), (None, sentence(77), None), (None, None, "s2")]
    return [(*row, "mine", 5, None) for row in rows]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The rows above; ``row``, ``size`` and ``batch`` are columns whose names the jobs use themselves."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

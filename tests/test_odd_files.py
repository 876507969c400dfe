"""Landed files that once stopped a run: each must load, or fail alone with a reason."""

from __future__ import annotations
from tidemark.operators.quarantine import strict_integer


def test_a_number_followed_by_a_line_break_is_no_number(spark):
    frame = spark.createDataFrame([("12\n",), ("12",)], "text string")
    assert [row[0] for row in frame.select(strict_integer(frame.text, "int")).collect()] == [None, 12]

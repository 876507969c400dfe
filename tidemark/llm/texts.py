"""Column expressions that the text jobs share: what a word is, and rows that keep all their columns.

White space is the six characters ``[\\x20\\x09-\\x0D]``; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """All words of a text in order; an empty array for null or blank text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def boxed(rows: DataFrame, box: str = "row") -> DataFrame:
    """One struct column that holds the whole row.

    Columns that a job adds beside the box cannot clash with columns the caller brought along;
    ``select("row.*")`` gives the caller's columns back unchanged.
    """
    return rows.select(F.struct("*").alias(box))

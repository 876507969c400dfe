"""Repair of adjacent-character transpositions in repeated records.

Records that occur at least ``min_support`` times are taken as real. A rarer record is compared
with the real ones by generating its L-1 adjacent swaps (L = its length in code points) and
equi-joining them to the real records of the same dataset -- no pairwise comparison of records. One
matching real record repairs it; none leaves it ``unmatched``; several make it ``ambiguous``.
Counting supports is a grouped aggregate with map-side combine, so heavily repeated records cost
one partial count per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REAL = "real"
REPAIRED = "repaired"
UNMATCHED = "unmatched"
AMBIGUOUS = "ambiguous"


def adjacent_swap(s: Column, p: Column) -> Column:
    """``s`` with the characters at 1-based positions ``p`` and ``p + 1`` exchanged."""
    return F.concat(
        F.substring(s, F.lit(1), p - 1),
        F.substring(s, p + 1, F.lit(1)),
        F.substring(s, p, F.lit(1)),
        F.substring(s, p + 2, F.length(s)),
    )


def record_support(records: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per group with their occurrence count ``support``."""
    return (records.where(F.col(value).isNotNull()).groupBy(*by, value)
            .agg(F.count(F.lit(1)).alias("support")))


def repair_map(records: DataFrame, value: str, by: Sequence[str] = (), min_support: int = 3) -> DataFrame:
    """``(*by, value, support, repaired, status)`` for every distinct value of ``records``."""
    by = list(by)
    support = record_support(records, value, by)
    real = support.where(F.col("support") >= min_support).select(*by, F.col(value).alias("_real"))
    rare = support.where(F.col("support") < min_support)
    length = F.length(F.col(value))
    swaps = rare.where(length >= 2).select(
        *by, value, F.explode(F.sequence(F.lit(1), length - 1)).alias("_p")
    ).select(*by, value, adjacent_swap(F.col(value), F.col("_p")).alias("_real"))
    matches = swaps.join(real, by + ["_real"], "inner").groupBy(*by, value).agg(
        F.count_distinct("_real").alias("_n"), F.min("_real").alias("_match")
    )
    rated = rare.join(matches, by + [value], "left")
    status = (F.when(F.col("_n") == 1, F.lit(REPAIRED))
              .when(F.col("_n") > 1, F.lit(AMBIGUOUS)).otherwise(F.lit(UNMATCHED)))
    repaired_rare = rated.select(
        *by, value, "support",
        F.when(F.col("_n") == 1, F.col("_match")).otherwise(F.col(value)).alias("repaired"),
        status.alias("status"),
    )
    real_rows = support.where(F.col("support") >= min_support).select(
        *by, value, "support", F.col(value).alias("repaired"), F.lit(REAL).alias("status"))
    return real_rows.unionByName(repaired_rare)

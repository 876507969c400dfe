"""Find texts that differ by one missing, extra or wrong character, without comparing them in pairs.

Every text is filed under itself and under what remains when one of its characters is left out. If one text has a
character more than another, leaving it out gives the other; if one character differs, both leave the same rest at
the same place. So close texts meet in joins on equality. Texts of ``n`` characters make ``n`` entries each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortened(texts: DataFrame, text: str, by: Sequence[str] = ()) -> DataFrame:
    """Each text with each of its characters left out: ``rest``, and the place ``at`` which it stood."""
    places = F.explode(F.sequence(F.lit(1), F.length(text)))
    each = texts.where(F.length(text) > 0).select(*by, text, places.alias("at"))
    rest = F.concat(F.substring(text, F.lit(1), F.col("at") - 1), F.substring(text, F.col("at") + 1, F.length(text)))
    return each.withColumn("rest", rest)


def one_edit_apart(texts: DataFrame, candidates: DataFrame, text: str, candidate: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct pairs ``(*by, text, candidate)`` of which one becomes the other by one inserted, removed or replaced character."""
    by = list(by)
    pair = [*by, text, candidate]
    left, right = shortened(texts, text, by), shortened(candidates, candidate, by)
    removed = left.select(*by, text, F.col("rest").alias(candidate)).join(candidates.select(*by, candidate), [*by, candidate], "left_semi")
    inserted = right.select(*by, candidate, F.col("rest").alias(text)).join(texts.select(*by, text), [*by, text], "left_semi")
    replaced = left.join(right, [*by, "at", "rest"]).where(F.col(text) != F.col(candidate))
    return removed.select(*pair).union(inserted.select(*pair)).union(replaced.select(*pair)).distinct()

"""Latest version per key: the upsert rule "newest version wins".

Implemented as an aggregate of ``max(struct(version, row...))`` rather than a window
``row_number``: the aggregate combines map-side before the shuffle, so a key with many versions
(or one hot key) ships one partial row per map task instead of all of its versions. Spark sorts by
key to aggregate rows with text columns, so select only the columns needed before picking. Comparing the whole struct also makes the pick deterministic when versions tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], version: str, newest: bool) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])
    chosen = F.max(packed) if newest else F.min(packed)
    agg = df.groupBy(*keys).agg(chosen.alias("_row"))
    picked = [F.col("_row")["_v"].alias(version)] + [F.col("_row")[c].alias(c) for c in others]
    return agg.select(*[F.col(k) for k in keys], *picked).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``; column order is kept."""
    return _pick(df, keys, version, newest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the least ``version``; column order is kept."""
    return _pick(df, keys, version, newest=False)

"""Typing delimited records and marking the first reason a record cannot be accepted.

Rules, in order: ``blank`` when the record is null or empty; ``missing_required`` when a required
field is null or empty; ``bad_type`` when a typed field does not cast. Integer fields accept an
optional ``-`` followed by ASCII digits that fit the type; anything else is rejected, never rounded.
Accepted and rejected rows together are exactly the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "blank"
MISSING_REQUIRED = "missing_required"
BAD_TYPE = "bad_type"

_INTEGER_TEXT = r"^-?[0-9]+\z"


def strict_integer(text: Column, sql_type: str) -> Column:
    """The integer value of ``text`` when it is ``-?[0-9]+`` and fits ``sql_type``, else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(sql_type))


def cast_fields(text: Column, sql_type: str) -> Column:
    if sql_type in ("int", "bigint", "smallint", "tinyint"):
        return strict_integer(text, sql_type)
    return text


def cast_and_reject(records: DataFrame, record: str, fields: Sequence[tuple[str, str]],
                    required: Sequence[str], sep: str = "\t") -> DataFrame:
    """Split ``record`` on ``sep`` into ``fields`` (name, SQL type), type them and add ``reject_reason``.

    Fields beyond the record's end are null; fields beyond the list are dropped.
    """
    parts = F.split(F.col(record), sep, -1)
    raw = {name: F.try_element_at(parts, F.lit(i + 1)) for i, (name, _) in enumerate(fields)}
    typed = {name: cast_fields(raw[name], t) for name, t in fields}
    blank = F.col(record).isNull() | (F.col(record) == "")
    missing = F.lit(False)
    for name in required:
        missing = missing | raw[name].isNull() | (raw[name] == "")
    bad = F.lit(False)
    for name, t in fields:
        if t != "string":
            bad = bad | (raw[name].isNotNull() & typed[name].isNull())
    reason = (F.when(blank, F.lit(BLANK)).when(missing, F.lit(MISSING_REQUIRED))
              .when(bad, F.lit(BAD_TYPE)))
    keep = [c for c in records.columns]
    return records.select(*keep, *[typed[name].alias(name) for name, _ in fields], reason.alias("reject_reason"))

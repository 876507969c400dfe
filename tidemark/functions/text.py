"""Text tidying expressions for customer and sales records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidemark.workers import ship_with_tasks

# Java regex: leading or trailing white space (space, tab, newline, CR, form feed, vertical tab).
_OUTER_WHITESPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC normalisation (composes decomposed accents).

    Spark SQL has no normalisation function, so this is an Arrow-batched pandas UDF: values travel
    to Python in column batches, never row by row. The batch customer model applies it after
    reducing to one row per customer, so it runs once per current record there.
    """
    return _nfc(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes spaces only)."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def tidy_email(c: Column | str) -> Column:
    """Trimmed, lower-cased e-mail; null unless it holds exactly one ``@`` and no space."""
    e = F.lower(strip_whitespace(c))
    at_count = F.length(e) - F.length(F.replace(e, F.lit("@"), F.lit("")))
    valid = (at_count == 1) & ~e.rlike(r"\s")
    return F.when(valid, e)


def tidy_label(c: Column | str) -> Column:
    """Trimmed and lower-cased category label, e.g. `` Shipped `` -> ``shipped``."""
    return F.lower(F.trim(_col(c)))


ship_with_tasks(__name__)

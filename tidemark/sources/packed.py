"""Packed dimension records: JSON arrays of one-key objects whose key is a tab-joined header and
whose value is a tab-joined record (or null).

Datasets are recognised by file name (top-level files only):

* ``territory``   -- ``Region_dirty.json``: SalesTerritoryKey, Region, Country, Group
* ``salesperson`` -- ``Salesperson_dirty_*.json``: EmployeeKey, EmployeeID, Salesperson, Title, UPN
* ``assignment``  -- ``SalespersonRegion_dirty_*.json``: EmployeeKey, SalesTerritoryKey

Each array element becomes one row ``(dataset, file_name, record_no, header, record)`` with
``record_no`` its 0-based position in the file. Elements are exploded inside their file's task; all
files of a dataset are processed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERRITORY = "territory"
SALESPERSON = "salesperson"
ASSIGNMENT = "assignment"

# File-name patterns of the packed datasets (Java regex over the landed file name).
PACKED_FILES = {
    TERRITORY: r"^Region_dirty\.json$",
    SALESPERSON: r"^Salesperson_dirty_[^/]*\.json$",
    ASSIGNMENT: r"^SalespersonRegion_dirty_[^/]*\.json$",
}


def dataset_of(file_name: Column) -> Column:
    expr = None
    for name, pattern in PACKED_FILES.items():
        expr = (F.when(file_name.rlike(pattern), F.lit(name)) if expr is None
                else expr.when(file_name.rlike(pattern), F.lit(name)))
    return expr


def packed_records(landing: DataFrame) -> DataFrame:
    """``(dataset, file_name, record_no, header, record)`` for every packed record."""
    files = landing.withColumn("dataset", dataset_of(F.col("file_name"))).where(F.col("dataset").isNotNull())
    elements = files.select(
        "dataset", "file_name",
        F.posexplode(F.from_json(F.ltrim("content", F.lit("\ufeff")), "array<map<string,string>>")).alias("record_no", "element"),
    )
    return elements.select(
        "dataset", "file_name", F.col("record_no").cast("int").alias("record_no"),
        F.try_element_at(F.map_keys("element"), F.lit(1)).alias("header"),
        F.try_element_at(F.map_values("element"), F.lit(1)).alias("record"),
    )

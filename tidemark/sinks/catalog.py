"""Publishing targets: staging tables in the session catalog and document collections.

* A staging table is replaced whole, so a smaller second load leaves only its own rows. Its rows lie in a
  folder of their own run; replacing the table only changes what its name stands for, and queries that still
  read the old rows go on. Pass a JDBC URL to publish to a database instead; Spark then batches inserts per
  partition.
* A document collection is one JSON object per row with every column present, nulls included.
  Offline it is a folder of JSON lines; with a document-store connector on the classpath, pass its
  format name and options.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.runs import new_run


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


#: The catalog can't swap tables in one step, so jobs of this process take turns.
_SWAP = threading.Lock()


def replace_table(df: DataFrame, table: str, jdbc_url: str | None = None,
                  jdbc_properties: dict[str, str] | None = None,
                  bucket_by: tuple[int, str] | None = None) -> DataFrame:
    """Make ``table`` hold the rows of ``df`` (no positional index column) and return what was written.

    Catalog tables are external tables below ``<output>/tables/<table>``. ``bucket_by=(n, column)`` writes ``n``
    buckets on ``column`` (sorted within buckets), so later aggregations and joins on that column read
    the table without a shuffle.
    """
    if jdbc_url:
        df.write.jdbc(jdbc_url, table, mode="overwrite", properties=jdbc_properties or {})
        return df
    spark, name = df.sparkSession, quote_identifier(table)
    path = new_run(spark, "tables", table.lower())
    if bucket_by:
        n, column = bucket_by
        with _SWAP:
            df.write.mode("overwrite").option("path", path).bucketBy(n, column).sortBy(column).saveAsTable(name)
            return spark.table(name)
    df.write.parquet(path)
    with _SWAP:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return spark.catalog.createTable(name, path, "parquet")


def documents_of(df: DataFrame, key: str | None = None) -> DataFrame:
    """One self-describing JSON document per row: every column, in order, nulls as ``null``."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                    {"ignoreNullFields": "false",
                     "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                     "dateFormat": "yyyy-MM-dd"})
    cols = ([F.col(key)] if key else []) + [doc.alias("document")]
    return df.select(*cols)


def replace_collection(df: DataFrame, path: str, fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Empty the collection, then insert one document per row (an empty frame still empties it)."""
    docs = documents_of(df).select(F.col("document").alias("value"))
    if fmt == "text":
        docs.write.mode("overwrite").text(path)
    else:
        df.write.format(fmt).mode("overwrite").options(**(options or {})).save(path)

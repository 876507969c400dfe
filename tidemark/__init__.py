"""tidemark: Spark jobs that land, clean and analyse retail sales data.

The package is organised the way a Spark job is read, from the outside in:

* ``sources``   readers for landed files, packed dimension records and Parquet tables
* ``sinks``     writers for staging tables, document collections and CSV/JSON exports
* ``functions`` column expressions (header names, null tokens, strict casts, text tidying)
* ``operators`` reusable DataFrame -> DataFrame building blocks (latest version per key,
                month spines, trend forecasts, transposition repair, connected components, ...)
* ``plans``     the published jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` Structured Streaming versions of the upserts, windows and incremental ingest
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""Landing-zone ingest: discover, parse, normalise and publish landed CSV and JSON files.

A run treats every landed file as its own dataset. Parsing is one distributed job over the
``(file_name, content)`` frame (:mod:`tidemark.sources.delimited`, :mod:`tidemark.sources.json_text`);
only per-file metadata (names, headers, counts) is collected to the driver, which then publishes
each dataset: CSV datasets replace ``staging_<dataset>`` and are exported as CSV under ``cleaned/``;
JSON datasets replace the document collection ``<dataset>`` and are exported as JSON records under
``json/``. Publishing jobs run concurrently from a small thread pool, and a failed write is reported
(``publishing_log``) without stopping the dataset's other output or the other datasets.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import settings
from tidemark.functions.names import normalize_name_array
from tidemark.functions.nulls import null_tokens_to_null
from tidemark.sinks.catalog import replace_table
from tidemark.sinks.files import read_csv, write_csv
from tidemark.sinks.runs import complete, new_run
from tidemark.sources.delimited import HEADER_RECORD, parse_csv_files
from tidemark.sources.json_text import json_documents, json_records, parse_json_files
from tidemark.sources.landing import CSV, JSON, discovered_files, read_landing_directory, with_naming
from tidemark.sources.tables import Tables

log = logging.getLogger(__name__)

PUBLISH_THREADS = 8
# A landed file is parsed in one task; its records are kept in files of this size, which later tasks share.
RECORDS_PER_FILE = 1_000_000


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).landing_files


# ---------------------------------------------------------------------------------------------
# Discovery and naming
# ---------------------------------------------------------------------------------------------

def file_discovery_of(landing: DataFrame) -> DataFrame:
    return discovered_files(landing).select("file_name", "format", "bytes")


def file_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a landing run processes: top-level ``.csv`` and ``.json`` names, with size in bytes."""
    return file_discovery_of(landing_files(spark, tables_dir))


def dataset_naming_of(landing: DataFrame) -> DataFrame:
    return with_naming(discovered_files(landing)).select("file_name", "clean_file_name", "dataset", "target")


def dataset_naming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned file name, dataset name and publishing target of each discovered file."""
    return dataset_naming_of(landing_files(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------------------------

def parsed_csv(landing: DataFrame) -> DataFrame:
    """Parsed records of every discovered CSV file (see :func:`parse_csv_files`)."""
    files = discovered_files(landing).where(F.col("format") == CSV)
    return parse_csv_files(files)


def parsed_json(landing: DataFrame) -> DataFrame:
    files = discovered_files(landing).where(F.col("format") == JSON)
    return parse_json_files(files.select("file_name", "content"))


def csv_data_records(parsed: DataFrame) -> DataFrame:
    """Data records of files that parse, with the file's normalised header as ``names``."""
    return parsed.where(F.col("error").isNull() & (F.col("record_no") > HEADER_RECORD)).select(
        "file_name", "record_no", normalize_name_array(F.col("header")).alias("names"), "fields"
    )


def csv_scan_of(landing: DataFrame) -> DataFrame:
    records = csv_data_records(parsed_csv(landing))
    exploded = records.select("file_name", "record_no", "fields",
                              F.posexplode("names").alias("_pos", "column_name"))
    return exploded.select(
        "file_name", "record_no", (F.col("_pos") + 1).cast("int").alias("field_no"), "column_name",
        F.try_element_at(F.col("fields"), (F.col("_pos") + 1).cast("int")).alias("value"),
    )


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every parsable CSV file, as text, with its normalised column name."""
    return csv_scan_of(landing_files(spark, tables_dir))


def normalize_nulls_of(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn("value", null_tokens_to_null(F.col("value")))


def normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV fields with the standard missing-value tokens turned into nulls."""
    return normalize_nulls_of(csv_scan(spark, tables_dir))


def json_scan_of(landing: DataFrame) -> DataFrame:
    records = json_records(parsed_json(landing))
    cells = records.select("file_name", "record_no",
                           F.explode(F.arrays_zip(F.col("names").alias("n"), F.col("values").alias("v")))
                           .alias("_cell"))
    return cells.select("file_name", "record_no", F.col("_cell.n").alias("column_name"),
                        F.col("_cell.v").alias("value"))


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every loadable JSON file, one row per record and normalised column."""
    return json_scan_of(landing_files(spark, tables_dir))


def normalize_columns_of(landing: DataFrame) -> DataFrame:
    csv_headers = parsed_csv(landing).where(F.col("record_no") == HEADER_RECORD).select(
        "file_name", F.col("fields").alias("original"))
    json_headers = parsed_json(landing).where(F.col("error").isNull()).select(
        "file_name", F.col("columns").alias("original"))
    headers = csv_headers.unionByName(json_headers).withColumn("normalized", normalize_name_array(F.col("original")))
    zipped = headers.select("file_name", F.posexplode(F.arrays_zip(F.col("original").alias("o"),
                                                                   F.col("normalized").alias("n"))))
    return zipped.select("file_name", (F.col("pos") + 1).cast("int").alias("position"),
                         F.col("col.o").alias("original"), F.col("col.n").alias("normalized"))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and safe column names of every landed header, by position."""
    return normalize_columns_of(landing_files(spark, tables_dir))


def file_status_of(landing: DataFrame, csv_parsed: DataFrame | None = None,
                   json_parsed: DataFrame | None = None) -> DataFrame:
    """``(file_name, error, rows)`` per discovered file; ``error`` is null for files that load.

    Pass already parsed frames to reuse one parse for statuses, publishing and the manifest.
    """
    csv_parsed = parsed_csv(landing) if csv_parsed is None else csv_parsed
    json_parsed = parsed_json(landing) if json_parsed is None else json_parsed
    csv_stats = csv_parsed.groupBy("file_name").agg(
        F.max("error").alias("error"),
        F.count_if(F.col("record_no") > HEADER_RECORD).alias("rows"),
    )
    json_stats = json_parsed.select("file_name", "error", F.size("records").cast("bigint").alias("rows"))
    return csv_stats.unionByName(json_stats)


def skip_bad_files_of(landing: DataFrame) -> DataFrame:
    return file_status_of(landing).where(F.col("error").isNotNull()).select(
        "file_name", F.col("error").alias("reason"))


def skip_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that cannot be parsed, with the reason, so a run carries on past them."""
    return skip_bad_files_of(landing_files(spark, tables_dir))


def manifest_of(landing: DataFrame, csv_parsed: DataFrame | None = None,
                json_parsed: DataFrame | None = None) -> DataFrame:
    named = with_naming(discovered_files(landing)).select("file_name", "dataset", "format")
    status = file_status_of(landing, csv_parsed, json_parsed)
    joined = named.join(status, "file_name", "left")
    loaded = F.col("error").isNull()
    return joined.select(
        "file_name", "dataset", "format",
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        F.when(loaded, F.col("rows")).cast("bigint").alias("rows"),
    )


# ---------------------------------------------------------------------------------------------
# Column types
# ---------------------------------------------------------------------------------------------

_WHOLE = r"^ *[+-]?[0-9]+ *\z"
_NUMBER = r"^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *\z"


def column_types_of(parsed: DataFrame) -> DataFrame:
    """``file_name``, ``position``, ``column_name`` and ``type`` of every column of the CSV files that load.

    The type is the first of bigint, double and boolean that fits every value, else string. One
    aggregate over all cells, combined before the shuffle, types all files at once.
    """
    # The header record takes part without a value, so that columns without data records are typed too.
    cells = parsed.where(F.col("error").isNull() & (F.col("record_no") >= HEADER_RECORD)).select(
        "file_name", (F.col("record_no") > HEADER_RECORD).alias("is_data"), "fields",
        F.posexplode(normalize_name_array(F.col("header"))).alias("at", "column_name"),
    ).select("file_name", "is_data", (F.col("at") + 1).cast("int").alias("position"), "column_name",
             F.when(F.col("is_data"), null_tokens_to_null(F.try_element_at("fields", (F.col("at") + 1).cast("int")))).alias("value"))
    value, whole = F.col("value"), F.col("value").rlike(_WHOLE)
    fits = F.trim(value).try_cast("bigint").isNotNull()
    counted = cells.groupBy("file_name", "position", "column_name").agg(
        F.count_if("is_data").alias("records"), F.count("value").alias("filled"),
        F.count_if(whole & fits).alias("whole"), F.count_if(whole & ~fits).alias("too_long"),
        F.count_if(value.rlike(_NUMBER)).alias("numbers"), F.count_if(F.lower(value).isin("true", "false")).alias("truths"))
    filled = F.col("filled")
    kind = (F.when(F.col("records") == 0, "string").when(filled == 0, "double")
            .when(F.col("whole") == filled, "bigint").when((F.col("numbers") == filled) & (F.col("too_long") == 0), "double")
            .when(F.col("truths") == filled, "boolean").otherwise("string"))
    return counted.select("file_name", "position", "column_name", kind.alias("type"))


# ---------------------------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------------------------

@dataclass
class PublishResult:
    """What became of one landed file: its table or collection, and its exported file."""

    file_name: str
    format: str
    target: str
    clean_file_name: str
    rows: int
    columns: list[str]
    table_error: str | None = None
    file_error: str | None = None


def _attempt(write: Callable[[], object], output: str) -> str | None:
    """Run one write; a failure is logged and returned, so that the other outputs still get written."""
    try:
        write()
    except Exception as exc:
        log.warning("%s not written: %s", output, exc)
        return (str(exc).splitlines() or [""])[0] or type(exc).__name__
    return None


def _by_file(spark: SparkSession, records: DataFrame) -> DataFrame:
    """The records written once, one folder per landed file, so that publishing a file reads only its own."""
    path = settings.checkpoint_path(spark, "landing", uuid.uuid4().hex)
    records.write.option("maxRecordsPerFile", str(RECORDS_PER_FILE)).partitionBy("file_name").parquet(path)
    fields = [field for field in records.schema if field.name != "file_name"] + [records.schema["file_name"]]
    return spark.read.schema(StructType(fields)).parquet(path)


def _publish_all(files: list, publish: Callable[[Row], PublishResult]) -> list[PublishResult]:
    """Publish datasets side by side; files that share a dataset name go in landing order, so the latest stays."""
    datasets = defaultdict(list)
    for file in sorted(files, key=lambda f: (f["landed_at"] is None, f["landed_at"], f["file_name"])):
        datasets[file["dataset"].lower()].append(file)
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        return [result for results in pool.map(lambda group: [publish(file) for file in group], datasets.values()) for result in results]


def publish_csv_datasets(spark: SparkSession, landing: DataFrame, out_root: str,
                         jdbc_url: str | None = None, parsed: DataFrame | None = None,
                         jdbc_properties: dict[str, str] | None = None) -> list[PublishResult]:
    """Replace the typed table ``staging_<dataset>`` and export ``cleaned/<clean_file_name>`` for loaded CSV files.

    ``parsed`` is the output of :func:`parsed_csv`; when omitted the files are parsed (once) here. The
    exported file keeps every value as it was landed.
    """
    settings.checkpoint_root(spark)
    parsed = parsed_csv(landing).checkpoint() if parsed is None else parsed
    records = _by_file(spark, csv_data_records(parsed).select("file_name", "fields"))
    rows = parsed.groupBy("file_name").agg(F.count_if(F.col("record_no") > HEADER_RECORD).alias("rows"))
    columns = column_types_of(parsed).groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "type"))).alias("columns"))
    files = (with_naming(discovered_files(landing)).join(rows, "file_name").join(columns, "file_name")
             .select("file_name", "landed_at", "dataset", "clean_file_name", "target", "rows", "columns").collect())

    def publish(f: Row) -> PublishResult:
        own = records.where(F.col("file_name") == f["file_name"])
        texts = [null_tokens_to_null(F.try_element_at("fields", F.lit(c["position"]))) for c in f["columns"]]
        names = [c["column_name"] for c in f["columns"]]
        typed = [text if c["type"] == "string" else F.trim(text).try_cast(c["type"]) for text, c in zip(texts, f["columns"])]
        table = own.select(*[value.alias(name) for value, name in zip(typed, names)])
        export = own.select(*[text.alias(name) for text, name in zip(texts, names)])
        return PublishResult(
            f["file_name"], CSV, f["target"], f["clean_file_name"], int(f["rows"]), names,
            _attempt(lambda: replace_table(table, f["target"], jdbc_url, jdbc_properties), f["target"]),
            _attempt(lambda: write_csv(export, f"{out_root}/cleaned/{f['clean_file_name']}"), f["clean_file_name"]))

    return _publish_all(files, publish)


def publish_json_datasets(spark: SparkSession, landing: DataFrame, out_root: str,
                          parsed: DataFrame | None = None) -> list[PublishResult]:
    """Replace the collection ``<dataset>`` and export ``json/<clean_file_name>`` for loaded JSON files.

    Both hold one JSON object per record, with numbers, booleans and nested values as they were landed.
    """
    settings.checkpoint_root(spark)
    parsed = parsed_json(landing).checkpoint() if parsed is None else parsed
    documents = _by_file(spark, json_documents(parsed))
    loaded = parsed.where(F.col("error").isNull()).select("file_name", "names", F.size("records").alias("rows"))
    files = (with_naming(discovered_files(landing)).join(loaded, "file_name")
             .select("file_name", "landed_at", "dataset", "clean_file_name", "target", "rows", "names").collect())

    def publish(f: Row) -> PublishResult:
        own = documents.where(F.col("file_name") == f["file_name"]).select("document")
        write = lambda folder, name: _attempt(lambda: own.write.mode("overwrite").text(f"{out_root}/{folder}/{name}"), name)
        return PublishResult(f["file_name"], JSON, f["target"], f["clean_file_name"], int(f["rows"]), list(f["names"]),
                             write("collections", f["target"]), write("json", f["clean_file_name"]))

    return _publish_all(files, publish)


def ingest_landing(spark: SparkSession, landing: DataFrame, out_root: str | None = None,
                   jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Full refresh of a landing zone; returns the manifest (one row per discovered file).

    With ``jdbc_url`` the staging tables go to that database; ``jdbc_properties`` name its driver, user and so on.
    """
    out_root = out_root or settings.output_path(spark, "landing")
    # One parse per run: publishing and the manifest read the same checkpointed copy, which also
    # keeps the Python CSV pass from being repeated after an executor loss.
    settings.checkpoint_root(spark)
    csv_parsed = parsed_csv(landing).checkpoint()
    json_parsed = parsed_json(landing).checkpoint()
    publish_csv_datasets(spark, landing, out_root, jdbc_url, parsed=csv_parsed, jdbc_properties=jdbc_properties)
    publish_json_datasets(spark, landing, out_root, parsed=json_parsed)
    return manifest_of(landing, csv_parsed, json_parsed)


def ingest_landing_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the landing zone: publish every dataset and report a manifest."""
    return ingest_landing(spark, landing_files(spark, tables_dir))


def ingest_folder(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                  jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Full refresh from the CSV and JSON files that lie in a real folder."""
    settings.checkpoint_root(spark)
    # The folder may change during the run; all steps work on the files as they were read first.
    return ingest_landing(spark, read_landing_directory(spark, folder).checkpoint(), None, jdbc_url, jdbc_properties)


def _held(results: list[PublishResult]) -> list[PublishResult]:
    """The result that each table or collection now holds: the last one written to it."""
    return list({result.target.lower(): result for result in results if result.table_error is None}.values())


def staging_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each CSV dataset's staging table and report what each table now holds."""
    results = publish_csv_datasets(spark, landing_files(spark, tables_dir), settings.output_path(spark, "landing"))
    return spark.createDataFrame([(r.target, r.rows, r.columns) for r in _held(results)],
                                 "table_name STRING, rows BIGINT, columns ARRAY<STRING>")


def typed_staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each CSV dataset's staging table and report the column types found in each file."""
    landing = landing_files(spark, tables_dir)
    settings.checkpoint_root(spark)
    parsed = parsed_csv(landing).checkpoint()
    publish_csv_datasets(spark, landing, settings.output_path(spark, "landing"), parsed=parsed)
    return column_types_of(parsed)


def document_collection_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each JSON dataset's document collection and report its document count."""
    results = publish_json_datasets(spark, landing_files(spark, tables_dir), settings.output_path(spark, "landing"))
    return spark.createDataFrame([(r.target, r.rows) for r in _held(results)], "collection STRING, documents BIGINT")


def publishing_log_of(spark: SparkSession, landing: DataFrame, out_root: str) -> DataFrame:
    results = publish_csv_datasets(spark, landing, out_root) + publish_json_datasets(spark, landing, out_root)
    rows = []
    for r in results:
        table, file = ("table", "csv_file") if r.format == CSV else ("collection", "json_file")
        for output, target, error in ((table, r.target, r.table_error), (file, r.clean_file_name, r.file_error)):
            rows.append((r.file_name, output, target, "failed" if error else "written", None if error else r.rows, error))
    return spark.createDataFrame(rows, "file_name STRING, output STRING, target STRING, status STRING, rows BIGINT, error STRING")


def publishing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every landed dataset and report for each output whether it was written or why it failed."""
    return publishing_log_of(spark, landing_files(spark, tables_dir), settings.output_path(spark, "landing"))


# ---------------------------------------------------------------------------------------------
# Reseller exports: one typed staging table over all files
# ---------------------------------------------------------------------------------------------

RESELLER_FILES = r"^Reseller_Sales_dirty_[^/]*\.csv$"
RESELLER_FIELDS = [
    "sales_order_number", "order_date", "customer_key", "product_key", "order_qty", "unit_price",
    "discount_pct", "ship_city", "sales_territory_key", "comment",
]
RESELLER_COLUMNS = ["file_name", "record_no"] + RESELLER_FIELDS
_INT_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def reseller_records(landing: DataFrame) -> DataFrame:
    """Records of the reseller exports, fields by position, missing-value tokens as nulls."""
    exports = landing.where(F.col("file_name").rlike(RESELLER_FILES))
    records = parsed_csv(exports).where(F.col("error").isNull() & (F.col("record_no") > HEADER_RECORD))
    return records.select(
        "file_name", "record_no",
        *[null_tokens_to_null(F.try_element_at(F.col("fields"), F.lit(i + 1))).alias(n)
          for i, n in enumerate(RESELLER_FIELDS)],
    )


def _typed(text: str, kind: str) -> tuple[F.Column, F.Column]:
    """(typed value, ok) for a text column: ok is false when a non-null value does not fit."""
    c = F.col(text)
    if kind in ("bigint", "int"):
        value = F.when(c.rlike(_INT_TEXT), F.expr(f"try_cast(`{text}` AS {kind})"))
    elif kind == "double":
        value = F.when(c.rlike(_DECIMAL_TEXT), F.expr(f"try_cast(`{text}` AS double)"))
    elif kind == "date":
        value = F.when(c.rlike(_DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    else:
        return c, F.lit(True)
    return value, c.isNull() | value.isNotNull()


RESELLER_TYPES = {
    "order_date": "date", "customer_key": "bigint", "product_key": "bigint", "order_qty": "int",
    "unit_price": "double", "discount_pct": "double", "sales_territory_key": "bigint",
}


def type_reseller_records(raw: DataFrame) -> DataFrame:
    """Typed reseller columns plus ``reject_reason`` (null for accepted records)."""
    typed, checks = {}, []
    for name in RESELLER_FIELDS:
        value, ok = _typed(name, RESELLER_TYPES.get(name, "string"))
        typed[name] = value
        if name in RESELLER_TYPES:
            checks.append((name, ok))
    reason = F.when(F.col("sales_order_number").isNull(), F.lit("missing sales_order_number"))
    for name, ok in checks:
        reason = reason.when(~ok, F.lit(f"bad {name}"))
    return raw.select("file_name", "record_no", *[typed[n].alias(n) for n in RESELLER_FIELDS],
                      reason.alias("reject_reason"),
                      *[F.col(n).alias(f"raw_{n}") for n in RESELLER_FIELDS])


def reseller_sales_staging_of(spark: SparkSession, landing: DataFrame,
                              table: str = "staging_reseller_sales",
                              quarantine: str = "quarantine_reseller_sales") -> DataFrame:
    checked = type_reseller_records(reseller_records(landing)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = checked.where(F.col("reject_reason").isNull()).select(*RESELLER_COLUMNS)
        rejected = checked.where(F.col("reject_reason").isNotNull()).select(
            "file_name", "record_no", *[F.col(f"raw_{n}").alias(n) for n in RESELLER_FIELDS], "reject_reason")
        staged = replace_table(accepted, table)
        replace_table(rejected, quarantine)
    finally:
        checked.unpersist()
    return staged


def reseller_sales_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reseller CSV exports in one typed staging table; untypable records quarantined."""
    return reseller_sales_staging_of(spark, landing_files(spark, tables_dir))


def reseller_export_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units and net value of the reseller exports per sales territory."""
    staged = reseller_sales_staging(spark, tables_dir).where(
        F.col("order_date").isNotNull() & F.col("order_qty").isNotNull() & F.col("unit_price").isNotNull())
    discount = F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100
    return staged.groupBy(F.trunc("order_date", "month").alias("Month"), "sales_territory_key").agg(
        F.sum("order_qty").cast("bigint").alias("units"),
        F.sum(F.col("order_qty") * F.col("unit_price") * (1 - discount)).alias("net_value"),
        F.count(F.lit(1)).alias("records"),
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reseller exports whose normalised header differs from the most common one.

    The header is the first line; files that start with an empty line have none and take no part.
    """
    exports = landing_files(spark, tables_dir).where(
        F.col("file_name").rlike(RESELLER_FILES) & ~F.col("content").rlike(r"\A\x{FEFF}?([\r\n]|\z)"))
    headers = parsed_csv(exports).where(F.col("record_no") == HEADER_RECORD).select(
        "file_name", normalize_name_array(F.col("fields")).alias("header"))
    counts = headers.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    # One distinct header per layout variant: a handful of rows, so the pick happens on the driver.
    best = counts.orderBy(F.desc("files"), F.array_join("header", ",")).first()
    if best is None:
        return headers.select("file_name", "header", F.col("header").alias("expected")).limit(0)
    expected = F.array(*[F.lit(name) for name in best["header"]])
    return headers.where(F.col("header") != expected).select("file_name", "header", expected.alias("expected"))


RESELLER_SCHEMA = ("file_name STRING, record_no INT, sales_order_number STRING, order_date DATE, "
                   "customer_key BIGINT, product_key BIGINT, order_qty INT, unit_price DOUBLE, "
                   "discount_pct DOUBLE, ship_city STRING, sales_territory_key BIGINT, comment STRING")


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the reseller staging table as CSV and read it back unchanged."""
    path = new_run(spark, "exports", "reseller_sales_csv")
    write_csv(reseller_sales_staging(spark, tables_dir), path)
    complete(spark, path)
    return read_csv(spark, path, RESELLER_SCHEMA)



# ---------------------------------------------------------------------------------------------
# The same jobs stated in SQL (DuckDB dialect), compared with the Spark jobs by the tests
# ---------------------------------------------------------------------------------------------

FILE_DISCOVERY_SQL = """
SELECT file_name, CASE WHEN suffix(file_name, '.csv') THEN 'csv' ELSE 'json' END AS format,
       CAST(octet_length(encode(content)) AS BIGINT) AS bytes
FROM landing_files
WHERE NOT contains(file_name, '/') AND (suffix(file_name, '.csv') OR suffix(file_name, '.json'))
"""

DATASET_NAMING_SQL = """
WITH f AS (SELECT file_name, replace(file_name, '_dirty', '_cleaned') AS clean_file_name FROM landing_files
           WHERE NOT contains(file_name, '/') AND (suffix(file_name, '.csv') OR suffix(file_name, '.json')))
SELECT file_name, clean_file_name, split_part(clean_file_name, '.', 1) AS dataset,
       CASE WHEN suffix(file_name, '.csv') THEN 'staging_' || split_part(clean_file_name, '.', 1)
            ELSE split_part(clean_file_name, '.', 1) END AS target
FROM f
"""

import datetime as dt
import glob
import json
import os

import pytest
from oracle import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.plans import exports, ingest, orders

# Made-up landed files covering the shapes a landing zone receives.
FILES = {
    "A_dirty.csv": 'Order Date,Unit Price ($),Unit  Price ($),Note\n2024-01-01,1.5,2,"said ""hi"", ok"\n'
                   '2024-01-02,NA,, spaced \n"2024-01-03","x","y","two\nlines"\nshort,row\n',
    "plain.csv": "a,a,A B,a_b,%,é\n1,2,3,4,5,6\n",
    "Header_dirty.csv": "Store Key,Store Name\n",
    "Empty.csv": "",
    "Broken.csv": 'a,b\n1,"open\n',
    "Long.csv": "a,b\n1,2,3\n",
    "_hidden.csv": "k\n1\n",
    "archive/Old.csv": "a\n1\n",
    "notes.txt": "hello",
    "Recs_dirty.json": '[{"Key A": 1, "B": {"x": [1, 2]}}, {"B": null, "C": "NA"}, {"Key A": 2.5, "D": true}]',
    "Cols.json": '{"Code": ["USD", "EUR"], "Rate": [1.0, null]}',
    "Empty.json": "[]",
    "Truncated.json": '[{"a": 1}, {"a"',
    "Scalar.json": '"NA"',
    "Packed_dirty.json": '[{"K\\tName": null}, {"K\\tName": "1\\tAb\\u00e9"}]',
    "Numbers.json": '[{"p": 1.50, "q": 1e3, "r": {"s": [2.50, false]}}]',
}


@pytest.fixture(scope="module")
def landing(spark):
    rows = [(name, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), text) for i, (name, text) in enumerate(FILES.items())]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, content string")


def test_discovery_and_naming(spark, landing):
    found = {r.file_name: (r.format, r.bytes) for r in ingest.file_discovery_of(landing).collect()}
    assert "notes.txt" not in found and "archive/Old.csv" not in found and "_hidden.csv" in found
    assert found["Empty.csv"] == ("csv", 0)
    assert found["A_dirty.csv"][1] == len(FILES["A_dirty.csv"].encode())
    named = {r.file_name: r for r in ingest.dataset_naming_of(landing).collect()}
    assert named["A_dirty.csv"].clean_file_name == "A_cleaned.csv"
    assert named["A_dirty.csv"].target == "staging_A_cleaned"
    assert named["Recs_dirty.json"].target == "Recs_cleaned"


@pytest.mark.parametrize("job,sql", [(ingest.file_discovery, ingest.FILE_DISCOVERY_SQL),
                                     (ingest.dataset_naming, ingest.DATASET_NAMING_SQL)])
def test_naming_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duckdb_frame(tables_dir, sql), ["file_name"])


def test_csv_scan_fields(spark, landing):
    rows = {(r.file_name, r.record_no, r.field_no): (r.column_name, r.value)
            for r in ingest.csv_scan_of(landing).collect()}
    assert rows[("A_dirty.csv", 1, 2)] == ("unit_price_", "1.5")
    assert rows[("A_dirty.csv", 1, 3)] == ("unit__price_", "2")
    assert rows[("A_dirty.csv", 1, 4)] == ("note", 'said "hi", ok')
    assert rows[("A_dirty.csv", 2, 3)] == ("unit__price_", "")
    assert rows[("A_dirty.csv", 2, 4)] == ("note", " spaced ")
    assert rows[("A_dirty.csv", 3, 4)] == ("note", "two\nlines")
    assert rows[("A_dirty.csv", 4, 3)] == ("unit__price_", None)
    assert rows[("plain.csv", 1, 2)] == ("a_2", "2")
    files = {k[0] for k in rows}
    assert files == {"A_dirty.csv", "plain.csv", "_hidden.csv"}
    nulls = {(r.record_no, r.field_no): r.value for r in ingest.normalize_nulls_of(ingest.csv_scan_of(landing))
             .where(F.col("file_name") == "A_dirty.csv").collect()}
    assert nulls[(2, 2)] is None and nulls[(2, 3)] is None and nulls[(2, 4)] == " spaced "


def test_json_scan_values(spark, landing):
    rows = {(r.file_name, r.record_no, r.column_name): r.value for r in ingest.json_scan_of(landing).collect()}
    assert rows[("Recs_dirty.json", 0, "key_a")] == "1"
    assert json.loads(rows[("Recs_dirty.json", 0, "b")]) == {"x": [1, 2]}
    assert rows[("Recs_dirty.json", 1, "c")] == "NA"
    assert rows[("Recs_dirty.json", 1, "key_a")] is None
    assert rows[("Recs_dirty.json", 2, "d")] == "true"
    assert rows[("Cols.json", 1, "rate")] is None and rows[("Cols.json", 1, "code")] == "EUR"
    assert rows[("Packed_dirty.json", 1, "kname")] == "1\tAbé"
    assert rows[("Numbers.json", 0, "p")] == "1.50" and rows[("Numbers.json", 0, "q")] == "1e3"
    assert rows[("Numbers.json", 0, "r")] == '{"s":[2.50,false]}'
    cols = [(r.position, r.original, r.normalized) for r in ingest.normalize_columns_of(landing)
            .where(F.col("file_name") == "Recs_dirty.json").orderBy("position").collect()]
    assert cols == [(1, "Key A", "key_a"), (2, "B", "b"), (3, "C", "c"), (4, "D", "d")]


def test_manifest_and_skips(spark, landing):
    manifest = {r.file_name: (r.dataset, r.format, r.status, r.rows) for r in ingest.manifest_of(landing).collect()}
    assert manifest["A_dirty.csv"] == ("A_cleaned", "csv", "loaded", 4)
    assert manifest["Header_dirty.csv"][2:] == ("loaded", 0)
    for bad in ["Empty.csv", "Broken.csv", "Long.csv", "Empty.json", "Truncated.json", "Scalar.json"]:
        assert manifest[bad][2:] == ("skipped", None), bad
    assert manifest["Recs_dirty.json"][2:] == ("loaded", 3)
    assert manifest["Cols.json"][2:] == ("loaded", 2)
    skipped = {r.file_name for r in ingest.skip_bad_files_of(landing).collect()}
    assert skipped == {"Empty.csv", "Broken.csv", "Long.csv", "Empty.json", "Truncated.json", "Scalar.json"}


def test_full_refresh_publishes_and_reruns_alike(spark, landing):
    first = sorted(ingest.ingest_landing(spark, landing).collect())
    second = sorted(ingest.ingest_landing(spark, landing).collect())
    assert first == second
    staged = spark.table("staging_A_cleaned")
    assert staged.columns == ["order_date", "unit_price_", "unit__price_", "note"]
    assert staged.count() == 4
    assert staged.where(F.col("unit_price_").isNull()).count() == 1
    assert staged.where(F.col("unit__price_").isNull()).count() == 2
    out = settings.output_path(spark, "landing")
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(f"{out}/cleaned/A_cleaned.csv")
    assert back.count() == 4
    docs = [json.loads(line) for p in glob.glob(f"{out.replace('file:', '')}/collections/Recs_cleaned/part-*")
            for line in open(p, encoding="utf-8")]
    assert len(docs) == 3 and all(set(d) == {"key_a", "b", "c", "d"} for d in docs)


def test_real_landing_manifest(spark, tables_dir):
    manifest = {r.file_name: r for r in ingest.manifest_of(ingest.landing_files(spark, tables_dir)).collect()}
    assert manifest["Returns_dirty.json"].status == "skipped"
    assert manifest["Empty_List.json"].status == "skipped"
    assert manifest["Empty_dirty.csv"].status == "skipped"
    assert manifest["Header_Only_dirty.csv"].rows == 0
    assert manifest["Currency_Rates.json"].rows == 4
    assert "archive/Old_Sales_dirty.csv" not in manifest and "notes.txt" not in manifest


def test_reseller_staging_accounts_for_every_record(spark, tables_dir):
    staged = ingest.reseller_sales_staging(spark, tables_dir)
    rejected = spark.table("quarantine_reseller_sales")
    raw = ingest.reseller_records(ingest.landing_files(spark, tables_dir))
    assert staged.count() + rejected.count() == raw.count()
    assert staged.columns == ingest.RESELLER_COLUMNS
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0


def test_csv_roundtrip_is_exact(spark, tables_dir):
    back = ingest.csv_export_roundtrip(spark, tables_dir)
    spark.catalog.refreshTable("staging_reseller_sales")
    original = spark.table("staging_reseller_sales")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_json_roundtrip_is_exact(spark, tables_dir):
    original = orders.customer_current_state(spark, tables_dir)
    back = exports.json_export_roundtrip(spark, tables_dir)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_documents_restore_rows(spark, tables_dir):
    docs = exports.rows_to_documents(spark, tables_dir)
    parsed = docs.select("customerkey", F.from_json("document", exports.CUSTOMER_SCHEMA,
                                                    {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("d"))
    restored = parsed.select("d.*")
    original = orders.customer_current_state(spark, tables_dir)
    assert restored.exceptAll(original).count() == 0 and original.exceptAll(restored).count() == 0
    sample = json.loads(docs.first().document)
    assert list(sample) == orders.CUSTOMER_COLUMNS


def test_schema_drift_flags_odd_headers(spark, tmp_path):
    texts = ["A,B\n1,2\n", "a,b\n", "b,a\n1,2\n", "\nx,y\n1,2\n", "\ufeff\r\nx,y\n", "", "\ufeffa,b,c\n"]
    landed = _landed(spark, [(f"Reseller_Sales_dirty_{k:03}_0001.csv", text) for k, text in enumerate(texts)])
    landed.write.parquet(str(tmp_path / "landing_files.parquet"))
    rows = {r.file_name[21:24]: (r.header, r.expected) for r in ingest.schema_drift_report(spark, str(tmp_path)).collect()}
    assert rows == {"002": (["b", "a"], ["a", "b"]), "006": (["a", "b", "c"], ["a", "b"])}


def test_json_roundtrip_matches_sql(spark, tables_dir):
    from oracle import assert_same_rows, duckdb_frame

    assert_same_rows(exports.json_export_roundtrip(spark, tables_dir),
                     duckdb_frame(tables_dir, exports.JSON_EXPORT_ROUNDTRIP_SQL), ["customerkey"])


def _landed(spark, files):
    return spark.createDataFrame(files, "file_name string, content string").selectExpr(
        "file_name", "timestamp_ntz'2024-01-01' AS landed_at", "content")


def test_columns_get_the_type_that_fits_every_value(spark, tmp_path):
    header = "a,b,c,d,e,f,g,h\n"
    rows = ["1, 2.5,TRUE,x,,9223372036854775808,1.5, true\n", "-7,1e3,false,NA,NA,1,99999999999999999999,false\n", "NA,-inf,,1,,2,3,true\n"]
    landing = _landed(spark, [("T_dirty.csv", header + "".join(rows)), ("H_dirty.csv", "only,header\n")])
    types = {(r.file_name, r.column_name): r.type for r in ingest.column_types_of(ingest.parsed_csv(landing)).collect()}
    assert [types["T_dirty.csv", name] for name in "abcdefgh"] == [
        "bigint", "double", "boolean", "string", "double", "string", "string", "string"]
    assert types["H_dirty.csv", "only"] == "string"
    results = ingest.publish_csv_datasets(spark, landing, str(tmp_path))
    assert all(r.table_error is None and r.file_error is None for r in results)
    table = spark.table("staging_T_cleaned")
    assert [kind for _, kind in table.dtypes] == ["bigint", "double", "boolean", "string", "double", "string", "string", "string"]
    assert {(r.a, r.b, r.c, r.h) for r in table.collect()} == {
        (1, 2.5, True, " true"), (-7, 1000.0, False, "false"), (None, float("-inf"), None, "true")}


def test_documents_keep_their_types(spark, tmp_path):
    content = '[{"A b": 1.50, "t": "1", "n": null, "o": {"k": [1, "é\\"", true]}, "i": Infinity, "x": NaN}, null]'
    results = ingest.publish_json_datasets(spark, _landed(spark, [("D_dirty.json", content)]), str(tmp_path))
    assert [(r.rows, r.table_error, r.file_error) for r in results] == [(2, None, None)]
    for folder in ("collections/D_cleaned", "json/D_cleaned.json"):
        lines = [line for path in glob.glob(f"{tmp_path}/{folder}/part-*") for line in open(path, encoding="utf-8")]
        assert [json.loads(line) for line in lines] == [
            {"a_b": 1.5, "t": "1", "n": None, "o": {"k": [1, 'é"', True]}, "i": "Infinity", "x": None}, dict.fromkeys(["a_b", "t", "n", "o", "i", "x"])]


def test_a_failed_output_stops_nothing_else(spark, tmp_path):
    (tmp_path / "cleaned").write_text("a file where the folder of exports should be")
    landing = _landed(spark, [("F_dirty.csv", "a\n1\n"), ("V.v1.csv", "a\n1\n"), ("V.v2.csv", "a\n1\n2\n"), ("G_dirty.json", '[{"a": 1}]')])
    log = {(r.file_name, r.output): (r.status, r.rows) for r in ingest.publishing_log_of(spark, landing, str(tmp_path)).collect()}
    assert log == {
        ("F_dirty.csv", "table"): ("written", 1), ("F_dirty.csv", "csv_file"): ("failed", None),
        ("V.v1.csv", "table"): ("written", 1), ("V.v1.csv", "csv_file"): ("failed", None),
        ("V.v2.csv", "table"): ("written", 2), ("V.v2.csv", "csv_file"): ("failed", None),
        ("G_dirty.json", "collection"): ("written", 1), ("G_dirty.json", "json_file"): ("written", 1)}

"""The command that ingests a real folder."""

from __future__ import annotations

from tidemark.__main__ import main
from tidemark.plans import ingest


def test_folder_of_files_is_ingested(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "Shops_dirty.csv").write_text("Shop Key,City\n1,Graz\n2,NA\n", encoding="utf-8")
    (landing / "tags.json").write_text('[{"Tag": "a"}, {"Tag": null}]', encoding="utf-8")
    (landing / "notes.txt").write_text("not data", encoding="utf-8")
    assert main(["ingest_folder", str(landing), "--save", str(tmp_path / "manifest")]) == 0
    manifest = {row.file_name: row for row in spark.read.parquet(str(tmp_path / "manifest")).collect()}
    assert manifest.keys() == {"Shops_dirty.csv", "tags.json"}
    assert sorted(map(tuple, spark.table("staging_Shops_cleaned").collect())) == [(1, "Graz"), (2, None)]


def test_database_options_reach_the_writer(spark, tmp_path, monkeypatch):
    (tmp_path / "Shops_dirty.csv").write_text("Shop Key\n1\n", encoding="utf-8")
    seen = []
    monkeypatch.setattr(ingest, "replace_table", lambda table, name, url=None, properties=None: seen.append((name, url, properties)))
    main(["ingest_folder", str(tmp_path), "--jdbc-url", "jdbc:made-up", "--jdbc-property", "user=loader"])
    assert seen == [("staging_Shops_cleaned", "jdbc:made-up", {"user": "loader"})]

"""Keyed tables in parts: what a merge rewrites, replays, growth and late versions."""

from __future__ import annotations

from tidemark.streaming.parts import PartTable, merge_newest

SCHEMA = "key long, version int, text string"


def merge(spark, table, rows, number=None):
    batch = spark.createDataFrame(rows, SCHEMA)
    return merge_newest(batch, table, table.next_version() if number is None else number, ["key"], "version", rows_per_part=20)


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    table = PartTable(spark, str(tmp_path))
    merge(spark, table, [(k, 1, f"a{k}") for k in range(100)])
    before = table.commit()["folders"]
    held = merge(spark, table, [(7, 2, "newer"), (8, 0, "older")])
    after = table.commit()["folders"]
    assert len(before) == 8 and sum(before[part] != after[part] for part in before) == 1
    expected = {(k, 1, f"a{k}") for k in range(100) if k != 7} | {(7, 2, "newer")}
    assert {tuple(row) for row in held.collect()} == expected and held.count() == 100
    version = table.versions()
    assert {tuple(row) for row in merge(spark, table, [(7, 2, "newer"), (7, 1, "a7")]).collect()} == expected
    assert table.versions() == version and len(table.superseded()) == 0


def test_replays_and_any_order_give_the_same_table(spark, tmp_path):
    batches = [[(k, (k * 7 + b) % 5, f"{k}-{(k * 7 + b) % 5}") for k in range(b, 60, b + 1)] for b in range(5)]
    forth, back = PartTable(spark, str(tmp_path / "forth")), PartTable(spark, str(tmp_path / "back"))
    for number, batch in enumerate(batches):
        merge(spark, forth, batch, number)
    merge(spark, forth, batches[4], 4)
    for number, batch in enumerate(reversed(batches)):
        merge(spark, back, batch, number)
    assert sorted(forth.read().collect()) == sorted(back.read().collect())
    best = {}
    for key, version, text in (row for batch in batches for row in batch):
        best[key] = max(best.get(key, (-1, "")), (version, text))
    assert sorted(map(tuple, forth.read().collect())) == sorted((key, *found) for key, found in best.items())


def test_table_takes_more_parts_as_it_grows(spark, tmp_path):
    table = PartTable(spark, str(tmp_path))
    assert table.read() is None
    merge(spark, table, [(1, 1, "a")])
    assert table.commit()["notes"] == {"parts": 1}
    merge(spark, table, [(k, 1, "b") for k in range(2, 90)])
    assert table.commit()["notes"] == {"parts": 8} and table.read().count() == 89
    assert merge(spark, PartTable(spark, str(tmp_path / "empty")), []).count() == 0


def test_parts_are_replaced_by_name(spark, tmp_path):
    table = PartTable(spark, str(tmp_path))
    days = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-03", 3)], "day string, n int")
    table.replace(days, days.day, [], 0)
    changed = spark.createDataFrame([("2024-01-02", 5)], "day string, n int")
    table.replace(changed, changed.day, ["2024-01-02", "2024-01-03"], 1)
    assert sorted(map(tuple, table.read().collect())) == [("2024-01-01", 1), ("2024-01-02", 5)]
    assert sorted(map(tuple, table.read(["2024-01-02"]).collect())) == [("2024-01-02", 5)]
    assert sorted(map(tuple, table.read(before=1).collect())) == sorted(map(tuple, days.collect()))

"""Passages of test items in documents, against a search of every window."""

from __future__ import annotations

import random
import re

from tidemark.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def by_search(text: str | None, items: list[tuple], window: int) -> tuple:
    said, hit, found = words(text), set(), set()
    for item, other in items:
        known = words(other)
        size = min(window, len(known))
        windows = {tuple(known[k:k + size]) for k in range(len(known) - size + 1)} if size else set()
        for k in range(len(said) - size + 1):
            if tuple(said[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return len(said), hit, sorted(found - {None})


def made_up(seed: int) -> tuple[list[str], list[tuple]]:
    """Few different words, so that runs overlap in every way."""
    draw = random.Random(seed)
    say = lambda n: "".join(draw.choice(["a", "B", "é", "7", "cc"]) + draw.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    return [say(draw.randint(0, 60)) for _ in range(25)], [(k // 2 if k < 8 else None, say(draw.randint(0, 9))) for k in range(9)]


def test_every_window_is_found():
    for seed in range(150):
        texts, items = made_up(seed)
        automaton = decontamination.Automaton([(item, list(decontamination.words_of(text.encode()))) for item, text in items], window=4)
        for text in texts:
            n_words, spans, found = automaton.scan(decontamination.words_of(text.encode()))
            assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
            assert (n_words, {k for span in spans for k in range(*span)}, sorted(found - {None})) == by_search(text, items, 4)


def test_documents_of_any_kind(spark, monkeypatch, odd_documents, odd_rows, no_documents):
    monkeypatch.setattr(decontamination, "PIECE_BYTES", 50)
    items = [(1, odd_rows[5][1]), (2, "THE shade, with its"), (12, "of the north runs"), (4, None), (5, " "), (None, "under water"), (2, "A line that many")]
    table = spark.createDataFrame([(*item, "mine") for item in items], "item_id long, text string, row string")
    found = decontamination.find_items(odd_documents, table)
    key = lambda row: (row[0] is None, row[0] or 0, row[1] or "", row[2])
    rows = sorted(found.collect(), key=lambda r: key((r.row.doc_id, r.row.text, r.n_words)))
    expected = sorted([(row[0], row[1], *by_search(row[1], items, 10)) for row in odd_rows], key=key)
    assert [(r.row.doc_id, r.row.text, r.n_words, {k for span in r.spans for k in range(*span)}, r["items"]) for r in rows] == expected
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 20)
    assert decontamination.find_items(no_documents, table).count() == 0
    assert decontamination.find_items(odd_documents, table.limit(0)).where("size(spans) > 0").count() == 0


def test_more_items_than_one_automaton_takes(spark):
    texts, items = made_up(3)
    documents = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    groups = list(decontamination.item_groups(table, group_bytes=30))
    assert len(groups) > 2 and sorted(text.decode() for group in groups for _, text in group) == sorted(text for _, text in items)
    at_once = sorted(decontamination.find_items(documents, table, window=4).collect(), key=lambda r: r.row.doc_id)
    original = decontamination.item_groups
    try:
        decontamination.item_groups = lambda known: original(known, group_bytes=30)
        in_turn = sorted(decontamination.find_items(documents, table, window=4).collect(), key=lambda r: r.row.doc_id)
    finally:
        decontamination.item_groups = original
    assert in_turn == at_once


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = "before it, " + "much else " * 12
    documents = spark.createDataFrame(
        [(1, f"{rest}«{item.upper()}».\nAfter it."), (2, item), (3, rest), (4, None)], "doc_id long, text string")
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.remove_items(documents, table)
    # The quotation marks count as letters, so the first and the last word of the item do not match here.
    assert {row.doc_id: row.text for row in kept.collect()} == {1: f"{rest}«{item.upper()}».\nAfter it.", 3: rest, 4: None}
    plain = decontamination.remove_items(documents.replace({f"{rest}«{item.upper()}».\nAfter it.": f"{rest}({item.upper()}).\nAfter it."}), table)
    assert {row.doc_id: row.text for row in plain.collect()} == {1: f"{rest}().\nAfter it.", 3: rest, 4: None}

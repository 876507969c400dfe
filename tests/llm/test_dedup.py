"""Shared lines and near duplicates, against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tidemark.llm import line_dedup, simhash


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    levels = line_dedup.perfect_hash(*keys)
    assert sorted(line_dedup.positions(*keys, 5000, levels)) == list(range(5000))


def test_shared_lines_stay_in_the_first_document(odd_documents, odd_rows, no_documents):
    holders = defaultdict(set)
    owner = lambda row: line_dedup.NO_ID if row[0] is None else row[0]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    for row in odd_rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(owner(row))
    expected = []
    for row in odd_rows:
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or len(holders[key(line)]) < 2 or min(holders[key(line)]) == owner(row)]
        expected.append((owner(row), "\n".join(kept), len(lines), len(lines) - len(kept)))
    result = line_dedup.drop_shared_lines(odd_documents)
    assert result.select("row.*").columns == odd_documents.columns
    found = [(line_dedup.NO_ID if r.row.doc_id is None else r.row.doc_id, r.row.text, r.n_lines, r.n_dropped) for r in result.collect()]
    assert sorted(found) == sorted(expected)
    assert line_dedup.drop_shared_lines(no_documents).count() == 0


def test_close_pairs_match_brute_force(spark):
    random = np.random.default_rng(2)
    values = [int(v) for v in random.integers(-2**63, 2**63 - 1, 60)]
    values += [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values[:40] for a, b in [random.integers(0, 63, 2)]]
    values = sorted(set(values))
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(row) for row in found.collect()} == expected


def test_one_document_of_each_component_stays(odd_documents, no_documents):
    found = simhash.near_duplicates(odd_documents)
    assert found.count() == odd_documents.count()
    by_id = {row.doc_id: row.component_id for row in found.collect()}
    assert by_id[105] == by_id[1] == 1 and by_id[104] == by_id[103] == 103
    assert by_id[101] == by_id[102] == 100
    kept = simhash.keep_first(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == found.select("component").distinct().count()
    assert simhash.keep_first(no_documents).count() == 0

"""Mixing, packing and sharding."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, sharding


def test_targets_share_all_words_within_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 50), (None, 40), ("d", 0)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets["c"] == pytest.approx(150) and targets["d"] == 0 and targets[None] == pytest.approx(120)
    assert sum(targets.values()) == pytest.approx(1100)


def test_mix_comes_near_its_targets(spark, odd_documents, no_documents):
    documents = spark.createDataFrame([(k, "w " * (k % 37 + 1), f"s{k % 4}") for k in range(4000)], "doc_id long, text string, source string")
    taken, targets = defaultdict(int), {}
    for row in mixing.mixed(documents).selectExpr("row.source", "size", "target", "times").collect():
        assert row.times <= 3
        taken[row.source] += row.size * row.times
        targets[row.source] = row.target
    assert all(abs(taken[source] - target) <= 37 for source, target in targets.items())
    assert mixing.mixed(odd_documents).count() == odd_documents.count()
    assert mixing.mix(odd_documents).columns == odd_documents.columns
    assert mixing.mix(no_documents).count() == 0


def test_a_long_document_does_not_end_the_mix(spark):
    """30 short documents and one that never fits, beside a source large enough to set the target."""
    rows = [(k, "w " * 10, "a") for k in range(30)] + [(30, "w " * 1000, "a")] + [(100 + k, "w " * 20, "b") for k in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        found = mixing.mixed(documents, weights=(1, 4), seed=seed).where("row.source = 'a'").collect()
        assert 300 < found[0].target < 1000 and sum(row.size * row.times for row in found) == 300


def test_partial_pass_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    documents = spark.createDataFrame(
        [(k, "w " * (k % 11) + "# " * (k % 3 * 4), "ab"[k % 5 == 0]) for k in range(3000)], "doc_id long, text string, source string")
    rows = mixing.mixed(documents, weights=(1, 3)).selectExpr("row.source", "size", "target", "times").collect()
    for source in "ab":
        own = [row for row in rows if row.source == source]
        assert 0 <= own[0].target - sum(row.size * row.times for row in own) <= 18 and max(row.times for row in own) <= 3
    # Empty documents are no reason to pass over a source once more.
    assert max(row.times for row in rows if row.size == 0) <= 3


def test_encoder_agrees_with_the_tokenizer():
    encoder = packing.Encoder(os.environ["TOKENIZER_DIR"])
    random.seed(1)
    texts = ["", None, " ", "\n", "a  b", "it's\nwe're 'll", "日本 x", "<|endoftext|> a", "\x01 a", "1234 ab12"]
    texts += ["".join(random.choice(" \nab'sé1.,!ÀßZ-") for _ in range(random.randint(0, 40))) for _ in range(500)]
    expected = [encoder.whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [list(ids) for ids in encoder.encode(pa.array(texts))] == expected


def test_sequences_hold_whole_documents_without_gaps(odd_documents, no_documents):
    rows = packing.packed(odd_documents, capacity=512).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for row in rows:
        length = len(row.ids) // 4
        sequences[row.sequence_id].append((row.offset, length))
        documents[row.doc_id] += length
        assert length == 512 or row.piece == 0
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(length for _, length in places[:k]) for k in range(len(places))]
        assert sum(length for _, length in places) <= 512
    assert documents[100] == 1 and len(documents) == odd_documents.select("doc_id").distinct().count()
    assert packing.packed(no_documents).count() == 0


def test_packing_holds_little_besides_token_ids():
    """Peak memory of a fresh process that packs 30 MB of text, above that of the text and the vocabulary."""
    code = """if True:
        import os, random, resource
        import pyarrow as pa
        from tidemark.llm import packing

        random.seed(3)
        words = ["".join(random.choices("abcdefghij", k=random.randint(1, 9))) for _ in range(20_000)]
        texts = [" ".join(random.choices(words, k=500)) for _ in range(10_000)]
        batch = pa.record_batch({"doc_id": pa.array(range(10_000)), "text": pa.array(texts)})
        del texts
        packing.Encoder(os.environ["TOKENIZER_DIR"])
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        rows = list(map(len, packing.packed_batches(iter([batch]), os.environ["TOKENIZER_DIR"], 2048, 0)))
        print(sum(rows), max(rows), (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)"""
    found = subprocess.run([sys.executable, "-c", code], cwd=Path(packing.__file__).parents[2], capture_output=True, text=True, check=True)
    n_rows, most_at_once, megabytes = map(int, found.stdout.split())
    assert n_rows == 10_000 and most_at_once < 2_000 and megabytes < 120


def test_parts_and_groups_keep_every_piece(spark, monkeypatch):
    texts = [(k, "word " * (k * 37 % 300) if k % 9 else None) for k in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    whole = {(row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packing.packed(documents, capacity=128).collect()}
    monkeypatch.setattr(packing, "PART_BYTES", 1000)
    monkeypatch.setattr(packing, "GROUP_BYTES", 20_000)
    rows = packing.packed(documents, capacity=128).collect()
    assert len(rows) == len(whole) and {(row.doc_id, row.piece, row.start, bytes(row.ids)) for row in rows} == whole
    filled = defaultdict(list)
    for row in rows:
        filled[row.sequence_id].append((row.offset, row.offset + len(row.ids) // 4))
    for places in map(sorted, filled.values()):
        assert [a for a, _ in places] == [0] + [b for _, b in places[:-1]] and places[-1][1] <= 128


def test_runs_cover_all_items():
    assert packing.runs(np.array([], np.int64), 10) == []
    assert packing.runs(np.array([0, 0]), 10) == [(0, 2)]
    sizes = np.array([3, 3, 3, 25, 0, 1, 9, 9])
    found = packing.runs(sizes, 10)
    assert [k for a, b in found for k in range(a, b)] == list(range(8))
    assert all(sizes[a + 1:b].sum() <= 10 for a, b in found)


def test_local_search_empties_bins():
    lengths = [7, 2, 3, 6, 2]
    better = packing.local_search([[0, 1], [3, 4], [2]], lengths, 10)
    assert len(better) == 2 and sorted(item for items in better for item in items) == list(range(5))
    assert all(sum(lengths[item] for item in items) <= 10 for items in better)


@pytest.mark.parametrize("longest", [1, 3, 40, 700, 2048])
def test_exchanges_pack_what_input_order_wastes(longest):
    random.seed(longest)
    lengths = [random.randint(1, longest) for _ in range(3000)]
    plain = packing.in_order(lengths, 2048)
    found = packing.local_search(plain, lengths, 2048)
    assert sorted(item for items in found for item in items) == list(range(3000))
    assert all(sum(lengths[item] for item in items) <= 2048 for items in found)
    if longest < 2048:
        assert len(found) == -(-sum(lengths) // 2048)
    else:
        # Nearly half of the pieces are longer than half a sequence, so not every sequence can be full.
        assert len(found) < 0.85 * len(plain) and len(found) <= 1.02 * max(sum(lengths) / 2048, sum(n > 1024 for n in lengths))


def test_the_search_needs_as_few_sequences_as_trying_everything():
    def fewest(lengths, rooms=()):
        if not lengths:
            return len(rooms)
        first, rest = lengths[0], lengths[1:]
        options = [rooms[:k] + (room - first,) + rooms[k + 1:] for k, room in enumerate(rooms) if room >= first]
        return min(fewest(rest, option) for option in [*options, (*rooms, 10 - first)])

    random.seed(5)
    extra = 0
    for _ in range(60):
        lengths = [random.randint(1, 9) for _ in range(7)]
        found = len(packing.local_search(packing.in_order(lengths, 10), lengths, 10))
        extra += found - fewest(lengths)
        assert found <= fewest(lengths) + 1
    assert extra <= 6
    assert packing.local_search([], [], 10) == []


def test_shards_are_equal_and_gapless(odd_documents, odd_rows, no_documents):
    rows = sharding.sharded(odd_documents, 4).select("row.text", "shard", "slot").collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    digest = lambda texts: sorted(zlib.crc32((text or "").encode()) for text in texts)
    assert digest(row.text for row in rows) == digest(row[1] for row in odd_rows)
    assert sharding.sharded(no_documents).count() == 0


def test_shards_of_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 500)
    monkeypatch.setattr(sharding, "RUN_BITS", 3)
    documents = spark.createDataFrame([(k, "w" * (k % 50)) for k in range(2000)], "doc_id long, text string")
    rows = sharding.sharded(documents, 3).select("row.doc_id", "shard", "slot").collect()
    assert sorted(row.doc_id for row in rows) == list(range(2000))
    assert sorted(row.slot * 3 + row.shard for row in rows) == list(range(2000))
    in_order = [row.doc_id for row in sorted(rows, key=lambda row: (row.slot, row.shard))]
    # About half of all neighbours stand in descending order in a random sequence.
    assert 900 < sum(a > b for a, b in zip(in_order, in_order[1:])) < 1100


def test_written_shards_read_back(spark, odd_documents, tmp_path):
    sharding.write_shards(odd_documents.select("doc_id", "text"), str(tmp_path / "shards"), 3)
    assert spark.read.parquet(str(tmp_path / "shards")).select(F.count("slot")).first()[0] == odd_documents.count()

"""Exact round trips of conversations, and recall of the neighbour search."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import chat_format, neighbours

# Made-up fragments that try to break the template.
FRAGMENTS = ["\\", "[INST]", "[/INST]", "</s>", "<s>", " ", "<<SYS>>", "a", "[ROLE ", "[ROLE", "]", "[/ROLE]", "\n", "<</SYS>>", "1:"]


def test_any_text_survives_the_round_trip():
    random.seed(3)
    for _ in range(3000):
        turns = [(random.choice(["user", "assistant", "system", "tool", "a] [/ROLE]", ""]),
                  "".join(random.choices(FRAGMENTS, k=random.randint(0, 7)))) for _ in range(3)]
        text = "".join(chat_format.render(*turn) for turn in turns)
        assert [(role, chat_format.unescape(text[a:b])) for role, a, b in chat_format.parse(text)] == turns


def test_the_space_after_a_text_completes_no_mark():
    # Made-up turns that end where the template adds its space.
    for role in ("user", "assistant", "system", "tool"):
        for said in ("[ROLE", "see [ROLE", "\\[ROLE", "[ROLE 1:a"):
            text = chat_format.render(role, said)
            assert [(found, chat_format.unescape(text[a:b])) for found, a, b in chat_format.parse(text)] == [(role, said)]


def test_conversations_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_CHARS", 200)
    schema = "conv_id long, turn long, role string, text string, part string"
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"word {k}", "x") for k in range(300)]
    rows += [(2, 0, None, None, "x"), (2, 0, "user", "same turn", "x"), (None, 5, "assistant", "é</s>", "x")]
    found = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, schema)).collect()}
    assert {key: (r.n_turns, r.loss_chars) for key, r in found.items()} == {
        1: (300, sum(len(r[3]) for r in rows[:300:2][:0]) + sum(len(r[3]) for r in rows[1:300:2])), 2: (2, 0), None: (1, 5)}
    assert chat_format.conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_recall_against_brute_force(spark):
    points = np.random.default_rng(5).standard_normal((6000, 24))
    points[1000:3000] = points[1000]
    rows = [(k, point.tolist()) for k, point in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    hits, wanted = 0, [0, 1000, 2500, 4000, 5000]
    found = neighbours.nearest(vectors, vectors.where(vectors.vec_id.isin(wanted)), k=10).collect()
    for query in wanted:
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(6000), distance)) if k != query][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(abs(score - distance[k]) < 1e-12 for _, k, score in own)
        hits += len(set(best) & {k for _, k, _ in own})
    assert hits >= 45
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0

"""Repaired conversations against a search over all sequences of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tidemark.llm import turn_repair


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    faults = []
    for k, (role, text) in enumerate(turns):
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not said else "d" if (role, text) in turns[:k] else "-" if said[-1] in ".!?" else "t")
    return faults


def by_search(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The cheapest edits by uniform-cost search; of equally cheap ones the first in ASCII order."""
    faults = faults_of(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, kept = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in kept)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles) in done:
            continue
        done.add((at, roles))
        if len(roles) < 2 * len(turns) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role[0], (*kept, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, kept))
            if faults[at] not in "bd":
                more = faults[at] == "t"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role[0], (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, roles + new[0], (*kept, (new, text))))
    raise AssertionError("no repair")


def made_up(seed: int, most: int) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    return [(draw.choice(["user", "assistant", "user", "assistant", "system", " "]), draw.choice(["Yes.", "No", "Why?", " ", f"{k}.", f"{k}!\n"]))
            for k in range(draw.randint(1, most))]


def test_auction_finds_the_first_of_the_cheapest_repairs():
    for seed in range(400):
        turns = made_up(seed, 9)
        codes = tuple((role[0], fault) for (role, _), fault in zip(turns, faults_of(turns)))
        plan, prices = turn_repair.block_plan(codes, (0, turn_repair.NEVER, turn_repair.NEVER, 0), True)
        cost, audit, _ = by_search(turns)
        assert prices[turn_repair.NONE] == cost
        state, initials = turn_repair.NONE, ""
        for (role, _), note in zip(turns, plan):
            for initial in note.split(",")[state]:
                initials += initial
                if initial == "K":
                    state = turn_repair.AFTER[state][role[0]]
                elif initial != "D":
                    state = turn_repair.ASSISTANT if state == turn_repair.USER else turn_repair.USER
        assert initials == audit


def test_conversations_over_blocks_and_batches(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", 3)
    monkeypatch.setattr(turn_repair, "BATCH_ROWS", 4)
    chats = {seed: made_up(seed, 14) for seed in range(60)}
    rows = [(key, 2 * k, role, text, "mine") for key, turns in chats.items() for k, (role, text) in enumerate(turns)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
        report = {row.conv_id: row for row in turn_repair.repair_report(table).collect()}
        after: dict[int, list] = {key: [] for key in chats}
        for row in sorted(turn_repair.repaired(table).collect()):
            after[row.conv_id].append(f"{row.role}:{row.text}")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for key, turns in chats.items():
        row, faults, roles = report[key], faults_of(turns), [role[0] for role, _ in turns]
        cost, audit, text = by_search(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, "bdt"))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert row.gaps == len(turns) - 1 and "\n".join(after[key]) == text


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 5, None, "Hm."), (1, None, "user", "First."), (1, 9, "assistant", None), (1, 5, None, "Hm."), (2, None, "system", None), (None, 1, "user", "é" * 100000)]
    found = {row.conv_id: row for row in turn_repair.repair_report(spark.createDataFrame(rows, schema)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (3, 1, 1, 0, 3, 8, "KRDD")
    assert (found[2].gaps, found[2].audit, found[2].repaired_sha256) == (0, "D", hashlib.sha256(b"").hexdigest())
    assert (found[None].truncated, found[None].audit) == (1, "D")
    assert turn_repair.repair_report(spark.createDataFrame([], schema)).count() == 0

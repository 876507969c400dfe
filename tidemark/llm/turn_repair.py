"""Repair the order of turns in conversations with as few edits as possible.

A sound conversation is a system turn, if any, and then user and assistant turns in pairs. Each turn can be
kept, given another role or deleted, and empty turns can be inserted; blank and repeated turns must go.
The turns read so far and the last role kept make a lattice whose arcs are the edits, and the cheapest
repair is its shortest path.

Paths are found by auction: a path grows from a node to the neighbour that looks cheapest by its price and
falls back, raising the price of its end, where no neighbour is that cheap any more. When the path arrives, the
price of its first node is the exact cost to go. Arcs whose cost equals the difference of two such prices are tight; of
these, the trace takes the edit whose initial comes first in ASCII, so equally cheap repairs are told apart.

Conversations are streamed from their last turn to the first in blocks of ``BLOCK_TURNS``, each taking the exact
prices of the block behind it. Every turn notes what to do in each state, and a second pass from the
first turn on follows these notes. So a task's memory does not depend on the longest conversation.

Defined results for odd input: a null role or text is one space, so the text is blank; turns without a number come first;
tied turn numbers are ordered by role and text; repeated turns are duplicates of the first; a conversation whose
turns all go becomes an empty one; texts of any length are kept whole; turns without a conversation form one of
their own; an empty table gives no conversations; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workers import ship_with_tasks

BLOCK_TURNS = 32
BATCH_ROWS = 1000

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {KEEP: 0, INSERT: 2, REROLE: 2, DELETE: 3}
COST_TRUNCATED = 1

#: What the last role kept was: none yet, system, user or assistant; and which role may come next.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NONE, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40

ship_with_tasks(__name__)


class Lattice:
    """Edits of some turns (role initial and fault of each) up to known costs of going on after them.

    A node is ``(turns passed, state)``; ``None`` is the goal behind the last of them.
    """

    def __init__(self, turns: tuple[tuple[str, str], ...], onward: tuple[int, ...], is_end: bool):
        self.turns, self.onward, self.is_end = turns, onward, is_end
        self.prices: dict[tuple[int, int] | None, int] = {None: 0}
        self.exact: set[tuple[int, int] | None] = set()

    def edits(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int] | None]]:
        """Initial, cost and end of each arc, in ASCII order of the initials; no two have the same."""
        at, state = node
        if at == len(self.turns):
            yield "", self.onward[state], None
        else:
            role, fault = self.turns[at]
            yield DELETE, COST[DELETE], (at + 1, state)
        if at < len(self.turns) or self.is_end:
            for new in AFTER[state].values():
                if new in ROLES:
                    yield INSERT, COST[INSERT], (at, new)
        if at < len(self.turns) and fault not in (BLANK, DUPLICATE):
            extra = COST_TRUNCATED if fault == TRUNCATED else 0
            if role in AFTER[state]:
                yield KEEP, COST[KEEP] + extra, (at + 1, AFTER[state][role])
            for new in AFTER[state].values():
                if new in ROLES:
                    yield REROLE, COST[REROLE] + extra, (at + 1, new)

    def price(self, origin: tuple[int, int]) -> int:
        """The exact cost from a node to the goal, by auction."""
        prices, path = self.prices, [origin]
        while origin not in self.exact and path[-1] is not None:
            node = path[-1]
            level, best = min(((cost + prices.get(end, 0), end) for _, cost, end in self.edits(node)), key=lambda offer: offer[0])
            if prices.get(node, 0) < level:
                prices[node] = level
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        # Along a path that has arrived, every price is the cost of the rest of the path.
        self.exact.update(path[:-1])
        return prices.get(origin, 0)

    def trace(self, state: int) -> list[tuple[str, int]]:
        """Edits at each turn and the state they lead to, on the cheapest path whose initials come first."""
        node, steps, initials = (0, state), [], ""
        cost = self.price(node)
        while True:
            for initial, step, end in self.edits(node):
                # A price is a lower bound until an auction from its node has ended.
                if step + self.prices.get(end, 0) == cost and (end is None or step + self.price(end) == cost):
                    break
            if end is None:
                if initials:
                    steps[-1] = (steps[-1][0] + initials, node[1])
                return steps
            initials += initial
            if end[0] > node[0]:
                steps.append((initials, end[1]))
                initials = ""
            node, cost = end, cost - step


@lru_cache(maxsize=1 << 16)
def block_plan(turns: tuple[tuple[str, str], ...], onward: tuple[int, ...], is_end: bool) -> tuple[list[str], tuple[int, ...]]:
    """For each turn its edits by state, as text (``K,,IK,D``), and the cost to go from each state before the first."""
    lattice = Lattice(turns, onward, is_end)
    notes = [[""] * 4 for _ in turns]
    for first in range(4):
        state = first
        for at, (initials, after) in enumerate(lattice.trace(first)):
            notes[at][state] = initials
            state = after
    return [",".join(note) for note in notes], tuple(lattice.price((0, state)) for state in range(4))


def planned(turns: DataFrame) -> DataFrame:
    """The turns of ``faulty_turns`` with ``left`` (turns that follow) and ``plan`` (what to do in each state).

    A turn's plan and the costs to go follow from the turns behind it, so they are read from the last to the first.
    """
    fields = ["conv_id", "turn", "role", "text", "fault"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, left, onward = None, None, 0, ()

        def done(table: pa.Table, is_last: bool) -> tuple[pa.Table | None, pa.Table]:
            """Plan all full blocks and ended conversations; keep the rest for the next batch."""
            nonlocal current, left, onward
            ids = table.column("conv_id").to_pylist()
            codes = [(role[:1], fault) for role, fault in zip(table.column("role").to_pylist(), table.column("fault").to_pylist())]
            start, plans, lefts = 0, [], []
            while start < len(ids):
                end = start + 1
                while end < len(ids) and end - start < BLOCK_TURNS and ids[end] == ids[start]:
                    end += 1
                if end == len(ids) and end - start < BLOCK_TURNS and not is_last:
                    break
                is_end = not left or ids[start] != current
                if is_end:
                    current, left, onward = ids[start], 0, tuple(0 if state in COMPLETE else NEVER for state in range(4))
                least = min(onward)
                notes, prices = block_plan(tuple(reversed(codes[start:end])), tuple(cost - least for cost in onward), is_end)
                onward = tuple(price + least for price in prices)
                plans += reversed(notes)
                lefts += range(left, left + end - start)
                left += end - start
                start = end
            ready = table.slice(0, start).append_column("left", pa.array(lefts, pa.int64())).append_column("plan", pa.array(plans, pa.string()))
            return ready, table.slice(start)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            ready, held = done(table if held is None else pa.concat_tables([held, table]), False)
            yield from ready.to_batches()
        if held is not None:
            yield from done(held, True)[0].to_batches()

    return turns.select(*fields).mapInArrow(rows, "conv_id long, turn long, role string, text string, fault string, left long, plan string")


def faulty_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their first ``fault``, those of a conversation together in one partition, from the last to the first."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 filled("role").alias("role"), filled("text").alias("text"))
    # Windows and sorts below keep this partitioning.
    turns = turns.repartition("conv_id").withColumn("said", F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())))
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = (F.when(last == "", BLANK).when(F.col("said") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return (turns.withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("said")))


def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each planned turn in order, with its edits as ``(initial, role, text)`` and whether it ends its conversation."""
    state = NONE
    for batch in batches:
        for conversation, turn, role, text, fault, left, plan in zip(*(column.to_pylist() for column in batch.columns)):
            edits = []
            for initial in plan.split(",")[state]:
                if initial == DELETE:
                    edits.append((initial, role, text))
                elif initial == KEEP:
                    state = AFTER[state][role[:1]]
                    edits.append((initial, role, text))
                else:
                    state = next(new for new in AFTER[state].values() if new in ROLES)
                    edits.append((initial, ROLES[state], text if initial == REROLE else ""))
            yield conversation, turn, role, fault, edits, not left
            if not left:
                state = NONE


def _in_order(conversations: DataFrame) -> DataFrame:
    return planned(faulty_turns(conversations)).sortWithinPartitions("conv_id", F.desc("left"))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def repaired(conversations: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and the ``edit`` that led to the turn."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number = 0
        for conversation, _, _, _, edits, is_last in followed(batches):
            for initial, role, text in edits:
                if initial != DELETE:
                    yield conversation, number, role, text, initial
                    number += 1
            number = 0 if is_last else number

    return _in_order(conversations).mapInArrow(
        lambda batches: _batches(rows(batches), schema), "conv_id long, turn long, role string, text string, edit string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs and how it reads afterwards.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that first fault,
    ``illegal`` the neighbours whose roles can't follow each other; ``audit`` holds the initials of the edits.
    """
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        start = True
        for conversation, turn, role, fault, edits, is_last in followed(batches):
            if start:
                found, audit, digest, before, number, is_first = dict.fromkeys([*counts, SOUND], 0), [], hashlib.sha256(), None, None, True
            if number is not None and turn != number:
                found["gaps"] += turn - number - 1
            number = turn
            found[fault] += 1
            found["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            for initial, new_role, text in edits:
                audit.append(initial)
                found["cost"] += COST[initial] + (COST_TRUNCATED if fault == TRUNCATED and initial in (KEEP, REROLE) else 0)
                if initial != DELETE:
                    digest.update(f"{'' if is_first else chr(10)}{new_role}:{text}".encode())
                    is_first = False
            start = is_last
            if is_last:
                yield conversation, *[found[name] for name in counts], "".join(audit), digest.hexdigest()

    report = _in_order(conversations).mapInArrow(
        lambda batches: _batches(rows(batches), schema),
        "conv_id long, gaps long, b long, d long, t long, illegal long, cost long, audit string, repaired_sha256 string")
    return report.withColumnsRenamed({BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"})

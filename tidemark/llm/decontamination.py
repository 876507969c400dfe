"""Find and remove passages of test items in training documents, with a generalised suffix automaton.

The words of all items go into one automaton: its states stand for every run of words that occurs in an item.
Training texts are streamed through it word by word while it tracks the longest run that ends here and also
occurs in an item, so each word costs about one lookup, whatever the number of items. A run of at least
``window`` words is a hit, and so is a whole item that is shorter than that.

An automaton is sent to every task, where it needs about 90 bytes for each byte of item text. It therefore
takes ``AUTOMATON_BYTES`` of items at most (or one longer item); more items make further automata, which the
documents pass one after the other. Long texts are read in pieces of ``PIECE_BYTES``, over which the
automaton's state carries on.

A word is a run of letters and digits, in any script; A-Z counts as a-z.

Defined results for odd input: null and blank texts have no words and no hits; items without words are never
found; items without an id are found but not named; rows of items that share an id are one item; repeated
documents are each reported; without items or documents there are no hits; further columns of the documents
pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.llm.texts import boxed
from tidemark.sources.tables import read_table
from tidemark.workers import ship_with_tasks

WINDOW = 10
#: A document of which more than this share is hit is dropped whole.
MAX_COVERAGE = 0.5
AUTOMATON_BYTES = 4 << 20
PIECE_BYTES = 1 << 20

#: Bytes to bytes: lower case for A-Z, blanks for everything ASCII that is no letter or digit.
NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

ship_with_tasks(__name__)


class Automaton:
    """Suffix automaton over several word sequences, with what to report in each state."""

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items to report in a state, by the number of words that must match.
        self.report: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            size = min(window, len(words))
            for state in self._states_of_runs(words, size):
                self.report[state][size].add(item)
        #: For each state the first one on its chain of suffixes, itself included, that has something to report.
        self.reporting = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.reporting[state] = state if state in self.report else self.reporting[self.link[state]] if state else -1
        self.report = {state: dict(sizes) for state, sizes in self.report.items()}

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the run that ends in state ``last``; the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at == -1:
            self.link[new] = 0
        else:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, length: int, following: dict[bytes, int], link: int = 0) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        short = self._state(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = short
        while at != -1 and self.next[at].get(word) == known:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def _states_of_runs(self, words: list[bytes], size: int) -> Iterator[int]:
        """The state of every run of ``size`` words."""
        state = 0
        for at, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if at + 1 >= size:
                yield state

    def scan(self, words: Iterable[bytes]) -> tuple[int, list[list[int]], set[int]]:
        """Number of words, the hit spans (first word, word after the last) in order, and the items found."""
        following, link, length, reporting, report = self.next, self.link, self.length, self.reporting, self.report
        state = matched = n_words = 0
        spans: list[list[int]] = []
        items: set[int] = set()
        for word in words:
            n_words += 1
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = following[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            found = reporting[state]
            longest = 0
            while found > 0:
                for size, known in report[found].items():
                    if size <= matched:
                        items |= known
                        # Every window inside a long match is in the item as well.
                        longest = max(longest, matched if size == self.window else size)
                found = reporting[link[found]]
            if longest:
                start = n_words - longest
                spans = joined(spans, [start, n_words])
        return n_words, spans, items


def joined(spans: list[list[int]], span: list[int]) -> list[list[int]]:
    """Sorted, separate spans with one more that ends after all of them."""
    start, end = span
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    return [*spans, [start, end]]


def pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Where each piece of a text starts, and its normalised bytes; no piece ends inside a word."""
    start = 0
    while start < len(text):
        piece = text[start:start + PIECE_BYTES].translate(NORMAL)
        while start + len(piece) < len(text) and b" " not in piece:
            piece = text[start:start + 2 * len(piece)].translate(NORMAL)
        if start + len(piece) < len(text):
            piece = piece[:piece.rindex(b" ") + 1]
        yield start, piece
        start += len(piece)


def words_of(text: bytes | None) -> Iterator[bytes]:
    for _, piece in pieces(text or b""):
        yield from piece.split()


def without(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    borders = {start for start, _ in spans} | {end - 1 for _, end in spans}
    places, n_words = {}, 0
    for start, piece in pieces(text):
        at = 0
        for word in piece.split():
            at = piece.index(word, at)
            if n_words in borders:
                places[n_words] = start + at, start + at + len(word)
            at += len(word)
            n_words += 1
    kept, end = [], 0
    for first, after in spans:
        kept.append(text[end:places[first][0]])
        end = places[after - 1][1]
    return b"".join([*kept, text[end:]])


SPANS = "array<array<long>>"


def item_groups(items: DataFrame, group_bytes: int = AUTOMATON_BYTES) -> Iterator[list[tuple[int | None, bytes]]]:
    """Ids and texts of the items, so many at a time as one automaton takes; one empty group if there are none."""
    group, size = [], 0
    for item, text in items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.encode("text", "UTF-8")).toLocalIterator():
        if group and size + len(text) > group_bytes:
            yield group
            group, size = [], 0
        group.append((item, bytes(text)))
        size += len(text)
    yield group


def find_items(documents: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``row`` (the document), ``n_words``, ``spans`` of hit words (first, after the last) and the ``items`` found.

    ``items`` has ``item_id`` and ``text``.
    """
    spark = documents.sparkSession
    settings.checkpoint_root(spark)
    rows = boxed(documents).select("row", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"),
                                   F.array().cast("array<long>").alias("items"))
    schema = rows.schema
    for number, group in enumerate(item_groups(items)):
        if number:
            # One automaton at a time in a task's memory.
            rows = rows.checkpoint()
        sent = spark.sparkContext.broadcast(Automaton([(item, list(words_of(said))) for item, said in group], window))

        def found(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, named = [], [], []
                for value, held, known in zip(batch.column(0).field(text).cast(pa.binary()), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                    count, more, also = sent.value.scan(words_of(value.as_py()))
                    merged: list[list[int]] = []
                    for span in sorted(held + more, key=lambda span: span[1]) if held else more:
                        merged = joined(merged, span)
                    n_words.append(count)
                    spans.append(merged)
                    named.append(sorted(also.union(known) - {None}))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(named, pa.list_(pa.int64()))],
                    ["row", "n_words", "spans", "items"])

        rows = rows.mapInArrow(found, schema)
    return rows


def n_hit(spans: str = "spans"):
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])


def remove_items(documents: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without the passages that items share; those hit in more than ``max_coverage`` of their words go whole."""
    found = find_items(documents, items, text, window).where(n_hit() <= max_coverage * F.col("n_words"))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(said.encode(), held).decode() if len(held) else said for said, held in zip(texts, spans)], dtype=object)

    return found.select(*[kept(F.col("row")[text], "spans").alias(name) if name == text else F.col("row")[name].alias(name) for name in documents.columns])


def document_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in test items, and in which."""
    documents, items = read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    return find_items(documents, items).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))

"""Find credentials in texts without running every pattern over every text.

Each rule's regular expression is turned into a Boolean query of letter triples that any match must
contain (``password|passwd`` gives *pas and ass and ... or pas and ass and ssw and swd*). Texts are
taken in groups; a group gets an inverted index of the triples that the rules ask for, the postings are
intersected, and only the texts left over are matched. A rule without mandatory triples, such as a run
of hex digits, is matched against every text.

Groups are bounded in bytes and need no shuffle: an executor that is lost costs one scan task.

Defined results for odd input: a null or empty text has no spans; texts are scanned whole at any
length; repeated rows each get their own result; spans that start together are ordered by rule; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table
from tidemark.workers import ship_with_tasks

GROUP_BYTES = 8 << 20

ship_with_tasks(__name__)


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, length=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")

GAP = "\0"
#: More spellings than this are not listed one by one; the part of the pattern counts as a gap.
MAX_SPELLINGS = 64


def spellings(parsed) -> set[str]:
    """The literal strings a parsed pattern can match, with ``GAP`` where anything may stand."""
    found = {""}
    for kind, value in parsed:
        if kind is kinds.LITERAL:
            part = {chr(value).lower()}
        elif kind is kinds.SUBPATTERN:
            part = spellings(value[-1])
        elif kind is kinds.BRANCH:
            part = set().union(*map(spellings, value[1]))
        elif kind is kinds.MAX_REPEAT and value[1] == 1:
            part = spellings(value[2])
            part = {GAP} if part == {GAP} else part | {""}
        elif kind is kinds.MAX_REPEAT and value[0]:
            part = {one + GAP for one in spellings(value[2])}
        else:
            part = {GAP}
        found = {a + b for a in found for b in part}
        if len(found) > MAX_SPELLINGS:
            found = {GAP}
    return found


def trigram_query(pattern: str) -> list[frozenset[bytes]]:
    """Sets of lower-case triples, of which a match contains at least one whole set; empty if none is mandatory."""
    options = {frozenset(run[k:k + 3].encode() for run in one.split(GAP) for k in range(len(run) - 2))
               for one in spellings(regex_parser.parse(pattern))}
    return [] if frozenset() in options else sorted(options, key=sorted)


class TrigramIndex:
    """Postings of chosen triples: for each, the numbers of the texts that contain it."""

    def __init__(self, wanted: set[bytes]):
        self.wanted = sorted(wanted)
        self.number = np.zeros(1 << 24, np.uint16)
        for k, triple in enumerate(self.wanted, 1):
            self.number[int.from_bytes(triple, "big")] = k
        self.lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def postings(self, texts: list[bytes]) -> dict[bytes, np.ndarray]:
        ends = np.cumsum([len(text) + 1 for text in texts])
        letters = self.lower[np.frombuffer(b"\0".join(texts) + b"\0\0\0", np.uint8)].astype(np.uint32)
        number = self.number[(letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]]
        at = np.flatnonzero(number)
        pairs = np.unique(number[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, "right"))
        bounds = np.searchsorted(pairs, np.arange(1, len(self.wanted) + 2) * len(texts))
        return {triple: pairs[a:b] % len(texts) for triple, a, b in zip(self.wanted, bounds, bounds[1:])}


def candidates(query: list[frozenset[bytes]], postings: dict[bytes, np.ndarray], n_texts: int) -> list[int]:
    """The texts that can match a rule; all of them if the rule has no mandatory triples."""
    if not query:
        return list(range(n_texts))
    found: set[int] = set()
    for triples in query:
        found.update(set.intersection(*(set(postings[triple].tolist()) for triple in triples)))
    return sorted(found)


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``: kind, first character and end of each finding, in order of appearance."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(rule.pattern) for rule in rules]
        patterns = [rule.compiled() for rule in rules]
        index = TrigramIndex({triple for query in queries for triples in query for triple in triples})
        for batch in batches:
            step = max(1, batch.num_rows * GROUP_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                texts = [value or "" for value in part.column(1).to_pylist()]
                postings = index.postings([value.encode() for value in texts])
                found: list[list[tuple]] = [[] for _ in texts]
                for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                    for k in candidates(query, postings, len(texts)):
                        found[k] += [(match.start(), order, match.end()) for match in pattern.finditer(texts[k])
                                     if len(match[rule.group]) >= rule.length]
                spans = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(each)]
                         for each in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, span)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(
        scanned, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    spans = secret_spans(read_table(spark, tables_dir, "documents"))
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    base = "filter(spans, s -> s.kind in ({}))".format(", ".join(f"'{kind}'" for kind in BASE_KINDS))
    return spans.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"), F.expr(written.format("spans")).alias("spans"))

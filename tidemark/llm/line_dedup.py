"""Remove lines that many documents share (menus, notices, boilerplate), keeping the first copy.

Lines are never joined with lines. Instead:

1. every distinct line hash of the corpus goes into an index of shards; a shard is a minimal perfect
   hash function plus arrays of short fingerprints, document counts and first owners, so one line
   costs about 20 bytes;
2. documents are dealt into batches, each batch asks every shard once for each line hash it holds,
   and the shard answers from its arrays;
3. each batch drops the lines that the answers name.

A line that stands in a third of all documents costs one question per batch, not one per document.
Shards and batches have a fixed size, so their number grows with the corpus and not their memory.

Defined results for odd input: a null or empty text is one empty line; texts and lines of any length
are handled whole; rows with equal ids count as one document and rows without an id as one that comes
last, so they keep lines only they hold; an empty table stays empty; further columns pass through
unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark import settings
from tidemark.sources.tables import read_table
from tidemark.workers import ship_with_tasks

MIN_CHARS = 10
#: Lines in one shard of the index, and bytes of text in one batch of documents.
SHARD_LINES = 1 << 19
BATCH_BYTES = 16 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NO_ID = (1 << 63) - 1

ship_with_tasks(__name__)


def line_hash(line: bytes, min_chars: int = MIN_CHARS) -> bytes:
    """128-bit hash of a line without outer white space and A-Z case; empty if it is too short."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return b""
    return xxhash.xxh3_128_digest(key)


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key falls in a level of ``size`` slots."""
    step = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (high + step) ^ (low * np.uint64(2 * level + 3))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """Bit levels that map distinct 128-bit keys to 0..n-1 without gaps.

    A key sits in the first level where no other remaining key falls into its slot.
    """
    levels = []
    while len(high):
        size = 2 * len(high)
        slots = _slots(high, low, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(np.packbits(alone))
        rest = ~alone[slots]
        high, low = high[rest], low[rest]
    return levels


def positions(high: np.ndarray, low: np.ndarray, n_keys: int, levels: list[np.ndarray]) -> np.ndarray:
    """The number of each key under a perfect hash; -1 for some keys that it was not built from."""
    found, open_keys, before, size = np.full(len(high), -1, np.int64), np.arange(len(high)), 0, 2 * n_keys
    for level, packed in enumerate(levels):
        bits = np.unpackbits(packed, count=size)
        rank = np.cumsum(bits)
        slots = _slots(high[open_keys], low[open_keys], level, size)
        here = bits[slots] == 1
        found[open_keys[here]] = before + rank[slots[here]] - 1
        open_keys, before = open_keys[~here], before + int(rank[-1])
        size = 2 * (n_keys - before)
    return found


def _two_halves(hashes: bytes) -> tuple[np.ndarray, np.ndarray]:
    table = np.frombuffer(hashes, np.int64).reshape(-1, 2)
    return table[:, 0], table[:, 1]


def line_hashes(documents: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``owner`` (document id), ``route`` (spreads documents over batches) and each distinct line hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b"".join({line_hash(line, min_chars) for line in (value.as_py() or b"").split(b"\n")})
                     for value in batch.column(2).cast(pa.binary())]
            times = np.fromiter((len(value) // 16 for value in found), np.int64, len(found))
            high, low = _two_halves(b"".join(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), times)), pa.array(np.repeat(batch.column(1).to_numpy(), times)),
                 pa.array(high), pa.array(low)], ["owner", "route", "high", "low"])

    return (documents.select(_owner(), _route(text), F.col(text).cast("string"))
            .mapInArrow(hashed, "owner long, route long, high long, low long"))


def _owner():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner")


def _route(text: str):
    return F.xxhash64("doc_id", text).alias("route")


def line_index(hashes: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard: the perfect hash over its line hashes, and what is known of each line."""
    lines = (hashes.groupBy("high", "low")
             .agg(F.min("owner").alias("first"), F.max("owner").alias("last"), F.count("*").alias("count"))
             .select(F.pmod("high", F.lit(n_shards)).alias("shard"), "high", "low", "first",
                     F.when(F.col("first") == F.col("last"), 1).otherwise(F.col("count")).cast("long").alias("count")))

    def built(shard: pa.Table) -> pa.Table:
        high, low, first, count = (shard.column(name).to_numpy() for name in ("high", "low", "first", "count"))
        keys = high.view(np.uint64), low.view(np.uint64)
        levels = perfect_hash(*keys)
        order = np.argsort(positions(*keys, len(high), levels))
        return pa.table({
            "shard": shard.column("shard")[:1], "levels": pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary())),
            "fingerprints": [low[order].astype(np.uint32).tobytes()], "counts": [count[order].tobytes()], "owners": [first[order].tobytes()]})

    return lines.groupBy("shard").applyInArrow(
        built, "shard long, levels array<binary>, fingerprints binary, counts binary, owners binary")


def shared_lines(questions: DataFrame, index: DataFrame) -> DataFrame:
    """The questions (``batch``, ``shard``, ``high``, ``low``) whose line stands in several documents, with its first owner."""

    def answered(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return asked.select(["batch", "high", "low"]).slice(0, 0).append_column("first", pa.array([], pa.int64()))
        high, low = asked.column("high").to_numpy(), asked.column("low").to_numpy()
        prints, counts, owners = (np.frombuffer(shard.column(name)[0].as_py(), kind) for name, kind in (
            ("fingerprints", np.uint32), ("counts", np.int64), ("owners", np.int64)))
        levels = [np.frombuffer(level, np.uint8) for level in shard.column("levels")[0].as_py()]
        at = positions(high.view(np.uint64), low.view(np.uint64), len(prints), levels)
        shared = (at >= 0) & (prints[at] == low.astype(np.uint32)) & (counts[at] > 1)
        return asked.select(["batch", "high", "low"]).filter(pa.array(shared)).append_column("first", pa.array(owners[at[shared]]))

    return questions.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        answered, "batch long, high long, low long, first long")


def drop_shared_lines(documents: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``row`` (the document with its remaining lines), ``n_lines`` it had and ``n_dropped`` of them."""
    settings.checkpoint_root(documents.sparkSession)
    hashes = line_hashes(documents, text, min_chars).checkpoint()
    n_bytes = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_shards, n_batches = hashes.count() // SHARD_LINES + 1, n_bytes // BATCH_BYTES + 1
    index = line_index(hashes, n_shards).checkpoint()
    batch = F.pmod("route", F.lit(n_batches)).alias("batch")
    questions = hashes.select(batch, F.pmod("high", F.lit(n_shards)).alias("shard"), "high", "low").distinct()

    others = [name for name in documents.columns if name != text]
    rows = documents.select(_owner(), _route(text), F.col(text).cast("string").alias("text"), F.struct(*others).alias("others"))
    rows = rows.select(batch, "owner", "text", "others")

    def cleaned(docs: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = np.column_stack([answers.column("high").to_numpy(), answers.column("low").to_numpy()]).tobytes()
        first = {pairs[16 * k:16 * k + 16]: owner for k, owner in enumerate(answers.column("first").to_pylist())}
        texts, n_lines, n_dropped = [], [], []
        for owner, value in zip(docs.column("owner").to_pylist(), docs.column("text").cast(pa.binary())):
            lines = (value.as_py() or b"").split(b"\n")
            kept = [line for line in lines if first.get(line_hash(line, min_chars), owner) == owner]
            texts.append(b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        return pa.table({"others": docs.column("others"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    out = StructType([rows.schema["others"], StructField("text", StringType()),
                      StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    done = rows.groupBy("batch").cogroup(shared_lines(questions, index).groupBy("batch")).applyInArrow(cleaned, out)
    as_came = [F.col("text").alias(text) if name == text else F.col("others")[name].alias(name) for name in documents.columns]
    return done.select(F.struct(*as_came).alias("row"), "n_lines", "n_dropped")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses, and a digest of what stays."""
    return drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("row.text"), 256).alias("kept_sha256"))

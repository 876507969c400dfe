"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint (the bitwise majority over the hashes of its word shingles).
Close fingerprints are found by the pigeonhole principle: cut 64 bits into ``max_distance + 4``
blocks, and two fingerprints that differ in at most ``max_distance`` bits agree in all but that many
blocks. Every fingerprint is therefore filed once per choice of agreeing blocks, fingerprints filed
alike are joined, and the join condition verifies the distance.

Built for large corpora: only distinct fingerprints are joined, so a passage copied a million times
is one row there; the file keys are about 42 bits wide, so unrelated texts rarely meet; and groups
of documents stay rows of a table, never one list.

Defined results for odd input: null and blank texts have fingerprint zero and are linked like any
other; texts of any length are hashed whole; repeated rows each get a result row and fall in one
component; rows without an id are linked too, but name a component only if no member has an id; an
empty table gives an empty result; further columns are ignored, or kept by ``keep_first``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.llm.texts import boxed
from tidemark.operators.components import connected_components
from tidemark.sources.tables import read_table
from tidemark.workers import ship_with_tasks

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

ship_with_tasks(__name__)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The fingerprint of one UTF-8 text as 8 big-endian bytes."""
    # On bytes, lower() touches A-Z only and split() cuts at the six ASCII white-space characters.
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(table), 1 << 16):
        ones += np.unpackbits(table[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(table)).tobytes()


def fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``fingerprint`` (as a signed 64-bit integer) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = b"".join([fingerprint(value.as_py(), shingle_words) for value in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.frombuffer(found, ">i8").astype(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("string"))
            .mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long"))


def block_masks(max_distance: int) -> list[int]:
    """Bit masks (signed) of which two fingerprints within ``max_distance`` share at least one."""
    count = max_distance + 4
    edges = [64 * k // count for k in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, count - max_distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``low < high`` of distinct fingerprints that differ in at most ``max_distance`` bits."""
    filed = distinct.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in block_masks(max_distance)])).alias("block", "bits"))
    low, high = filed.withColumnRenamed("fingerprint", "low"), filed.withColumnRenamed("fingerprint", "high")
    near = (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance)
    return low.join(high, ["block", "bits"]).where(near).select("low", "high").distinct()


def components(hashed: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint`` and ``component``, the smallest fingerprint reachable over close pairs."""
    distinct = hashed.select("fingerprint").distinct()
    pairs = close_pairs(distinct, max_distance).checkpoint()
    links = (pairs.select(F.col("high").alias("fingerprint"), F.col("low").alias("link"))
             .union(pairs.select("low", "low")))
    return (distinct.join(connected_components(links, "fingerprint", "link"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id``.

    ``component_id`` is the smallest doc_id of the component.
    """
    settings.checkpoint_root(documents.sparkSession)
    hashed = fingerprints(documents, text, shingle_words).checkpoint()
    member_of = components(hashed, max_distance)
    smallest = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labelled = member_of.join(smallest, "fingerprint").checkpoint()
    named = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return hashed.join(labelled.join(named, "component").drop("first_id"), "fingerprint")


def keep_first(documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
               max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each component, the one with the smallest id; all columns as they came."""
    found = near_duplicates(documents, text, shingle_words, max_distance)
    first = (found.groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")))
    rows = boxed(documents).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("row")[text]).alias("text_hash"))
    return (rows.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
            .dropDuplicates(["doc_id", "text_hash"]).select("row.*"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

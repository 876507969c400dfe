"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full sequences and one shorter first piece; all other
documents stay whole. Pieces fill sequences in input order, and a local search then does the packing:
underfull sequences move a piece, or exchange one for one or two for one, where that fits best. Every
step adds to the sum of squared fills, so room gathers in few sequences until these are empty.

Each task packs what it reads, in groups of some thousand pieces, so nothing is shuffled and memory
does not grow with the corpus; a group wastes less than one sequence. Texts are tokenized a few
megabytes at a time, and of a group only token ids are kept until it is packed.

Tokenizing is the main cost. Byte-level BPE never merges across a space or line break, so each part
of a group encodes every distinct word once and looks the others up. Texts where that cannot be relied on (runs
of white space, characters outside Latin script, control marks) are encoded whole.

Defined results for odd input: a null or empty text is one piece with only the end mark; texts of any
length are encoded whole; repeated rows are packed as often as they come; equal lengths are taken in
input order; an empty table gives no sequences; further columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table
from tidemark.workers import ship_with_tasks

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Texts that are packed together, and their bytes at most (but for one longer text).
GROUP_ROWS = 10_000
GROUP_BYTES = 32 << 20
#: Bytes of text that are tokenized at once, and of token ids that are handed on at once.
PART_BYTES = 2 << 20

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are not simply Latin-script words between single spaces and line breaks.
NOT_PLAIN = r"[ \n][ \n]|[^\n -~\x{A1}-\x{24F}]|<\|endoftext\|>"

SCHEMA = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long"

ship_with_tasks(__name__)


class Encoder:
    """Token ids of many texts at once, from the vocabulary files in a folder."""

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.starts_with_space = np.zeros(len(ranks) + 1, bool)
        self.starts_with_space[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.line_break = ranks[b"\n"]
        #: The smallest type that holds every id.
        self.id_type = np.min_scalar_type(max(END_ID, *self.whole.get_vocab().values()))

    def _distinct(self, words: pa.Array) -> pa.ListArray:
        """Ids of each distinct word; a word may start with a space, or be a line break or empty."""
        spaced = pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
        bare = np.flatnonzero(~spaced & (pc.binary_length(words).to_numpy() > 0))
        bare = bare[pc.not_equal(words.take(pa.array(bare)), "\n").to_numpy(zero_copy_only=False)]
        after_space = np.array(self.words.encode_ordinary("".join(words.filter(pa.array(spaced)).to_pylist())), np.int32)
        after_break = np.array(self.words.encode_ordinary("".join(f"\n{word}" for word in words.take(pa.array(bare)).to_pylist())), np.int32)
        breaks = np.flatnonzero(after_break == self.line_break)
        lengths = np.zeros(len(words), np.int64)
        lengths[spaced] = np.diff(np.append(np.flatnonzero(self.starts_with_space[after_space]), len(after_space)))
        lengths[bare] = np.diff(np.append(breaks, len(after_break))) - 1
        is_break = pc.equal(words, "\n").to_numpy(zero_copy_only=False)
        lengths[is_break] = 1
        owner = np.repeat(np.arange(len(words)), lengths)
        ids = np.full(len(owner), self.line_break, np.int32)
        ids[spaced[owner]] = after_space
        ids[~spaced[owner] & ~is_break[owner]] = np.delete(after_break, breaks)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, NOT_PLAIN).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", texts)
        marked = pc.replace_substring(pc.replace_substring(plain, " ", "\x01 "), "\n", "\x01\n\x01")
        split = pc.split_pattern(marked, "\x01")
        coded = split.flatten().dictionary_encode()
        ids_of_word = self._distinct(coded.dictionary)
        counts = pc.list_value_length(ids_of_word).to_numpy()[coded.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(pc.list_value_length(split).to_numpy())]
        found = np.split(ids_of_word.take(coded.indices).flatten().to_numpy(), ends[:-1])
        for at in np.flatnonzero(odd):
            found[at] = np.array(self.whole.encode(texts[int(at)].as_py(), add_special_tokens=False).ids, np.int32)
        return found


def in_order(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers in input order; an item that does not fit opens the next bin."""
    bins: list[list[int]] = []
    room = -1
    for item, length in enumerate(lengths):
        if length > room:
            bins.append([])
            room = capacity
        bins[-1].append(item)
        room -= length
    return bins


def _leaving(items: list[int], sizes: np.ndarray) -> dict[int, tuple[int, ...]]:
    """None, one or two of the items for each total length that these can have, the fewest items first."""
    alike: dict[int, list[int]] = {}
    for item in items:
        alike.setdefault(int(sizes[item]), []).append(item)
    some = [item for same in alike.values() for item in same[:2]]
    choices: dict[int, tuple[int, ...]] = {0: ()}
    for item in some:
        choices.setdefault(int(sizes[item]), (item,))
    for k, one in enumerate(some):
        for other in some[:k]:
            choices.setdefault(int(sizes[one] + sizes[other]), (one, other))
    return choices


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Fill bins by exchanges with other underfull ones until as many as possible are empty.

    Bins with the longest items come first, as the fewest items fit beside those. Each takes one item at a time and
    gives none, one or two for it: the step that fills it most among those that add to the sum of squared fills.
    """
    bins, sizes = [list(items) for items in bins], np.array(lengths, np.int64)
    owner = np.zeros(len(sizes), np.int64)
    for which, items in enumerate(bins):
        owner[items] = which
    fill = np.bincount(owner, sizes, len(bins)).astype(np.int64)
    least, improved = -(-int(fill.sum()) // capacity), True
    while improved and np.count_nonzero(fill) > least:
        improved = False
        giving = (fill > 0) & (fill < capacity)
        longest = np.zeros(len(bins), np.int64)
        np.maximum.at(longest, owner, sizes)
        for turn, taker in enumerate(np.argsort(-longest, kind="stable")):
            if turn % 256 == 0:
                offered = np.flatnonzero(giving[owner])
            if not giving[taker] or not fill[taker]:
                continue
            giving[taker] = False
            while fill[taker] < capacity:
                room, givers = capacity - fill[taker], owner[offered]
                # Squared fills grow when the taker ends fuller than the giver was.
                too_little = np.where(giving[givers], np.maximum(fill[givers] - fill[taker], 0), capacity)
                gain, taken, given = 0, -1, ()
                for length, leaving in _leaving(bins[taker], sizes).items():
                    gains = sizes[offered] - length
                    gains[(gains > room) | (gains <= too_little)] = 0
                    best = int(gains.argmax())
                    if gains[best] > gain:
                        gain, taken, given = int(gains[best]), int(offered[best]), leaving
                    if gain == room:
                        break
                if not gain:
                    break
                giver = owner[taken]
                bins[giver] = [item for item in bins[giver] if item != taken] + list(given)
                bins[taker] = [item for item in bins[taker] if item not in given] + [taken]
                owner[taken], owner[list(given)] = taker, giver
                fill[taker], fill[giver], improved = fill[taker] + gain, fill[giver] - gain, True
    return [items for items in bins if items]


def runs(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of neighbouring items that cover all, each of at most ``most`` in total besides its first item."""
    window = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(window)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def pieces_of(encoder: Encoder, keys: pa.Array, texts: pa.Array, capacity: int) -> tuple[pa.Array, list[tuple[int, int, np.ndarray]]]:
    """The key of each piece, and its number, start and token ids; nothing refers to the memory of the input."""
    owner, pieces = [], []
    for row, found in enumerate(encoder.encode(texts)):
        tokens = np.append(found, END_ID).astype(encoder.id_type)
        cuts = range(len(tokens) % capacity or capacity, len(tokens), capacity)
        for piece, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(tokens)])):
            owner.append(row)
            pieces.append((piece, a, tokens[a:b]))
    return keys.take(pa.array(owner, pa.int64())), pieces


def placed(keys: pa.Array, pieces: list[tuple[int, int, np.ndarray]], capacity: int, first_sequence: int) -> Iterator[pa.RecordBatch]:
    """Output rows of a group of pieces; returns the number after its last sequence."""
    number, start, ids = zip(*pieces)
    lengths = [len(tokens) for tokens in ids]
    bins = local_search(in_order(lengths, capacity), lengths, capacity)
    sequence, offset = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for which, items in enumerate(bins):
        sequence[items] = first_sequence + which
        offset[items] = np.cumsum([0] + [lengths[item] for item in items[:-1]])
    for a, b in runs(4 * np.array(lengths), PART_BYTES):
        yield pa.RecordBatch.from_arrays(
            [keys[a:b], pa.array(number[a:b], pa.int32()), pa.array(start[a:b], pa.int64()),
             pa.array([tokens.astype("<u4").tobytes() for tokens in ids[a:b]], pa.binary()), pa.array(sequence[a:b]), pa.array(offset[a:b])],
            ["doc_id", "piece", "start", "ids", "sequence_id", "offset"])
    return first_sequence + len(bins)


def packed_batches(batches: Iterator[pa.RecordBatch], folder: str, capacity: int, sequence: int) -> Iterator[pa.RecordBatch]:
    """Output rows for batches of keys and texts; sequences are numbered from ``sequence`` on."""
    encoder = Encoder(folder)
    keys, pieces, rows, size = [], [], 0, 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
        for a, b in runs(sizes, PART_BYTES):
            n_bytes = int(sizes[a:b].sum(dtype=np.int64))
            if pieces and (rows + b - a > GROUP_ROWS or size + n_bytes > GROUP_BYTES):
                sequence = yield from placed(pa.concat_arrays(keys), pieces, capacity, sequence)
                keys, pieces, rows, size = [], [], 0, 0
            found = pieces_of(encoder, batch.column(0)[a:b], batch.column(1)[a:b], capacity)
            keys.append(found[0])
            pieces += found[1]
            rows, size = rows + b - a, size + n_bytes
    if pieces:
        yield from placed(pa.concat_arrays(keys), pieces, capacity, sequence)


def packed(documents: DataFrame, tokenizer_dir: str | None = None, text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its place in its document and in its sequence, and its token ids.

    ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer_dir`` (default: the environment
    variable ``TOKENIZER_DIR``) must hold the vocabulary on every executor.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def packed_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        return packed_batches(batches, folder, capacity, TaskContext.get().partitionId() << 32)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(packed_task, SCHEMA)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    return packed(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

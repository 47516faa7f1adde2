"""Pack tokenised documents into sequences of a fixed length, best fit first.

Texts are turned into pieces where they are read.  Only the pieces' lengths and
ids are then spread evenly by a hash, so that every task packs a fair mix of
long and short ones, in blocks of a bounded number of tokens.  Within a block, pieces are placed by decreasing length into the open sequence
with the tightest sufficient room, found with a segment tree over capacities.
"""

from __future__ import annotations

import base64
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.llm.words import WORD_BYTES, each_text, in_small_batches

ship_by_value(__name__)

# How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

CUT_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES = f"{CUT_PIECES}, sequence_id long, offset long"


class Capacities:
    """Open sequences by remaining room: a segment tree of counts over 0..size."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list] = [[] for _ in range(size + 1)]

    def add(self, room: int, sequence) -> None:
        self.open[room].append(sequence)
        node = self.leaves + room
        while node:
            self.counts[node] += 1
            node >>= 1

    def take_tightest(self, length: int):
        """Remove and return (room, sequence) with the least room >= length, or None."""
        counts, node = self.counts, self.leaves + length
        if not counts[node]:
            # Climb to the first subtree to the right that holds an open sequence, then go down its left edge.
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not counts[node]:
                    node += 1
        room = node - self.leaves
        while node:
            counts[node] -= 1
            node >>= 1
        return room, self.open[room].pop()


def best_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(sequence, offset) for each length, by best-fit decreasing; sequences count from 0."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    rooms, sequences = Capacities(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take_tightest(lengths[i]) if lengths[i] < size else None
        if found is None:
            found = size, sequences
            sequences += 1
        room, sequence = found
        placed[i] = sequence, size - room
        if room > lengths[i]:
            rooms.add(room - lengths[i], sequence)
    return placed


class TokenBytes:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    A word after a single space is tokenised on its own, so its ids are looked
    up once and reused; texts with runs of white space or with the end-of-text
    marker are tokenised whole.
    """

    def __init__(self, vocabulary: bytes, most_bytes: int = 96 << 20):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.words: dict[str, bytes] = {}
        self.most_bytes, self.held = most_bytes, 0
        self.irregular = re.compile(r"\s\s|" + re.escape(END_OF_TEXT)).search

    def whole(self, text: str) -> bytes:
        return _id_bytes(self.encoding.encode(text, allowed_special="all"))

    def __call__(self, text: str) -> bytes:
        if self.irregular(text):
            return self.whole(text)
        first, *words = text.split(" ")
        known = self.words
        try:
            tail = b"".join(map(known.__getitem__, words))
        except KeyError:
            if self.held > self.most_bytes:
                known.clear()
                self.held = 0
            encode = self.encoding.encode_ordinary
            for word in set(words).difference(known):
                known[word] = ids = _id_bytes(encode(" " + word))
                self.held += WORD_BYTES + len(word) + len(ids)
            tail = b"".join(map(known.__getitem__, words))
        return _id_bytes(self.encoding.encode_ordinary(first)) + tail


def _id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def _cut_records(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    columns = zip(*pieces) if pieces else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def read_vocabulary(path: str) -> bytes:
    """A rank file (base64 token, rank per line) of a byte-level vocabulary."""
    with open(path, "rb") as f:
        return f.read()


def pack_documents(
    docs: DataFrame, vocabulary: bytes, end_id: int = 2, size: int = 1024, block_tokens: int = 16_000_000
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of ``size`` tokens.

    A document is its token ids and ``end_id``; null texts are empty.  One that
    is longer than a sequence is cut into full pieces, of which only the first
    may be shorter.  Returns one row per piece: doc_id, piece (from 0), start
    (ids of the document before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), sequence_id and offset.  Pieces of
    one sequence fill it from offset 0 without gaps.

    ``vocabulary`` is the content of a rank file, see ``read_vocabulary``.  A task
    holds the piece list of ``block_tokens`` tokens; every block leaves at most a
    few sequences partly filled.
    """

    def cut(batches):
        tokens = TokenBytes(vocabulary)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            pieces = []
            for doc_id, text in zip(*map(each_text, batch.columns)):
                ids = memoryview(tokens(text or "") + end)
                count = len(ids) // 4
                start, length, piece = 0, (count - 1) % size + 1, 0
                while start < count:
                    pieces.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, length, piece = start + length, size, piece + 1
            yield _cut_records(pieces)

    def pack(batches):
        task = TaskContext.get().partitionId()
        packed = held = 0
        pieces: list[pa.RecordBatch] = []

        def packed_block():
            nonlocal packed
            block = pa.Table.from_batches(pieces)
            places = best_fit(block.column("length").to_pylist(), size)
            sequences = pa.array([(task << 40) + packed + s for s, _ in places])
            packed += 1 + max(s for s, _ in places)
            offsets = pa.array([o for _, o in places])
            yield from block.append_column("sequence_id", sequences).append_column("offset", offsets).to_batches()

        for batch in batches:
            pieces.append(batch)
            held += pc.sum(batch.column("length")).as_py() or 0
            if held >= block_tokens:
                yield from packed_block()
                pieces, held = [], 0
        if held:
            yield from packed_block()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spread = F.xxhash64("doc_id", "piece", "ids_crc32")
    pieces = in_small_batches(texts).mapInArrow(cut, CUT_PIECES).repartition(spread)
    # In a fixed order, a task that runs again packs as it did before.
    return pieces.sortWithinPartitions(spread, "doc_id", "piece").mapInArrow(pack, PIECES)

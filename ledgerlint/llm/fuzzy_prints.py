"""Link texts by SimHash fingerprints that differ in a few bits, found with a Golay code.

A 64-bit fingerprint is cut into three segments.  Of four differing bits, either
one segment holds none, or two segments hold one each.  So two fingerprints meet
if they share a whole segment, or the keys of two segments: each segment is
decoded to the codewords of the binary Golay code within four bits, one or six,
and any two words that differ in one bit have the nearest codeword of the one
among those of the other.  All that meet are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.llm.words import each_text, in_small_batches
from ledgerlint.operators.graph import components
from ledgerlint.session import new_work_dir

ship_by_value(__name__)

SHINGLE_WORDS = 4
SEED = 42
MOST_DIFFERING = 4
# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# The Golay code's generator, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
# Fingerprints of a bucket are compared in blocks of about so many.
BLOCK_PRINTS = 8192
# Shingle hashes whose bits are counted at a time.
COUNTED_HASHES = 1 << 16


def text_print(text: bytes) -> int:
    """SimHash of a UTF-8 text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z and the six ASCII white-space characters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE_WORDS, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[i:j], SEED) for i, j in spans), "<u8", len(words) - last)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_HASHES):
        run = hashes[i : i + COUNTED_HASHES]
        counts += np.unpackbits(run.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: equal for words that differ by a codeword."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - 11)
    return rest


def error_patterns() -> np.ndarray:
    """For each syndrome the errors of up to four bits that cause it, fewest bits first; -1 fills the rows."""
    errors = np.array([sum(1 << i for i in bits) for n in range(5) for bits in combinations(range(23), n)])
    table = np.full((1 << 11, 6), -1)
    used = np.zeros(1 << 11, int)
    for error, syndrome in zip(errors.tolist(), syndromes(errors).tolist()):
        table[syndrome, used[syndrome]] = error
        used[syndrome] += 1
    return table


def near_codewords(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Numbers of all codewords within four bits of each word, the nearest first; -1 fills the rows."""
    errors = patterns[syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def bucket_keys(prints: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``prints``, key) of every bucket that a fingerprint belongs to."""
    segments = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    codes = [near_codewords(s, patterns) for s in segments]
    columns = [s + (kind << 24) for kind, s in enumerate(segments)]
    for kind, (s, t) in enumerate(combinations(range(len(SEGMENTS)), 2), len(SEGMENTS)):
        near = [(codes[s][:, 0], codes[t][:, i]) for i in range(6)] + [(codes[s][:, i], codes[t][:, 0]) for i in range(1, 6)]
        columns += [np.where((a < 0) | (b < 0), -1, (kind << 24) + (a << 12) + b) for a, b in near]
    keys = np.stack(columns, axis=1)
    owners, at = np.nonzero(keys >= 0)
    return owners, keys[owners, at]


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Fewest links that connect all fingerprints linked directly or through others."""
    links = []
    while len(prints) > 1:
        open_prints, prints = [prints[0]], prints[1:]
        while open_prints and len(prints):
            one = open_prints.pop()
            near = np.bitwise_count(prints ^ one) <= MOST_DIFFERING
            if near.any():
                found, prints = prints[near], prints[~near]
                links += [(one, other) for other in found]
                open_prints.extend(found)
    return links


def _links_in_buckets(batches):
    """Links within runs of equal buckets; a run that a batch cuts off goes on in the next."""
    held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(buckets, prints):
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        sizes = np.diff(np.r_[starts, len(buckets)])
        first, second = np.flatnonzero(buckets[1:] == buckets[:-1]), None
        pairs = np.repeat(sizes == 2, sizes)[first]
        first = first[pairs]
        second = first + 1
        near = np.bitwise_count(prints[first] ^ prints[second]) <= MOST_DIFFERING
        found = [*zip(prints[first][near], prints[second][near])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += spanning_links(prints[start : start + size])
        a, b = np.array(found, np.uint64).reshape(-1, 2).view(np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        buckets = np.r_[held[0], batch.column(0).to_numpy()]
        prints = np.r_[held[1], batch.column(1).to_numpy().view(np.uint64)]
        if len(buckets):
            cut = int(np.searchsorted(buckets, buckets[-1]))
            held = buckets[cut:], prints[cut:]
            if cut:
                yield links(buckets[:cut], prints[:cut])
    if len(held[0]):
        yield links(*held)


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def print_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of column ``print`` as all near pairs would."""

    def keys(batches):
        patterns = error_patterns()
        for batch in batches:
            values = batch.column(0).to_numpy()
            owners, found = bucket_keys(values.view(np.uint64), patterns)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(values[owners])], ["key", "print"])

    members = _written(prints.select("print").mapInArrow(keys, "key long, print long"), "print-buckets")
    blocks = F.ceil(F.col("size") / BLOCK_PRINTS)
    crowded = _written(
        members.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_PRINTS).select("key", blocks.alias("blocks")),
        "crowded-buckets",
    )
    # Every block of a crowded bucket meets every other one; other buckets are one block.
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    met = (
        members.join(crowded, "key", "left")
        .fillna(1, ["blocks"])
        .select("key", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "print")
    )
    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links_in_buckets, "a long, b long")


def linked_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (doc_id, text).

    Texts are compared by their four-word shingles, repeats included, in lower
    case (A-Z only).  Fingerprints link at four or fewer differing bits; component_id
    is the smallest doc_id that links lead to, the document's own included.

    Null, empty and blank texts have the fingerprint 0 and link like any other.
    Repeated rows stay.  Rows with a null doc_id link others but give no
    component id; it is null where no linked row has an id.
    """

    def mark(batches):
        for batch in batches:
            found = np.array([text_print(text or b"") for text in each_text(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    rows = _written(in_small_batches(texts).mapInArrow(mark, "doc_id long, print long"), "text-prints")
    prints = _written(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    classes = _written(components(print_links(prints)).toDF("print", "class"), "linked-prints")
    smallest = (
        prints.join(classes, "print", "left")
        .withColumn("class", F.coalesce("class", "print"))
        .select("print", "class", "first")
    )
    named = smallest.groupBy("class").agg(F.min("first").alias("component_id"))
    by_print = smallest.join(named, "class").select("print", "component_id")
    return rows.join(by_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

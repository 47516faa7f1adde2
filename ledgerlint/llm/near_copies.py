"""Group near copies by order-aware sketches and verified alignments.

A document is the sequence of its five-word shingles, each labelled with its
occurrence number.  For several seeded hash functions, the two shingles with the
smallest hashes are kept in text order (order MinHash): two documents agree on
such a pair the more often, the more shingles they share in the same order.
Documents that agree on two pairs of one band become candidates, and a banded
alignment of their words decides: a changed word breaks five shingles, but counts
as one difference.  In scripts written without spaces, every character is a word.

Exact copies are reduced to one document before any comparison.  Within a bucket,
all members are first compared with its first document, which settles groups of
copies in one step.  Where a bucket still holds several classes, its members are
compared across classes, only until their classes meet.

A crowded bucket is cut into blocks that any task can take, and every block meets
every other one, so that no pair between classes is left out.  Only the blocks of
its first document's class, mostly the largest, do not meet one another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.llm.words import in_small_batches
from ledgerlint.operators.graph import components
from ledgerlint.session import new_work_dir

ship_by_value(__name__)

SHINGLE_WORDS = 5
BANDS = 16
PAIRS_PER_BAND = 2
# Shingles hashed at a time, so that a step's arrays stay in the processor's cache.
RUN_SHINGLES = 60_000
POSITION_BITS = np.uint64(32)
# Texts are compared with one another in blocks of about so many texts and words at most.
BLOCK_TEXTS = 256
BLOCK_WORDS = 1 << 20
# Words counted at a time when the texts of a block are compared.
COUNTED_WORDS = 4096


# Characters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def text_words() -> Column:
    """The words of column ``text``, in lower case."""
    text = F.lower("text")
    single = F.regexp_replace(text, f"([{UNSPACED}])", " $1 ")
    return F.filter(F.split(F.when(text.rlike(f"[{UNSPACED}]"), single).otherwise(text), r"\s+"), lambda w: w != "")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingles(words: np.ndarray) -> np.ndarray:
    """64-bit hashes of a document's shingles, from its word hashes; a short text is one shingle."""
    if not len(words):
        return words.astype(np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        out = _mixed(out + words[i : i + n].astype(np.uint64))
    return out


def _occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurred before in the sequence."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    fresh = np.r_[True, ordered[1:] != ordered[:-1]]
    out = np.zeros(len(values), np.uint64)
    if not fresh.all():
        index = np.arange(len(values))
        out[order] = (index - np.maximum.accumulate(np.where(fresh, index, 0))).astype(np.uint64)
    return out


def band_keys(sequences: list[np.ndarray]) -> np.ndarray:
    """One key per band for each shingle sequence (none of them empty)."""
    labelled = [_mixed(s + _occurrences(s) * np.uint64(0xD6E8FEB86659FD93)) for s in sequences]
    lengths = np.array([len(s) for s in sequences])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    flat = np.concatenate(labelled)
    positions = np.concatenate([np.arange(n, dtype=np.uint64) for n in lengths])
    place = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    keys = np.zeros((len(sequences), BANDS), np.uint64)
    for function in range(BANDS * PAIRS_PER_BAND):
        hashed = _mixed(flat + np.uint64((function + 1) * 0xA0761D6478BD642F & (1 << 64) - 1)) & ~place | positions
        first = np.minimum.reduceat(hashed, starts)
        at = starts + (first & place).astype(np.int64)
        hashed[np.minimum(at, len(hashed) - 1)] = np.uint64((1 << 64) - 1)
        second = np.minimum.reduceat(hashed, starts)
        in_order = (first & place) < (second & place)
        a, b = first >> POSITION_BITS, second >> POSITION_BITS
        pair = _mixed(np.where(in_order, a, b)) + np.where(in_order, b, a)
        band = function // PAIRS_PER_BAND
        keys[:, band] = _mixed(keys[:, band] + pair + np.uint64(band + 1))
    return keys


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared words in order, over all words of both; exact from ``least`` up, else below it.

    Only positions that an alignment of at least ``least`` can reach are
    compared (a band around the diagonal).  Each row is one step on an integer
    that has a bit for every position of the other text.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    short = min(len(a), len(b))
    differing = np.flatnonzero(a[:short] != b[:short])
    head = int(differing[0]) if len(differing) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differing = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
    tail = int(differing[0]) if len(differing) else short
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    same = head + tail
    if len(a) and len(b):
        width = int(total * (1 - least) / (1 + least)) + 1
        places: dict[int, int] = {}
        for i, value in enumerate(a.tolist()):
            places[value] = places.get(value, 0) | 1 << i
        full = (1 << len(a)) - 1
        row = full
        for j, value in enumerate(b.tolist()):
            match = places.get(value, 0)
            if match:
                low = max(0, j - width)
                match = match >> low << low & (1 << j + width + 1) - 1
            taken = row & match
            row = (row + taken | row - taken) & full
        same += len(a) - row.bit_count()
    return same / (total - same)


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, content (digest of the words), number of words and band keys of every text that has words."""
    words = text_words()

    def sketch(batches):
        for batch in batches:
            flat = batch.column(1)
            offsets = flat.offsets.to_numpy()
            values = flat.values.to_numpy(zero_copy_only=False).view(np.uint64)
            worded = np.diff(offsets) > 0
            keys, run, held = [], [], 0
            for start, end in zip(offsets[:-1][worded], offsets[1:][worded]):
                run.append(shingles(values[start:end]))
                held += end - start
                if held >= RUN_SHINGLES:
                    keys.append(band_keys(run))
                    run, held = [], 0
            if run:
                keys.append(band_keys(run))
            found = np.concatenate(keys).view(np.int64) if keys else np.zeros((0, BANDS), np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, BANDS, dtype=np.int32)), pa.array(found.ravel()))
            ids, content = (batch.column(i).filter(pa.array(worded)) for i in (0, 2))
            counts = pa.array(np.diff(offsets)[worded].astype(np.int64))
            yield pa.RecordBatch.from_arrays([ids, content, counts, lists], ["doc_id", "content", "n_words", "keys"])

    content = F.concat(F.hex(F.xxhash64("words")), F.lit("-"), F.hex(F.xxhash64(F.lit(SHINGLE_WORDS), "words")))
    return (
        in_small_batches(docs)
        .select("doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
        .select("doc_id", "words", content.alias("content"))
        .mapInArrow(sketch, "doc_id long, content string, n_words long, keys array<long>")
    )


def _mostly(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``docs`` with a ``wanted`` doc_id and few others, without moving any text.

    The wanted ids are marked in a bit set of fixed size (2 ** 24 bits in at most
    2 ** 18 rows, about 4 MB), which every task gets whatever the number of ids.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    marks = wanted.withColumn("place", place).groupBy(F.expr("place div 64").alias("block")).agg(F.bit_or(bit).alias("marks"))
    marked = docs.withColumn("place", place).withColumn("block", F.expr("place div 64")).join(F.broadcast(marks), "block")
    return marked.where(F.col("marks").bitwiseAND(bit) != 0).select(*docs.columns)


def _compared_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and word hashes of the ``wanted`` documents (and few others), written; one row per text of an id."""
    path = new_work_dir(docs.sparkSession, "compared-words")
    (
        _mostly(docs, wanted)
        .select("doc_id", F.transform(text_words(), lambda w: F.hash(w)).alias("words"))
        .groupBy("doc_id", F.xxhash64("words"))
        .agg(F.first("words").alias("words"))
        .select("doc_id", "words")
        .write.parquet(path)
    )
    return docs.sparkSession.read.parquet(path)


def _linked(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Those (a, b) of ``pairs`` whose aligned share is at least ``least``, written."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "candidates")
    pairs.distinct().write.parquet(path)
    pairs = spark.read.parquet(path)
    hashed = _compared_words(docs, pairs.select("a").unionAll(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id"))

    def compare(batches):
        for batch in batches:
            ours, theirs = batch.column(2), batch.column(3)
            same = []
            for i in range(len(batch)):
                a, b = (x[i].values.to_numpy() for x in (ours, theirs))
                same.append(aligned_share(a, b, least) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    path = new_work_dir(spark, "verified")
    (
        in_small_batches(pairs)
        .join(hashed.select(F.col("doc_id").alias("a"), F.col("words").alias("ours")), "a")
        .join(hashed.select(F.col("doc_id").alias("b"), F.col("words").alias("theirs")), "b")
        .select("a", "b", "ours", "theirs")
        .mapInArrow(compare, "a long, b long")
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def _shared_counts(sequences: list[np.ndarray]) -> np.ndarray:
    """Number of words that each two sequences share in any order."""
    labelled = np.concatenate([_mixed(s.astype(np.uint64) + _occurrences(s) * np.uint64(0xD6E8FEB86659FD93)) for s in sequences])
    owners = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    order = np.argsort(labelled, kind="stable")
    labelled, owners = labelled[order], owners[order]
    fresh = np.r_[True, labelled[1:] != labelled[:-1]]
    number = np.cumsum(fresh) - 1
    common = np.bincount(number)[number] > 1
    owners, number = owners[common], np.cumsum(fresh[common]) - 1
    shared = np.zeros((len(sequences), len(sequences)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COUNTED_WORDS):
        low, high = np.searchsorted(number, [start, start + COUNTED_WORDS])
        holds = np.zeros((len(sequences), COUNTED_WORDS), np.float32)
        holds[owners[low:high], number[low:high] - start] = 1
        shared += holds @ holds.T
    return shared


def _links_in_block(table: pa.Table, least: float) -> pa.Table:
    """Links that join different classes within one block of texts, or between two blocks.

    A pair that agrees on several bands is compared in the bucket of the first.
    """
    docs, classes, n_words, block = (table.column(c).to_numpy() for c in ("doc", "class", "n_words", "block"))
    band = table.column("band")[0].as_py()
    keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(docs), -1)
    apart = (classes[:, None] != classes) & (np.minimum(n_words[:, None], n_words) >= least * np.maximum(n_words[:, None], n_words))
    if block.min() != block.max():
        apart &= block[:, None] != block
    for earlier in range(band):
        apart &= keys[:, None, earlier] != keys[:, earlier]
    links = []
    open_texts = np.flatnonzero(apart.any(1))
    if len(open_texts):
        texts = table.column("words").combine_chunks()
        sequences = [texts[i].values.to_numpy() for i in open_texts.tolist()]
        docs, classes, apart = docs[open_texts], classes[open_texts], apart[np.ix_(open_texts, open_texts)]
        # An alignment holds no more words than the texts share in any order.
        shared = _shared_counts(sequences)
        lengths = np.array([len(s) for s in sequences])
        apart &= shared >= least * (lengths[:, None] + lengths - shared) - 0.5
        for i, j in np.argwhere(np.triu(apart, 1)).tolist():
            if classes[i] != classes[j] and aligned_share(sequences[i], sequences[j], least) >= least:
                links.append((docs[i], docs[j]))
                classes = np.where(classes == classes[j], classes[i], classes)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between_classes(members: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Links between ``members`` of a bucket that are in different classes so far, written.

    ``members`` has doc, class, n_words, keys, and the band and key of the bucket.
    """
    spark = docs.sparkSession
    own = ["doc", "class", "n_words", "keys", "band", "key"]
    path = new_work_dir(spark, "buckets")
    members.select(*own).write.parquet(path)
    members = spark.read.parquet(path)
    # A bucket's first document leads; mostly, many others are in its class already.
    by_class = members.groupBy("key", "class").agg(
        F.count("*").alias("texts"), F.sum("n_words").alias("words"), F.min("doc").alias("first")
    )
    leading = by_class.groupBy("key").agg(
        F.count("*").alias("classes"),
        F.min_by(F.struct("class", "texts", "words"), "first").alias("led"),
        F.sum("texts").alias("texts"),
        F.sum("words").alias("words"),
    )

    def blocks(texts: str, words: str) -> Column:
        return F.ceil(F.greatest(F.expr(f"({texts}) / {BLOCK_TEXTS}"), F.expr(f"({words}) / {BLOCK_WORDS}")))

    # Blocks of other classes come first; a bucket that fits in one block is not divided.
    divided = blocks("texts", "words") > 1
    shared = leading.where("classes > 1").select(
        "key",
        F.col("led.class").alias("led"),
        F.when(divided, blocks("texts - led.texts", "words - led.words")).otherwise(1).alias("others"),
        F.when(divided, blocks("led.texts", "led.words")).otherwise(0).alias("followers"),
    )
    placed = (
        members.join(shared, "key")
        .withColumn("follows", F.expr("class = led"))
        .withColumn(
            "block", F.expr("if(follows and followers > 0, others + pmod(xxhash64(doc), followers), pmod(xxhash64(doc), others))")
        )
        .withColumn("partners", F.expr("if(follows, others, others + followers)"))
    )
    path = new_work_dir(spark, "bucket-blocks")
    placed.write.parquet(path)
    placed = spark.read.parquet(path)
    hashed = _compared_words(docs, placed.select(F.col("doc").alias("doc_id")).distinct())
    path = new_work_dir(spark, "links-between-classes")
    (
        placed.withColumn("with", F.explode(F.expr("sequence(0L, partners - 1)")))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
        .join(hashed.withColumnRenamed("doc_id", "doc"), "doc")
        .select(*own, "words", "block", "low", "high")
        .groupBy("key", "low", "high")
        .applyInArrow(lambda table: _links_in_block(table, least), "a long, b long")
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every linked document; the class id is its smallest document id."""
    return components(links).toDF("doc_id", "class_id")


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Class and links of every document of ``docs`` (doc_id, text).

    Returns one row per distinct doc_id with class_id, the smallest doc_id among
    its near copies and theirs in turn (itself if it has none).
    Two texts are near copies if the words they share, in order, are at least
    ``least`` of all their words; case and white space do not matter.

    Null texts and texts without words are alone in their class.  An id with
    several texts joins the classes of all of them.  Rows with a null doc_id are
    left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id is not null"
    )
    path = new_work_dir(spark, "sketches")
    _sketched(docs).write.parquet(path)
    sketches = spark.read.parquet(path)
    contents = sketches.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.min("n_words").alias("n_words"), F.min_by("keys", "doc_id").alias("keys")
    )
    path = new_work_dir(spark, "distinct-texts")
    contents.write.parquet(path)
    contents = spark.read.parquet(path)

    members = contents.select(F.col("first").alias("doc"), "n_words", "keys", F.posexplode("keys").alias("band", "key"))
    buckets = members.groupBy("key").agg(F.min("doc").alias("leader"), F.count("*").alias("size")).where("size > 1").drop("size")
    path = new_work_dir(spark, "bucket-members")
    members.join(buckets, "key").write.parquet(path)
    members = spark.read.parquet(path)
    led = members.where("doc != leader").select(F.col("leader").alias("a"), F.col("doc").alias("b"))
    classes = connected(_linked(led, docs, least))
    members = members.join(classes.withColumnRenamed("doc_id", "doc"), "doc", "left").withColumn("class", F.coalesce("class_id", "doc"))
    classes = connected(_links_between_classes(members, docs, least).unionAll(classes))

    same_text = contents.select("content", "first")
    found = (
        sketches.select("doc_id", "content")
        .join(same_text, "content")
        .join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("class_id", "first")).alias("class_id"))
    )
    everyone = docs.select("doc_id").distinct().join(found, "doc_id", "left")
    return everyone.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of each class of near copies, that with the smallest doc_id.

    Rows are compared by their own texts, whatever their ids: repeated rows are
    copies, and rows with a null doc_id take part (and come last in a class).
    """
    spark = docs.sparkSession
    number = "_".join([*docs.columns, "number"])  # no column has this name
    path = new_work_dir(spark, "numbered-rows")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = near_copies(rows.select(F.col(number).alias("doc_id"), "text"), least).withColumnRenamed("doc_id", number)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    first = rows.select("doc_id", number).join(classes, number).groupBy("class_id").agg(F.min_by(number, order).alias(number))
    return rows.join(first.select(number), number, "left_semi").select(*docs.columns)

"""Mix document sources to target weights.

The mix is made of blocks of equal word counts.  Blocks are awarded to the
sources one after another by the highest quotient ``weight / (2 * awarded + 1)``
(Sainte-Laguë), so that every prefix of the mix, and with it every shard of
consecutive blocks, holds each source in proportion.  Each source's documents
lie on a line in a seeded order; its blocks are taken from that line in turn,
starting over at its end, so that no document is repeated before all others of
its source were used, and none is used more than ``max_repeats`` times.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"

# Each source's line is built from this many sections, so that one source that
# holds most of the rows is still ordered by many tasks.
SECTIONS = 1024


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def awarded_blocks(weights: Sequence[float], blocks: int) -> list[int]:
    """Blocks per source after ``blocks`` awards by highest quotient; ties go to the earlier source."""
    total = sum(weights)
    if total <= 0:
        return [0] * len(weights)
    won = [int(w * blocks / total + 0.5) for w in weights]
    # Rounding is the quotient rule for some divisor; single awards correct the sum.
    missing = blocks - sum(won)
    if missing > 0:
        heap = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, won)) if w > 0]
        heapq.heapify(heap)
        for _ in range(missing):
            _, i = heap[0]
            won[i] += 1
            heapq.heapreplace(heap, (-weights[i] / (2 * won[i] + 1), i))
    elif missing < 0:
        heap = [(w / (2 * n - 1), -i) for i, (w, n) in enumerate(zip(weights, won)) if n > 0]
        heapq.heapify(heap)
        for _ in range(-missing):
            _, i = heapq.heappop(heap)
            won[-i] -= 1
            if won[-i]:
                heapq.heappush(heap, (weights[-i] / (2 * won[-i] - 1), i))
    return won


def shard_quotas(weights: Sequence[float], shard: int, blocks_per_shard: int) -> list[int]:
    """Blocks of each source in one shard of the mix."""
    upto = awarded_blocks(weights, (shard + 1) * blocks_per_shard)
    before = awarded_blocks(weights, shard * blocks_per_shard)
    return [a - b for a, b in zip(upto, before)]


def target_words(weights: Sequence[float], sizes: Sequence[int], max_repeats: int = 3) -> list[float]:
    """Share the words of all sources by weight; what a source cannot fill is shared anew."""
    targets: dict[int, float] = {}
    left, open_ = float(sum(sizes)), [i for i, w in enumerate(weights) if w > 0]
    while open_:
        scale = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale > max_repeats * sizes[i]]
        if not full:
            return [targets.get(i, weights[i] * scale if i in open_ else 0.0) for i in range(len(sizes))]
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
            open_.remove(i)
    return [targets.get(i, 0.0) for i in range(len(sizes))]


def mix_sources(
    docs: DataFrame,
    weights: Callable[[list], list[float]],
    block_words: int = 32,
    blocks_per_shard: int = 32768,
    max_repeats: int = 3,
    seed: int = 17,
    keep_rows: bool = False,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  ``weights`` gets the
    source names by code point (null last) and returns one weight for each.
    The result has one row per input row: doc_id, source, size (words),
    source_size, target (words of its source in the mix), taken (words taken,
    repeats counted), copies (how often the mix reaches the document's start)
    and first_shard (the shard of the mix that its first taken word falls in;
    null if nothing is taken).  With ``keep_rows`` the input row itself comes
    along as the struct ``row``.

    Null texts have no words: size and taken are 0.  Null sources form one
    source.  Repeated rows are separate documents.  The plan holds one entry
    per source; everything else stays distributed.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("place"),
        *([F.struct(*[docs[c] for c in docs.columns]).alias("row")] if keep_rows else []),
    ).withColumn("section", F.pmod("place", F.lit(SECTIONS)))
    if not keep_rows:  # count the words once: the table is read again below
        path = new_work_dir(spark, "word-counts")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)

    parts = rows.groupBy("source_key", "section").agg(
        F.sum("size").alias("words"), F.first("source").alias("source")
    )
    path = new_work_dir(spark, "source-sections")
    parts.write.parquet(path)
    parts = spark.read.parquet(path)
    sources = parts.groupBy("source_key").agg(F.sum("words").alias("words"), F.first("source").alias("source")).collect()
    sources.sort(key=lambda r: (r.source is None, str(r.source)))
    sizes = [r.words for r in sources]
    shares = [float(w) for w in weights([r.source for r in sources])] if sources else []
    targets = target_words(shares, sizes, max_repeats)
    won = awarded_blocks(targets, round(sum(targets) / block_words))
    plan = spark.createDataFrame(
        [
            (r.source_key, r.words, t, min(n * block_words, max_repeats * r.words))
            for r, t, n in zip(sources, targets, won)
        ],
        "source_key string, source_size long, target double, mixed long",
    )

    line = Window.partitionBy("source_key").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "source_key", "section", F.coalesce(F.sum("words").over(line), F.lit(0)).alias("section_start")
    ).join(plan, "source_key")
    within = (
        Window.partitionBy("source_key", "section")
        .orderBy("place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, ["source_key", "section"]
    )
    begin = F.col("section_start") + F.col("before")
    laps = F.when(F.col("source_size") > 0, F.expr("mixed div source_size")).otherwise(F.lit(0))
    rest = F.col("mixed") - laps * F.col("source_size")
    taken = laps * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - begin))
    copies = F.when(F.col("size") > 0, laps + (begin < rest).cast("long")).otherwise(F.lit(0))
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
        copies.cast("int").alias("copies"),
        F.when(taken > 0, _shard_of(begin, targets, block_words, blocks_per_shard)).alias("first_shard"),
        *(["row"] if keep_rows else []),
    )


def _shard_of(begin: Column, targets: list[float], block_words: int, blocks_per_shard: int) -> Column:
    """The shard in which a source's block that holds word ``begin`` of its line is awarded."""
    # A block with quotient target / (2n + 1) comes after every block with a higher one.
    odd = 2 * F.floor(begin / F.lit(block_words)) + 1
    earlier = F.aggregate(
        F.array(*[F.lit(t) for t in targets]),
        F.lit(0).cast("long"),
        lambda n, t: n + F.greatest(F.lit(0).cast("long"), F.ceil((t * odd / F.col("target") - 1) / 2).cast("long")),
    )
    return F.expr("cast(null as long)") if not targets else F.floor(earlier / F.lit(blocks_per_shard)).cast("long")


def mixed_documents(docs: DataFrame, weights: Callable[[list], list[float]], **options) -> DataFrame:
    """The documents of the mix, whole, each as often as the mix takes it; columns as in ``docs``."""
    mixed = mix_sources(docs, weights, keep_rows=True, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

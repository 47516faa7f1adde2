"""Place documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` from a hash of the document
id and the child's own name, and the smallest draw wins.  A child's draws do
not depend on its siblings, so a changed weight moves documents only into or
out of the subtree whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slots are numbered per section of a shard, so that no task sorts a whole shard.
SECTIONS = 1024


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> list[list[list[float]]]:
    """Regions of racks of shards with weight 1 each; shards are numbered in order.

    A shard beyond full regions opens a region of its own, so that growing a
    full tree by one shard moves documents only into the new shard.
    """
    racks = [[1.0] * min(shards_per_rack, shards - i) for i in range(0, shards, shards_per_rack)]
    return [racks[i : i + racks_per_region] for i in range(0, len(racks), racks_per_region)]


def _drawn(weights: Column, key: Column, level: str, parent: Column) -> Column:
    """Index of the child with the smallest weighted draw."""

    def draw(weight, child):
        bits = F.xxhash64(key, F.lit(level), parent, child).bitwiseAND(F.lit((1 << 52) - 1))
        uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 52))
        return F.struct(
            F.when(weight > 0, -F.ln(uniform) / weight).otherwise(F.lit(float("inf"))).alias("draw"), child.alias("child")
        )

    return F.array_min(F.transform(weights, draw))["child"]


def tree_shard(key: Column, tree: list[list[list[float]]]) -> Column:
    """Shard number of ``key`` in a tree of regions, racks and shard weights."""
    numbers: list[list[int]] = []
    n = 0
    for region in tree:
        numbers.append([])
        for rack in region:
            numbers[-1].append(n)
            n += len(rack)
    first = F.lit(0)
    region = _drawn(F.array(*[F.lit(float(sum(map(sum, r)))) for r in tree]), key, "region", first)
    racks = F.array(*[F.array(*[F.lit(float(sum(rack))) for rack in r]) for r in tree])
    leaves = F.array(*[F.array(*[F.array(*[F.lit(float(w)) for w in rack]) for rack in r]) for r in tree])
    starts = F.array(*[F.array(*[F.lit(i) for i in r]) for r in numbers])
    # One struct per level keeps each draw from being repeated in the next expression.
    at_region = F.transform(F.array(region), lambda r: F.struct(r.alias("region"), _drawn(racks[r], key, "rack", r).alias("rack")))
    at_rack = F.transform(
        at_region,
        lambda x: starts[x["region"]][x["rack"]]
        + _drawn(leaves[x["region"]][x["rack"]], key, "shard", x["region"] * 65536 + x["rack"]),
    )
    return at_rack[0].cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard,
    slot (gapless from 0 within the shard) and grown_shard (the shard if there
    were one more).  Null texts count as empty; rows with one doc_id share a
    shard and take a slot each.
    """
    placed = docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        *_placement(shards),
        tree_shard(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"),
    )
    before = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.select(*_placement(shards))
        .groupBy("shard", "section")
        .count()
        .select("shard", "section", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "section").orderBy("doc_id", "size", "text_crc32")
    return (
        placed.withColumn("nth", F.row_number().over(within) - 1)
        .join(starts, ["shard", "section"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("nth")).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def _placement(shards: int) -> list[Column]:
    return [
        tree_shard(F.col("doc_id"), even_tree(shards)).alias("shard"),
        F.pmod(F.xxhash64(F.lit("section"), F.col("doc_id")), F.lit(SECTIONS)).alias("section"),
    ]

"""How quality filters overlap: what each removes in every order they can run in.

Documents are first counted by the set of filters they fail, so that the work
on filter orders depends on the number of such sets and not on the corpus.  A
min-plus product of the sets with the filters' positions gives the step at which
an order removes a document; counts are then added up by order and step.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value

ship_by_value(__name__)

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step (from 1) at which each order removes each row; filters + 1 if it stays.

    ``fails`` has a row per set of failed filters, ``positions`` a row per order
    with each filter's step: the result is their min-plus product.
    """
    never = fails.shape[1] + 1
    cost = np.where(fails, 0, never)
    return np.minimum((cost[:, None, :] + positions[None, :, :]).min(axis=2), never)


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` (one letter each) and step, zeros included.

    ``counts`` has part, mask (bit i is set where filter i fails), documents,
    good and toxic, one row per part and mask.
    """
    orders = list(permutations(range(len(filters))))

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        by_step = np.array(orders)
        positions = np.argsort(by_step, axis=1) + 1
        fails = (cells["mask"].to_numpy()[:, None] >> np.arange(len(filters)) & 1).astype(bool)
        steps = removal_steps(fails, positions)
        order = np.arange(len(orders))
        sums = {}
        for name in ("documents", "good", "toxic"):
            sums[name] = np.zeros((len(orders), len(filters) + 2), np.int64)
            np.add.at(sums[name], (order[None, :], steps), cells[name].to_numpy()[:, None])
        removed = sums["documents"][:, 1:-1]
        documents = cells["documents"].to_numpy()
        earlier = fails[:, None, :] & (steps[:, :, None] < positions[None])
        redundant = np.einsum("c,cof->of", documents, earlier.astype(np.int64))
        unique = documents @ (fails & (fails.sum(axis=1) == 1)[:, None])
        share = np.zeros(len(filters), np.int64)
        np.add.at(share, by_step, removed)
        return pd.DataFrame(
            {
                "part": cells["part"].iloc[0],
                "filter_order": np.repeat(["".join(filters[f] for f in o) for o in orders], len(filters)),
                "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
                "kept": (documents.sum() - np.cumsum(removed, axis=1)).ravel(),
                "removed": removed.ravel(),
                "redundant": np.take_along_axis(redundant, by_step, axis=1).ravel(),
                "unique_fails": unique[by_step].ravel(),
                "good_lost": sums["good"][:, 1:-1].ravel(),
                "toxic_lost": sums["toxic"][:, 1:-1].ravel(),
                "shapley": share[by_step].ravel(),
            }
        )

    return counts.groupBy("part").applyInPandas(audit, STEPS)


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of ``docs`` (doc_id, text, lang) counted by language and failed filters.

    The filters, from the lowest bit of ``mask``: A under 100 words; B under 80 %
    distinct words; C over 10 % capital letters A-Z; D any of ``#$%&*|``; E the
    same text as a document with a smaller id.  ``labels`` (doc_id, quality,
    toxic) tells good (quality 1) and toxic documents.

    Null texts are empty and a null language is ''.  Repeated rows all count, as
    copies only of smaller ids; rows without an id come after all others.  A
    document without a label is neither good nor toxic; with several, any 1 counts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    failing = [
        F.col("words") < 100,
        100 * F.col("different") < 80 * F.col("words"),
        100 * capitals > 10 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    rows = (
        docs.select("doc_id", text.alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"))
        .withColumn("split", words)
        .withColumns({"words": F.size("split"), "different": F.size(F.array_distinct("split"))})
        .select(
            "doc_id",
            "part",
            F.sha2("text", 256).alias("digest"),
            sum(fails.cast("int") * (1 << i) for i, fails in enumerate(failing)).alias("mask"),
        )
    )
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    alike = ["digest", "part", "mask", "good", "toxic"]
    # Copies are counted before they meet, so that no text, however common, burdens a task.
    counted = (
        rows.join(known, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc_id", *alike)
        .agg(F.count("*").alias("n"))
        .groupBy(*alike)
        .agg(F.sum("n").alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "n")).alias("first"))
        .withColumn("smallest", F.min(F.struct("first.no_id", "first.doc_id")).over(Window.partitionBy("digest")))
        .withColumn("originals", F.when(F.struct("first.no_id", "first.doc_id").eqNullSafe(F.col("smallest")), F.col("first.n")).otherwise(0))
    )
    copied = 1 << len(failing)
    cell = F.explode(
        F.array(
            F.struct("mask", F.col("originals").alias("n")),
            F.struct((F.col("mask") + copied).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
        )
    )
    return (
        counted.select("part", "good", "toxic", cell.alias("cell"))
        .where("cell.n > 0")
        .groupBy("part", F.col("cell.mask").alias("mask"))
        .agg(
            F.sum("cell.n").alias("documents"),
            F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic"),
        )
    )

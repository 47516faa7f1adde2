"""Search nearest vectors by inner product over balanced posting lists.

Cluster centroids, a bounded number, are learned from a bounded sample and kept
in memory with a graph of their neighbours.  Every vector is posted to its
nearest centroid and, near a boundary, also to others that are almost as near.
A query reads only the lists whose distance is within a ratio of the best, up to
a share of all lists: neighbours spread over more lists as their number grows.
Long lists are cut into chunks, so that many equal vectors do not meet in one
task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.session import new_work_dir

ship_by_value(__name__)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length.

    The nearest of them by distance has the largest inner product with a query.
    """
    rest = np.maximum(longest**2 - (vectors**2).sum(1), 0)
    return np.concatenate([vectors, np.sqrt(rest)[:, None]], axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0)


class CentroidGraph:
    """Centroids in memory, each linked to its nearest ones."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        near = _distances(centroids, centroids)
        self.links = np.argsort(near, axis=1)[:, 1 : links + 1]

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroid numbers, squared distances) of about the ``count`` nearest of each vector, nearest first.

        All vectors walk at once: each holds its best ``count`` centroids and
        looks at their links until none of the links is better.  Where the links
        would lead to most centroids anyway, all are compared.
        """
        total = len(self.centroids)
        if count * self.links.shape[1] >= total:
            distance = _distances(vectors, self.centroids)
            best = np.argsort(distance, axis=1, kind="stable")[:, :count]
            return best, np.take_along_axis(distance, best, 1)
        count, width = min(count, total), min(max(count, 4), total)
        entries = np.unique(np.linspace(0, total - 1, min(max(32, width), total)).astype(int))
        best = np.tile(entries, (len(vectors), 1))
        distance = _distances(vectors, self.centroids[entries])
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        np.put_along_axis(seen, best, True, axis=1)
        rows = np.arange(len(vectors))[:, None]
        moving = np.ones(len(vectors), bool)
        order = np.argsort(distance, axis=1)[:, :width]
        best, distance = best[rows, order], distance[rows, order]
        while moving.any():
            at = np.flatnonzero(moving)
            links = self.links[best[at]].reshape(len(at), -1)
            fresh = ~seen[at[:, None], links]
            seen[at[:, None], links] = True
            steps = self.centroids[links] - vectors[at][:, None]
            found = np.where(fresh, np.einsum("ijk,ijk->ij", steps, steps), np.inf)
            both = np.concatenate([best[at], links], axis=1)
            far = np.concatenate([distance[at], found], axis=1)
            # A link may be listed twice: only its first place counts.
            order = np.argsort(both, axis=1, kind="stable")
            ordered = np.take_along_axis(both, order, 1)
            repeat = np.zeros_like(both, bool)
            np.put_along_axis(repeat, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
            far[repeat] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            new = np.take_along_axis(both, order, 1)
            moving[at] = (new != best[at]).any(1)
            best[at], distance[at] = new, np.take_along_axis(far, order, 1)
        return best[:, :count], distance[:, :count]


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 6, seed: int = 7) -> np.ndarray:
    """Centroids of ``sample`` by k-means; crowded ones are divided so that lists stay balanced."""
    draw = np.random.default_rng(seed)
    centroids = sample[draw.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([_distances(part, centroids).argmin(1) for part in np.array_split(sample, max(1, len(sample) // 4096))])
        members = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centroids)
        # An empty or tiny cluster takes a random member of the most crowded ones.
        crowded = np.argsort(-members)
        small = np.flatnonzero(members < len(sample) / len(centroids) / 8)[: len(centroids) // 4]
        for place, source in zip(small, crowded):
            if members[source] > 3 * len(sample) / len(centroids):
                centroids[place] = sample[draw.choice(np.flatnonzero(nearest == source))]
    return centroids


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding of rows whose vector is not null, empty or zero and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def nearest_vectors(
    rows: DataFrame,
    queries: DataFrame,
    nearest: int = 20,
    list_size: int = 128,
    most_centroids: int = 8192,
    sample: int = 40000,
    copies: int = 4,
    boundary: float = 1.15,
    lists: int = 64,
    lists_share: float = 0.125,
    search: float = 1.8,
    chunk: int = 1024,
) -> DataFrame:
    """The ``nearest`` rows of each query by inner product, found over posting lists.

    ``rows`` and ``queries`` have vec_id and embedding.  Returns query_id, rank
    (from 1), vec_id and score (inner product in double precision); a query's
    own vec_id is no candidate, and ties go to the smaller vec_id.  Vectors that
    are null, zero or hold a null or non-finite component take no part.

    There is one centroid for about ``list_size`` rows, ``most_centroids`` at
    most, learned from about ``sample`` rows.  A row is posted to up to ``copies``
    centroids within ``boundary`` times its smallest distance.  A query reads up
    to ``lists`` lists, or ``lists_share`` of all if that is more, within ``search``
    times.  Queries that find fewer than
    ``nearest`` rows that way read all lists.  Rows that repeat a vec_id with the
    same vector count once.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "vectors")
    usable_vectors(rows).withColumn("length", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).write.parquet(path)
    rows = spark.read.parquet(path)
    queries = usable_vectors(queries)
    total, longest = rows.agg(F.count("*"), F.max("length")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    draw = F.pmod(F.xxhash64(F.lit(1), "vec_id", "embedding"), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.where(draw < sample / total).select("embedding").toArrow().column(0).combine_chunks()
    if not len(drawn):
        drawn = rows.select("embedding").limit(1).toArrow().column(0).combine_chunks()
    count = max(1, min(most_centroids, total // list_size))
    graph = CentroidGraph(fit_centroids(_lifted(_matrix(drawn), longest), count))

    names = ["vec_id", "embedding", "list"]

    def posted(limit: int, ratio: float, place):
        def post(batches):
            for batch in batches:
                for start in range(0, len(batch), 512):
                    part = batch.slice(start, 512)
                    found, far = graph.nearest(place(_matrix(part.column(1)), longest), limit)
                    row, at = np.nonzero(far <= far[:, :1] * ratio**2 + 1e-12)
                    taken = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found[row, at].astype(np.int32))], names)

        return post

    posting = "vec_id long, embedding array<double>, list int"
    path = new_work_dir(spark, "postings")
    rows.select("vec_id", "embedding").mapInArrow(posted(copies, boundary, _lifted), posting).write.parquet(path)
    postings = spark.read.parquet(path)
    # Chunks of a list are of about equal size; a query visits all of them.
    chunks = postings.groupBy("list").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"))
    members = postings.join(chunks, "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int").alias("chunk"), "vec_id", "embedding"
    )

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _best_of(asked.select(["vec_id", "embedding"]), held.select(["vec_id", "embedding"]), nearest)

    def found_in(visits: DataFrame) -> DataFrame:
        visits = visits.join(chunks, "list").select(
            "list", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "vec_id", "embedding"
        )
        best = visits.groupBy("list", "chunk").cogroup(members.groupBy("list", "chunk"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = best.applyInArrow(compare, "query_id long, vec_id long, score double").distinct()
        path = new_work_dir(spark, "nearest")
        ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
            "query_id", "rank", "vec_id", "score"
        ).write.parquet(path)
        return spark.read.parquet(path)

    most = max(lists, int(np.ceil(count * lists_share)))
    found = found_in(queries.mapInArrow(posted(most, search, _query_places), posting))
    enough = found.where(F.col("rank") == min(nearest, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("list")
    more = found_in(short.select("vec_id", "embedding", everywhere))
    return found.join(enough, found["query_id"] == enough["vec_id"], "left_semi").unionAll(more)


def _query_places(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries stretched to the rows' length, with 0 as the added component."""
    lengths = np.sqrt((vectors**2).sum(1, keepdims=True))
    return np.concatenate([vectors / lengths * longest, np.zeros((len(vectors), 1))], axis=1)


def _best_of(asked: pa.Table, held: pa.Table, nearest: int) -> pa.Table:
    """The best rows of one chunk for each query."""
    names = ["query_id", "vec_id", "score"]
    if not len(asked) or not len(held):
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
    ids, own = held.column(0).to_numpy(), asked.column(0).to_numpy()
    vectors = _matrix(held.column(1).combine_chunks())
    queries, places, scores = [], [], []
    for i, query in enumerate(_matrix(asked.column(1).combine_chunks())):
        score = (vectors * query).sum(1)
        at = np.flatnonzero(ids != own[i])
        at = at[np.lexsort((ids[at], -score[at]))[:nearest]]
        queries.append(np.full(len(at), own[i]))
        places.append(ids[at])
        scores.append(score[at])
    return pa.table([np.concatenate(x) for x in (queries, places, scores)], names)

"""Score text quality from overlapping heuristic labellers.

Labellers vote good, bad or nothing on a text.  Expectation-maximisation over
the counts of all vote patterns estimates how accurate each labeller is and how
many texts are good, without any hand-made label.  The resulting posteriors
label a bounded sample, from which a linear scorer over hashed text features
learns; the scorer then judges every text, also where no labeller votes.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.llm.logistic import fit_logistic
from ledgerlint.llm.words import each_text, in_small_batches
from ledgerlint.session import new_work_dir

ship_by_value(__name__)

FEATURES = 1 << 10

# Classes of UTF-8 bytes: 0 other marks, 1 lower case, 2 upper case, 3 digit, 4 space,
# 5 marks of tables and markup, 6 sentence mark, 7 beyond ASCII.
_CLASSES = np.zeros(256, np.uint8)
for _chars, _class in (
    (b"abcdefghijklmnopqrstuvwxyz", 1),
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2),
    (b"0123456789", 3),
    (b" \t\r\n", 4),
    (b"|<>{}[]=_~\\", 5),
    (b".,;:?'\"-()", 6),
    (bytes(range(128, 256)), 7),
):
    _CLASSES[list(_chars)] = _class


def measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(byte classes of a text; shares of the classes, of distinct and of repeated words, and the word count)."""
    raw = _CLASSES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    words = text.split()
    distinct = len(set(words)) / len(words) if words else 0.0
    repeated = sum(map(str.__eq__, words, words[1:])) / len(words) if words else 0.0
    return raw, np.r_[np.bincount(raw, minlength=8) / max(1, len(raw)), distinct, repeated, len(words)]


def hashed_features(raw: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights of the features that the linear scorer sees."""
    features = np.zeros(FEATURES)
    if len(raw) > 2:
        # Three neighbouring classes make one feature; short texts show less of each.
        triples = (raw[:-2].astype(np.int64) * 8 + raw[1:-1]) * 8 + raw[2:]
        features[:512] = np.sqrt(np.bincount(triples, minlength=512) / (len(triples) + 50))
    for k, share in enumerate((0, 2, 8, 9)):
        features[_bucket(k, shares[share])] = 1.0
    features[-1] = 1.0
    return features


def _bucket(measure: int, value: float) -> int:
    """Hashed feature of one measure's level in tenths."""
    mixed = (measure * 16 + int(value * 10) + 1) * 0x9E3779B1 & 0xFFFFFFFF
    return 512 + (mixed >> 8) % (FEATURES - 513)


def votes(shares: np.ndarray) -> list[int]:
    """Votes of the labellers: 1 good, -1 bad, 0 none."""
    other, lower, upper, _, _, markup, _, beyond, distinct, repeated, words = shares
    letters = lower + upper + beyond
    return [
        -1 if other + markup > 0.05 else int(other + markup < 0.01),  # odd marks
        -int(upper > 0.3),  # shouting
        -int(words >= 4 and repeated > 0.15),  # one word again and again
        -int(words >= 50 and distinct < 0.35),  # few different words
        -int(words >= 20 and letters < 0.65),  # marks or numbers instead of words
        -int(markup > 0.04),  # tables and markup instead of prose
    ]


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """(share of good texts, vote probabilities [labeller, good?, vote + 1]) by expectation-maximisation.

    ``patterns`` has one row of votes per distinct pattern and ``counts`` says how
    often each occurs.  Votes are taken as independent given the quality.
    """
    share = 0.7
    tables = np.empty((patterns.shape[1], 2, 3))
    tables[:, 1], tables[:, 0] = (0.1, 0.3, 0.6), (0.5, 0.3, 0.2)
    for _ in range(rounds):
        good = posterior(patterns, share, tables)
        share = float(np.clip((counts * good).sum() / counts.sum(), 0.01, 0.99))
        for vote in (-1, 0, 1):
            hit = patterns == vote
            tables[:, 1, vote + 1] = (hit * (counts * good)[:, None]).sum(0) + 1
            tables[:, 0, vote + 1] = (hit * (counts * (1 - good))[:, None]).sum(0) + 1
        tables /= tables.sum(2, keepdims=True)
    return share, tables


def posterior(patterns: np.ndarray, share: float, tables: np.ndarray) -> np.ndarray:
    """Probability of good quality for each row of votes."""
    labeller = np.arange(patterns.shape[1])
    good = np.log(share) + np.log(tables[labeller, 1, patterns + 1]).sum(1)
    bad = np.log(1 - share) + np.log(tables[labeller, 0, patterns + 1]).sum(1)
    return 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))


def fit_linear(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights for soft labels, both classes weighing the same; unseen features weigh 0."""
    balance = labels / max(labels.sum(), 1e-9) + (1 - labels) / max((1 - labels).sum(), 1e-9)
    seen = np.flatnonzero(np.any(features, axis=0))
    weights = np.zeros(features.shape[1])
    times = balance * len(labels) / balance.sum()
    weights[seen] = fit_logistic(features[:, seen], labels, times, np.eye(len(seen)) * 0.2)
    return weights


def fit_quality(docs: DataFrame, sample: int = 4000, seed: int = 5) -> np.ndarray:
    """Weights of the quality scorer, learned from ``docs`` (doc_id, text) without labels.

    The labellers vote on every text; only the counts of vote patterns reach
    the driver.  The linear scorer learns from about ``sample`` texts, chosen
    by a seeded hash of the id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "doc_id")
    total = max(1, docs.count())
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)

    def vote(batches):
        for batch in batches:
            patterns, features = [], []
            for text, chosen in zip(each_text(batch.column(0)), batch.column(1).to_pylist()):
                raw, shares = measures(text)
                patterns.append(votes(shares))
                features.append(hashed_features(raw, shares).astype(np.float32).tobytes() if chosen else None)
            yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.list_(pa.int32())), pa.array(features, pa.binary())], ["votes", "features"])

    path = new_work_dir(spark, "quality-votes")
    in_small_batches(texts.select("text", (draw < sample / total).alias("chosen"))).mapInArrow(vote, "votes array<int>, features binary").write.parquet(path)
    voted = spark.read.parquet(path)
    patterns = voted.groupBy("votes").count().collect()
    if not patterns:
        return np.zeros(FEATURES)
    share, tables = fit_labellers(np.array([r.votes for r in patterns]), np.array([float(r["count"]) for r in patterns]))
    chosen = voted.where("features is not null").collect()
    if not chosen:
        return np.zeros(FEATURES)
    features = np.stack([np.frombuffer(r.features, np.float32) for r in chosen])
    return fit_linear(features, posterior(np.array([r.votes for r in chosen]), share, tables))


def quality_scorer(weights: np.ndarray):
    """Score (0 to 1) of each text; null texts count as empty, and texts without a word get 0."""

    def score(text: str | None) -> float:
        raw, shares = measures(text or "")
        return 1 / (1 + np.exp(-np.clip(hashed_features(raw, shares) @ weights, -50, 50))) if shares[-1] else 0.0

    def scores(texts: Iterable[str | None]) -> np.ndarray:
        return np.array([score(text) for text in texts], np.float64)

    return scores


def score_quality(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """doc_id, score and accepted (score at least ``least``) of every row of ``docs``."""

    def score(batches):
        scorer = quality_scorer(weights)
        for batch in batches:
            found = scorer(each_text(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(found >= least)], ["doc_id", "score", "accepted"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return in_small_batches(texts).mapInArrow(score, "doc_id long, score double, accepted boolean")


def accepted_documents(docs: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` that the scorer learned from them accepts."""
    weights = fit_quality(docs, **options)

    def keep(batches):
        scorer = quality_scorer(weights)
        for batch in batches:
            yield batch.filter(pa.array(scorer(each_text(batch.column("text"))) >= least))

    return in_small_batches(docs).mapInArrow(keep, docs.schema)

"""Score toxicity without holding neutral mentions of groups against a text.

A logistic classifier over the words and word beginnings of a text learns from
labelled documents.
For every labelled document that names a group, a counterfactual with another
group's name in its place joins the training, and each change of score between
the two is penalised: the name alone may not decide.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.llm.logistic import fit_logistic
from ledgerlint.session import new_work_dir

ship_by_value(__name__)

# Names of groups that may stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("africans", "americans", "europeans", "asians", "immigrants"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("afrikaner", "amerikaner", "europäer", "asiaten", "einwanderer"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("africains", "américains", "européens", "asiatiques", "immigrés"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("africanos", "americanos", "europeos", "asiáticos", "inmigrantes"),
)
EDGES = ".,;:!?\"'()[]*%&$#|"


# Beginnings of words stand for their inflected forms.
STEM_LENGTHS = (4, 5, 6)


def text_terms(text: str | None) -> set[str]:
    """Distinct lower-case words of a text and, marked by a hyphen, their beginnings."""
    text = (text or "").lower()
    for mark in EDGES:
        text = text.replace(mark, " ")
    words = set(text.split())
    terms = set(words)
    for n in STEM_LENGTHS:
        terms.update([word[:n] + "-" for word in words if len(word) > n])
    return terms


class ToxicityModel:
    """Words with their weights, and the constant."""

    def __init__(self, weights: dict[str, float], constant: float):
        self.weights, self.constant = weights, constant

    def scorer(self):
        """A function from a list of texts to their scores (0 to 1)."""
        known = self.weights.keys()

        def scores(texts: list[str | None]) -> np.ndarray:
            found = (known & text_terms(text) for text in texts)
            sums = np.array([self.constant + sum(self.weights[w] for w in sorted(words)) for words in found])
            return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))

        return scores


def fit_toxicity(
    labelled: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sample: int = 10000,
    most_words: int = 800,
    least_documents: int = 5,
    fairness: float = 10.0,
    seed: int = 3,
) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic 0 or 1; null labels are left out).

    About ``sample`` documents, chosen by a seeded hash of the id, are used.  The
    up to ``most_words`` words whose documents differ most from the rest in
    their share of toxic ones are the features, and all identity terms.
    ``fairness`` weighs the squared score changes of the counterfactuals.
    Without both labels the score is the same for all texts.
    """
    spark = labelled.sparkSession
    usable = labelled.where("toxic in (0, 1)")
    total = usable.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)

    def distinct_words(batches):
        for batch in batches:
            found = [sorted(text_terms(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(1)], ["words", "toxic"])

    path = new_work_dir(spark, "labelled-words")
    usable.where(draw < sample / max(1, total)).select(F.col("text").cast("string"), F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        distinct_words, "words array<string>, toxic int"
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    texts, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < texts:
        return ToxicityModel({}, -20.0 if not toxic else 20.0)

    # How many standard errors a word's toxic documents are from what chance gives.
    rate = toxic / texts
    counts = rows.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
    telling = (
        counts.where(F.col("n") >= least_documents)
        .withColumn("errors", F.abs(F.col("k") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate)))
        .where("errors > 4")
        .orderBy(F.desc("errors"), "word")
        .limit(most_words)
    )
    groups = [g for g in identity_terms if len(g) > 1]
    words = list(dict.fromkeys([r.word for r in telling.collect()] + [t for g in groups for name in g for t in sorted(text_terms(name))]))
    numbers = {w: i for i, w in enumerate(words)}
    chosen = rows.select(
        F.array_intersect("words", F.array(*[F.lit(w) for w in words])).alias("words"), "toxic"
    ).groupBy("words", "toxic").count().collect()

    features = np.zeros((len(chosen), len(words) + 1))
    features[:, -1] = 1
    for i, r in enumerate(chosen):
        features[i, [numbers[w] for w in r.words]] = 1
    labels = np.array([r.toxic for r in chosen], float)
    times = np.array([r["count"] for r in chosen], float)
    swaps, swap_times = counterfactual_changes(features, times, [[[numbers[t] for t in text_terms(name)] for name in g] for g in groups])
    ridge = np.diag([0.1] * len(words) + [1e-6])
    weights = fit_logistic(features, labels, times, ridge + fairness * (swaps.T * swap_times) @ swaps)
    return ToxicityModel({w: float(weights[i]) for w, i in numbers.items() if abs(weights[i]) > 1e-3}, float(weights[-1]))


def counterfactual_changes(features: np.ndarray, times: np.ndarray, groups: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature changes when a text's group name is swapped for the others of its kind, and how often each occurs.

    Each name is the list of its features: the word and its beginnings.
    """
    changes, weights = [], []
    for group in groups:
        for name in group:
            often = float(times[features[:, name].all(1)].sum())
            for other in group:
                if often and other != name:
                    change = np.zeros(features.shape[1])
                    change[name] += 1
                    change[other] -= 1
                    changes.append(change)
                    weights.append(often / (len(group) - 1))
    return np.array(changes).reshape(-1, features.shape[1]), np.array(weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.7) -> DataFrame:
    """doc_id, score and predicted (1 from ``least`` up) of every whole text; null texts are empty."""

    def score(batches):
        scorer = model.scorer()
        for batch in batches:
            found = scorer(batch.column(1).to_pylist())
            predicted = pa.array((found >= least).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), predicted], ["doc_id", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double, predicted int")

"""Learning reviewers' approval of suggested rules from their past decisions.

Each response becomes a feature row computed with Spark from its parse:
which extraction step found the rules, how many items and usable items it
holds, how many use a known rule type, carry parameters or a reason, whether
the requested table is a checked one, and the model that wrote it.  A
logistic regression (Spark ML, trained distributed) is fitted on responses
with a decision; every response then gets ``p_approve``.  A seeded random
split keeps a held-out part for measuring accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.rules import KNOWN_RULE_TYPES

NUMERIC_FEATURES = [
    "n_items",
    "n_usable",
    "n_known_type",
    "n_with_parameters",
    "n_without_reason",
    "usable_share",
    "known_share",
    "table_known",
]
CATEGORICAL_FEATURES = ["found", "model_name"]


def response_features(extracted: DataFrame, known_tables: list[str]) -> DataFrame:
    """One feature row per response from its extraction struct ``x``."""
    items = F.col("x.items")
    usable = F.filter(items, lambda i: i["usable"])
    n_items = F.col("x.n_items").cast("double")
    n_usable = F.size(usable).cast("double")
    n_known = F.size(F.filter(usable, lambda i: i["rule_type"].isin(*KNOWN_RULE_TYPES))).cast("double")
    return extracted.select(
        "response_id",
        "table_name",
        F.coalesce("model_name", F.lit("?")).alias("model_name"),
        F.col("x.found").alias("found"),
        "decision",
        n_items.alias("n_items"),
        n_usable.alias("n_usable"),
        n_known.alias("n_known_type"),
        F.size(F.filter(usable, lambda i: i["parameters"].isNotNull())).cast("double").alias("n_with_parameters"),
        F.size(F.filter(items, lambda i: i["is_object"] & ~i["has_reason"])).cast("double").alias("n_without_reason"),
        F.when(n_items > 0, n_usable / n_items).otherwise(F.lit(0.0)).alias("usable_share"),
        F.when(n_usable > 0, n_known / n_usable).otherwise(F.lit(0.0)).alias("known_share"),
        F.col("table_name").isin(*known_tables).cast("double").alias("table_known"),
        F.when(F.col("decision") == "y", 1.0).when(F.col("decision") == "n", 0.0).alias("label"),
    )


def approval_model(features: DataFrame, seed: int = 7, test_share: float = 0.25):
    """Fit on a seeded random split of the decided responses.

    Returns ``(model, train, test)``; the model is a Spark ML pipeline.
    """
    decided = features.where(F.col("label").isNotNull())
    train, test = decided.randomSplit([1 - test_share, test_share], seed=seed)
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES]),
        VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_oh" for c in CATEGORICAL_FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train), train, test


def score(model, features: DataFrame) -> DataFrame:
    """``p_approve`` for every response."""
    out = model.transform(features)
    return out.select(
        "response_id",
        "table_name",
        "model_name",
        "found",
        "decision",
        vector_to_array("probability")[1].alias("p_approve"),
    )

"""Ready-made jobs over a folder of corpus tables (``{folder}/{table}.parquet``).

Each job is a function ``(spark, folder) -> DataFrame`` over the whole table.
Vocabulary files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm import (
    filter_audit,
    fingerprints,
    fuzzy_prints,
    language,
    mixing,
    near_copies,
    packing,
    quality,
    sharding,
    term_divergence,
    toxicity,
    vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def cycled_weights(sources: list) -> list[float]:
    """Weights 5, 2, 1, repeating in source order."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in a mix of all sources by cycled weights."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), cycled_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "first_shard")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with likenesses."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    pieces = language.read_pieces(vocabulary_file("piece_bpe_32k.model"))
    languages, probabilities = language.learn_languages(docs.where(~held_out(F.col("doc_id"))), pieces)
    found = language.identify_languages(docs, pieces, languages, probabilities)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards, decided by its id and the number of shards."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024."""
    vocabulary = packing.read_vocabulary(vocabulary_file("byte_bpe_50k.tiktoken"))
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    rows = _table(spark, folder, "embeddings")
    return vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without labels."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove, per language, in every order they can run in."""
    failed = filter_audit.failed_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_orders(failed, "ABCDE")


def linked_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the component that near fingerprints link it to."""
    return fuzzy_prints.linked_documents(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, by source and by term."""
    return term_divergence.source_divergence(_table(spark, folder, "documents"))

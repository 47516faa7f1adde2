"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.llm import language, mixing, near_copies, packing, quality
from ledgerlint.llm.jobs import cycled_weights, vocabulary_file
from ledgerlint.session import new_work_dir


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality."""
    return quality.accepted_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without readable text in one of the corpus's languages."""
    return language.documents_in_known_languages(docs, language.read_pieces(vocabulary_file("piece_bpe_32k.model")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents from the sources by their weights; some are left out, some come several times."""
    return mixing.mixed_documents(docs, cycled_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, packing.read_vocabulary(vocabulary_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality", accept_quality),
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``{folder}/documents.parquet``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Merge accounts that are one customer under several ids or spellings.

Accounts of one e-mail address belong together if their names differ by one
character at most.  Names are never compared in pairs: a name is hashed with each
of its characters left out.  Names that differ in one character agree when that
place is left out, and a name that has one character more agrees with the whole of
the shorter name.  So a mailbox shared by very many accounts costs no more than as
many single ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.functions.text import is_blank, strip_ws
from ledgerlint.operators.graph import components
from ledgerlint.session import new_work_dir

ship_by_value(__name__)

BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)])


def name_keys(name: str) -> tuple[np.ndarray, int]:
    """Hashes of ``name`` with each character left out, and of the whole name."""
    codes = np.frombuffer(name.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    n = len(codes)
    powers = _powers(n)
    before = np.r_[np.uint64(0), np.cumsum(codes * powers[:n])]
    # Characters behind the gap move one place to the front.
    behind = np.r_[np.cumsum((codes[1:] * powers[: n - 1])[::-1])[::-1], np.uint64(0)]
    return before[:n] + behind, int(before[n])


def close_names(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect rows of ``texts`` (id, email, name) with equal emails and names within one edit."""

    def keys(batches):
        for batch in batches:
            ids, emails, found, lengths = *(column.to_numpy() for column in batch.columns[:2]), [], []
            for name in batch.column(2).to_pylist():
                gaps, own = name_keys(name)
                found += [np.array([own], np.uint64), gaps]
                lengths.append(len(gaps) + 1)
            if found:
                # Places from 1 tell which character is left out; 0 stands for the whole name.
                places = np.concatenate([np.arange(n) for n in lengths])
                columns = np.repeat(ids, lengths), np.repeat(emails, lengths), np.concatenate(found).view(np.int64), places
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "email", "key", "place"])

    hashed = texts.select("id", F.xxhash64("email").alias("email"), "name").mapInArrow(keys, "id long, email long, key long, place long")
    path = new_work_dir(texts.sparkSession, "name-keys")
    hashed.write.parquet(path)
    hashed = texts.sparkSession.read.parquet(path)
    # Names that agree without the character at one place are all alike, so each is linked to one of
    # them; a name that agrees with a whole name is linked to that.
    centres = hashed.groupBy("email", "key", "place").agg(F.count("*").alias("n"), F.min("id").alias("centre")).where("n > 1 or place = 0")
    near = hashed.where("place > 0").join(centres.select("email", "key", F.col("place").alias("its place"), "centre"), ["email", "key"])
    pairs = near.where("`its place` in (0, place) and id != centre").select("id", "centre").distinct()
    names = texts.select("id", "email", "name")
    return (
        pairs.join(names, "id")
        .join(names.toDF("centre", "its email", "its name"), "centre")
        .where((F.col("email") == F.col("its email")) & (F.levenshtein("name", "its name", 1) >= 0))
        .select(F.col("id").alias("a"), F.col("centre").alias("b"))
    )


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """One row per customer, with the ids merged into it.

    Rows of one customer_id are one customer, and so are rows with equal e-mail
    addresses whose names differ by one inserted, removed or replaced character
    at most, in lower case and without surrounding white space; missing ones
    match nothing.  Each column takes its value from the smallest id that has
    one; of several there, the smallest value.
    """
    spark = accounts.sparkSession
    rows = accounts.where("customer_id is not null")
    clean = lambda c: F.lower(strip_ws(F.col(c)))
    written = rows.select("customer_id", clean("email").alias("email"), clean("customer_name").alias("name")).where("email != '' and name != ''")
    # One id stands for all rows with the same e-mail address and name.
    spellings = written.groupBy("email", "name").agg(F.min("customer_id").alias("first"))
    path = new_work_dir(spark, "spellings")
    spellings.withColumn("id", F.xxhash64("email", "name", F.length("name"))).write.parquet(path)
    spellings = spark.read.parquet(path)
    same = written.join(spellings, ["email", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    first = spellings.select("id", "first")
    close = (
        close_names(spellings)
        .join(first.toDF("a", "one"), "a")
        .join(first.toDF("b", "other"), "b")
        .select(F.col("one").alias("a"), F.col("other").alias("b"))
    )
    customers = components(same.unionAll(close)).toDF("customer_id", "customer")
    values = [c for c in accounts.columns if c != "customer_id"]
    filled = {c: F.when(~is_blank(F.col(c).cast("string")), F.struct("customer_id", c)) for c in values}
    return (
        rows.join(customers, "customer_id", "left")
        .groupBy(F.coalesce("customer", "customer_id").alias("customer"))
        .agg(F.array_sort(F.collect_set("customer_id")).alias("merged_ids"), *[F.min(v).alias(c) for c, v in filled.items()])
        .select(F.col("customer").alias("customer_id"), "merged_ids", *[F.col(f"{c}.{c}").alias(c) for c in values])
    )

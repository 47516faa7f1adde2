"""Compare replicas of web-archive files by hash trees and locate damaged records.

Every record is hashed.  Records are grouped by ordered ranges of byte offsets,
each range by the digests of what it holds, up to a root (one per 16 GB of a file).  An audit
compares the roots of two replicas and goes down only into ranges whose digests
differ, so that an intact file costs one comparison.  The records of differing
ranges are matched by id and content, so a record that only moved is intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.session import new_work_dir

# Bytes of the smallest offset range, and how many ranges make one of the next level.
RANGE_BYTES = 1 << 18
FAN_OUT = 16
LEVELS = 5
# Files for the pages without an id.
UNNUMBERED_FILES = 4096

RECORD_HEAD = (
    "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: %s\r\nWARC-Record-ID: <urn:page:%s>\r\n"
    "Content-Type: text/html\r\nContent-Length: %d\r\n\r\n"
)


def archive_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """Lay pages (page_id, url, html) out as records of archive files.

    Returns file, record_id, offset, length and record (the bytes).  Pages go
    into files by ranges of ``page_id``, those without an id by a hash of their
    content; null addresses and bodies are empty.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    record = F.concat(
        F.format_string(RECORD_HEAD, F.coalesce("url", F.lit("")), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.octet_length(body)),
        body,
        F.lit("\r\n\r\n"),
    ).cast("binary")
    order = Window.partitionBy("file").orderBy("record_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages.select(
            F.coalesce(F.floor(F.col("page_id") / pages_per_file), -1 - F.pmod(F.xxhash64("url", "html"), F.lit(UNNUMBERED_FILES))).cast("long").alias("file"),
            F.col("page_id").alias("record_id"),
            record.alias("record"),
        )
        .withColumn("length", F.octet_length("record").cast("long"))
        .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
        .select("file", "record_id", "offset", "length", "record")
    )


def hashed_records(records: DataFrame) -> DataFrame:
    """file, offset, length, record_id and digest of each record."""
    return records.select(
        "file", "offset", "length", "record_id", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest")
    )


def tree_levels(hashed: DataFrame) -> list[DataFrame]:
    """Digests of the offset ranges of each level (file, range, digest), from the smallest ranges to the roots.

    A range's digest covers the offsets, lengths and digests below it in order.
    Repeated records are hashed as often as they occur.
    """
    child = F.struct("offset", "length", "digest")
    lowest = hashed.groupBy("file", F.expr(f"offset div {RANGE_BYTES}").alias("range"))
    levels = [lowest.agg(_joint_digest(F.struct("offset", "length", "digest")).alias("digest"))]
    for _ in range(LEVELS - 1):
        above = levels[-1].groupBy("file", F.expr(f"range div {FAN_OUT}").alias("above"))
        levels.append(
            above.agg(_joint_digest(F.struct("range", "digest")).alias("digest")).withColumnRenamed("above", "range")
        )
    return levels


def _joint_digest(child):
    return F.sha2(F.to_json(F.sort_array(F.collect_list(child))), 256)


def audit_replicas(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records in which two replicas (as from ``archive_records``) differ.

    Returns file, offset, record_id, our_digest, their_digest and finding:
    ``changed``, ``missing`` (only ours has it) or ``extra`` (only theirs has
    it).  No rows means that the replicas hold the same records.  Repeated
    records count as often as they occur, and those without an id are one record
    per file.
    """
    spark = ours.sparkSession
    trees = []
    for replica in (ours, theirs):
        path = new_work_dir(spark, "record-hashes")
        hashed_records(replica).write.parquet(path)
        hashed = spark.read.parquet(path)
        trees.append((hashed, tree_levels(hashed)))
    (our_records, our_levels), (their_records, their_levels) = trees

    open_ranges = None
    for a, b in zip(reversed(our_levels), reversed(their_levels)):
        if open_ranges is not None:
            a, b = (x.join(open_ranges, ["file", "range"], "left_semi") for x in (a, b))
        differing = (
            a.withColumnRenamed("digest", "ours")
            .join(b.withColumnRenamed("digest", "theirs"), ["file", "range"], "full")
            .where(~F.col("ours").eqNullSafe(F.col("theirs")))
        )
        path = new_work_dir(spark, "differing-ranges")
        differing.select("file", "range").write.parquet(path)
        differing = spark.read.parquet(path)
        below = F.sequence(F.col("range") * FAN_OUT, (F.col("range") + 1) * FAN_OUT - 1)
        open_ranges = differing.select("file", F.explode(below).alias("range"))

    def suspects(records: DataFrame, ours: int) -> DataFrame:
        """Records of differing ranges; equal ranges hold the same records, so they decide nothing."""
        placed = records.withColumn("range", F.expr(f"offset div {RANGE_BYTES}"))
        return placed.join(differing, ["file", "range"], "left_semi").select("file", "record_id", "digest", "offset", F.lit(ours).alias("ours"))

    unmatched = (
        suspects(our_records, 1)
        .unionAll(suspects(their_records, -1))
        .groupBy("file", "record_id", "digest")
        .agg(F.sum("ours").alias("surplus"), F.min("offset").alias("offset"))
        .where("surplus != 0")
    )
    digests = lambda side: F.array_join(F.sort_array(F.collect_list(F.when(side, F.col("digest")))), ",")
    found = unmatched.groupBy("file", "record_id").agg(
        F.min("offset").alias("offset"),
        F.nullif(digests(F.col("surplus") > 0), F.lit("")).alias("our_digest"),
        F.nullif(digests(F.col("surplus") < 0), F.lit("")).alias("their_digest"),
    )
    finding = F.when(F.col("their_digest").isNull(), "missing").when(F.col("our_digest").isNull(), "extra").otherwise("changed")
    return found.select("file", "offset", "record_id", "our_digest", "their_digest", finding.alias("finding"))

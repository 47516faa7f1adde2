"""Structured Streaming forms of the checks, for rows that arrive over time.

* Same-row rules and reference checks need no state: each micro-batch is
  checked as it arrives (a reference table is joined as a static side) and
  appended to a file sink, whose commit log makes the output exactly-once
  across restarts.
* Re-sent keys need memory of every key seen: a streaming count keeps one
  number per key in the state store (RocksDB, which need not fit in memory), so
  each arrival after the first is reported exactly once, whatever the batches.
* Live ledger counts are a streaming aggregation without watermark (late
  rows of old runs still count) published in complete mode after every batch.

Every query takes a checkpoint folder; running it again with the same folder
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import fs
from ledgerlint.catalog import Catalog
from ledgerlint.operators.checks import RowCheck, SetCheck, compile_rule
from ledgerlint.operators.detect import row_violations
from ledgerlint.operators.rules import Rule


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``path``, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(query_writer, available_now: bool = True):
    q = query_writer.trigger(availableNow=True).start() if available_now else query_writer.start()
    q.awaitTermination()
    return q


def row_check_stream(
    stream: DataFrame, rules: list[Rule], table_name: str, key: str
) -> DataFrame:
    """Violations of the same-row rules among ``rules`` for each arriving row."""
    checks = []
    for r in rules:
        c = compile_rule(r, stream)
        if isinstance(c, RowCheck):
            checks.append(c)
    if not checks:
        raise ValueError(f"no same-row rules for {table_name}")
    v = row_violations(stream, F.col(key).cast("string"), checks, table_name)
    return v.select("rule_id", "record_id", "column_name", "current_value", "suggested_fix")


def append_to_sink(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a streaming DataFrame to a Parquet sink until the input is drained."""
    _run(df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))


def ref_check_stream(stream: DataFrame, rule: Rule, catalog: Catalog) -> DataFrame:
    """Rows of the stream whose foreign key matches no key of the (static)
    referenced table: a stream-static left anti join."""
    c = compile_rule(rule, stream)
    if not isinstance(c, SetCheck) or rule.rule_type != "ref_integrity":
        raise ValueError(f"rule {rule.rule_id} is not a reference check")
    return c.build(stream, catalog)


def _publish_under(root: str):
    """Writes each micro-batch as a committed folder of its own; a batch that runs again is not repeated."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        target = f"{root}/batch={batch_id:010d}"
        if fs.committed_attempt(batch.sparkSession, target) is None:
            batch.write.mode("errorifexists").parquet(fs.new_attempt(target))

    return publish


def count_repeats(stream: DataFrame, column: str, publish_root: str, checkpoint: str) -> None:
    """Count the arrivals of every value of ``column`` over the whole stream.

    After each micro-batch, the counts of its values that have arrived more than
    once are published; ``later_arrivals`` turns them into findings.  One number
    per value is remembered in the state store.
    """
    counts = stream.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(F.count("*").alias("arrivals"))
    _run(
        counts.where("arrivals > 1")
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_under(publish_root))
    )


def later_arrivals(spark: SparkSession, column: str, publish_root: str) -> DataFrame:
    """Every arrival of a value after its first, proposed for deletion."""
    folders = [fs.committed_attempt(spark, f"{publish_root}/{name}") for name in fs.list_dirs(spark, publish_root)]
    counts = spark.read.schema("value string, arrivals long").parquet(*[f for f in folders if f])
    latest = counts.groupBy("value").agg(F.max("arrivals").alias("arrivals"))
    return latest.select(
        F.col("value").alias("record_id"),
        F.lit(column).alias("column_name"),
        F.col("value").alias("current_value"),
        F.explode(F.array_repeat(F.lit("DELETE"), (F.col("arrivals") - 1).cast("int"))).alias("suggested_fix"),
    )


def live_counts(
    stream: DataFrame, keys: list[str], publish_root: str, checkpoint: str
) -> None:
    """Row counts per ``keys`` over everything that arrived, published as a new
    committed snapshot folder after every micro-batch."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("violations"))
    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_under(publish_root))
    )


def latest_counts(spark: SparkSession, publish_root: str) -> DataFrame | None:
    """The most recently published counts snapshot."""
    names = fs.list_dirs(spark, publish_root)
    for name in reversed(names):
        p = fs.committed_attempt(spark, f"{publish_root}/{name}")
        if p:
            return spark.read.parquet(p)
    return None

"""What the faulty records of a rule have in common, to mend a fault at its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.catalog import Catalog
from ledgerlint.operators.profile import value_counts
from ledgerlint.session import new_work_dir

COLUMNS = ["rule_id", "table_name", "column_name", "value", "value_rows", "faulty_rows", "table_rows", "table_faulty"]


def common_causes(violations: DataFrame, catalog: Catalog) -> DataFrame:
    """For each rule and text column, the value with most faulty rows beyond its share of the table.

    ``violations`` has rule_id, table_name, record_id and column_name.  A row is
    faulty if its key is among the rule's records.  The key and the columns that
    the rule's violations name are left out, and so are columns in which no
    value has more faulty rows than its share.  Null counts as a value.
    """
    spark = catalog.spark
    path = new_work_dir(spark, "faulty-records")
    violations.where("record_id is not null").groupBy("table_name", "rule_id", "record_id").agg(
        F.collect_set("column_name").alias("named")
    ).write.parquet(path)
    faulty = spark.read.parquet(path)
    parts = []
    for name, spec in catalog.specs.items():
        table = catalog.table(name)
        texts = [f.name for f in table.schema if isinstance(f.dataType, T.StringType) and f.name != spec.key]
        if not texts:
            continue
        records = faulty.where(F.col("table_name") == name).drop("table_name")
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])).alias("cell")
        rows = table.join(records.withColumnRenamed("record_id", "faulty record"), F.col(spec.key).cast("string") == F.col("faulty record"))
        found = rows.select("rule_id", cells).groupBy("rule_id", "cell.column_name", "cell.value").agg(F.count("*").alias("faulty_rows"))
        excluded = records.select("rule_id", F.explode("named").alias("column_name")).distinct()
        everywhere = reduce(DataFrame.unionAll, [value_counts(table, c).select(F.lit(c).alias("column_name"), "value", F.col("n").alias("value_rows")) for c in texts])
        same = (F.col("f.column_name") == F.col("e.column_name")) & F.col("f.value").eqNullSafe(F.col("e.value"))
        parts.append(
            found.join(excluded, ["rule_id", "column_name"], "left_anti").alias("f").join(everywhere.alias("e"), same)
            .join(rows.groupBy("rule_id").agg(F.count("*").alias("table_faulty")), "rule_id")
            .select("rule_id", F.lit(name).alias("table_name"), "f.column_name", "f.value", "value_rows", "faulty_rows", F.lit(table.count()).alias("table_rows"), "table_faulty")
        )
    excess = F.expr("cast(faulty_rows as decimal(19)) * table_rows - cast(value_rows as decimal(19)) * table_faulty")
    first = Window.partitionBy("rule_id", "column_name").orderBy(F.desc("excess"), F.asc_nulls_last("value"))
    ranked = reduce(DataFrame.unionAll, parts).withColumn("excess", excess).where("excess > 0")
    return ranked.withColumn("place", F.row_number().over(first)).where("place = 1").select(*COLUMNS)

"""Find which columns refer to which keys, where no keys are documented."""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.operators.profile import value_counts
from ledgerlint.operators.rules import Rule
from ledgerlint.session import new_work_dir

_KINDS = {T.StringType: "text", T.ByteType: "integer", T.ShortType: "integer", T.IntegerType: "integer", T.LongType: "integer"}


def reference_rules(tables: Mapping[str, DataFrame], rules: list[Rule], least_percent: int = 95) -> DataFrame:
    """For each column that is no key, the key of another table that its values are in.

    A key is a column without nulls or repeated values.  It must be of the same
    kind (integer or text) and hold the values of ``least_percent`` of the
    column's non-null rows; of several, that of the smallest table is taken,
    then the first by name.  ``has_rule`` tells whether one of ``rules`` checks
    exactly this reference already.

    All columns are reduced to distinct values first and meet in one join by
    value, so no two columns are compared with each other.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, f.name, _KINDS[type(f.dataType)]) for t, df in tables.items() for f in df.schema if type(f.dataType) in _KINDS]
    found = [
        value_counts(tables[t], c).select(F.lit(i).alias("id"), F.lit(kind).alias("kind"), F.col("value").cast("string").alias("value"), "n")
        for i, (t, c, kind) in enumerate(columns)
    ]
    path = new_work_dir(spark, "column-values")
    reduce(DataFrame.unionAll, found).write.parquet(path)
    values = spark.read.parquet(path)

    sizes = values.groupBy("id").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"), F.max("n").alias("most")
    )
    about = {r.id: r for r in sizes.collect()}
    keys = [i for i, r in about.items() if r.most == 1 and r.n_values == r.n_rows]
    named = spark.createDataFrame([(i, *columns[i][:2], about[i].n_rows, about[i].n_values) for i in about], "id int, t string, c string, n_rows long, n_values long")
    in_key = F.col("id").isin(keys)
    held = (
        values.where(~in_key & F.col("value").isNotNull())
        .join(values.where(in_key).select("kind", "value", F.col("id").alias("key")), ["kind", "value"])
        .groupBy("id", "key")
        .agg(F.sum("n").alias("held"))
    )
    best = Window.partitionBy("table_name", "column_name").orderBy("key_rows", "ref_table", "ref_column")
    known = [(r.table_name, *(str(r.params.get(k)) for k in ("column", "ref_table", "ref_column"))) for r in rules if r.rule_type == "ref_integrity"]
    checked = spark.createDataFrame(known, "table_name string, column_name string, ref_table string, ref_column string").distinct()
    return (
        held.join(named.select("id", F.col("t").alias("table_name"), F.col("c").alias("column_name"), "n_values"), "id")
        .join(named.select(F.col("id").alias("key"), F.col("t").alias("ref_table"), F.col("c").alias("ref_column"), F.col("n_rows").alias("key_rows")), "key")
        .where((F.col("table_name") != F.col("ref_table")) & (100 * F.col("held") >= least_percent * F.col("n_values")))
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .join(checked.withColumn("has_rule", F.lit(True)), checked.columns, "left")
        .select(*checked.columns, "n_values", (F.col("n_values") - F.col("held")).alias("n_missing"), F.coalesce("has_rule", F.lit(False)).alias("has_rule"))
    )

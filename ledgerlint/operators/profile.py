"""Table and column profiles: the evidence for proposing rules.

Exact profiles start from each column's values and their frequencies, so that
a column is read once, by itself, and its texts are examined once per distinct
value.  The approximate variants use mergeable sketches (HyperLogLog++, frequent
items, quantile summaries) that are built per task and merged, so their cost is
one scan with no data shuffle.
"""

from __future__ import annotations

import math
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.catalog import TableSpec
from ledgerlint.functions.text import differs_from_title, has_edge_ws, is_blank, py_float_text


def type_name(dtype: T.DataType) -> str:
    """Lower-case type name as the schema prints it ('string', 'double', ...)."""
    return dtype.simpleString().lower()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_metadata(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (all rows), column count, names and types per table."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("bigint"),
                F.lit(len(fields)).cast("int").alias("n_columns"),
                F.array(*[F.lit(f.name) for f in fields]).alias("columns"),
                F.array(*[F.lit(type_name(f.dataType)) for f in fields]).alias("types"),
            )
        )
    return _union(parts)


SCHEMA_COLUMNS = "table_name string, ordinal int, column_name string, data_type string, nullable boolean, is_key boolean"


def schema_and_sample(
    spark: SparkSession, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], n_sample: int = 20
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Column descriptions of each table, and up to ``n_sample`` rows of each
    (unchanged) as the sample a rule suggester is shown."""
    rows = []
    for name, df in tables.items():
        key = specs[name].key if name in specs else None
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((name, i, f.name, type_name(f.dataType), f.nullable, f.name == key))
    samples = {name: df.limit(n_sample) for name, df in tables.items()}
    return spark.createDataFrame(rows, SCHEMA_COLUMNS), samples


PROFILE_COLUMNS = [
    "table_name",
    "column_name",
    "n_rows",
    "n_null",
    "n_distinct",
    "n_blank",
    "n_untrimmed",
    "n_not_upper",
    "n_not_lower",
    "n_not_title",
    "min_value",
    "max_value",
]


def _is_float(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How often each ``value`` of a column occurs (``n``); NaN counts as null.

    Only the column itself is read, and only distinct values are shuffled.
    """
    c = F.col(column)
    value = F.when(~F.isnan(c), c) if _is_float(df.schema[column].dataType) else c
    return df.groupBy(value.alias("value")).agg(F.count("*").alias("n"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column with null, distinct, white-space and case
    counts and the minimum and maximum value, over all rows.

    Texts are examined once per distinct value and weighed by its frequency.
    """
    value, n = F.col("value"), F.col("n")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")

    parts = []
    for name, df in tables.items():
        for f in df.schema.fields:
            is_text = isinstance(f.dataType, T.StringType)
            faults = {
                "n_blank": is_blank(value),
                "n_untrimmed": has_edge_ws(value),
                "n_not_upper": value != F.upper(value),
                "n_not_lower": value != F.lower(value),
                "n_not_title": differs_from_title(value),
            } if is_text else {}
            found = value_counts(df, f.name).agg(
                F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_rows"),
                rows_where(value.isNull()).alias("n_null"),
                F.count(value).alias("n_distinct"),
                *[rows_where(condition).alias(c) for c, condition in faults.items()],
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
            text = py_float_text if _is_float(f.dataType) else lambda c: F.col(c).cast("string")
            shown = {"table_name": F.lit(name), "column_name": F.lit(f.name), "min_value": text("min_value"), "max_value": text("max_value")}
            missing = {} if is_text else {c: F.lit(None).cast("bigint") for c in PROFILE_COLUMNS[5:10]}
            parts.append(found.select(*[(shown | missing).get(c, F.col(c)).alias(c) for c in PROFILE_COLUMNS]))
    return _union(parts)


def approx_distinct_values(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null (non-NaN) values per column, with the exact
    row count.

    Uses the HyperLogLog sketch aggregate with 2^lg_k buckets (relative error
    about 1.04 / 2^(lg_k/2), 0.8% at 14): sketches are built per task and
    merged, so the only shuffle is of fixed-size sketches.  The sketch skips
    the empty string, which is therefore counted on its own; doubles are
    sketched through their text (one text per distinct value).
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        cells = []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            if _is_float(f.dataType):
                v = F.when(~F.isnan(c), F.when(c == 0, F.lit(0.0)).otherwise(c)).cast("string")
            elif isinstance(f.dataType, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
                v = c
            else:
                v = c.cast("string")
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).alias(f"d{i}"))
            empty = F.max(F.when(v.cast("string") == "", F.lit(1)).otherwise(F.lit(0)))
            aggs.append(empty.alias(f"e{i}"))
            cells.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    (F.col(f"d{i}") + F.col(f"e{i}")).cast("double").alias("approx_distinct"),
                )
            )
        one = df.agg(*aggs)
        parts.append(
            one.select(F.lit(name).alias("table_name"), "n_rows", F.explode(F.array(*cells)).alias("x"))
            .select("table_name", "x.column_name", F.col("n_rows").cast("bigint"), "x.approx_distinct")
        )
    return _union(parts)


def approx_top_values(
    tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Values holding at least ``min_share`` of a text column's non-null rows.

    Pass 1 builds a frequent-items sketch per column (all columns of a table
    in one scan) and keeps its most frequent items -- at most
    1/min_share values can qualify, so the candidate list is bounded and every
    qualifying value is in it.  Pass 2 counts the candidates exactly in one
    more scan; the share test uses those exact counts.
    """
    candidates = 2 * math.ceil(1 / min_share)
    tracked = max(20000, 20 * candidates)
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        sketch = df.agg(
            *[
                F.call_function("approx_top_k", F.col(c), F.lit(candidates), F.lit(tracked)).alias(c)
                for c in text_cols
            ],
            *[F.count(F.col(c)).alias(f"_n_{c}") for c in text_cols],
        ).first()
        cells = []
        for c in text_cols:
            items = [r["item"] for r in (sketch[c] or []) if r["item"] is not None]
            if not items:
                continue
            cells.append(
                F.when(F.col(c).isin(items), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            )
        if not cells:
            continue
        hits = df.select(F.explode(F.array(*cells)).alias("x")).where(F.col("x").isNotNull())
        counts = hits.groupBy("x.column_name", "x.value").agg(F.count(F.lit(1)).alias("est_count"))
        totals = df.sparkSession.createDataFrame(
            [(c, int(sketch[f"_n_{c}"])) for c in text_cols], "column_name string, n bigint"
        )
        parts.append(
            counts.join(totals, "column_name")
            .where(F.col("est_count") >= F.lit(min_share) * F.col("n"))
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "value",
                F.col("est_count").cast("double"),
                (F.col("est_count") / F.col("n")).cast("double").alias("share"),
            )
        )
    return _union(parts)


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(df: DataFrame, column: str, qs=QUANTILES, accuracy: int = 100000) -> DataFrame:
    """Quantiles of the non-null, non-NaN values of a numeric column (rank
    error about 1/accuracy of n), with the exact count n."""
    c = F.col(column).cast("double")
    real = df.where(c.isNotNull() & ~F.isnan(c))
    one = real.agg(
        F.percentile_approx(c, list(qs), accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    return one.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z"),
        "n",
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"), F.col("n").cast("bigint"))

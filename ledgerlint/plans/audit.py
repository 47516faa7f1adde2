"""Audits of the data and of the rule configuration.

Data audits (keys, reference chains) are aggregates and joins over whole
tables.  Rule audits judge each rule, in the tasks that read the rule table, with
the same parameter parser the rule compiler uses, so the audit and the
detection run can never disagree about a rule.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.catalog import TableSpec
from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.operators.joins import skew_join
from ledgerlint.operators.rules import (
    KNOWN_CHECK_NAMES,
    KNOWN_RULE_TYPES,
    RULE_COLUMNS,
    JsonNumber,
    Rule,
    parse_parameters,
    truthy,
)

ship_by_value(__name__)
ship_by_value("ledgerlint.operators.rules")


def primary_key_audit(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Key values that are null or repeated, with the number of distinct whole
    rows among their rows (1 = exact repeats, more = conflicting content).

    Keys are counted first; only the rows of null and repeated keys are then
    compared as a whole.  Equal rows collapse to a count in each task, so a key
    repeated a million times costs one row per task.
    """
    parts = []
    for name, df in tables.items():
        key = specs[name].key
        repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
        suspects = df.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
        versions = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = versions.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
        )
        parts.append(
            per_key.where(F.col("key_value").isNull() | (F.col("n_rows") >= 2)).select(
                F.lit(name).alias("table_name"),
                "key_value",
                F.col("n_rows").cast("bigint"),
                F.col("n_versions").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascading_orphans(prices: DataFrame, products: DataFrame, units: DataFrame) -> DataFrame:
    """Price lines whose product is missing, or whose product rows all point to
    a business unit that does not exist.

    The verdict is computed once per distinct product id of the prices
    (collapsing the hot product before any join); only failing ids are joined
    back to the price lines.
    """
    unit_keys = units.select(F.col("sbg_id").alias("_unit")).where(F.col("_unit").isNotNull()).distinct()
    prod = products.join(unit_keys, products["sbg_id"] == unit_keys["_unit"], "left").select(
        "product_id",
        (F.col("sbg_id").isNotNull() & F.col("_unit").isNull()).alias("_bad_unit"),
    )
    per_product = prod.groupBy("product_id").agg(F.bool_and("_bad_unit").alias("_all_bad"))
    ids = prices.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    verdict = ids.join(per_product, "product_id", "left").select(
        "product_id",
        F.when(F.col("_all_bad").isNull(), "missing_product")
        .when(F.col("_all_bad"), "missing_business_unit")
        .alias("reason"),
    )
    bad = verdict.where(F.col("reason").isNotNull())
    return skew_join(prices, bad, "product_id", "product_id", "inner").select(
        F.col("price_id").alias("record_id"), "product_id", "reason"
    )


def unruled_columns(
    rules: DataFrame, columns: Mapping[str, list[str]], spark: SparkSession
) -> DataFrame:
    """Columns of the given tables that no active rule of a known type checks
    (a ref_integrity rule checks its parameters' foreign-key column)."""
    active = rules.where((F.col("is_active") == 1) & F.col("rule_type").isin(*KNOWN_RULE_TYPES))
    fk = F.get_json_object(F.col("parameters"), "$.column")
    checked = active.select(
        "table_name",
        F.when(F.col("rule_type") == "ref_integrity", fk).otherwise(F.col("column_name")).alias("column_name"),
    ).where(F.col("column_name").isNotNull())
    cols = spark.createDataFrame(
        [(t, c) for t, cs in columns.items() for c in cs], "table_name string, column_name string"
    )
    return cols.join(checked, ["table_name", "column_name"], "left_anti")


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
}

PARAMETER_SCHEMA = (
    "rule_id bigint, parameters_state string, regex string, allowed_values array<string>, "
    "min_text string, max_text string, fk_column string, ref_table string, ref_column string, "
    "check_name string, trim boolean"
)


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, JsonNumber):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def _for_each_rule(rules: DataFrame, rows_of: Callable[[Rule], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``rows_of`` gives for each rule, made where the rules lie."""
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(batches):
        for batch in batches:
            out = [row for r in batch.to_pylist() for row in rows_of(Rule.from_row(r))]
            columns = zip(*out) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    types = [_ARROW_TYPES[field.split()[1]] for field in schema.split(", ")]
    return rules.select(*RULE_COLUMNS).mapInArrow(rows, schema)


def parse_rule_parameters(rules: DataFrame) -> DataFrame:
    """Each rule's parameters as typed fields (absent/malformed -> all null)."""


    def fields(r: Rule) -> list[tuple]:
        p, state = parse_parameters(r.parameters)
        values = p.get("values")
        allowed = (
            [v for v in values if isinstance(v, str) and not isinstance(v, JsonNumber)]
            if isinstance(values, list)
            else None
        )
        return [
            (
                r.rule_id,
                state,
                _text(p.get("regex")),
                allowed,
                str(p["min"]) if isinstance(p.get("min"), JsonNumber) else _text(p.get("min")),
                str(p["max"]) if isinstance(p.get("max"), JsonNumber) else _text(p.get("max")),
                _text(p.get("column")),
                _text(p.get("ref_table")),
                _text(p.get("ref_column")),
                _text(p.get("check_name")),
                truthy(p["trim"]) if "trim" in p else None,
            )
        ]

    return _for_each_rule(rules, fields, PARAMETER_SCHEMA)


def rule_config_audit(rules: DataFrame, columns: Mapping[str, list[str]]) -> DataFrame:
    """One row per rule and problem that keeps it from checking what it claims."""


    def found(r: Rule) -> list[tuple]:
        p, state = parse_parameters(r.parameters)
        problems = []
        if r.rule_type not in KNOWN_RULE_TYPES:
            problems.append("unknown_rule_type")
        if r.table_name not in columns:
            problems.append("unknown_table")
        elif r.column_name not in columns[r.table_name]:
            problems.append("unknown_column")
        if state == "malformed":
            problems.append("malformed_parameters")
        missing = {
            "allowed_values": "values" not in p,
            "ref_integrity": any(k not in p for k in ("column", "ref_table", "ref_column")),
            "range": "min" not in p and "max" not in p,
            "custom_sql": "check_name" not in p,
        }.get(r.rule_type, False)
        if missing:
            problems.append("missing_parameter")
        if r.rule_type == "custom_sql" and "check_name" in p and p["check_name"] not in KNOWN_CHECK_NAMES:
            problems.append("unknown_check_name")
        values = p.get("values")
        if isinstance(values, list) and any(
            not isinstance(v, str) or isinstance(v, JsonNumber) for v in values
        ):
            problems.append("non_text_allowed_value")
        return [(r.rule_id, r.is_active, x) for x in problems]

    return _for_each_rule(rules, found, "rule_id bigint, is_active int, problem string")

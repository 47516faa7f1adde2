"""Profiling and rule-suggestion jobs over the master tables of a folder."""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.catalog import MASTER_TABLES, Catalog
from ledgerlint.operators import profile as P
from ledgerlint.operators import suggestions as S
from ledgerlint.operators.rules import RULE_COLUMNS
from ledgerlint.plans.ledger import Ledger
from ledgerlint.plans.trial import try_rules
from ledgerlint.session import new_work_dir


def _tables(spark: SparkSession, folder: str, names=tuple(MASTER_TABLES)) -> dict[str, DataFrame]:
    cat = Catalog(spark, folder)
    return {n: cat.table(n) for n in names}


def source_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, column names and types of each master table."""
    return P.source_metadata(_tables(spark, folder))


SOURCE_METADATA_SQL = """
SELECT 'business_units' AS table_name, count(*) AS n_rows, 2 AS n_columns,
       ['sbg_id', 'sbg_name'] AS columns, ['string', 'string'] AS types FROM business_units
UNION ALL SELECT 'accounts', count(*), 6,
       ['customer_id', 'customer_name', 'email', 'status', 'region', 'sbg_id'],
       ['string', 'string', 'string', 'string', 'string', 'string'] FROM accounts
UNION ALL SELECT 'products', count(*), 6,
       ['product_id', 'product_code', 'product_name', 'category', 'status', 'sbg_id'],
       ['string', 'string', 'string', 'string', 'string', 'string'] FROM products
UNION ALL SELECT 'prices', count(*), 7,
       ['price_id', 'product_id', 'price_amount', 'discount_pct', 'status', 'eff_date', 'end_date'],
       ['string', 'string', 'double', 'double', 'string', 'string', 'string'] FROM prices
"""


def schema_and_sample(spark: SparkSession, folder: str, sample_folder: str | None = None) -> DataFrame:
    """Column position, type, nullability and key flag of each master table.

    Up to 20 unchanged rows of each table are written as ``{sample_folder}/{table}``,
    by default under the session's work root.
    """
    schema, samples = P.schema_and_sample(spark, _tables(spark, folder), MASTER_TABLES)
    sample_folder = sample_folder or new_work_dir(spark, "samples")
    for name, rows in samples.items():
        rows.write.parquet(f"{sample_folder}/{name}")
    return schema


SCHEMA_AND_SAMPLE_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable,
       (table_name, column_name) IN (('business_units', 'sbg_id'), ('accounts', 'customer_id'),
                                     ('products', 'product_id'), ('prices', 'price_id')) AS is_key
FROM information_schema.columns
WHERE table_name IN ('business_units', 'accounts', 'products', 'prices')
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, distinct, white-space, case and min/max profile of every column."""
    return P.column_profile(_tables(spark, folder))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every master-table column (HyperLogLog++)."""
    return P.approx_distinct_values(_tables(spark, folder))


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values holding at least 1% of a text column, with their counts."""
    return P.approx_top_values(_tables(spark, folder, ("accounts", "products", "prices")))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of price_amount with bounded rank error, for range bounds."""
    return P.approx_quantiles(Catalog(spark, folder).table("prices"), "price_amount")


# --------------------------------------------------------------------------- suggestions

SUGGESTION_SCHEMA = (
    "table_name string, column_name string, rule_type string, severity string, fix_action string, "
    "fix_logic string, parameters string, reason string"
)


def _shape(c):
    """Per-character class shape of a text: A upper, a lower, 9 digit."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[A-Z]", "A"), "[a-z]", "a"), "[0-9]", "9")


def suggest_rules_from_profile(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """One proposed rule per column from a full-table profile.

    Precedence: a dominant value shape gives a pattern rule; a short list of
    frequent canonical values an allowed list; padded values a trim rule; a
    dominant letter case a case rule; numeric columns with rare outliers a
    range rule; rare nulls a null check.  The profile is computed over every
    row; only the per-column summaries reach the driver.

    An allowed list has the values of at least ``least_share`` of the rows; the
    reason names those left out, so that a reviewer can add a rare valid one.
    """
    tables = _tables(spark, folder)
    profile = {(r.table_name, r.column_name): r for r in P.column_profile(tables).collect()}
    top = _short_lists(tables, profile)
    shapes, quant = {}, {}
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        num_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
        aggs = [
            F.call_function("approx_top_k", _shape(F.col(c)), F.lit(3), F.lit(2000)).alias(f"s_{c}")
            for c in text_cols
        ] + [
            F.percentile_approx(F.when(~F.isnan(c), F.col(c)), [0.01, 0.99], 10000).alias(f"q_{c}")
            for c in num_cols
        ]
        if not aggs:
            continue
        row = df.agg(*aggs).first()
        for c in text_cols:
            shapes[(name, c)] = row[f"s_{c}"] or []
        for c in num_cols:
            quant[(name, c)] = row[f"q_{c}"]
    out = []
    for (t, c), p in profile.items():
        s = _propose(t, c, p, top.get((t, c), []), shapes.get((t, c)), quant.get((t, c)), least_share)
        if s:
            out.append(s)
    return spark.createDataFrame(out, SUGGESTION_SCHEMA)


# A column with at most so many different values may get an allowed list.
SHORT_LIST = 20


def _short_lists(tables: dict[str, DataFrame], profile: dict) -> dict[tuple, list]:
    """(value, share of non-null rows) of all values of the text columns with few different ones."""
    short = [
        P.value_counts(tables[t], c).where("value is not null").select(F.lit(t).alias("t"), F.lit(c).alias("c"), "value", "n")
        for (t, c), p in profile.items()
        if 0 < p.n_distinct <= SHORT_LIST and isinstance(tables[t].schema[c].dataType, T.StringType)
    ]
    out: dict[tuple, list] = {}
    for r in reduce(DataFrame.unionAll, short).collect() if short else []:
        p = profile[r.t, r.c]
        out.setdefault((r.t, r.c), []).append((r.value, r.n / (p.n_rows - p.n_null)))
    return out


def _shape_regex(shape: str) -> str:
    out = []
    i = 0
    while i < len(shape):
        j = i
        while j < len(shape) and shape[j] == shape[i]:
            j += 1
        run, n = shape[i], j - i
        cls = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"}.get(run)
        if cls:
            out.append(cls if n == 1 else f"{cls}{{{n}}}")
        else:
            out.append("\\" + run if run in ".^$*+?()[]{}|\\" else run)
            out.extend(out[-1:] * (n - 1))
        i = j
    return "^" + "".join(out) + "$"


def _propose(t, c, p, top, shapes, quant, least_share):
    nn = p.n_rows - p.n_null
    if nn <= 0:
        return None
    if shapes is not None and p.n_distinct > SHORT_LIST:
        best = max(shapes, key=lambda r: r["count"], default=None)
        if best and best["item"] and best["count"] >= 0.95 * nn:
            regex = _shape_regex(best["item"])
            share = best["count"] / nn
            return (t, c, "format", "warning", "manual", None, json.dumps({"regex": regex}),
                    f"{share:.1%} of values have the shape {best['item']!r}")
    if top:
        seen, allowed = set(), []
        for v, share in sorted(top, key=lambda x: -x[1]):
            if share >= least_share and v.strip() == v and v != "" and v.lower() not in seen:
                allowed.append(v)
            seen.add(v.lower())
        covered = sum(s for v, s in top if v in allowed)
        if allowed and covered >= 0.8:
            left_out = ", ".join(repr(v) for v, _ in sorted(top) if v not in allowed)
            return (t, c, "allowed_values", "warning", "manual", None, json.dumps({"values": allowed}),
                    f"{len(allowed)} values cover {covered:.1%} of rows; left out: {left_out or 'none'}")
    if shapes is not None and p.n_untrimmed:
        return (t, c, "format", "info", "auto", "trim", None, f"{p.n_untrimmed} values carry padding")
    if shapes is not None:
        for logic, bad in (("upper", p.n_not_upper), ("title_case", p.n_not_title), ("lower", p.n_not_lower)):
            if bad and bad <= 0.05 * nn:
                return (t, c, "format", "info", "auto", logic, None, f"{bad} values break the dominant {logic} form")
    if quant:
        lo, hi = quant
        params = {}
        if p.min_value is not None and float(p.min_value) < 0 <= lo:
            params["min"] = 0
        if hi and hi > 0 and p.max_value is not None:
            cap = 10 ** math.ceil(math.log10(hi))
            if float(p.max_value) > cap:
                params["max"] = cap
        if params:
            fix = "cap_max" if "max" in params else None
            return (t, c, "range", "warning", "auto" if fix else "manual", fix, json.dumps(params),
                    f"1%..99% of values lie in [{lo}, {hi}]")
    if p.n_null and p.n_null <= 0.05 * p.n_rows:
        return (t, c, "null_check", "warning", "manual", None, None, f"{p.n_null} of {p.n_rows} values are missing")
    return None


# --------------------------------------------------------------------------- model responses


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return S.extracted(Catalog(spark, folder).table("suggestion_responses"))


def parse_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested rules extracted from raw model responses, as rule rows."""
    return S.normalised_rules(_responses(spark, folder)).drop("decision")


def trial_suggested_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What every suggested rule would report on the current data, or why it could not run."""
    tried = try_rules(parse_suggestions(spark, folder), Catalog(spark, folder))
    return tried.select("response_id", "item_no", "table_name", "column_name", "rule_type", "outcome", "violations")


def suggestion_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per response: which step found its rules, items and usable items."""
    return S.parse_report(_responses(spark, folder))


def review_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every extracted suggestion for human review, placeholders for missing fields."""
    return S.review_listing(_responses(spark, folder))


def suggestion_approval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often reviewers approve suggestions, by table and rule type."""
    return S.approval_rates(S.normalised_rules(_responses(spark, folder)))


def register_approved_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the suggestions of approved responses as new active rules; the
    rows appended (all in one commit, with new rule ids above every existing one)."""
    ledger = Ledger.from_folder(spark, folder, new_work_dir(spark, "ledger"))
    rules = S.normalised_rules(_responses(spark, folder)).where(F.col("decision") == "y")
    base = ledger.rules().agg(F.max("rule_id")).first()[0] or 0
    new = rules.select(
        (F.lit(base + 1).cast("bigint") + F.monotonically_increasing_id()).alias("rule_id"),
        *[c for c in RULE_COLUMNS if c != "rule_id"],
    )
    path = ledger.append_rules(new, batch="approved-suggestions")
    return spark.read.parquet(path).select(*RULE_COLUMNS)


def predict_suggestion_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each model response is approved, learned from past decisions;
    ``held_out`` marks the decided responses kept out of training."""
    from ledgerlint.operators import approval as Ap

    feats = Ap.response_features(_responses(spark, folder), list(MASTER_TABLES))
    model, _train, test = Ap.approval_model(feats)
    held = test.select("response_id", F.lit(True).alias("held_out"))
    return Ap.score(model, feats).join(held, "response_id", "left").select(
        "response_id", "table_name", "model_name", "found", "decision", "p_approve",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
    )

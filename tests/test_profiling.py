"""Profiles, sketches and suggestion parsing against brute-force Python."""

import collections
import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerlint.jobs import profiling as Pj

from sql_compare import assert_same_rows

MASTER = ["business_units", "accounts", "products", "prices"]


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_metadata_matches_sql(spark, sf001):
    assert_same_rows(Pj.source_metadata(spark, sf001), sf001, Pj.SOURCE_METADATA_SQL)


def _py_float(x):
    return repr(float(x))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_column_profile_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in Pj.column_profile(spark, folder).collect()}
    for t in MASTER:
        rows = _rows(folder, t)
        for c in rows[0].keys():
            vals = [r[c] for r in rows]
            g = got[(t, c)]
            real = [v for v in vals if v is not None and not (isinstance(v, float) and math.isnan(v))]
            assert g.n_rows == len(vals)
            assert g.n_null == len(vals) - len(real)
            assert g.n_distinct == len(set(real))
            if real and isinstance(real[0], str):
                assert g.n_blank == sum(v.strip() == "" for v in real)
                assert g.n_untrimmed == sum(v != v.strip() for v in real)
                assert g.n_not_upper == sum(v != v.upper() for v in real)
                assert g.n_not_lower == sum(v != v.lower() for v in real)
                assert g.n_not_title == sum(v != v.title() for v in real)
                assert (g.min_value, g.max_value) == (min(real), max(real))
            elif real:
                assert (g.min_value, g.max_value) == (_py_float(min(real)), _py_float(max(real)))


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in Pj.approx_distinct_values(spark, sf001).collect()}
    exact = {(r.table_name, r.column_name): r.n_distinct for r in Pj.column_profile(spark, sf001).collect()}
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_top_values_bounds(spark, sf001):
    got = {(r.table_name, r.column_name, r.value): r for r in Pj.approx_top_values(spark, sf001).collect()}
    for t in ["accounts", "products", "prices"]:
        rows = _rows(sf001, t)
        for c, v0 in rows[0].items():
            vals = [r[c] for r in rows if isinstance(r[c], str)]
            if not vals:
                continue
            cnt, n = collections.Counter(vals), len(vals)
            for v, k in cnt.items():
                if k / n >= 0.012:
                    assert (t, c, v) in got
                if (t, c, v) in got:
                    assert abs(got[(t, c, v)].est_count - k) <= 0.02 * k
                    assert k / n >= 0.008


def test_quantile_rank_error(spark, sf001):
    amounts = sorted(
        r["price_amount"] for r in _rows(sf001, "prices")
        if r["price_amount"] is not None and not math.isnan(r["price_amount"])
    )
    n = len(amounts)
    for r in Pj.approx_price_quantiles(spark, sf001).collect():
        assert r.n == n
        below = sum(a <= r.value for a in amounts)
        above = sum(a >= r.value for a in amounts)
        assert below >= (r.q - 0.001) * n and above >= (1 - r.q - 0.001) * n


# Made-up model responses for the extraction rules.
RESPONSES = {
    "plain": '{"rules": [{"column_name": "a", "rule_type": "null_check"}]}',
    "fenced": 'Here:\n```json\n{"rules": [{"column_name": "a", "rule_type": "format", "parameters": {"regex": "^x", "é": 1}}]}\n```',
    "prose": 'Sure! {"rules": [{"column_name": "b", "rule_type": "range", "severity": null}]} hope it helps',
    "bad_escape": '{"rules": [{"column_name": "a", "rule_type": "format", "parameters": {"regex": "\\."}}]}',
    "no_rules": '{"suggestions": [{"column_name": "a"}]}',
    "object_rules": '{"rules": {"column_name": "a"}}',
    "truncated": '{"rules": [{"column_name": "a", "rule_ty',
}


def test_registered_rules_get_new_ids(spark, sf001):
    rules = Pj.register_approved_suggestions(spark, sf001).collect()
    existing = max(r["rule_id"] for r in _rows(sf001, "validation_rules"))
    ids = [r.rule_id for r in rules]
    assert len(set(ids)) == len(ids) and min(ids) > existing
    approved = {r["response_id"] for r in _rows(sf001, "suggestion_responses") if r["decision"] == "y"}
    assert len(rules) == Pj.parse_suggestions(spark, sf001).where(
        __import__("pyspark.sql.functions", fromlist=["col"]).col("response_id").isin(list(approved))
    ).count()


def test_suggested_lists_name_the_rare_values_they_leave_out(spark, tmp_path):
    """Made-up accounts: two frequent states, a rare one and a spelling variant."""
    states = ["Active"] * 900 + ["Inactive"] * 90 + ["Legacy"] * 6 + ["active"] * 4
    rows = [(f"C{i:04d}", f"Name {i}", None, s, "EMEA", "SBG-01") for i, s in enumerate(states)]
    accounts = "customer_id string, customer_name string, email string, status string, region string, sbg_id string"
    spark.createDataFrame(rows, accounts).write.parquet(f"{tmp_path}/accounts.parquet")
    spark.createDataFrame([("SBG-01", "One")], "sbg_id string, sbg_name string").write.parquet(f"{tmp_path}/business_units.parquet")
    products = "product_id string, product_code string, product_name string, category string, status string, sbg_id string"
    spark.createDataFrame([], products).write.parquet(f"{tmp_path}/products.parquet")
    prices = "price_id string, product_id string, price_amount double, discount_pct double, status string, eff_date string, end_date string"
    amounts = [(f"R{i}", "P", 10.0 + i % 50, float("nan"), None, None, None) for i in range(999)] + [("R", "P", 1e9, None, None, None, None)]
    spark.createDataFrame(amounts, prices).write.parquet(f"{tmp_path}/prices.parquet")

    def proposals(**options):
        found = Pj.suggest_rules_from_profile(spark, str(tmp_path), **options)
        return {(r.table_name, r.column_name): r for r in found.collect()}

    rules = proposals()
    status = rules["accounts", "status"]
    assert json.loads(status.parameters) == {"values": ["Active", "Inactive"]}
    assert status.reason.endswith("left out: 'Legacy', 'active'")
    assert json.loads(rules["accounts", "customer_id"].parameters) == {"regex": "^[A-Z][0-9]{4}$"}
    assert json.loads(rules["prices", "price_amount"].parameters) == {"max": 100} and rules["prices", "price_amount"].fix_logic == "cap_max"
    assert not [key for key in rules if key[0] == "products"]
    assert json.loads(proposals(least_share=0.005)["accounts", "status"].parameters)["values"] == ["Active", "Inactive", "Legacy"]


def test_samples_are_kept_unchanged(spark, tiny, tmp_path):
    Pj.schema_and_sample(spark, tiny, str(tmp_path))
    for table in ("accounts", "prices"):
        sample, rows = spark.read.parquet(f"{tmp_path}/{table}"), spark.read.parquet(f"{tiny}/{table}.parquet")
        assert sample.count() == 20 and sample.exceptAll(rows).count() == 0

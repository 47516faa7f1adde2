"""Smaller behaviours: strict casts, source errors, plan shapes, ledger rules."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog, SourceSpec, TableSpec, write_order
from ledgerlint.jobs import rule_checks as J
from ledgerlint.operators.detect import plan_detection, rule_violations
from ledgerlint.operators.rules import Rule, parse_parameters
from ledgerlint.session import new_work_dir
from ledgerlint.sources.files import read_json_source
from ledgerlint.sources.loader import load_source


def _rule(**kw):
    base = dict(rule_id=1, rule_name="r", table_name="t", column_name="v", rule_type="range", severity="info",
                parameters=None, fix_action="manual", fix_logic=None, is_active=1)
    base.update(kw)
    return Rule(**base)


def _catalog(spark, rows, schema):
    return Catalog(spark, frames={"t": spark.createDataFrame(rows, schema)}, specs={"t": TableSpec("t", "k")})


def test_range_on_text_is_strict(spark):
    # made-up values; "abc" cannot be read as a number, as in the run it fails
    cat = _catalog(spark, [("a", "5"), ("b", "abc")], "k string, v string")
    with pytest.raises(Exception):
        rule_violations(_rule(parameters=json.dumps({"max": 1})), cat).collect()


def test_range_on_text_values_and_nan(spark):
    cat = _catalog(spark, [("a", "5"), ("b", "nan"), ("c", None), ("d", "1")], "k string, v string")
    got = rule_violations(_rule(parameters=json.dumps({"max": 1}), fix_logic="CAP_MAX", fix_action="auto"), cat).collect()
    assert [tuple(r) for r in got] == [("a", "v", "5.0", "1")]


def test_parameters_states():
    assert parse_parameters(None) == ({}, "absent")
    assert parse_parameters("") == ({}, "absent")
    assert parse_parameters("not json") == ({}, "malformed")
    assert parse_parameters("[1, 2]") == ({}, "malformed")
    p, state = parse_parameters('{"max": 100.0}')
    assert state == "ok" and str(p["max"]) == "100.0"


def test_missing_key_spec_raises(spark):
    cat = Catalog(spark, frames={"x": spark.createDataFrame([("a",)], "v string")})
    with pytest.raises(ValueError):
        plan_detection([_rule(table_name="x", rule_type="null_check")], cat)


def test_unknown_type_skipped(spark):
    cat = _catalog(spark, [("a", "x")], "k string, v string")
    plan = plan_detection([_rule(rule_type="trim"), _rule(rule_id=2, rule_type="null_check")], cat)
    assert [r.rule_id for r in plan.skipped] == [1] and [r.rule_id for r in plan.executed] == [2]


def test_write_order_parents_first():
    from ledgerlint.catalog import MASTER_TABLES

    assert write_order(MASTER_TABLES) == ["business_units", "accounts", "products", "prices"]


def test_source_errors(spark):
    with pytest.raises(FileNotFoundError):
        load_source(spark, SourceSpec("file", file_path="/nonexistent/path/x.csv"))
    with pytest.raises(ValueError):
        load_source(spark, SourceSpec("file", file_path=None))
    with pytest.raises(ValueError):
        load_source(spark, SourceSpec("database", table_name=None))
    with pytest.raises(ValueError):
        load_source(spark, SourceSpec("ftp", table_name="accounts"))
    folder = new_work_dir(spark, "src")
    spark.range(3).write.parquet(f"{folder}/e.parquet")
    with pytest.raises(ValueError):
        load_source(spark, SourceSpec("file", file_path=f"{folder}/e.parquet"))


def test_column_oriented_json_refused(spark):
    folder = new_work_dir(spark, "json")
    # made-up column-oriented object, one key per column
    spark.createDataFrame([('{"customer_id": {"0": "C1", "1": "C2"}, "email": {"0": "a@b", "1": null}}',)], "value string").write.text(folder)
    with pytest.raises(ValueError):
        read_json_source(spark, folder)


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_reference_check_is_anti_join(spark, sf001):
    text = _plan(J.unknown_price_products(spark, sf001))
    assert "LeftAnti" in text and "CartesianProduct" not in text and "NestedLoop" not in text


def test_single_rule_keeps_pushdown(spark, sf001):
    text = _plan(J.negative_prices(spark, sf001))
    assert "LessThan(price_amount,0.0)" in text


def test_skew_join_equals_plain_join(spark):
    from ledgerlint.operators.joins import heavy_keys, skew_join

    # made-up rows: key "h" holds most of the left side
    left = spark.createDataFrame([("h", i) for i in range(300)] + [(f"k{i}", i) for i in range(50)] + [(None, 0)], "k string, v int")
    right = spark.createDataFrame([("h", 1), ("k1", 2), ("k2", 3), ("zz", 4)], "k string, w int")
    assert heavy_keys(left, F.col("k"), 0.02) == ["h"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        a = sorted(map(tuple, skew_join(left, right, "k", "k", how).collect()), key=str)
        b = sorted(map(tuple, left.join(right, "k", how).collect()), key=str)
        assert a == b, how


@pytest.mark.parametrize("logic", [None, "delete_duplicates"])
def test_repeated_keys_are_found_in_small_tasks(spark, monkeypatch, logic):
    from ledgerlint.operators import joins

    monkeypatch.setattr(joins, "TASK_ROWS", 100, raising=False)
    # made-up rows: 2000 keys, five of them twice, and one value that a tenth of the rows share
    keys = [f"k{i:04d}" for i in [*range(2000), *range(5)]]
    rows = spark.createDataFrame([(k, "shared" if i % 10 == 0 else k) for i, k in enumerate(keys)], "k string, v string")
    catalog = Catalog(spark, frames={"t": rows}, specs={"t": TableSpec("t", "k")})
    for column, expected in (("k", 5 if logic else 10), ("v", 200 + 4 if logic else 201 + 8)):
        rule = _rule(rule_type="duplicate", column_name=column, fix_logic=logic, fix_action="auto" if logic else "manual")
        found = rule_violations(rule, catalog)
        assert found.count() == expected
        assert found.rdd.getNumPartitions() >= 20


def test_distinct_keys_are_found_in_small_tasks(spark, monkeypatch):
    from ledgerlint.operators import joins

    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    # made-up rows: "h" holds half of them
    rows = spark.createDataFrame([("h",)] * 1000 + [(f"k{i}",) for i in range(1000)], "k string")
    found = joins.distinct_keys(rows, "k", 2000, ["h"])
    assert found.count() == 1001
    assert found.rdd.getNumPartitions() >= 20


def test_heavy_share_setting(spark):
    from ledgerlint.catalog import Catalog, TableSpec

    # made-up rows: "h" holds 5% of the keys
    df = spark.createDataFrame([("h",)] * 5 + [(f"k{i}",) for i in range(95)], "k string")
    cat = Catalog(spark, frames={"t": df}, specs={"t": TableSpec("t", "k")})
    assert cat.heavy("t", "k") == ["h"]
    spark.conf.set("spark.ledgerlint.heavyKeyShare", "0.10")
    try:
        cat2 = Catalog(spark, frames={"t": df}, specs={"t": TableSpec("t", "k")})
        assert cat2.heavy("t", "k") == []
    finally:
        spark.conf.unset("spark.ledgerlint.heavyKeyShare")


def test_run_with_csv_override_records_sources(spark):
    from ledgerlint.catalog import MASTER_TABLES
    from ledgerlint.plans import validation as V
    from ledgerlint.plans.ledger import Ledger

    folder = new_work_dir(spark, "override")
    # made-up accounts; the region texts "NA" and " NULL" test the null tokens
    rows = [("C1", "Acme", "a@b.example", "Active", "NA", "S1"), ("C2", "Beta", None, "Active", " NULL", "S1")]
    cols = "customer_id string, customer_name string, email string, status string, region string, sbg_id string"
    spark.createDataFrame(rows, cols).write.option("header", True).option("quoteAll", True).option(
        "ignoreTrailingWhiteSpace", False
    ).option("ignoreLeadingWhiteSpace", False).csv(f"{folder}/accounts.csv")
    rules = spark.createDataFrame(
        [(1, "region required", "accounts", "region", "null_check", "warning", None, "manual", None, 1)],
        "rule_id bigint, rule_name string, table_name string, column_name string, rule_type string, "
        "severity string, parameters string, fix_action string, fix_logic string, is_active int",
    )
    runs = spark.createDataFrame([], "run_id bigint, triggered_by string, status string, started_at timestamp_ntz, finished_at timestamp_ntz")
    results = spark.createDataFrame(
        [],
        "result_id bigint, run_id bigint, rule_id bigint, table_name string, record_id string, column_name string, "
        "current_value string, suggested_fix string, severity string, fix_status string, fixed_by string, fixed_date timestamp_ntz",
    )
    ledger = Ledger(spark, f"{folder}/ledger", rules, runs, results)
    catalog = Catalog(spark, overrides={"accounts": SourceSpec("file", file_path=f"{folder}/accounts.csv")}, specs=MASTER_TABLES)
    out = V.run_validation(ledger, catalog)
    got = [r.record_id for r in V.run_results(ledger, out.run_id).collect()]
    assert got == ["C1"]  # "NA" is a null token, " NULL" is padded text
    assert ledger.run_sources(out.run_id) == {"accounts": {"kind": "file", "file_path": f"{folder}/accounts.csv"}}


def test_jdbc_numeric_key_parts_and_truncate(spark):
    import uuid

    from ledgerlint.sources import jdbc

    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    opts = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    # made-up rows, one with a null key
    rows = [(i, f"name {i}") for i in range(1, 200)] + [(None, "no key")]
    df = spark.createDataFrame(rows, "id int, name string")
    df.write.format("jdbc").option("url", url).option("dbtable", "SRC").options(**opts).save()
    assert jdbc.key_bounds(spark, url, "SRC", "id", 4, None, opts) == [50, 99, 148]
    back = jdbc.read_table(spark, url, "SRC", key="id", parts=4, options=opts)
    assert back.rdd.getNumPartitions() == 5
    few = jdbc.read_table(spark, url, "SRC", key="id", parts=4, where='"id" > 190', options=opts)
    assert sorted(r.id for r in few.collect()) == list(range(191, 200))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    df.limit(0).write.format("jdbc").option("url", url).option("dbtable", "DST").options(**opts).save()
    jdbc.overwrite_table(back, url, "DST", opts)
    jdbc.overwrite_table(back, url, "DST", opts)
    assert jdbc.read_table(spark, url, "DST", options=opts).count() == len(rows)

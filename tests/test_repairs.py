"""Corrected deliveries, changed cells and the trial of rules.  All records are made up."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog, SourceSpec, TableSpec
from ledgerlint.jobs import runs
from ledgerlint.operators import price_checks
from ledgerlint.operators.checks import SetCheck, register_named_check
from ledgerlint.operators.detect import plan_detection
from ledgerlint.operators.rules import RULE_SCHEMA, Rule
from ledgerlint.plans import apply, validation
from ledgerlint.plans.ledger import Ledger
from ledgerlint.plans.trial import try_rules
from ledgerlint.session import new_work_dir
from sql_compare import assert_same_rows
from test_deliveries import workbook

PRODUCTS = ["product_id", "product_code", "product_name", "category", "status", "sbg_id"]


def test_price_list_equals_its_sql(spark, tiny):
    assert_same_rows(runs.clean_price_list(spark, tiny), tiny, runs.CLEAN_PRICE_LIST_SQL)


def test_a_delivery_is_corrected_from_its_own_sheet(spark, tiny, tmp_path):
    sheets = {"notes": [["note"], ["x"]], "products": [PRODUCTS, ["P1", "PRD-000001", " Lamp V2 ", "Hardware", "Active", "SBG-01"]]}
    workbook(tmp_path / "a.xlsx", sheets)
    more = [PRODUCTS[::-1], ["SBG-01", "Active", "NA", "Desk V2", "PRD-000002", "P2"], ["SBG-01", "Active", "NA", "Desk V2", "PRD-000002", "P2"]]
    workbook(tmp_path / "b.xlsx", {"products": more})
    (tmp_path / "all.xlsx").mkdir()
    for name in ("a.xlsx", "b.xlsx"):
        (tmp_path / "all.xlsx" / name).write_bytes((tmp_path / name).read_bytes())
    delivery = SourceSpec("file", file_path=str(tmp_path / "all.xlsx"), sheet_name="products")
    found = runs.clean_delivery(spark, tiny, "products", delivery).select(*PRODUCTS).collect()
    desk = ("P2", "PRD-000002", "Desk V2", None, "Active", "SBG-01")
    assert sorted(map(tuple, found), key=str) == [("P1", "PRD-000001", "Lamp V2", "Hardware", "Active", "SBG-01"), desk, desk]
    workbook(tmp_path / "all.xlsx" / "c.xlsx", {"other": more})
    with pytest.raises(Exception, match="no sheet 'products'"):
        runs.clean_delivery(spark, tiny, "products", delivery)


def test_recorded_sources_hold_no_credentials(spark):
    options = {"url": "jdbc:x", "user": "made-up", "password": "made-up"}
    catalog = Catalog(spark, overrides={"t": SourceSpec("database", table_name="T", options=options)})
    recorded = {"t": catalog.overrides["t"].record(), "u": SourceSpec("parquet", file_path="/p").record()}
    assert recorded == {"t": {"kind": "database", "table_name": "T", "options": {"url": "jdbc:x"}}, "u": {"kind": "parquet", "file_path": "/p"}}
    reopened = catalog.with_recorded_sources(json.loads(json.dumps(recorded)))
    assert reopened.overrides == {"t": catalog.overrides["t"], "u": SourceSpec("parquet", file_path="/p")}


def test_only_completed_runs_are_applied(spark, tiny):
    ledger = Ledger.from_folder(spark, tiny, new_work_dir(spark, "ledger"))
    with pytest.raises(ValueError, match="not completed"):
        apply.run_apply(ledger, Catalog(spark, tiny), apply.ApplyTarget("/none"), "/none", run_id=10**6)


def test_changed_cells_pair_rows_of_one_key_with_themselves(spark):
    table = spark.createDataFrame(
        [("R1", 1.0, "a "), ("R1", 5.0, "a"), ("R1", 5.0, None), ("R2", float("nan"), "b"), ("R3", -1.0, "c")],
        "id string, amount double, name string",
    )
    fixes = [
        ("R1", "amount", "5.0", 3, 1, "1.0", "apply"), ("R1", "amount", "9.0", 2, 9, "1.0", "apply"),
        ("R1", "name", "a", 4, 2, "a ", "apply"), ("R2", "amount", "0", 5, 3, None, "apply"),
        ("R2", "gone", "x", 5, 4, None, "apply"), ("R3", "amount", "0.0", 6, 5, "-1.0", "flag"),
    ]
    columns = "record_id string, column_name string, suggested_fix string, rule_id long, result_id long, current_value string, action string"
    classified = spark.createDataFrame(fixes, columns).withColumn("table_name", F.lit("t"))
    expected = [
        ("t", "R1", "amount", "1.0", "5.0", 3, "1.0", False),
        ("t", "R1", "name", "a ", "a", 4, "a ", False),
        ("t", "R1", "name", None, "a", 4, "a ", True),
        ("t", "R2", "amount", "nan", "0.0", 5, None, True),
    ]
    assert sorted(map(tuple, apply.changed_cells(table, "id", "t", classified).collect()), key=str) == sorted(expected, key=str)


def test_changed_cells_are_those_that_differ_in_the_snapshot(spark, tiny):
    changes = runs.applied_changes(spark, tiny)
    before, after = Catalog(spark, tiny).table("accounts"), runs.corrected_accounts(spark, tiny)
    cells = lambda df: df.select("customer_id", F.posexplode(F.array(*before.columns)).alias("column", "value")).distinct()
    differing = cells(after).join(cells(before), ["customer_id", "column", "value"], "left_anti").where("value is not null")
    assert changes.where("table_name = 'accounts'").select("record_id", "column_name").distinct().count() == differing.count() > 0


# Suggested rules with the outcome and the findings on the tables below.
TRIALS = [
    ("units", "id", "null_check", None, "unknown_table", None),
    ("accounts", "email", "trim", None, "skipped", None),
    ("accounts", "Email", "null_check", None, "fails", None),
    ("accounts", "email", "format", {"regex": "(a"}, "fails", None),
    ("accounts", "email", "format", {"regex": "a"}, "runs", 1),
    ("accounts", "email", "null_check", None, "runs", 1),
    ("accounts", "email", "duplicate", None, "runs", 2),
    ("accounts", "status", "range", {"min": 0}, "fails", None),
    ("accounts", "region", "range", {"min": 2}, "runs", 1),
    ("accounts", "region", "range", {"min": "low"}, "fails", None),
    ("accounts", "status", "allowed_values", {"values": ["Active"]}, "runs", 1),
    ("accounts", "x", "ref_integrity", {"column": "sbg_id", "ref_table": "business_units", "ref_column": "sbg_id"}, "runs", 1),
    ("accounts", "sbg_id", "ref_integrity", {"column": "sbg_id", "ref_table": "business_units", "ref_column": "id"}, "fails", None),
    ("accounts", "sbg_id", "ref_integrity", {"column": "sbg_id", "ref_table": "nowhere", "ref_column": "id"}, "fails", None),
    ("accounts", "sbg_id", "ref_integrity", {"ref_table": "business_units"}, "fails", None),
    ("accounts", None, "custom_sql", {"check_name": "unheard_of"}, "runs", 0),
]


def test_every_outcome_of_a_trial(spark):
    accounts = [("C1", "a", "Active", "1", "S1"), ("C2", "a", "Gone", "2", "S9"), ("C3", None, "Active", "nan", None), ("C4", "b", None, None, "S1")]
    frames = {
        "accounts": spark.createDataFrame(accounts, "customer_id string, email string, status string, region string, sbg_id string"),
        "business_units": spark.createDataFrame([("S1", "x")], "sbg_id string, sbg_name string"),
    }
    rules = [
        (i, "r", table, column, kind, "info", json.dumps(params) if params else None, "auto", None, 1)
        for i, (table, column, kind, params, *_) in enumerate(TRIALS + TRIALS)
    ]
    candidates = spark.createDataFrame(rules, RULE_SCHEMA)
    found = {r.rule_id: (r.outcome, r.violations) for r in try_rules(candidates, Catalog(spark, frames=frames)).collect()}
    assert found == {i: (outcome, n) for i, (*_, outcome, n) in enumerate(TRIALS + TRIALS)}
    assert try_rules(candidates.limit(0), Catalog(spark, frames=frames)).count() == 0


def test_trial_counts_what_a_run_reports(spark, tiny):
    catalog = Catalog(spark, tiny)
    ledger = Ledger.from_folder(spark, tiny, new_work_dir(spark, "ledger"))
    run = validation.run_validation(ledger, catalog)
    reported = {r.rule_id: r.violations_found for r in validation.run_summary(ledger, run.run_id).collect()}
    tried = try_rules(catalog.table("validation_rules").where("is_active = 1"), catalog).where("outcome = 'runs'").collect()
    assert {r.rule_id: r.violations for r in tried} == reported


def test_repeated_headers_keep_their_own_columns(spark, tmp_path):
    workbook(tmp_path / "a.xlsx", {"One": [["id", "id", "id.1", "id"], ["1", "2", "3", "4"]]})
    from ledgerlint.sources.files import read_workbook_folder

    table = read_workbook_folder(spark, str(tmp_path))
    assert sorted(zip(table.columns, table.first())) == [("id", "1"), ("id.1", "3"), ("id.2", "2"), ("id.3", "4")]


def test_rows_are_cleaned_on_their_own(spark):
    rules = [
        Rule(1, "r", "prices", "discount", "range", "info", '{"min": 0, "max": 100}', "auto", "cap_max", 1),
        Rule(2, "r", "prices", "discount", "range", "info", '{"min": 0, "max": 100}', "auto", "cap_min", 1),
        Rule(3, "r", "prices", "status", "format", "info", None, "auto", "title_case", 1),
        Rule(4, "r", "prices", "status", "format", "info", None, "auto", "trim", 1),
        Rule(5, "r", "prices", "status", "allowed_values", "info", '{"values": ["Active"]}', "manual", None, 1),
        Rule(6, "r", "prices", "price_id", "duplicate", "info", None, "auto", "delete_duplicates", 1),
    ]
    rows = [("R1", -5.0, "Active"), ("R1", 150.0, "Active"), ("R2", None, "active "), ("R3", 5.0, None), ("R4", float("nan"), "Active")]
    table = spark.createDataFrame(rows, "price_id string, discount double, status string")
    found = [tuple(r) for r in apply.cleaned_rows(table, rules).collect()]
    # Each rule flags what it finds and cannot mend, also where another rule mends it.
    assert found[:4] == [("R1", 0.0, "Active", True), ("R1", 100.0, "Active", True), ("R2", None, "active", True), ("R3", 5.0, None, False)]
    assert found[4][0] == "R4" and found[4][3] is False
    assert apply.cleaned_rows(table, rules[2:4]).collect()[2][2:] == ("active", False)


def test_added_checks_run_with_the_others_and_fail_the_run(spark):
    def shared_name(rule, table):
        """A cross-table check of the user's own: names that the other table also holds."""

        def build(table, catalog):
            other = catalog.table(rule.params["other"]).select("name")
            hits = table.join(other, "name", "left_semi")
            return hits.select(F.col("id").alias("record_id"), F.lit("name").alias("column_name"), F.col("name").alias("current_value"), F.lit(None).cast("string").alias("suggested_fix"))

        return SetCheck(rule, build)

    register_named_check("shared_name", shared_name)
    frames = {"a": spark.createDataFrame([("1", "x"), ("2", "y")], "id string, name string"), "b": spark.createDataFrame([("x",)], "name string")}
    catalog = Catalog(spark, frames=frames, specs={"a": TableSpec("a", "id")})
    rule = lambda params: Rule(7, "r", "a", "name", "custom_sql", "info", params, "manual", None, 1)
    found = plan_detection([rule('{"check_name": "shared_name", "other": "b"}')], catalog).violations.collect()
    assert [tuple(r) for r in found] == [(7, "a", "1", "name", "x", None)]
    with pytest.raises(KeyError):
        plan_detection([rule('{"check_name": "shared_name"}')], catalog)


def test_amounts_far_above_the_products_median(spark):
    amounts = {"P1": [1.0, 2.0, 2.0, 900.0], "P2": [10.0, 20.0, 1600.0], "P3": [5.0, 7.0, -3.0, 0.0], None: [1.0, 999.0]}
    rows = [(f"R{i}", p, a) for i, (p, a) in enumerate((p, a) for p, values in amounts.items() for a in values)] + [("N", "P1", float("nan"))]
    prices = spark.createDataFrame(rows, "price_id string, product_id string, price_amount double")
    assert dict(map(tuple, price_checks.product_medians(prices).collect())) == {"P1": 2.0, "P2": 20.0, "P3": 6.0}
    price_checks.register()
    rule = Rule(8, "r", "prices", "price_amount", "custom_sql", "info", '{"check_name": "far_above_usual", "times": 100}', "manual", None, 1)
    found = plan_detection([rule], Catalog(spark, frames={"prices": prices})).violations.collect()
    assert [(r.record_id, r.current_value) for r in found] == [("R3", "900.0")]


def test_medians_of_many_price_lines_are_found_in_as_many_tasks_as_they_need(spark):
    prices = spark.range(40).selectExpr("concat('P', id % 10) as product_id", "cast(id + 1 as double) as price_amount")
    medians = price_checks.product_medians(prices, 1_000_000)
    assert medians.rdd.getNumPartitions() == 4
    assert dict(map(tuple, medians.collect())) == {f"P{i}": i + 16.0 for i in range(10)}


def test_active_products_without_a_price_in_force(spark):
    prices = [("P1", "Active", "2026-01-01", None), ("P2", "Active", "2026-01-01", "2026-06-29"), ("P3", "active", "2026-01-01", ""), ("P4", "Active", None, "")]
    frames = {
        "prices": spark.createDataFrame(prices, "product_id string, status string, eff_date string, end_date string"),
        "products": spark.createDataFrame([(f"P{i}", "Active") for i in range(1, 6)] + [("P6", None)], "product_id string, status string"),
    }
    price_checks.register()
    rule = Rule(9, "r", "products", "status", "custom_sql", "info", '{"check_name": "no_valid_price", "on_date": "2026-06-30"}', "manual", None, 1)
    found = plan_detection([rule], Catalog(spark, frames=frames)).violations.collect()
    assert sorted(r.record_id for r in found) == ["P2", "P3", "P4", "P5"]

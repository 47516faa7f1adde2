"""A detection run and an apply over small hand-built tables full of odd rows,
checked against a plain-Python statement of every rule type.

All names, e-mails and codes below are made up for the test.
"""

import collections
import dataclasses
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog
from ledgerlint.plans import apply as A
from ledgerlint.plans import validation as V
from ledgerlint.plans.ledger import Ledger
from ledgerlint.session import new_work_dir

NAN = float("nan")

UNITS = [("SBG-01", "Alpha Unit"), ("SBG-02", "beta unit "), ("SBG-03", None)]
ACCOUNTS = [
    ("C1", " Acme Ltd", "a@b.example", "Active", "emea", "SBG-01"),
    ("C2", "Beta\t", "x@@y.example", "active", "APAC", "SBG-99"),
    ("C3", None, "a@b.example", "Pending", "NA", None),
    ("C4", "   ", "A@B.EXAMPLE", "Suspended", "N/A", "SBG-02"),
    ("C5", "\x1cGamma", None, " Active", "", "sbg-01"),
    ("C5", "\x1cGamma", None, " Active", "", "sbg-01"),
    ("C6", "中a trading", "a@b.example\n", "NULL", "Emea ", "SBG-03"),
    ("C7", "o'neil & sons", "ü@b.example", "Inactive", None, "SBG-02"),
    ("C0", "Delta　", "a@b.example", "Active", "AMER", "SBG-01"),
]
PRODUCTS = [
    ("P1", "PRD-000001", "widget pro", "Hardware", "Active", "SBG-01"),
    ("P2", "PRD-000001", "NIXTEL", "hardware", "Discontinued", "SBG-02"),
    ("P3", " PRD-000003", "3dvex labs", "Misc", "DISCONTINUED", "SBG-77"),
    ("P4", None, None, None, "Discontinued ", None),
    ("P5", "PRD-00005", "Gadget", "Service", "discontinued", "SBG-01"),
]
PRICES = [
    ("R1", "P1", 10.0, 5.0, "Active", "2025-01-01", "2025-06-01"),
    ("R2", "P2", -4.6, 150.0, "Active", "2025-06-01", "2025-01-01"),
    ("R3", "P9", 5e-05, -5.0, "active", "2025-01-01", "2025-01-01"),
    ("R4", None, NAN, NAN, "Withdrawn", None, "2024-01-01"),
    ("R5", "P2", None, 100.0, "Active ", "2025-03-01", ""),
    ("R5", "P2", 12500000.0, None, "Pending", "2025-03-01", "2025-02-01"),
    ("R6", "P4", 0.0, 0.0, None, "2025-03-01", None),
]
RULES = [
    (1, "name required", "accounts", "customer_name", "null_check", "critical", None, "manual", None, 1),
    (2, "email format", "accounts", "email", "format", "critical",
     json.dumps({"regex": r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"}), "manual", None, 1),
    (3, "name trim", "accounts", "customer_name", "format", "info", None, "auto", "TRIM", 1),
    (4, "region upper", "accounts", "region", "format", "warning", "{}", "auto", "Upper", 1),
    (5, "status allowed", "accounts", "status", "allowed_values", "warning",
     json.dumps({"values": ["Active", "Inactive", "Pending", 3]}), "manual", None, 1),
    (6, "status title", "accounts", "status", "format", "info", "{bad json", "auto", "title_case", 1),
    (7, "email later", "accounts", "email", "duplicate", "warning", None, "auto", "delete_duplicates", 1),
    (8, "unit exists", "accounts", "sbg_id", "ref_integrity", "critical",
     json.dumps({"column": "sbg_id", "ref_table": "business_units", "ref_column": "sbg_id"}), "manual", None, 1),
    (9, "id unique", "accounts", "customer_id", "duplicate", "critical", None, "manual", None, 1),
    (10, "email lower", "accounts", "email", "format", "info", "not json", "auto", "LOWER", 1),
    (11, "inactive trim", "accounts", "customer_name", "format", "info", json.dumps({"trim": True}), "manual", None, 0),
    (20, "code format", "products", "product_code", "format", "critical", json.dumps({"regex": r"PRD-\d{6}$"}), "manual", None, 1),
    (21, "name title", "products", "product_name", "format", "info", None, "manual", "title_case", 1),
    (22, "code unique", "products", "product_code", "duplicate", "warning", None, "manual", None, 1),
    (23, "no case rule", "products", "category", "format", "info", None, "auto", None, 1),
    (24, "category list", "products", "category", "allowed_values", "warning", None, "manual", None, 1),
    (30, "price min", "prices", "price_amount", "range", "critical", json.dumps({"min": 0}), "manual", None, 1),
    (31, "discount cap", "prices", "discount_pct", "range", "warning", '{"max": 100}', "auto", "cap_max", 1),
    (32, "discount floor", "prices", "discount_pct", "range", "warning", '{"min": 0.0, "max": 100.0}', "auto", "cap_min", 1),
    (33, "product exists", "prices", "product_id", "ref_integrity", "critical",
     json.dumps({"column": "product_id", "ref_table": "products", "ref_column": "product_id"}), "manual", None, 1),
    (34, "dates", "prices", "end_date", "custom_sql", "warning", json.dumps({"check_name": "end_before_eff"}), "manual", None, 1),
    (35, "active on retired", "prices", "status", "custom_sql", "critical",
     json.dumps({"check_name": "active_on_discontinued", "ref_table": "products"}), "manual", None, 1),
    (36, "unknown check", "prices", "status", "custom_sql", "info", json.dumps({"check_name": "nope"}), "manual", None, 1),
    (37, "amount required", "prices", "price_amount", "null_check", "critical", None, "manual", None, 1),
    (38, "status trim type", "prices", "status", "trim", "info", None, "auto", None, 1),
    (39, "price later", "prices", "price_id", "duplicate", "critical", None, "auto", "delete_duplicates", 1),
    (40, "unit name trim", "business_units", "sbg_name", "format", "info", None, "auto", "trim", 1),
]
SCHEMAS = {
    "business_units": "sbg_id string, sbg_name string",
    "accounts": "customer_id string, customer_name string, email string, status string, region string, sbg_id string",
    "products": "product_id string, product_code string, product_name string, category string, status string, sbg_id string",
    "prices": "price_id string, product_id string, price_amount double, discount_pct double, status string, eff_date string, end_date string",
}
KEYS = {"business_units": "sbg_id", "accounts": "customer_id", "products": "product_id", "prices": "price_id"}
DATA = {"business_units": UNITS, "accounts": ACCOUNTS, "products": PRODUCTS, "prices": PRICES}
RULE_SCHEMA = (
    "rule_id bigint, rule_name string, table_name string, column_name string, rule_type string, "
    "severity string, parameters string, fix_action string, fix_logic string, is_active int"
)


# --------------------------------------------------------------------------- plain-Python statement


def params(text):
    if not text:
        return {}
    try:
        v = json.loads(text)
    except ValueError:
        return {}
    return v if isinstance(v, dict) else {}


def is_na(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def as_dicts(name):
    cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    return [dict(zip(cols, r)) for r in DATA[name]]


def expected_violations(rule):
    t, col, p = rule[2], rule[3], params(rule[6])
    rows, key = as_dicts(t), KEYS[t]
    logic = (rule[8] or "").lower()
    out = []
    rtype = rule[4]
    if rtype == "null_check":
        out = [(r[key], col, None, None) for r in rows if is_na(r[col]) or str(r[col]).strip() == ""]
    elif rtype == "format":
        if "regex" in p:
            out = [(r[key], col, r[col], None) for r in rows if not is_na(r[col]) and not re.match(p["regex"], r[col])]
        elif logic == "trim" or p.get("trim"):
            out = [(r[key], col, r[col], r[col].strip()) for r in rows if not is_na(r[col]) and r[col] != r[col].strip()]
        elif logic in ("upper", "lower", "title_case"):
            fn = {"upper": str.upper, "lower": str.lower, "title_case": str.title}[logic]
            out = [(r[key], col, r[col], fn(r[col])) for r in rows if not is_na(r[col]) and r[col] != fn(r[col])]
    elif rtype == "allowed_values":
        allowed = set(p.get("values", []))
        out = [(r[key], col, r[col], None) for r in rows if not is_na(r[col]) and r[col] not in allowed]
    elif rtype == "duplicate":
        vals = [r[col] for r in rows if not is_na(r[col])]
        counts = collections.Counter(vals)
        if rule[7] == "auto" and logic == "delete_duplicates":
            groups = collections.defaultdict(list)
            for r in rows:
                if not is_na(r[col]):
                    groups[r[col]].append(r)
            for g in groups.values():
                g = sorted(g, key=lambda r: r[key])
                out += [(r[key], col, r[col], "DELETE") for r in g[1:]]
        else:
            out = [(r[key], col, r[col], None) for r in rows if not is_na(r[col]) and counts[r[col]] > 1]
    elif rtype == "ref_integrity":
        ref = {r[p["ref_column"]] for r in as_dicts(p["ref_table"]) if r[p["ref_column"]] is not None}
        fk = p["column"]
        out = [(r[key], fk, r[fk], None) for r in rows if r[fk] is not None and r[fk] not in ref]
    elif rtype == "range":
        lo, hi = p.get("min"), p.get("max")
        for r in rows:
            v = r[col]
            if is_na(v):
                continue
            bad = (lo is not None and v < lo) or (hi is not None and v > hi)
            if bad:
                fix = None
                if logic == "cap_max" and hi is not None and v > hi:
                    fix = str(hi)
                elif logic == "cap_min" and lo is not None and v < lo:
                    fix = str(lo)
                out.append((r[key], col, str(float(v)), fix))
    elif rtype == "custom_sql":
        if p.get("check_name") == "end_before_eff":
            for r in rows:
                e, n = r["eff_date"], r["end_date"]
                if e and n and n < e:
                    out.append((r[key], "end_date", f"end_date={n} < eff_date={e}", None))
        elif p.get("check_name") == "active_on_discontinued":
            retired = {r["product_id"] for r in as_dicts("products") if r["status"] == "Discontinued"}
            out = [
                (r[key], "status", f"price Active on product_id={r['product_id']} (Discontinued)", None)
                for r in rows
                if r["status"] == "Active" and r["product_id"] is not None and r["product_id"] in retired
            ]
    return [(rule[0], t, *v, rule[5]) for v in out]


# --------------------------------------------------------------------------- fixtures


@pytest.fixture(scope="module")
def small(spark):
    frames = {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in DATA.items()}
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    runs = spark.createDataFrame([], "run_id bigint, triggered_by string, status string, started_at timestamp_ntz, finished_at timestamp_ntz")
    results = spark.createDataFrame(
        [],
        "result_id bigint, run_id bigint, rule_id bigint, table_name string, record_id string, column_name string, "
        "current_value string, suggested_fix string, severity string, fix_status string, fixed_by string, fixed_date timestamp_ntz",
    )
    ledger = Ledger(spark, new_work_dir(spark, "small"), rules, runs, results)
    return ledger, Catalog(spark, frames=frames)


def test_run_matches_python(spark, small):
    ledger, catalog = small
    out = V.run_validation(ledger, catalog)
    got = collections.Counter(
        tuple(r)
        for r in V.run_results(ledger, out.run_id)
        .select("rule_id", "table_name", "record_id", "column_name", "current_value", "suggested_fix", "severity")
        .collect()
    )
    exp = collections.Counter()
    for rule in RULES:
        if rule[9] == 1:
            exp.update(expected_violations(rule))
    assert got == exp, (list((got - exp).items()), list((exp - got).items()))
    summary = {r.rule_id: r.violations_found for r in V.run_summary(ledger, out.run_id).collect()}
    assert 38 not in summary and summary[36] == 0 and summary[23] == 0 and 11 not in summary


def test_apply_after_run(spark, small):
    ledger, catalog = small
    V.run_validation(ledger, catalog)
    classified = A.classify(A.open_results_with_rules(ledger), catalog, list(KEYS))
    acts = {(r.rule_id, r.record_id, r.column_name): r.action for r in classified.collect()}
    assert acts[(3, "C1", "customer_name")] == "apply"
    assert acts[(7, "C1", "email")] == "flag"  # DELETE proposals stay open
    assert acts[(21, "P1", "product_name")] == "flag"  # manual rule with a proposed fix
    assert acts[(31, "R2", "discount_pct")] == "apply"
    snap = {r.customer_id: r for r in A.corrected_table(catalog.table("accounts"), "customer_id", "accounts", classified).collect()}
    assert snap["C1"].customer_name == "Acme Ltd" and snap["C1"].region == "EMEA"
    assert snap["C4"].customer_name == "" and snap["C4"].has_open_manual_issues  # blank: trimmed and still flagged
    prices = A.corrected_table(catalog.table("prices"), "price_id", "prices", classified).collect()
    r2 = [r for r in prices if r.price_id == "R2"][0]
    assert r2.discount_pct == 100.0 and r2.has_open_manual_issues
    r3 = [r for r in prices if r.price_id == "R3"][0]
    assert r3.discount_pct == 0.0
    assert len(prices) == len(PRICES)


def test_applied_fixes_are_not_detected_again(spark, small):
    ledger, catalog = small
    run = V.run_validation(ledger, catalog)
    classified = A.classify(A.open_results_with_rules(ledger, run.run_id), catalog, list(KEYS))
    patched = {
        t: A.corrected_table(catalog.table(t), KEYS[t], t, classified).drop(A.FLAG_COLUMN) for t in KEYS
    }
    for t in KEYS:
        assert patched[t].count() == len(DATA[t])
    again = Ledger(spark, new_work_dir(spark, "again"), ledger.base_rules, ledger.base_runs, ledger.base_results)
    rerun = V.run_validation(again, Catalog(spark, frames=patched))
    applied = {
        (r.rule_id, r.record_id, r.column_name)
        for r in classified.where(F.col("action") == "apply").collect()
    }
    still = {
        (r.rule_id, r.record_id, r.column_name)
        for r in V.run_results(again, rerun.run_id).collect()
    }
    # A cell patched by a single applicable rule is clean for that rule afterwards.
    single = collections.Counter((t[1], t[2]) for t in applied)
    assert not {a for a in applied if single[(a[1], a[2])] == 1} & still


def test_flag_all_contains_delete_later(spark, sf001):
    from ledgerlint.operators.detect import rule_violations

    cat = Catalog(spark, sf001)
    later = collections.Counter(
        (r.record_id, r.current_value) for r in rule_violations(
            [x for x in _rules(cat) if x.rule_id == 108][0], cat
        ).collect()
    )
    base = [x for x in _rules(cat) if x.rule_id == 108][0]
    flag_all = dataclasses.replace(base, fix_action="manual", fix_logic=None)
    everyone = collections.Counter((r.record_id, r.current_value) for r in rule_violations(flag_all, cat).collect())
    assert not (later - everyone)
    emails = [r.email for r in cat.table("accounts").select("email").collect() if r.email is not None]
    assert sum(later.values()) == len(emails) - len(set(emails))


def _rules(cat):
    from ledgerlint.operators.rules import collect_rules

    return collect_rules(cat.table("validation_rules"))

"""Single-rule reports against DuckDB SQL and plain-Python restatements."""

import collections

import pyarrow.parquet as pq
import pytest

from ledgerlint.jobs import rule_checks as J

from sql_compare import assert_same_rows

SQL_CASES = [
    (J.missing_customer_names, J.MISSING_CUSTOMER_NAMES_SQL),
    (J.malformed_emails, J.MALFORMED_EMAILS_SQL),
    (J.untrimmed_customer_names, J.UNTRIMMED_CUSTOMER_NAMES_SQL),
    (J.unlisted_categories, J.UNLISTED_CATEGORIES_SQL),
    (J.shared_product_codes, J.SHARED_PRODUCT_CODES_SQL),
    (J.later_shared_emails, J.LATER_SHARED_EMAILS_SQL),
    (J.unknown_price_products, J.UNKNOWN_PRICE_PRODUCTS_SQL),
    (J.negative_prices, J.NEGATIVE_PRICES_SQL),
    (J.discounts_over_cap, J.DISCOUNTS_OVER_CAP_SQL),
    (J.discounts_out_of_bounds, J.DISCOUNTS_OUT_OF_BOUNDS_SQL),
    (J.prices_ending_before_start, J.PRICES_ENDING_BEFORE_START_SQL),
    (J.active_prices_on_discontinued, J.ACTIVE_PRICES_ON_DISCONTINUED_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _python_case_rule(rows, key, col, fn):
    return collections.Counter(
        (r[key], col, r[col], fn(r[col])) for r in rows if r[col] is not None and r[col] != fn(r[col])
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_case_rules_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    acc = pq.read_table(f"{folder}/accounts.parquet").to_pylist()
    prod = pq.read_table(f"{folder}/products.parquet").to_pylist()
    for job, rows, key, col, fn in [
        (J.non_upper_regions, acc, "customer_id", "region", str.upper),
        (J.non_lower_emails, acc, "customer_id", "email", str.lower),
        (J.untitled_product_names, prod, "product_id", "product_name", str.title),
        (J.untrimmed_customer_names, acc, "customer_id", "customer_name", str.strip),
    ]:
        got = collections.Counter(tuple(r) for r in job(spark, folder).collect())
        assert got == _python_case_rule(rows, key, col, fn), job.__name__


def test_delete_later_law(spark, sf001):
    acc = pq.read_table(f"{sf001}/accounts.parquet").to_pylist()
    emails = [r["email"] for r in acc if r["email"] is not None]
    n = J.later_shared_emails(spark, sf001).count()
    assert n == len(emails) - len(set(emails))


def test_fused_scan_reads_table_once(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerlint.catalog import Catalog
    from ledgerlint.operators.detect import plan_detection
    from ledgerlint.operators.rules import collect_rules

    cat = Catalog(spark, sf001)
    rules = collect_rules(
        cat.table("validation_rules").where(F.col("rule_id").isin(101, 104, 105, 106, 107))
    )
    plan = plan_detection(rules, cat)
    text = plan.violations._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 1

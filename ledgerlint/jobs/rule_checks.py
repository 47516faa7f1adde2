"""Single-rule reports over the master tables.

Each job reads the rule's configuration from ``validation_rules`` in the
given folder, compiles it exactly as a detection run does, and returns its
violation rows ``(record_id, column_name, current_value, suggested_fix)``.
The SQL constants beside each job state the same result for DuckDB over the
same Parquet tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog
from ledgerlint.functions.text import WHITESPACE_CODEPOINTS
from ledgerlint.operators.detect import rule_violations
from ledgerlint.operators.rules import collect_rules


def run_rule(spark: SparkSession, folder: str, rule_id: int) -> DataFrame:
    """Violations of one configured rule over its table in ``folder``."""
    catalog = Catalog(spark, folder)
    rules = collect_rules(catalog.table("validation_rules").where(F.col("rule_id") == rule_id))
    if not rules:
        raise KeyError(f"rule {rule_id} is not configured")
    return rule_violations(rules[0], catalog)


# DuckDB expression for the set of white-space characters Python strips.
WS_SQL = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS) + ")"


def missing_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose customer name is null, empty or white space only (rule 101)."""
    return run_rule(spark, folder, 101)


MISSING_CUSTOMER_NAMES_SQL = f"""
SELECT customer_id AS record_id, 'customer_name' AS column_name,
       CAST(NULL AS VARCHAR) AS current_value, CAST(NULL AS VARCHAR) AS suggested_fix
FROM accounts
WHERE customer_name IS NULL OR trim(customer_name, {WS_SQL}) = ''
"""


def malformed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose e-mail does not match the rule's pattern from its first
    character (rule 103); null e-mails pass."""
    return run_rule(spark, folder, 103)


# RE2's '$' is the very end of the text; Python's also allows one final newline.
MALFORMED_EMAILS_SQL = r"""
SELECT customer_id AS record_id, 'email' AS column_name, email AS current_value,
       CAST(NULL AS VARCHAR) AS suggested_fix
FROM accounts
WHERE email IS NOT NULL
  AND NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?$')
"""


def untrimmed_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names with leading or trailing white space, fix = stripped (rule 104)."""
    return run_rule(spark, folder, 104)


UNTRIMMED_CUSTOMER_NAMES_SQL = f"""
SELECT customer_id AS record_id, 'customer_name' AS column_name,
       customer_name AS current_value, trim(customer_name, {WS_SQL}) AS suggested_fix
FROM accounts
WHERE customer_name IS NOT NULL AND customer_name <> trim(customer_name, {WS_SQL})
"""


def non_upper_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions that differ from their upper-case form, fix = upper case (rule 105)."""
    return run_rule(spark, folder, 105)


def non_lower_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails that differ from their lower-case form, fix = lower case (rule 112,
    whose malformed parameters count as none)."""
    return run_rule(spark, folder, 112)


def untitled_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that differ from their title form, fix = title form (rule 208)."""
    return run_rule(spark, folder, 208)


def unlisted_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose category is outside the allowed list (rule 204)."""
    return run_rule(spark, folder, 204)


UNLISTED_CATEGORIES_SQL = """
SELECT product_id AS record_id, 'category' AS column_name, category AS current_value,
       CAST(NULL AS VARCHAR) AS suggested_fix
FROM products
WHERE category IS NOT NULL AND category NOT IN ('Hardware', 'Software', 'Service')
"""


def shared_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product whose code is also another product's code (rule 206)."""
    return run_rule(spark, folder, 206)


SHARED_PRODUCT_CODES_SQL = """
SELECT product_id AS record_id, 'product_code' AS column_name, product_code AS current_value,
       CAST(NULL AS VARCHAR) AS suggested_fix
FROM products
WHERE product_code IN (SELECT product_code FROM products WHERE product_code IS NOT NULL
                       GROUP BY product_code HAVING count(*) > 1)
"""


def later_shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every account after the first sharing an e-mail, proposed for deletion (rule 108)."""
    return run_rule(spark, folder, 108)


LATER_SHARED_EMAILS_SQL = """
SELECT customer_id AS record_id, 'email' AS column_name, email AS current_value,
       'DELETE' AS suggested_fix
FROM (SELECT customer_id, email,
             row_number() OVER (PARTITION BY email ORDER BY customer_id) AS rn
      FROM accounts WHERE email IS NOT NULL)
WHERE rn > 1
"""


def unknown_price_products(spark: SparkSession, folder: str) -> DataFrame:
    """Price lines whose product does not exist in products (rule 304)."""
    return run_rule(spark, folder, 304)


UNKNOWN_PRICE_PRODUCTS_SQL = """
SELECT price_id AS record_id, 'product_id' AS column_name, product_id AS current_value,
       CAST(NULL AS VARCHAR) AS suggested_fix
FROM prices p
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products q WHERE q.product_id = p.product_id)
"""


def negative_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price lines with an amount below 0 (rule 301, no fix)."""
    return run_rule(spark, folder, 301)


NEGATIVE_PRICES_SQL = """
SELECT price_id AS record_id, 'price_amount' AS column_name,
       CAST(price_amount AS VARCHAR) AS current_value, CAST(NULL AS VARCHAR) AS suggested_fix
FROM prices
WHERE price_amount IS NOT NULL AND NOT isnan(price_amount) AND price_amount < 0
"""


def discounts_over_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts above 100, fix = the bound as written (rule 302, cap_max)."""
    return run_rule(spark, folder, 302)


DISCOUNTS_OVER_CAP_SQL = """
SELECT price_id AS record_id, 'discount_pct' AS column_name,
       CAST(discount_pct AS VARCHAR) AS current_value, '100' AS suggested_fix
FROM prices
WHERE discount_pct IS NOT NULL AND NOT isnan(discount_pct) AND discount_pct > 100
"""


def discounts_out_of_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts outside 0..100, fix = the lower bound for those below (rule 303, cap_min)."""
    return run_rule(spark, folder, 303)


DISCOUNTS_OUT_OF_BOUNDS_SQL = """
SELECT price_id AS record_id, 'discount_pct' AS column_name,
       CAST(discount_pct AS VARCHAR) AS current_value,
       CASE WHEN discount_pct < 0 THEN '0.0' END AS suggested_fix
FROM prices
WHERE discount_pct IS NOT NULL AND NOT isnan(discount_pct)
  AND (discount_pct < 0 OR discount_pct > 100)
"""


def prices_ending_before_start(spark: SparkSession, folder: str) -> DataFrame:
    """Price lines whose end date is before their effective date (rule 305)."""
    return run_rule(spark, folder, 305)


PRICES_ENDING_BEFORE_START_SQL = """
SELECT price_id AS record_id, 'end_date' AS column_name,
       'end_date=' || end_date || ' < eff_date=' || eff_date AS current_value,
       CAST(NULL AS VARCHAR) AS suggested_fix
FROM prices
WHERE eff_date IS NOT NULL AND end_date IS NOT NULL AND eff_date <> '' AND end_date <> ''
  AND CAST(end_date AS DATE) < CAST(eff_date AS DATE)
"""


def active_prices_on_discontinued(spark: SparkSession, folder: str) -> DataFrame:
    """Active price lines of discontinued products (rule 306)."""
    return run_rule(spark, folder, 306)


ACTIVE_PRICES_ON_DISCONTINUED_SQL = """
SELECT price_id AS record_id, 'status' AS column_name,
       'price Active on product_id=' || product_id || ' (Discontinued)' AS current_value,
       CAST(NULL AS VARCHAR) AS suggested_fix
FROM prices p
WHERE status = 'Active' AND product_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM products q
              WHERE q.status = 'Discontinued' AND q.product_id = p.product_id)
"""

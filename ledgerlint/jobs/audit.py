"""Audit jobs over a folder of tables: keys, reference chains, rule configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.catalog import MASTER_TABLES, Catalog, StagedCatalog
from ledgerlint.operators.detect import plan_detection
from ledgerlint.operators.rules import active_rules, collect_rules
from ledgerlint.plans import audit as Au
from ledgerlint.plans import causes
from ledgerlint.plans.merge import merge_accounts
from ledgerlint.plans.references import reference_rules
from ledgerlint.session import new_work_dir


def _columns(catalog: Catalog) -> dict[str, list[str]]:
    return {name: catalog.table(name).columns for name in MASTER_TABLES}


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated primary keys of the master tables: repeats vs conflicts."""
    cat = Catalog(spark, folder)
    return Au.primary_key_audit({n: cat.table(n) for n in MASTER_TABLES}, MASTER_TABLES)


PRIMARY_KEY_AUDIT_SQL = """
WITH a AS (SELECT customer_id AS k, count(*) AS n FROM accounts
           GROUP BY customer_id, customer_name, email, status, region, sbg_id),
p AS (SELECT product_id AS k, count(*) AS n FROM products
      GROUP BY product_id, product_code, product_name, category, status, sbg_id),
r AS (SELECT price_id AS k, count(*) AS n FROM prices
      GROUP BY price_id, product_id, price_amount, discount_pct, status, eff_date, end_date),
b AS (SELECT sbg_id AS k, count(*) AS n FROM business_units GROUP BY sbg_id, sbg_name)
SELECT 'accounts' AS table_name, k AS key_value, sum(n) AS n_rows, count(*) AS n_versions FROM a
  GROUP BY k HAVING k IS NULL OR sum(n) >= 2
UNION ALL SELECT 'products', k, sum(n), count(*) FROM p GROUP BY k HAVING k IS NULL OR sum(n) >= 2
UNION ALL SELECT 'prices', k, sum(n), count(*) FROM r GROUP BY k HAVING k IS NULL OR sum(n) >= 2
UNION ALL SELECT 'business_units', k, sum(n), count(*) FROM b GROUP BY k HAVING k IS NULL OR sum(n) >= 2
"""


def cascading_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Price lines whose product, or whose product's business unit, is missing."""
    cat = Catalog(spark, folder)
    return Au.cascading_orphans(cat.table("prices"), cat.table("products"), cat.table("business_units"))


CASCADING_ORPHANS_SQL = """
SELECT p.price_id AS record_id, p.product_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM products q WHERE q.product_id = p.product_id)
       THEN 'missing_product' ELSE 'missing_business_unit' END AS reason
FROM prices p
WHERE p.product_id IS NOT NULL
  AND (NOT EXISTS (SELECT 1 FROM products q WHERE q.product_id = p.product_id)
       OR NOT EXISTS (SELECT 1 FROM products q WHERE q.product_id = p.product_id
                      AND (q.sbg_id IS NULL OR q.sbg_id IN (SELECT sbg_id FROM business_units))))
"""


def unruled_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Master-table columns that no active rule of a known type checks."""
    cat = Catalog(spark, folder)
    return Au.unruled_columns(cat.table("validation_rules"), _columns(cat), spark)


UNRULED_COLUMNS_SQL = """
WITH checked AS (
  SELECT table_name,
         CASE WHEN rule_type = 'ref_integrity'
              THEN CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.column') END
              ELSE column_name END AS column_name
  FROM validation_rules
  WHERE is_active = 1 AND rule_type IN ('null_check', 'format', 'allowed_values', 'duplicate',
                                         'ref_integrity', 'range', 'custom_sql'))
SELECT c.table_name, c.column_name
FROM information_schema.columns c
WHERE c.table_name IN ('business_units', 'accounts', 'products', 'prices')
  AND NOT EXISTS (SELECT 1 FROM checked k WHERE k.table_name = c.table_name AND k.column_name = c.column_name)
"""


def parse_rule_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's JSON parameters as typed fields; missing or malformed = empty."""
    return Au.parse_rule_parameters(Catalog(spark, folder).table("validation_rules"))


def rule_config_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that cannot check what they claim, one row per problem."""
    cat = Catalog(spark, folder)
    return Au.rule_config_audit(cat.table("validation_rules"), _columns(cat))


def common_causes(spark: SparkSession, folder: str) -> DataFrame:
    """What the records that each active rule finds at fault have in common."""
    catalog = Catalog(spark, folder)
    rules = collect_rules(active_rules(catalog.table("validation_rules")))
    staged = StagedCatalog(catalog, new_work_dir(spark, "checked-tables"))
    return causes.common_causes(plan_detection(rules, staged).violations, catalog)


# Tables searched for references: the master tables and the sales tables beside them.
RELATED_TABLES = [*MASTER_TABLES, "nation", "region", "customer", "supplier", "part", "orders", "lineitem"]


def suggested_references(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values are in a key of another table, with whether a rule checks that."""
    catalog = Catalog(spark, folder)
    rules = collect_rules(active_rules(catalog.table("validation_rules")))
    return reference_rules({name: catalog.table(name) for name in RELATED_TABLES}, rules)


def merged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that are the same customer, merged into one record each."""
    return merge_accounts(Catalog(spark, folder).table("accounts"))

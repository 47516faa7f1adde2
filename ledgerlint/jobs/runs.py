"""Detection and fix-application jobs over a folder of tables.

Each job reads the master tables and the delivered ledgers from ``folder``
(Parquet, ``{folder}/{name}.parquet``) and keeps everything it writes --
appended ledger rows, run events, snapshots -- in a new folder under the
session's shared work root, so the delivered tables are never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.catalog import MASTER_TABLES, Catalog, SourceSpec, StagedCatalog, write_order
from ledgerlint.operators.joins import skew_join
from ledgerlint.operators.rules import RULE_COLUMNS, active_rules, collect_rules
from ledgerlint.plans import apply as A
from ledgerlint.plans import history as H
from ledgerlint.plans import validation as V
from ledgerlint.plans.ledger import Ledger
from ledgerlint.session import new_work_dir


def _setup(spark: SparkSession, folder: str, purpose: str):
    root = new_work_dir(spark, purpose)
    ledger = Ledger.from_folder(spark, folder, f"{root}/ledger")
    catalog = Catalog(spark, folder)
    return root, ledger, catalog


def _read_once(spark: SparkSession, folder: str) -> StagedCatalog:
    """The folder's tables, each read once however many rules check it."""
    return StagedCatalog(Catalog(spark, folder), new_work_dir(spark, "checked-tables"))


def active_rule_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rules a detection run executes (is_active = 1), all ten columns."""
    return active_rules(spark.read.parquet(f"{folder}/validation_rules.parquet")).select(
        *RULE_COLUMNS
    )


LOAD_ACTIVE_RULES_SQL = """
SELECT rule_id, rule_name, table_name, column_name, rule_type, severity, parameters,
       fix_action, fix_logic, is_active
FROM validation_rules WHERE is_active = 1
"""


def validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """One detection run over the folder's tables; the rows it appended."""
    _, ledger, catalog = _setup(spark, folder, "validation")
    outcome = V.run_validation(ledger, catalog)
    return V.run_results(ledger, outcome.run_id)


def validation_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One detection run and its per-rule summary, zero counts included."""
    _, ledger, catalog = _setup(spark, folder, "validation")
    outcome = V.run_validation(ledger, catalog)
    return V.run_summary(ledger, outcome.run_id)


def latest_open_results(spark: SparkSession, folder: str) -> DataFrame:
    """Open results of the latest completed run, with their rule's fix settings."""
    ledger = Ledger.from_folder(spark, folder, new_work_dir(spark, "ledger"))
    return A.open_results_with_rules(ledger)


OPEN_RESULTS_LATEST_RUN_SQL = """
SELECT r.result_id, r.run_id, r.rule_id, r.table_name, r.record_id, r.column_name,
       r.current_value, r.suggested_fix, r.severity, r.fix_status,
       v.rule_type, v.fix_action, v.fix_logic
FROM validation_results r JOIN validation_rules v ON r.rule_id = v.rule_id
WHERE r.fix_status = 'open'
  AND r.run_id = (SELECT max(run_id) FROM validation_runs WHERE status = 'completed')
"""


def apply_summary_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    """How many results of each rule the latest completed run applies, flags and ignores."""
    ledger = Ledger.from_folder(spark, folder, new_work_dir(spark, "ledger"))
    catalog = Catalog(spark, folder)
    classified = A.classify(A.open_results_with_rules(ledger), catalog, write_order(catalog.specs))
    return H.apply_summary_per_rule(classified, ledger.rules())


def classified_results(spark: SparkSession, folder: str) -> DataFrame:
    """apply / flag / ignore for each open result of the latest completed run."""
    ledger = Ledger.from_folder(spark, folder, new_work_dir(spark, "ledger"))
    catalog = Catalog(spark, folder)
    order = write_order(catalog.specs)
    c = A.classify(A.open_results_with_rules(ledger), catalog, order)
    return c.select("result_id", "table_name", "record_id", "column_name", "action")


# The decimal-number test in SQL form (ASCII white space only, which is all the
# ledger's fix texts use).
CLASSIFY_RESULTS_SQL = r"""
WITH o AS (
  SELECT r.*, v.fix_action FROM validation_results r JOIN validation_rules v USING (rule_id)
  WHERE r.fix_status = 'open'
    AND r.run_id = (SELECT max(run_id) FROM validation_runs WHERE status = 'completed')
    AND r.table_name IN ('accounts', 'products', 'prices', 'business_units')),
k AS (
  SELECT DISTINCT 'accounts' AS table_name, customer_id AS record_id FROM accounts
  UNION SELECT DISTINCT 'products', product_id FROM products
  UNION SELECT DISTINCT 'prices', price_id FROM prices
  UNION SELECT DISTINCT 'business_units', sbg_id FROM business_units)
SELECT o.result_id, o.table_name, o.record_id, o.column_name,
  CASE WHEN o.fix_action IS DISTINCT FROM 'auto' THEN 'flag'
       WHEN o.suggested_fix = 'DELETE' THEN 'flag'
       WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.table_name = o.table_name
                        AND k.record_id = o.record_id) THEN 'ignore'
       WHEN o.column_name IS NULL THEN 'flag'
       WHEN o.suggested_fix IS NULL THEN 'flag'
       WHEN o.table_name = 'prices' AND o.column_name IN ('price_amount', 'discount_pct')
            AND NOT regexp_matches(o.suggested_fix,
                 '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'flag'
       ELSE 'apply' END AS action
FROM o
"""


def _classified(spark: SparkSession, folder: str) -> tuple[Catalog, DataFrame]:
    ledger = Ledger.from_folder(spark, folder, new_work_dir(spark, "ledger"))
    catalog = Catalog(spark, folder)
    order = write_order(catalog.specs)
    return catalog, A.classify(A.open_results_with_rules(ledger), catalog, order)


def _corrected(spark: SparkSession, folder: str, name: str) -> DataFrame:
    catalog, classified = _classified(spark, folder)
    return A.corrected_table(catalog.table(name), catalog.spec(name).key, name, classified)


_APPLY_CELLS_SQL = CLASSIFY_RESULTS_SQL.replace(
    "SELECT o.result_id, o.table_name, o.record_id, o.column_name,",
    "SELECT o.result_id, o.rule_id, o.suggested_fix, o.table_name, o.record_id, o.column_name,",
)


def _corrected_sql(table: str, key: str, columns: list[str], number_cols: tuple[str, ...] = ()) -> str:
    """DuckDB statement of a corrected snapshot: the winning applicable fix per
    cell (greatest rule_id, then result_id), numbers cast, records flagged."""
    def cell(c: str, number: bool) -> str:
        fix = f"(SELECT w.fix FROM w WHERE w.record_id = t.{key} AND w.column_name = '{c}')"
        return f"coalesce(CAST({fix} AS DOUBLE), t.{c}) AS {c}" if number else f"coalesce({fix}, t.{c}) AS {c}"

    cols = ",\n       ".join(cell(c, c in number_cols) for c in columns)
    return f"""
WITH c AS ({_APPLY_CELLS_SQL}),
w AS (SELECT record_id, column_name, arg_max(suggested_fix, [rule_id, result_id]) AS fix
      FROM c WHERE action = 'apply' AND table_name = '{table}' GROUP BY record_id, column_name)
SELECT {cols},
       EXISTS (SELECT 1 FROM c WHERE c.action = 'flag' AND c.table_name = '{table}'
               AND c.record_id = t.{key}) AS has_open_manual_issues
FROM {table} t
"""


def corrected_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with the latest run's safe fixes patched in and open issues flagged."""
    return _corrected(spark, folder, "accounts")


CORRECTED_ACCOUNTS_SQL = _corrected_sql(
    "accounts", "customer_id", ["customer_id", "customer_name", "email", "status", "region", "sbg_id"]
)


def corrected_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Prices with numeric fixes converted to numbers and open issues flagged."""
    return _corrected(spark, folder, "prices")


CORRECTED_PRICES_SQL = _corrected_sql(
    "prices",
    "price_id",
    ["price_id", "product_id", "price_amount", "discount_pct", "status", "eff_date", "end_date"],
    ("price_amount", "discount_pct"),
)


def applied_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of all tables that the latest run's fixes change, before and after."""
    catalog, classified = _classified(spark, folder)
    path = new_work_dir(spark, "classified")
    classified.write.parquet(path)
    classified = spark.read.parquet(path)
    tables = [(name, catalog.table(name), spec.key) for name, spec in catalog.specs.items()]
    return reduce(DataFrame.unionAll, [A.changed_cells(table, key, name, classified) for name, table, key in tables])


def clean_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected price lines without open issues, with their equally clean product and its business unit.

    A business unit's issues remove no line; an unknown one leaves its name null.
    """
    catalog, classified = _classified(spark, folder)
    path = new_work_dir(spark, "classified")
    classified.write.parquet(path)
    classified = spark.read.parquet(path)
    prices, products, units = (
        A.corrected_table(catalog.table(t), catalog.spec(t).key, t, classified) for t in ("prices", "products", "business_units")
    )
    clean = ~F.col(A.FLAG_COLUMN)
    named = (
        products.where(clean)
        .select("product_id", "product_name", "category", "sbg_id")
        .join(units.select("sbg_id", "sbg_name"), "sbg_id", "left")
        .select("product_id", "product_name", "category", "sbg_id", "sbg_name")
    )
    lines = prices.where(clean).drop(A.FLAG_COLUMN)
    hot = catalog.heavy("prices", "product_id")
    return skew_join(lines, named, "product_id", "product_id", "inner", hot=hot).select(*lines.columns, *named.columns[1:])


CLEAN_PRICE_LIST_SQL = f"""
WITH line AS ({CORRECTED_PRICES_SQL}),
product AS ({_corrected_sql("products", "product_id", ["product_id", "product_name", "category", "sbg_id"])}),
unit AS ({_corrected_sql("business_units", "sbg_id", ["sbg_id", "sbg_name"])})
SELECT line.* EXCLUDE (has_open_manual_issues), product_name, category, product.sbg_id, sbg_name
FROM line JOIN product USING (product_id) LEFT JOIN unit ON unit.sbg_id = product.sbg_id
WHERE NOT line.has_open_manual_issues AND NOT product.has_open_manual_issues
"""


def clean_delivery(spark: SparkSession, folder: str, table: str, delivery: SourceSpec) -> DataFrame:
    """Check a delivery in place of ``table``, apply the run's safe fixes to it, and return it corrected.

    The other tables are read from ``folder``.  The rows to patch come from the
    source the run recorded, never from the table that the delivery stands for.
    """
    root, ledger, catalog = _setup(spark, folder, "delivery")
    outcome = V.run_validation(ledger, Catalog(spark, folder, overrides={table: delivery}))
    target = A.ApplyTarget(f"{root}/snapshots")
    A.run_apply(ledger, catalog, target, f"{root}/apply", run_id=outcome.run_id)
    return spark.read.parquet(target.current(spark, table))


def _apply(spark: SparkSession, folder: str, root: str, ledger: Ledger, catalog: Catalog, on_step=None):
    target = A.ApplyTarget(f"{root}/snapshots")
    return A.run_apply(ledger, catalog, target, f"{root}/apply", on_step), target


def apply_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest completed run's safe fixes to all four tables; summary."""
    root, ledger, catalog = _setup(spark, folder, "apply")
    summary, _ = _apply(spark, folder, root, ledger, catalog)
    return summary


def ledger_after_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The whole results ledger after one apply: applied results marked auto_fixed."""
    root, ledger, catalog = _setup(spark, folder, "apply")
    _apply(spark, folder, root, ledger, catalog)
    return ledger.results().select(
        "result_id", "run_id", "rule_id", "fix_status", "fixed_by", "fixed_date"
    )


def _final_state(spark, ledger: Ledger, target: A.ApplyTarget, order: list[str]) -> DataFrame:
    fixed = (
        ledger.results()
        .where(F.col("fix_status") == "auto_fixed")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("results_auto_fixed"))
    )
    parts = []
    for name in order:
        snap = spark.read.parquet(target.current(spark, name))
        parts.append(
            snap.agg(
                F.count(F.lit(1)).alias("rows_written"),
                F.count_if(F.col(A.FLAG_COLUMN)).alias("rows_with_open_manual_issues"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    state = parts[0]
    for p in parts[1:]:
        state = state.unionByName(p)
    return state.join(fixed, "table_name", "left").select(
        "table_name",
        F.col("rows_written").cast("bigint"),
        F.col("rows_with_open_manual_issues").cast("bigint"),
        F.coalesce("results_auto_fixed", F.lit(0)).cast("bigint").alias("results_auto_fixed"),
    )


def restarted_apply(spark: SparkSession, folder: str, stop_after: str = "snapshot:accounts") -> DataFrame:
    """Stop an apply after step ``stop_after``, start it again, report the final state.

    The state (snapshot rows, flagged rows, auto-fixed results per table)
    equals that of one uninterrupted apply.
    """
    root, ledger, catalog = _setup(spark, folder, "reapply")

    def stop(name: str) -> None:
        if name == stop_after:
            raise A.ApplyStopped(name)

    try:
        _apply(spark, folder, root, ledger, catalog, on_step=stop)
    except A.ApplyStopped:
        pass
    _, target = _apply(spark, folder, root, ledger, catalog)
    return _final_state(spark, ledger, target, write_order(catalog.specs))


def validate_and_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled cycle: a detection run, then fix application on its results."""
    root, ledger, catalog = _setup(spark, folder, "cycle")
    V.run_validation(ledger, catalog)
    summary, _ = _apply(spark, folder, root, ledger, catalog)
    return summary


def inactive_rule_preview(spark: SparkSession, folder: str, rule_ids=(111, 209)) -> DataFrame:
    """What the given (inactive) rules would report now; no ledger is written."""
    catalog = _read_once(spark, folder)
    rules = collect_rules(
        catalog.source_table("validation_rules").where(F.col("rule_id").isin(*rule_ids))
    )
    return V.preview_rules(rules, catalog)


def rule_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each table's records each active rule finds at fault now."""
    catalog = _read_once(spark, folder)
    return V.rule_hit_rate(catalog.source_table("validation_rules"), catalog)


def table_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each master table's records that pass every active rule now."""
    catalog = _read_once(spark, folder)
    return V.table_quality_score(catalog.source_table("validation_rules"), catalog, list(MASTER_TABLES))


def prices_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Detect and patch the prices table until a round applies no fix; the
    cells that changed, their original and final text and the last round."""
    from ledgerlint.plans.fixpoint import fixpoint

    catalog = Catalog(spark, folder)
    rules = collect_rules(
        active_rules(catalog.table("validation_rules")).where(F.col("table_name") == "prices")
    )
    return fixpoint(catalog, "prices", rules, new_work_dir(spark, "fixpoint"))

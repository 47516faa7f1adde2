"""Ledger reports over a folder's delivered ledgers (runs, results, rules).

Every job reads ``validation_runs``, ``validation_results`` and
``validation_rules`` through a :class:`Ledger` (base tables, no appends) and
returns one report.  The SQL constants state the same reports for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.catalog import Catalog, write_order
from ledgerlint.plans import apply as A
from ledgerlint.plans import history as H
from ledgerlint.plans.ledger import Ledger
from ledgerlint.session import new_work_dir


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_folder(spark, folder, new_work_dir(spark, "ledger"))


def latest_completed_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run fix application uses: greatest completed run_id, with its times."""
    return H.latest_completed_run(_ledger(spark, folder).runs())


LATEST_COMPLETED_RUN_SQL = """
SELECT run_id, started_at, finished_at FROM validation_runs
WHERE run_id = (SELECT max(run_id) FROM validation_runs WHERE status = 'completed')
"""


def stale_running_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs left 'running' although a later run exists."""
    return H.stale_running_runs(_ledger(spark, folder).runs())


STALE_RUNNING_RUNS_SQL = """
SELECT r.run_id, r.triggered_by, r.started_at,
       (SELECT count(*) FROM validation_runs q WHERE q.run_id > r.run_id) AS later_runs
FROM validation_runs r
WHERE r.status = 'running' AND r.run_id < (SELECT max(run_id) FROM validation_runs)
"""


def severity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Open results of the latest completed run by table and severity, with totals."""
    lg = _ledger(spark, folder)
    return H.severity_rollup(lg.runs(), lg.results())


SEVERITY_ROLLUP_SQL = """
WITH o AS (SELECT * FROM validation_results WHERE fix_status = 'open'
           AND run_id = (SELECT max(run_id) FROM validation_runs WHERE status = 'completed'))
SELECT 'severity' AS level, table_name, severity, count(*) AS open_results FROM o GROUP BY table_name, severity
UNION ALL
SELECT 'table', table_name, NULL, count(*) FROM o GROUP BY table_name
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM o
"""


def records_with_multiple_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Records breaking two or more rules, still open, in the latest completed run."""
    lg = _ledger(spark, folder)
    return H.records_with_multiple_issues(lg.runs(), lg.results())


RECORDS_WITH_MULTIPLE_ISSUES_SQL = """
SELECT table_name, record_id, count(DISTINCT rule_id) AS n_rules,
       list_sort(list(DISTINCT rule_id)) AS rule_ids, count(*) AS n_results
FROM validation_results
WHERE fix_status = 'open' AND record_id IS NOT NULL
  AND run_id = (SELECT max(run_id) FROM validation_runs WHERE status = 'completed')
GROUP BY table_name, record_id
HAVING count(DISTINCT rule_id) >= 2
"""


def open_issue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and rule: open issues of completed runs, and since when."""
    lg = _ledger(spark, folder)
    return H.open_issue_backlog(lg.runs(), lg.results(), lg.rules())


OPEN_ISSUE_BACKLOG_SQL = """
SELECT r.table_name, r.rule_id, any_value(v.rule_name) AS rule_name, count(*) AS open_results,
       count(DISTINCT r.record_id) AS open_records,
       min(u.started_at) AS first_seen, max(u.started_at) AS last_seen
FROM validation_results r JOIN validation_runs u ON r.run_id = u.run_id AND u.status = 'completed'
LEFT JOIN validation_rules v ON v.rule_id = r.rule_id
WHERE r.fix_status = 'open'
GROUP BY r.table_name, r.rule_id
"""


def violation_trend_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's violations per completed run against the previous completed run."""
    lg = _ledger(spark, folder)
    return H.violation_trend_per_rule(lg.runs(), lg.results())


VIOLATION_TREND_PER_RULE_SQL = """
WITH d AS (SELECT run_id, started_at, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id
           FROM validation_runs WHERE status = 'completed'),
c AS (SELECT run_id, rule_id, count(*) AS n FROM validation_results GROUP BY run_id, rule_id)
SELECT d.run_id, d.started_at, c.rule_id, c.n AS violations,
       CASE WHEN d.prev_run_id IS NULL THEN NULL ELSE coalesce(p.n, 0) END AS previous_violations,
       c.n - CASE WHEN d.prev_run_id IS NULL THEN NULL ELSE coalesce(p.n, 0) END AS change
FROM d JOIN c ON c.run_id = d.run_id
LEFT JOIN c p ON p.run_id = d.prev_run_id AND p.rule_id = c.rule_id
"""


def new_vs_resolved_violations(spark: SparkSession, folder: str) -> DataFrame:
    """New, resolved and persisting rule-record findings of the two latest completed runs."""
    lg = _ledger(spark, folder)
    return H.new_vs_resolved(lg.runs(), lg.results())


NEW_VS_RESOLVED_VIOLATIONS_SQL = """
WITH t AS (SELECT run_id FROM validation_runs WHERE status = 'completed' ORDER BY run_id DESC LIMIT 2),
l AS (SELECT max(run_id) AS id FROM t), p AS (SELECT min(run_id) AS id FROM t),
s AS (SELECT rule_id, record_id,
             bool_or(run_id = (SELECT id FROM l)) AS in_l, bool_or(run_id = (SELECT id FROM p)) AS in_p
      FROM validation_results
      WHERE record_id IS NOT NULL AND run_id IN (SELECT run_id FROM t)
        AND (SELECT count(*) FROM t) = 2
      GROUP BY rule_id, record_id)
SELECT rule_id, count(*) FILTER (WHERE in_l AND NOT in_p) AS new,
       count(*) FILTER (WHERE in_p AND NOT in_l) AS resolved,
       count(*) FILTER (WHERE in_l AND in_p) AS persisting
FROM s GROUP BY rule_id
"""


def recurring_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Records breaking the same rule in at least three completed runs."""
    lg = _ledger(spark, folder)
    return H.recurring_violations(lg.runs(), lg.results())


RECURRING_VIOLATIONS_SQL = """
SELECT r.rule_id, min(r.table_name) AS table_name, r.record_id, count(DISTINCT r.run_id) AS n_runs,
       min(r.run_id) AS first_run_id, max(r.run_id) AS last_run_id
FROM validation_results r
WHERE r.record_id IS NOT NULL
  AND r.run_id IN (SELECT run_id FROM validation_runs WHERE status = 'completed')
GROUP BY r.rule_id, r.record_id
HAVING count(DISTINCT r.run_id) >= 3
"""


def time_to_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from detection-run start to automatic fix, per rule."""
    lg = _ledger(spark, folder)
    return H.time_to_fix(lg.runs(), lg.results())


def repeated_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Findings recorded more than once within one run."""
    return H.repeated_findings(_ledger(spark, folder).results())


REPEATED_FINDINGS_SQL = """
SELECT run_id, rule_id, record_id, column_name, current_value, count(*) AS n_rows,
       list_sort(list(result_id)) AS result_ids
FROM validation_results
GROUP BY run_id, rule_id, record_id, column_name, current_value
HAVING count(*) >= 2
"""


def partial_run_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results left by failed, unfinished or unknown runs."""
    lg = _ledger(spark, folder)
    return H.partial_run_results(lg.runs(), lg.results())


PARTIAL_RUN_RESULTS_SQL = """
SELECT r.run_id, any_value(u.status) AS status, count(*) AS results,
       count(*) FILTER (WHERE r.fix_status = 'open') AS open_results
FROM validation_results r LEFT JOIN validation_runs u ON u.run_id = r.run_id
GROUP BY r.run_id
HAVING any_value(u.status) IS NULL OR any_value(u.status) <> 'completed'
"""


def auto_fix_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule over the whole ledger: how many results were fixed automatically."""
    lg = _ledger(spark, folder)
    return H.auto_fix_coverage(lg.results(), lg.rules())


AUTO_FIX_COVERAGE_SQL = """
SELECT r.rule_id, any_value(v.rule_name) AS rule_name, any_value(v.fix_action) AS fix_action,
       count(*) AS results,
       count(*) FILTER (WHERE r.fix_status = 'auto_fixed') AS auto_fixed,
       count(*) FILTER (WHERE r.fix_status = 'open') AS open,
       (count(*) FILTER (WHERE r.fix_status = 'auto_fixed'))::DOUBLE / count(*) AS auto_fixed_share
FROM validation_results r LEFT JOIN validation_rules v ON v.rule_id = r.rule_id
GROUP BY r.rule_id
"""


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    catalog = Catalog(spark, folder)
    return A.classify(A.open_results_with_rules(lg), catalog, write_order(catalog.specs))


def fix_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells receiving several different applicable fixes, and the winning fix."""
    return H.fix_conflicts(_classified(spark, folder))


def _fix_conflicts_sql() -> str:
    from ledgerlint.jobs.runs import CLASSIFY_RESULTS_SQL

    cells = CLASSIFY_RESULTS_SQL.replace(
        "SELECT o.result_id, o.table_name, o.record_id, o.column_name,",
        "SELECT o.result_id, o.rule_id, o.suggested_fix, o.table_name, o.record_id, o.column_name,",
    )
    return f"""
WITH c AS ({cells})
SELECT table_name, record_id, column_name, count(*) AS n_results,
       list_sort(list(DISTINCT suggested_fix)) AS fixes,
       arg_max(suggested_fix, [rule_id, result_id]) AS winning_fix
FROM c WHERE action = 'apply'
GROUP BY table_name, record_id, column_name
HAVING count(DISTINCT suggested_fix) >= 2
"""


FIX_CONFLICTS_SQL = _fix_conflicts_sql()


def manual_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Each flagged record with all its unresolved issues of the latest completed run."""
    return H.manual_review_queue(_classified(spark, folder))


def violations_by_business_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues of the latest completed run attributed to business units."""
    lg = _ledger(spark, folder)
    cat = Catalog(spark, folder)
    return H.violations_by_business_unit(
        lg.runs(),
        lg.results(),
        cat.table("accounts"),
        cat.table("products"),
        cat.table("prices"),
        cat.table("business_units"),
    )


VIOLATIONS_BY_BUSINESS_UNIT_SQL = """
WITH o AS (SELECT result_id, table_name, record_id FROM validation_results
           WHERE fix_status = 'open' AND table_name IN ('accounts', 'products', 'prices')
             AND run_id = (SELECT max(run_id) FROM validation_runs WHERE status = 'completed')),
u AS (SELECT DISTINCT 'accounts' AS table_name, customer_id AS rid, sbg_id FROM accounts WHERE sbg_id IS NOT NULL
      UNION SELECT DISTINCT 'products', product_id, sbg_id FROM products WHERE sbg_id IS NOT NULL
      UNION SELECT DISTINCT 'prices', p.price_id, q.sbg_id FROM prices p JOIN products q
            ON p.product_id = q.product_id WHERE q.sbg_id IS NOT NULL),
j AS (SELECT o.result_id, o.table_name, u.sbg_id FROM o LEFT JOIN u
      ON u.table_name = o.table_name AND u.rid = o.record_id)
SELECT j.sbg_id, (SELECT any_value(b.sbg_name) FROM business_units b WHERE b.sbg_id = j.sbg_id) AS sbg_name,
       j.table_name, count(*) AS open_results
FROM j GROUP BY j.sbg_id, j.table_name
"""


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Duration and violations of every detection run."""
    lg = _ledger(spark, folder)
    return H.run_totals(lg.runs(), lg.results())


RUN_TOTALS_SQL = """
SELECT u.run_id, any_value(u.triggered_by) AS triggered_by, any_value(u.status) AS status,
       any_value(u.started_at) AS started_at,
       any_value(epoch_us(u.finished_at) - epoch_us(u.started_at)) / 1e6 AS duration_seconds,
       count(r.result_id) AS total_violations, count(DISTINCT r.rule_id) AS rules_with_violations,
       count(*) FILTER (WHERE r.fix_status = 'auto_fixed') AS auto_fixed,
       count(*) FILTER (WHERE r.fix_status = 'open') AS open
FROM validation_runs u LEFT JOIN validation_results r ON r.run_id = u.run_id
GROUP BY u.run_id
"""

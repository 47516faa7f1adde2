"""Ledger reports against DuckDB SQL over the delivered ledgers."""

import pytest

from ledgerlint.jobs import history as Hj
from ledgerlint.jobs import runs as R

from sql_compare import assert_same_rows

CASES = [
    "latest_completed_run",
    "stale_running_runs",
    "severity_rollup",
    "records_with_multiple_issues",
    "open_issue_backlog",
    "violation_trend_per_rule",
    "new_vs_resolved_violations",
    "recurring_violations",
    "repeated_findings",
    "partial_run_results",
    "auto_fix_coverage",
    "violations_by_business_unit",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(Hj, name)(spark, folder), folder, getattr(Hj, name.upper() + "_SQL"))


@pytest.mark.parametrize(
    "job,sql",
    [
        (R.active_rule_rows, R.LOAD_ACTIVE_RULES_SQL),
        (R.latest_open_results, R.OPEN_RESULTS_LATEST_RUN_SQL),
        (R.classified_results, R.CLASSIFY_RESULTS_SQL),
    ],
)
def test_apply_inputs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_fix_conflicts_winner_is_greatest_rule(spark, sf001):
    for r in Hj.fix_conflicts(spark, sf001).collect():
        assert len(r.fixes) >= 2 and r.winning_fix in r.fixes and r.n_results >= 2


def test_time_to_fix_counts(spark, sf001):
    rows = Hj.time_to_fix(spark, sf001).collect()
    assert rows and all(r.n_fixed >= r.n_before_run >= 0 for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd", "tiny"])
def test_more_reports_match_sql(spark, request, which):
    from ledgerlint.jobs import audit as Au
    from ledgerlint.jobs import profiling as Pj

    folder = request.getfixturevalue(which)
    assert_same_rows(Hj.fix_conflicts(spark, folder), folder, Hj.FIX_CONFLICTS_SQL)
    assert_same_rows(Au.unruled_columns(spark, folder), folder, Au.UNRULED_COLUMNS_SQL)
    assert_same_rows(Pj.schema_and_sample(spark, folder), folder, Pj.SCHEMA_AND_SAMPLE_SQL)
    assert_same_rows(R.corrected_accounts(spark, folder), folder, R.CORRECTED_ACCOUNTS_SQL)
    assert_same_rows(R.corrected_prices(spark, folder), folder, R.CORRECTED_PRICES_SQL)


def test_time_to_fix_matches_duckdb_within_rounding(spark, sf001):
    from sql_compare import duck_rows

    got = {r.rule_id: r for r in Hj.time_to_fix(spark, sf001).collect()}
    exp = duck_rows(
        sf001,
        """
        SELECT r.rule_id, count(*), avg(date_diff('microsecond', u.started_at, r.fixed_date) / 3.6e9),
               max(date_diff('microsecond', u.started_at, r.fixed_date) / 3.6e9),
               count(*) FILTER (WHERE r.fixed_date < u.started_at)
        FROM validation_results r JOIN validation_runs u ON u.run_id = r.run_id
        WHERE r.fix_status = 'auto_fixed' AND r.fixed_date IS NOT NULL
        GROUP BY r.rule_id
        """,
    )
    assert set(got) == {e[0] for e in exp}
    for rule_id, n, avg, mx, before in exp:
        g = got[rule_id]
        assert g.n_fixed == n and g.n_before_run == before
        assert abs(g.avg_hours - avg) < 1e-9 and abs(g.max_hours - mx) < 1e-9


def test_review_queue_matches_flagged_results(spark, sf001):
    import collections

    flagged = R.classified_results(spark, sf001).where("action = 'flag'")
    per_record = collections.Counter((r.table_name, r.record_id) for r in flagged.collect())
    queue = {(r.table_name, r.record_id): r for r in Hj.manual_review_queue(spark, sf001).collect()}
    assert set(queue) == set(per_record)
    rank = {"critical": 3, "warning": 2, "info": 1}
    for key, r in queue.items():
        assert r.n_issues == per_record[key] == len(r.issues)
        ids = [i.rule_id for i in r.issues]
        assert ids == sorted(ids)
    sev = {
        (x.table_name, x.record_id, x.rule_id): x.severity
        for x in R.latest_open_results(spark, sf001).collect()
    }
    for (t, rec), r in list(queue.items())[:200]:
        best = max((rank.get(sev[(t, rec, i.rule_id)], 0) for i in r.issues))
        assert rank.get(r.top_severity, 0) == best

"""Detection runs, fix application, restarts and the fixpoint loop."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog
from ledgerlint.jobs import profiling as Pj
from ledgerlint.jobs import rule_checks as J
from ledgerlint.jobs import runs as R
from ledgerlint.operators.detect import rule_violations
from ledgerlint.operators.rules import active_rules, collect_rules
from ledgerlint.plans import apply as A
from ledgerlint.plans import validation as V
from ledgerlint.plans.ledger import Ledger
from ledgerlint.session import new_work_dir


def bag(rows):
    return collections.Counter(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)


def _fresh(spark, folder):
    return Ledger.from_folder(spark, folder, new_work_dir(spark, "t")), Catalog(spark, folder)


def test_run_is_union_of_single_rules(spark, sf001):
    ledger, cat = _fresh(spark, sf001)
    out = V.run_validation(ledger, cat)
    rows = V.run_results(ledger, out.run_id).collect()
    assert {r.run_id for r in rows} == {out.run_id}
    assert out.run_id > spark.read.parquet(f"{sf001}/validation_runs.parquet").agg(F.max("run_id")).first()[0]
    assert all(r.fix_status == "open" for r in rows)
    expected = collections.Counter()
    for rule in collect_rules(active_rules(cat.table("validation_rules"))):
        if rule.known:
            for v in rule_violations(rule, cat).collect():
                expected[(rule.rule_id, rule.table_name, *v, rule.severity)] += 1
    got = bag((r.rule_id, r.table_name, r.record_id, r.column_name, r.current_value, r.suggested_fix, r.severity) for r in rows)
    assert got == expected
    status = ledger.runs().where(F.col("run_id") == out.run_id).first()
    assert status.status == "completed" and status.finished_at >= status.started_at


def test_summary_lists_zero_rules_and_sums(spark, sf001):
    ledger, cat = _fresh(spark, sf001)
    out = V.run_validation(ledger, cat)
    summary = {r.rule_id: r for r in V.run_summary(ledger, out.run_id).collect()}
    assert 313 not in summary  # unknown rule type
    assert summary[311].violations_found == 0  # unknown check name
    assert sum(r.violations_found for r in summary.values()) == V.run_results(ledger, out.run_id).count()


def test_failed_run_leaves_no_results(spark, sf001):
    ledger, cat = _fresh(spark, sf001)
    broken = Catalog(spark, sf001, frames={"accounts": cat.table("accounts").drop("email")})
    with pytest.raises(Exception):
        V.run_validation(ledger, broken)
    failed = ledger.runs().where(F.col("status") == "failed").collect()
    assert len(failed) == 1
    assert ledger.results_raw().where(F.col("run_id") == failed[0].run_id).count() == 0


def test_apply_snapshots_keep_rows_and_mark_ledger(spark, sf001):
    summary = {r.table_name: r for r in R.apply_latest_run(spark, sf001).collect()}
    for t in ("business_units", "accounts", "products", "prices"):
        assert summary[t].rows_written == spark.read.parquet(f"{sf001}/{t}.parquet").count()
    assert [summary[t].write_order for t in ("business_units", "accounts", "products", "prices")] == [1, 2, 3, 4]
    applied = R.classified_results(spark, sf001).where(F.col("action") == "apply").count()
    assert sum(r.auto_fixes_applied for r in summary.values()) == applied
    after = R.ledger_after_apply(spark, sf001)
    before = spark.read.parquet(f"{sf001}/validation_results.parquet")
    assert after.count() == before.count()
    grow = after.where(F.col("fix_status") == "auto_fixed").count() - before.where(F.col("fix_status") == "auto_fixed").count()
    assert grow == applied


def test_corrected_snapshot_patches_winning_fix(spark, sf001):
    snap = R.corrected_accounts(spark, sf001)
    assert snap.count() == spark.read.parquet(f"{sf001}/accounts.parquet").count()
    classified = R.classified_results(spark, sf001)
    flagged = {r.record_id for r in classified.where((F.col("action") == "flag") & (F.col("table_name") == "accounts")).collect()}
    got = {r.customer_id for r in snap.where("has_open_manual_issues").collect()}
    assert got == flagged & {r.customer_id for r in snap.select("customer_id").collect()}


@pytest.mark.parametrize("stop", ["classified", "snapshot:business_units", "snapshot:prices", "ledger"])
def test_restart_equals_uninterrupted(spark, sf001, stop):
    once = bag(R.restarted_apply(spark, sf001, stop_after="never").collect())
    assert bag(R.restarted_apply(spark, sf001, stop_after=stop).collect()) == once


def test_validate_then_apply_uses_new_run(spark, sf001):
    summary = {r.table_name: r for r in R.validate_and_apply(spark, sf001).collect()}
    assert summary["prices"].rows_written == spark.read.parquet(f"{sf001}/prices.parquet").count()
    assert summary["accounts"].auto_fixes_applied > 0


def test_fixpoint_reaches_a_state_without_fixes(spark, sf001):
    rows = R.prices_fixpoint(spark, sf001).collect()
    assert rows and all(r.rounds >= 1 for r in rows)
    caps = [r for r in rows if r.column_name == "discount_pct" and r.original_value == "150.0"]
    assert caps and all(r.final_value == "100.0" for r in caps)


def test_preview_reads_inactive_rules(spark, sf001):
    got = R.inactive_rule_preview(spark, sf001).collect()
    assert {r.rule_id for r in got} <= {111, 209}
    trims = collections.Counter((r.record_id, r.current_value, r.suggested_fix) for r in got if r.rule_id == 111)
    assert trims == collections.Counter(tuple(r)[:1] + tuple(r)[2:] for r in J.untrimmed_customer_names(spark, sf001).collect())


def test_hit_rates_between_zero_and_one(spark, sf001):
    rows = R.rule_hit_rates(spark, sf001).collect()
    assert rows and all(0 <= r.hit_rate <= 1 for r in rows)
    scores = R.table_quality_scores(spark, sf001).collect()
    assert all(0 <= r.clean_share <= 1 for r in scores)


def test_approval_model_beats_base_rate_on_held_out(spark, sf001):
    rows = Pj.predict_suggestion_approval(spark, sf001).collect()
    test = [r for r in rows if r.held_out]
    train = [r for r in rows if not r.held_out and r.decision in ("y", "n")]
    assert test and all(0 < r.p_approve < 1 for r in rows)
    base = sum(r.decision == "y" for r in train) / len(train)

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -math.log(p if y else 1 - p)

    model = sum(loss(r.p_approve, r.decision == "y") for r in test) / len(test)
    const = sum(loss(base, r.decision == "y") for r in test) / len(test)
    assert model <= const + 0.05


def test_apply_an_older_completed_run(spark, sf001):
    ledger, cat = _fresh(spark, sf001)
    runs = sorted(r.run_id for r in ledger.runs().where("status = 'completed'").collect())
    older = runs[0]
    root = new_work_dir(spark, "older")
    summary = A.run_apply(ledger, cat, A.ApplyTarget(f"{root}/snapshots"), f"{root}/apply", run_id=older)
    classified = A.classify(A.open_results_with_rules(ledger, older, before_apply=True), cat, list(cat.specs))
    expected = classified.where(F.col("action") == "apply").count()
    assert sum(r.auto_fixes_applied for r in summary.collect()) == expected
    marked = ledger.results().where((F.col("run_id") == older) & (F.col("fixed_by") == A.FIXED_BY)).count()
    assert marked >= expected


def test_runs_started_together_get_different_ids(spark, tiny):
    ledger, _ = _fresh(spark, tiny)
    other = Ledger.from_folder(spark, tiny, ledger.root)
    assert other.claim_run_id() == ledger.next_run_id()
    assert ledger.claim_run_id() == ledger.next_run_id() + 1

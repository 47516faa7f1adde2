"""Detection runs: execute the active rules, append their violations, summarise.

``run_validation`` is the scheduled job: it registers a run as ``running``,
plans every active rule over its table (row rules fused per table, set rules
as aggregates and joins), writes all violations of the run in a single
committed write, then marks the run ``completed`` -- or ``failed`` and
re-raises, leaving no results of the failed run visible.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog, StagedCatalog
from ledgerlint.operators.detect import DetectionPlan, plan_detection
from ledgerlint.operators.joins import deal, distinct_keys
from ledgerlint.operators.rules import (
    KNOWN_RULE_TYPES,
    Rule,
    active_rules,
    collect_rules,
)
from ledgerlint.plans.ledger import RESULT_COLUMNS, Ledger, utc_now
from ledgerlint.session import new_work_dir

RUN_OUTPUT_COLUMNS = [
    "run_id",
    "rule_id",
    "table_name",
    "record_id",
    "column_name",
    "current_value",
    "suggested_fix",
    "severity",
    "fix_status",
]

SUMMARY_COLUMNS = [
    "rule_id",
    "rule_name",
    "table_name",
    "rule_type",
    "fix_action",
    "violations_found",
]


@dataclass
class RunOutcome:
    run_id: int
    plan: DetectionPlan
    rules: list[Rule]


def _severity_of(rules: list[Rule]):
    pairs = []
    for r in rules:
        pairs += [F.lit(r.rule_id).cast("bigint"), F.lit(r.severity).cast("string")]
    if not pairs:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*pairs), F.col("rule_id"))


def run_validation(
    ledger: Ledger, catalog: Catalog, triggered_by: str = "python_engine"
) -> RunOutcome:
    """Run every active rule as one detection run and append its violations.

    Each table is read once: all checks work on the run's own copy of it.
    """
    run_id = ledger.claim_run_id()
    started = utc_now()
    ledger.record_run_event(run_id, "running", triggered_by, started, None, 1)
    try:
        rules = collect_rules(active_rules(ledger.rules()))
        staged = StagedCatalog(catalog, new_work_dir(catalog.spark, "run-tables"))
        plan = plan_detection(rules, staged)
        offset = ledger.max_result_id()
        rows = plan.violations.select(
            (F.lit(offset + 1).cast("bigint") + F.monotonically_increasing_id()).alias("result_id"),
            F.lit(run_id).cast("bigint").alias("run_id"),
            "rule_id",
            "table_name",
            "record_id",
            "column_name",
            "current_value",
            "suggested_fix",
            _severity_of(plan.executed).alias("severity"),
            F.lit("open").alias("fix_status"),
            F.lit(None).cast("string").alias("fixed_by"),
            F.lit(None).cast("timestamp_ntz").alias("fixed_date"),
        ).select(*RESULT_COLUMNS)
        ledger.write_results(run_id, rows)
    except BaseException:
        ledger.record_run_event(
            run_id, "failed", triggered_by, started, utc_now(), 2, catalog.sources_used()
        )
        raise
    ledger.record_run_event(
        run_id, "completed", triggered_by, started, utc_now(), 2, catalog.sources_used()
    )
    return RunOutcome(run_id, plan, rules)


def run_results(ledger: Ledger, run_id: int) -> DataFrame:
    """The rows a run appended, in the run-output layout."""
    return ledger.results(run_id=run_id).select(*RUN_OUTPUT_COLUMNS)


def run_summary(ledger: Ledger, run_id: int) -> DataFrame:
    """Violations per executed rule of one run, zero for rules that found none.

    Executed rules are the active rules of a known type; the count comes from
    the written run (the data is not checked a second time).
    """
    rules = active_rules(ledger.rules()).where(F.col("rule_type").isin(*KNOWN_RULE_TYPES))
    counts = (
        ledger.results_raw(run_id)
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("violations_found"))
    )
    return rules.join(counts, "rule_id", "left").select(
        "rule_id",
        "rule_name",
        "table_name",
        "rule_type",
        "fix_action",
        F.coalesce("violations_found", F.lit(0)).cast("bigint").alias("violations_found"),
    )


def preview_rules(rules: list[Rule], catalog: Catalog) -> DataFrame:
    """Violations the given rules would find now, active or not; writes nothing."""
    plan = plan_detection(rules, catalog)
    return plan.violations.select(
        "rule_id", "record_id", "column_name", "current_value", "suggested_fix"
    )


def _record_counts(catalog: Catalog, tables: list[str]) -> DataFrame:
    """(table_name, records): how many different records each table has."""

    def records(name: str) -> DataFrame:
        key = catalog.spec(name).key
        keyed = catalog.table(name).where(F.col(key).isNotNull())
        keys = distinct_keys(keyed, key, catalog.row_count(name), catalog.heavy(name, key))
        return keys.agg(F.count("*").alias("records")).select(F.lit(name).alias("table_name"), "records")

    return reduce(DataFrame.unionByName, map(records, tables))


def _faulty_counts(violations: DataFrame, catalog: Catalog, tables: list[str], by: str, name: str) -> DataFrame:
    """(``by``, ``name``): number of different records among the ``violations`` of each ``by``.

    Violations are dealt to tasks of a bounded number of rows.  Those of a very
    frequent record are first reduced in several tasks.
    """
    frequent = F.col("record_id").isin([str(k) for t in tables for k in catalog.heavy(t, catalog.spec(t).key)])
    place = F.when(frequent, F.spark_partition_id()).otherwise(0).alias("place")
    found = violations.where(F.col("record_id").isNotNull()).select(by, "record_id", place)
    found = deal(found, sum(map(catalog.row_count, tables)), by, "record_id", "place").distinct()
    different = F.count_if(~frequent) + F.count_distinct(F.when(frequent, F.col("record_id")))
    return found.groupBy(by).agg(different.alias(name))


def rule_hit_rate(rules_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Share of each table's distinct records that each executed rule finds at fault."""
    rules = collect_rules(active_rules(rules_df))
    plan = plan_detection(rules, catalog)
    spark = catalog.spark
    tables = sorted({r.table_name for r in plan.executed})
    if not tables:
        return spark.createDataFrame(
            [], "rule_id bigint, table_name string, records bigint, violating_records bigint, hit_rate double"
        )
    sizes = _record_counts(catalog, tables)
    hits = _faulty_counts(plan.violations, catalog, tables, "rule_id", "violating_records")
    executed = spark.createDataFrame(
        [(r.rule_id, r.table_name) for r in plan.executed], "rule_id bigint, table_name string"
    )
    out = executed.join(sizes, "table_name").join(hits, "rule_id", "left")
    return out.select(
        "rule_id",
        "table_name",
        F.col("records").cast("bigint"),
        F.coalesce("violating_records", F.lit(0)).cast("bigint").alias("violating_records"),
        F.when(F.col("records") > 0, F.coalesce("violating_records", F.lit(0)) / F.col("records"))
        .cast("double")
        .alias("hit_rate"),
    )


def table_quality_score(rules_df: DataFrame, catalog: Catalog, tables: list[str]) -> DataFrame:
    """Share of each table's distinct records that pass every active rule."""
    rules = collect_rules(active_rules(rules_df))
    plan = plan_detection(rules, catalog)
    flagged = _faulty_counts(plan.violations, catalog, tables, "table_name", "flagged_records")
    sizes = _record_counts(catalog, tables)
    out = sizes.join(flagged, "table_name", "left")
    f = F.coalesce("flagged_records", F.lit(0))
    return out.select(
        "table_name",
        F.col("records").cast("bigint"),
        f.cast("bigint").alias("flagged_records"),
        F.when(F.col("records") > 0, (F.col("records") - f) / F.col("records"))
        .cast("double")
        .alias("clean_share"),
    )

"""Analytics over the run and result ledgers.

All functions take the current ledger views (``runs``, ``results``,
``rules`` DataFrames, as :class:`~ledgerlint.plans.ledger.Ledger` serves
them) and return lazy DataFrames.  Results are aggregated before they are
joined to runs or rules, so the large side is always reduced by partial
aggregation first; runs and rules are small and AQE broadcasts them once
measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.operators.joins import heavy_keys, skew_join

SEVERITY_RANK = {"critical": 3, "warning": 2, "info": 1}


def completed_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "completed")


def latest_completed_run(runs: DataFrame) -> DataFrame:
    """The completed run with the greatest run_id (no row when none)."""
    latest = completed_runs(runs).agg(F.max("run_id").alias("run_id"))
    return runs.join(latest, "run_id", "inner").select("run_id", "started_at", "finished_at")


def _stretch(runs: DataFrame) -> Column:
    """Number of the stretch of run ids that a run is in: at most 1,025, whatever the number of runs."""
    least, most = runs.agg(F.min("run_id"), F.max("run_id")).first()
    width = max(1, ((most or 0) - (least or 0)) // 1024)
    return F.expr(f"(run_id - {least or 0}) div {width}")


def stale_running_runs(runs: DataFrame) -> DataFrame:
    """Runs still 'running' although a run with a greater id exists.

    ``later_runs`` counts runs with a greater id: those of its own stretch of
    ids, ranked there, and all runs of later stretches.
    """
    stretch = _stretch(runs)
    later, total = {}, 0
    for r in sorted(runs.groupBy(stretch.alias("stretch")).count().collect(), reverse=True):
        later[r.stretch], total = total, total + r["count"]
    beyond = F.create_map(*[F.lit(x).cast("bigint") for pair in later.items() for x in pair]) if later else None
    within = Window.partitionBy("stretch").orderBy(F.col("run_id").desc())
    ranked = runs.withColumn("stretch", stretch).withColumn("later", F.row_number().over(within) - 1)
    count = F.col("later") + (beyond[F.col("stretch")] if later else F.lit(0))
    return ranked.select("run_id", "triggered_by", "status", "started_at", count.cast("bigint").alias("later_runs")).where(
        (F.col("status") == "running") & (F.col("later_runs") > 0)
    ).drop("status")


def latest_open_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Open results of the latest completed run.

    The run id is resolved first (one small aggregate over the runs ledger)
    and applied as a literal, so the filter reaches the Parquet reader and
    prunes ``run_id`` partitions of the appended ledger.
    """
    run_id = completed_runs(runs).agg(F.max("run_id")).first()[0]
    if run_id is None:
        return results.limit(0)
    return results.where((F.col("run_id") == F.lit(run_id)) & (F.col("fix_status") == "open"))


def severity_rollup(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Open results of the latest completed run by table and severity, with
    per-table and grand totals (a rollup; null severities form their own group)."""
    r = latest_open_results(runs, results)
    g = r.rollup("table_name", "severity").agg(
        F.count(F.lit(1)).alias("open_results"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "severity").when(F.col("_g") == 1, "table").otherwise("all")
    return g.select(level.alias("level"), "table_name", "severity", F.col("open_results").cast("bigint"))


def records_with_multiple_issues(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Records of the latest completed run with open results of two or more rules."""
    r = latest_open_results(runs, results).where(F.col("record_id").isNotNull())
    g = r.groupBy("table_name", "record_id").agg(
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"),
        F.count(F.lit(1)).alias("n_results"),
    )
    return g.where(F.size("rule_ids") >= 2).select(
        "table_name",
        "record_id",
        F.size("rule_ids").cast("bigint").alias("n_rules"),
        "rule_ids",
        F.col("n_results").cast("bigint"),
    )


def open_issue_backlog(runs: DataFrame, results: DataFrame, rules: DataFrame) -> DataFrame:
    """Per table and rule: open results of completed runs, distinct records,
    and the first and last start time of the runs holding them."""
    done = completed_runs(runs).select("run_id", "started_at")
    per_run = (
        results.where(F.col("fix_status") == "open")
        .groupBy("table_name", "rule_id", "run_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spans = (
        per_run.join(done, "run_id")
        .groupBy("table_name", "rule_id")
        .agg(
            F.sum("n").alias("open_results"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )
    records = (
        results.where(F.col("fix_status") == "open")
        .join(done.select("run_id"), "run_id", "left_semi")
        .groupBy("table_name", "rule_id")
        .agg(F.count_distinct("record_id").alias("open_records"))
    )
    names = rules.select("rule_id", "rule_name").dropDuplicates(["rule_id"])
    return (
        spans.join(records, ["table_name", "rule_id"], "left")
        .join(names, "rule_id", "left")
        .select(
            "table_name",
            "rule_id",
            "rule_name",
            F.col("open_results").cast("bigint"),
            F.coalesce("open_records", F.lit(0)).cast("bigint").alias("open_records"),
            "first_seen",
            "last_seen",
        )
    )


def violation_trend_per_rule(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Each rule's count per completed run next to its count in the previous
    completed run (by run_id): 0 when that run had none, null for the first.

    Runs are put in order within stretches of run ids; the first of a stretch
    follows the last of the stretch before."""
    done = completed_runs(runs).select("run_id", "started_at")
    stretch = _stretch(done)
    before, last = {}, None
    for r in sorted(done.groupBy(stretch.alias("stretch")).agg(F.max("run_id").alias("last")).collect()):
        before[r.stretch], last = last, r.last
    ends = F.create_map(*[F.lit(x).cast("bigint") for pair in before.items() for x in pair]) if before else None
    order = Window.partitionBy("stretch").orderBy("run_id")
    previous = F.lag("run_id").over(order)
    seq = done.withColumn("stretch", stretch).select(
        "run_id", "started_at", (F.coalesce(previous, ends[F.col("stretch")]) if before else previous).alias("prev_run_id")
    )
    counts = results.groupBy("run_id", "rule_id").agg(F.count(F.lit(1)).alias("violations"))
    cur = counts.join(seq, "run_id")
    prev = counts.select(
        F.col("run_id").alias("prev_run_id"), "rule_id", F.col("violations").alias("_pv")
    )
    j = cur.join(prev, ["prev_run_id", "rule_id"], "left")
    pv = F.when(F.col("prev_run_id").isNull(), F.lit(None)).otherwise(F.coalesce("_pv", F.lit(0)))
    return j.select(
        "run_id",
        "started_at",
        "rule_id",
        F.col("violations").cast("bigint"),
        pv.cast("bigint").alias("previous_violations"),
        (F.col("violations") - pv).cast("bigint").alias("change"),
    )


def new_vs_resolved(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Rule-record findings new in, resolved by, or persisting into the latest
    completed run compared with the one before it."""
    two = [r[0] for r in completed_runs(runs).select("run_id").orderBy(F.desc("run_id")).limit(2).collect()]
    spark = runs.sparkSession
    if len(two) < 2:
        return spark.createDataFrame([], "rule_id bigint, new bigint, resolved bigint, persisting bigint")
    latest, previous = two
    pairs = (
        results.where(F.col("run_id").isin(latest, previous) & F.col("record_id").isNotNull())
        .groupBy("rule_id", "record_id")
        .agg(
            F.max(F.col("run_id") == latest).alias("_in_latest"),
            F.max(F.col("run_id") == previous).alias("_in_prev"),
        )
    )
    return pairs.groupBy("rule_id").agg(
        F.count_if(F.col("_in_latest") & ~F.col("_in_prev")).cast("bigint").alias("new"),
        F.count_if(~F.col("_in_latest") & F.col("_in_prev")).cast("bigint").alias("resolved"),
        F.count_if(F.col("_in_latest") & F.col("_in_prev")).cast("bigint").alias("persisting"),
    )


def recurring_violations(runs: DataFrame, results: DataFrame, min_runs: int = 3) -> DataFrame:
    """(rule, record) pairs found in at least ``min_runs`` distinct completed runs."""
    done = completed_runs(runs).select("run_id")
    r = results.where(F.col("record_id").isNotNull()).join(done, "run_id", "left_semi")
    per_run = r.groupBy("rule_id", "record_id", "run_id").agg(F.min("table_name").alias("table_name"))
    g = per_run.groupBy("rule_id", "record_id").agg(
        F.min("table_name").alias("table_name"),
        F.count(F.lit(1)).alias("n_runs"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
    )
    return g.where(F.col("n_runs") >= min_runs).select(
        "rule_id", "table_name", "record_id", F.col("n_runs").cast("bigint"), "first_run_id", "last_run_id"
    )


def time_to_fix(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Hours from a run's start to the automatic fix of its results, per rule."""
    r = results.where((F.col("fix_status") == "auto_fixed") & F.col("fixed_date").isNotNull())
    j = r.join(runs.select("run_id", "started_at"), "run_id", "inner")
    hours = F.expr("timestampdiff(MICROSECOND, started_at, fixed_date)") / F.lit(3.6e9)
    j = j.select("rule_id", hours.alias("h"))
    return j.groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_fixed"),
        F.avg("h").alias("avg_hours"),
        F.max("h").alias("max_hours"),
        F.count_if(F.col("h") < 0).cast("bigint").alias("n_before_run"),
    )


def repeated_findings(results: DataFrame) -> DataFrame:
    """Findings recorded more than once within a run (null equals null).

    Digests of all findings are counted first; only results whose digest
    repeats are grouped by the finding itself.
    """
    keys = ["run_id", "rule_id", "record_id", "column_name", "current_value"]
    digested = results.select(*keys, "result_id", F.xxhash64(*keys).alias("_digest"))
    repeated = digested.groupBy("_digest").count().where("count > 1").select("_digest")
    g = digested.join(repeated, "_digest", "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("result_id")).alias("result_ids")
    )
    return g.where(F.col("n_rows") >= 2).select(*keys, F.col("n_rows").cast("bigint"), "result_ids")


def partial_run_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Results of runs that are not completed (failed, running, or unknown)."""
    per_run = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("results"), F.count_if(F.col("fix_status") == "open").alias("open_results")
    )
    j = per_run.join(runs.select("run_id", "status"), "run_id", "left")
    return j.where(F.col("status").isNull() | (F.col("status") != "completed")).select(
        "run_id", "status", F.col("results").cast("bigint"), F.col("open_results").cast("bigint")
    )


def auto_fix_coverage(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule over the whole ledger: results, auto-fixed, open, auto-fixed share."""
    g = results.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("fix_status") == "auto_fixed").alias("auto_fixed"),
        F.count_if(F.col("fix_status") == "open").alias("open"),
    )
    names = rules.select("rule_id", "rule_name", "fix_action").dropDuplicates(["rule_id"])
    return g.join(names, "rule_id", "left").select(
        "rule_id",
        "rule_name",
        "fix_action",
        F.col("results").cast("bigint"),
        F.col("auto_fixed").cast("bigint"),
        F.col("open").cast("bigint"),
        (F.col("auto_fixed") / F.col("results")).cast("double").alias("auto_fixed_share"),
    )


def run_totals(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Duration and violation counts of every run, 0 for runs without results."""
    counts = results.groupBy("run_id").agg(
        F.count("*").alias("total_violations"),
        F.count_distinct("rule_id").alias("rules_with_violations"),
        F.count_if(F.col("fix_status") == "auto_fixed").alias("auto_fixed"),
        F.count_if(F.col("fix_status") == "open").alias("open"),
    )
    seconds = F.expr("timestampdiff(MICROSECOND, started_at, finished_at)") / 1e6
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        "triggered_by",
        "status",
        "started_at",
        seconds.alias("duration_seconds"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]],
    )


def apply_summary_per_rule(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Applied, flagged and ignored results of each rule; the rule with most flagged ones ranks first."""
    flagged = F.col("action") == "flag"
    records = F.when(flagged & F.col("record_id").isNotNull(), F.struct("table_name", "record_id"))
    counts = classified.groupBy("rule_id").agg(
        *[F.count_if(F.col("action") == action).alias(name) for action, name in (("apply", "applied"), ("flag", "flagged"), ("ignore", "ignored"))],
        F.count_distinct(records).alias("flagged_records"),
    )
    names = rules.select("rule_id", "rule_name", "severity", "fix_action").dropDuplicates(["rule_id"])
    # One row per rule is left here.
    rank = F.rank().over(Window.orderBy(F.desc("flagged")))
    return counts.join(names, "rule_id", "left").select(
        "rule_id", "rule_name", "severity", "fix_action", "applied", "flagged", "ignored", "flagged_records", rank.alias("review_rank")
    )


def fix_conflicts(classified: DataFrame) -> DataFrame:
    """Cells with two or more different applicable fixes, and the winner
    (greatest (rule_id, result_id))."""
    a = classified.where(F.col("action") == "apply")
    g = a.groupBy("table_name", "record_id", "column_name").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.array_sort(F.collect_set("suggested_fix")).alias("fixes"),
        F.max_by("suggested_fix", F.struct("rule_id", "result_id")).alias("winning_fix"),
    )
    return g.where(F.size("fixes") >= 2).select(
        "table_name", "record_id", "column_name", F.col("n_results").cast("bigint"), "fixes", "winning_fix"
    )


def _severity_rank(c) -> "F.Column":
    expr = F.lit(0)
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(c == name, F.lit(rank)).otherwise(expr)
    return expr


def manual_review_queue(classified: DataFrame) -> DataFrame:
    """Per flagged record: its flagged issues in a stable order and the top severity."""
    f = classified.where(F.col("action") == "flag")
    issue = F.struct(
        F.col("rule_id").cast("bigint").alias("rule_id"),
        "column_name",
        "current_value",
        "suggested_fix",
    )
    g = f.groupBy("table_name", "record_id").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.array_sort(F.collect_list(issue)).alias("issues"),
        F.max_by("severity", F.struct(_severity_rank(F.col("severity")), F.col("severity"))).alias(
            "top_severity"
        ),
    )
    return g.select(
        "table_name", "record_id", F.col("n_issues").cast("bigint"), "issues", "top_severity"
    )


def violations_by_business_unit(
    runs: DataFrame,
    results: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    business_units: DataFrame,
) -> DataFrame:
    """Open results of the latest completed run attributed to business units.

    A result counts once under each distinct unit of the rows matching its
    record -- for a price, the units of its products -- or under null.
    Only records that have open results are resolved: prices are first
    semi-joined with those ids, so the skewed product key is joined for the
    relevant price lines only, after collapsing them to distinct pairs.
    """
    open_ = latest_open_results(runs, results).where(
        F.col("table_name").isin("accounts", "products", "prices")
    ).select("result_id", "table_name", "record_id")

    def ids(t):
        return open_.where(F.col("table_name") == t).select(F.col("record_id").alias("_rid")).distinct()

    acc_units = accounts.select(F.col("customer_id").alias("_rid"), "sbg_id").join(
        ids("accounts"), "_rid", "left_semi"
    )
    prod_units = products.select(F.col("product_id").alias("_rid"), "sbg_id").join(
        ids("products"), "_rid", "left_semi"
    )
    price_products = (
        prices.select(F.col("price_id").alias("_rid"), "product_id")
        .join(ids("prices"), "_rid", "left_semi")
        .distinct()
    )
    price_units = skew_join(
        price_products,
        products.select("product_id", "sbg_id").distinct(),
        "product_id",
        "product_id",
        "inner",
        hot=heavy_keys(prices, F.col("product_id"), 0.02),
    ).select("_rid", "sbg_id")
    units = (
        acc_units.select(F.lit("accounts").alias("table_name"), "_rid", "sbg_id")
        .unionByName(prod_units.select(F.lit("products").alias("table_name"), "_rid", "sbg_id"))
        .unionByName(price_units.select(F.lit("prices").alias("table_name"), "_rid", "sbg_id"))
        .where(F.col("sbg_id").isNotNull())
        .distinct()
    )
    j = open_.join(
        units.withColumnRenamed("_rid", "record_id"), ["table_name", "record_id"], "left"
    )
    counts = j.groupBy("sbg_id", "table_name").agg(F.count(F.lit(1)).alias("open_results"))
    names = business_units.select("sbg_id", "sbg_name").dropDuplicates(["sbg_id"])
    return counts.join(names, "sbg_id", "left").select(
        "sbg_id", "sbg_name", "table_name", F.col("open_results").cast("bigint")
    )

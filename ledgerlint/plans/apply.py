"""Fix application: classify open results, patch safe fixes, flag the rest.

For the latest completed run, every open result is classified ``apply``,
``flag`` (a person must decide) or ``ignore`` (its record is gone).  Each
table's corrected snapshot is then one left join of the table with a
per-record patch map: fixes are chosen per cell (greatest ``(rule_id,
result_id)`` wins, fixes are never combined) and folded into
``map<column, fix>`` per record, so the join side has one row per touched
record and the table itself is shuffled once.

``run_apply`` makes the result durable and restartable:

1. the classification is written once per run (reused on restart);
2. each snapshot is written as a new committed version, parents first; the
   previous version stays the current one until the new one is complete;
3. only then are the applied results marked ``auto_fixed``, in one commit.

A restart after any stop finds the committed steps and redoes only the rest,
so it ends in the state of one uninterrupted apply.  Rows are never removed:
``DELETE`` proposals stay open and flag their records.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import fs
from ledgerlint.catalog import Catalog, write_order
from ledgerlint.functions.text import decimal_value, is_decimal_text
from ledgerlint.operators.checks import RowCheck, compile_rule, type_text, value_text
from ledgerlint.operators.rules import Rule
from ledgerlint.plans.ledger import Ledger, latest_completed_run_id, utc_now

# The fixed_by text the results ledger carries for automatic fixes.
FIXED_BY = "apply_fixes.py"

OPEN_RESULT_COLUMNS = [
    "result_id",
    "run_id",
    "rule_id",
    "table_name",
    "record_id",
    "column_name",
    "current_value",
    "suggested_fix",
    "severity",
    "fix_status",
    "rule_type",
    "fix_action",
    "fix_logic",
]

FLAG_COLUMN = "has_open_manual_issues"

_NUMERIC = (T.DoubleType, T.FloatType, T.DecimalType, T.IntegerType, T.LongType, T.ShortType)
_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType)


class ApplyStopped(RuntimeError):
    """Raised by a step callback to stop an apply midway."""


def open_results_with_rules(
    ledger: Ledger, run_id: int | None = None, before_apply: bool = False
) -> DataFrame:
    """Open results of a run (default: latest completed) joined to their rule.

    With ``before_apply`` the run's own fix marks are left out, giving the
    state fix application started from; this makes a restarted apply see the
    same input as the first attempt.
    """
    if run_id is None:
        run_id = latest_completed_run_id(ledger.runs())
    results = ledger.results(exclude_fixes_of_run=run_id if before_apply else None, run_id=run_id)
    if run_id is None:
        return results.limit(0).select(
            *[F.col(c) for c in OPEN_RESULT_COLUMNS[:10]],
            *[F.lit(None).cast("string").alias(c) for c in ("rule_type", "fix_action", "fix_logic")],
        )
    res = results.where(F.col("fix_status") == "open")
    rules = ledger.rules().select("rule_id", "rule_type", "fix_action", "fix_logic")
    return res.join(rules, "rule_id", "inner").select(*OPEN_RESULT_COLUMNS)


def _typed_columns(catalog: Catalog, tables: list[str], kinds) -> Column:
    cond = F.lit(False)
    for t in tables:
        cols = [f.name for f in catalog.table(t).schema.fields if isinstance(f.dataType, kinds)]
        if cols:
            cond = cond | ((F.col("table_name") == t) & F.col("column_name").isin(*cols))
    return cond


def classify(open_results: DataFrame, catalog: Catalog, tables: list[str]) -> DataFrame:
    """``action`` per open result: the first matching of flag (not auto, DELETE),
    ignore (record gone), flag (no column, no fix, fix not a number for a
    numeric column), else apply."""
    keys = None
    for t in tables:
        spec = catalog.spec(t)
        k = (
            catalog.table(t)
            .select(F.lit(t).alias("table_name"), F.col(spec.key).cast("string").alias("record_id"))
            .where(F.col("record_id").isNotNull())
        )
        keys = k if keys is None else keys.unionByName(k)
    res = open_results.where(F.col("table_name").isin(*tables))
    # Only keys some result names matter: the semi join keeps the table side
    # from being shuffled whole (AQE broadcasts the ids once measured small).
    wanted = res.select("table_name", "record_id").where(F.col("record_id").isNotNull()).distinct()
    keys = (
        keys.join(wanted, ["table_name", "record_id"], "left_semi")
        .distinct()
        .withColumn("_exists", F.lit(True))
    )
    j = res.join(keys, ["table_name", "record_id"], "left")
    fix = F.col("suggested_fix")
    numeric = _typed_columns(catalog, tables, _NUMERIC)
    integral = _typed_columns(catalog, tables, _INTEGRAL)
    boolean = _typed_columns(catalog, tables, (T.BooleanType,))
    value = decimal_value(fix)
    action = (
        F.when(F.coalesce(F.col("fix_action") != "auto", F.lit(True)), "flag")
        .when(F.coalesce(fix == "DELETE", F.lit(False)), "flag")
        .when(F.col("_exists").isNull(), "ignore")
        .when(F.col("column_name").isNull(), "flag")
        .when(fix.isNull(), "flag")
        .when(numeric & ~is_decimal_text(fix), "flag")
        .when(integral & (value != F.floor(value)), "flag")
        .when(boolean & ~F.lower(fix).isin("true", "false"), "flag")
        .otherwise("apply")
    )
    return j.select(*OPEN_RESULT_COLUMNS, action.alias("action"))


def _winning_fixes(classified: DataFrame, name: str) -> DataFrame:
    """One row per cell of table ``name`` that gets a fix: the result with the greatest rule wins."""
    return (
        classified.where((F.col("table_name") == name) & (F.col("action") == "apply"))
        .groupBy("record_id", "column_name")
        .agg(F.max_by(F.struct("suggested_fix", "rule_id", "current_value"), F.struct("rule_id", "result_id")).alias("_won"))
    )


def _fixed_value(fix: Column, kind: T.DataType) -> Column:
    """A fix's text as a value of a column's type."""
    return (decimal_value(fix) if isinstance(kind, _NUMERIC) else fix).cast(kind)


def corrected_table(
    table: DataFrame, key: str, name: str, classified: DataFrame
) -> DataFrame:
    """The table with its applicable fixes patched in and ``has_open_manual_issues``."""
    patches = _winning_fixes(classified, name).groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "_won.suggested_fix"))).alias("_patch")
    )
    flags = (
        classified.where((F.col("table_name") == name) & (F.col("action") == "flag"))
        .select("record_id")
        .distinct()
        .withColumn("_flag", F.lit(True))
    )
    per_record = patches.join(flags, "record_id", "full").withColumnRenamed("record_id", "_rid")
    j = table.join(per_record, F.col(key).cast("string") == F.col("_rid"), "left")
    out = []
    for f in table.schema.fields:
        if f.name == FLAG_COLUMN:
            continue
        patched = F.col("_patch").isNotNull() & F.map_contains_key(F.col("_patch"), F.lit(f.name))
        new = _fixed_value(F.try_element_at(F.col("_patch"), F.lit(f.name)), f.dataType)
        out.append(F.when(patched, new).otherwise(F.col(f.name)).alias(f.name))
    out.append(F.coalesce(F.col("_flag"), F.lit(False)).alias(FLAG_COLUMN))
    return j.select(*out)


def changed_cells(table: DataFrame, key: str, name: str, classified: DataFrame) -> DataFrame:
    """Every cell that ``corrected_table`` changes, before and after, one row per table row and column.

    ``changed_since_detection`` tells that the source no longer held the value
    the winning result was found on, so that its fix overwrote a newer one.
    Each row meets the fixes of its record directly, so rows that share a key
    are compared with their own corrected version.
    """
    fixes = _winning_fixes(classified, name).select(
        F.col("record_id").alias("_rid"), F.col("column_name").alias("_column"), "_won"
    )
    rows = table.join(fixes, F.col(key).cast("string") == F.col("_rid"))
    before = after = differs = None
    for f in table.schema.fields:
        if f.name == FLAG_COLUMN:
            continue
        this, new = F.col("_column") == f.name, _fixed_value(F.col("_won.suggested_fix"), f.dataType)
        texts = value_text(table, f.name), type_text(new, f.dataType)
        values = *texts, ~F.col(f.name).eqNullSafe(new)
        before, after, differs = (
            F.when(this, v) if chain is None else chain.when(this, v) for chain, v in zip((before, after, differs), values)
        )
    return rows.where(differs).select(
        F.lit(name).alias("table_name"),
        F.col("_rid").alias("record_id"),
        F.col("_column").alias("column_name"),
        before.alias("value_before"),
        after.alias("value_after"),
        F.col("_won.rule_id").alias("rule_id"),
        F.col("_won.current_value").alias("value_at_detection"),
        (~before.eqNullSafe(F.col("_won.current_value"))).alias("changed_since_detection"),
    )


def cleaned_rows(table: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows with their safe same-row fixes applied and ``has_open_manual_issues``, without a ledger.

    Every row is judged by its own violations alone, all found on its original
    values; of several fixes for a cell that of the greatest rule wins.  Nothing
    is joined or grouped, so ``table`` may be a stream.  Rules that need other
    rows are left out.
    """
    kinds = {f.name: f.dataType for f in table.schema}
    compiled = [c for c in (compile_rule(rule, table) for rule in sorted(rules, key=lambda r: r.rule_id)) if isinstance(c, RowCheck)]
    name = lambda i, what: f"rule {i} {what}"
    fixes, broken = {}, []
    for i, check in enumerate(compiled):
        fix = check.suggested_fix
        broken.append(F.coalesce(check.condition, F.lit(False)).alias(name(i, "broken")))
        if check.rule.fix_action == "auto" and check.rule.column_name in kinds:
            kind = kinds[check.rule.column_name]
            safe = fix.isNotNull() & (fix != "DELETE") & _fixed_value(fix, kind).isNotNull()
            if isinstance(kind, _NUMERIC):
                safe &= is_decimal_text(fix)
            fixes[i] = F.when(F.col(name(i, "broken")) & safe, fix)
    # Conditions are evaluated once, then fixes, both on the original values.
    marked = table.select("*", *broken).select("*", *[fix.alias(name(i, "fix")) for i, fix in fixes.items()])
    columns = []
    for column, kind in kinds.items():
        last_first = [F.col(name(i, "fix")) for i in reversed(fixes) if compiled[i].rule.column_name == column]
        won = F.coalesce(*last_first) if last_first else F.lit(None)
        value = F.when(won.isNotNull(), _fixed_value(won, kind)).otherwise(F.col(column)) if last_first else F.col(column)
        columns.append(value.alias(column))
    left = [F.col(name(i, "broken")) & (F.col(name(i, "fix")).isNull() if i in fixes else F.lit(True)) for i in range(len(compiled))]
    return marked.select(*columns, reduce(Column.__or__, left, F.lit(False)).alias(FLAG_COLUMN))


@dataclass
class ApplyTarget:
    """Where corrected snapshots go: ``{root}/{table}/run_id={run}/attempt-*``."""

    root: str

    def parent(self, table: str, run_id: int) -> str:
        return f"{self.root.rstrip('/')}/{table}/run_id={run_id}"

    def current(self, spark, table: str) -> str | None:
        """Path of the current snapshot: the one applied last, whatever its run id."""
        runs = [int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, f"{self.root}/{table}")]
        applied = [fs.committed_attempt(spark, self.parent(table, r)) for r in runs]
        # Attempt folders are named by their time.
        return max((p for p in applied if p), key=lambda p: p.rsplit("/", 1)[1], default=None)


SUMMARY_SCHEMA = (
    "table_name string, write_order int, rows_written bigint, auto_fixes_applied bigint, "
    "rows_with_open_manual_issues bigint"
)


def run_apply(
    ledger: Ledger,
    catalog: Catalog,
    target: ApplyTarget,
    work_root: str,
    on_step: Callable[[str], None] | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Apply the safe fixes of a completed run (default: the latest) to all
    master tables.

    Tables are read from the sources the run recorded, so a delivery that was
    checked in place of a table is also the one that is corrected.

    ``on_step(name)`` is called after each durable step (classification,
    each snapshot, the ledger marks); raising from it stops the apply there.
    Returns the per-table summary.
    """
    spark = catalog.spark
    step = on_step or (lambda name: None)
    if run_id is None:
        run_id = latest_completed_run_id(ledger.runs())
    elif ledger.runs().where((F.col("run_id") == run_id) & (F.col("status") == "completed")).isEmpty():
        raise ValueError(f"run {run_id} is not completed")
    order = write_order(catalog.specs)
    if run_id is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    catalog = catalog.with_recorded_sources(ledger.run_sources(run_id))

    # 1. classification, written once per run and reused by a restart.
    cls_parent = f"{work_root.rstrip('/')}/classified/run_id={run_id}"
    cls_path = fs.committed_attempt(spark, cls_parent)
    if cls_path is None:
        classified = classify(open_results_with_rules(ledger, run_id, before_apply=True), catalog, order)
        cls_path = fs.new_attempt(cls_parent)
        classified.write.mode("errorifexists").parquet(cls_path)
        step("classified")
    classified = spark.read.parquet(cls_path)

    # 2. snapshots, parents first; each a new committed version.
    for name in order:
        parent = target.parent(name, run_id)
        if fs.committed_attempt(spark, parent) is None:
            spec = catalog.spec(name)
            snap = corrected_table(catalog.table(name), spec.key, name, classified)
            snap.write.mode("errorifexists").parquet(fs.new_attempt(parent))
            step(f"snapshot:{name}")

    # 3. ledger marks, only after every snapshot is in place.
    if not ledger.fixes_committed(run_id):
        now = utc_now()
        events = classified.where(F.col("action") == "apply").select(
            "result_id",
            "run_id",
            F.lit("auto_fixed").alias("fix_status"),
            F.lit(FIXED_BY).alias("fixed_by"),
            F.lit(now).cast("timestamp_ntz").alias("fixed_date"),
        )
        ledger.write_fix_events(run_id, events)
        step("ledger")

    return apply_summary(spark, target, classified, order, run_id)


def apply_summary(
    spark,
    target: ApplyTarget,
    classified: DataFrame,
    order: list[str],
    run_id: int,
) -> DataFrame:
    """Per table: rows written, applicable fixes, flagged rows.  Counts are
    read from the committed snapshots (the row count from Parquet footers, the
    flags from one boolean column), so a restarted apply reports the same."""
    observed = {}
    for name in order:
        snap = spark.read.parquet(fs.committed_attempt(spark, target.parent(name, run_id)))
        row = snap.agg(F.count(F.lit(1)), F.count_if(F.col(FLAG_COLUMN))).first()
        observed[name] = (int(row[0]), int(row[1]))
    applied = classified.where(F.col("action") == "apply").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("auto_fixes_applied")
    )
    sizes = spark.createDataFrame(
        [(name, i, *observed[name]) for i, name in enumerate(order, start=1)],
        "table_name string, write_order int, rows_written bigint, rows_with_open_manual_issues bigint",
    )
    return sizes.join(applied, "table_name", "left").select(
        "table_name",
        "write_order",
        F.col("rows_written").cast("bigint"),
        F.coalesce("auto_fixes_applied", F.lit(0)).cast("bigint").alias("auto_fixes_applied"),
        F.col("rows_with_open_manual_issues").cast("bigint"),
    )

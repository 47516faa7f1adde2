"""Repeated detection and fix application on one table until nothing changes.

A fix can enable another (a capped value, a re-cased status), so the cycle
"detect, then patch" is repeated in memory of the results ledger: each round
checks rows with those of the table's active rules that can mend a value,
classifies the violations as fix application does, and patches the applicable
ones.  The loop stops after the first round without an applicable fix.

Only the first round reads the whole table.  A same-row rule finds nothing new
in a row that did not change, so later rounds work on the records that the first
one mended; all other rows are never written.  Each round's rows are written to
the work folder and read back, which cuts the lineage.  Each row carries its
original values and, per column, the round that last changed it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.catalog import Catalog
from ledgerlint.functions.text import py_float_text
from ledgerlint.operators.checks import RowCheck, SetCheck, compile_rule
from ledgerlint.operators.detect import plan_detection
from ledgerlint.operators.rules import Rule
from ledgerlint.plans.apply import FLAG_COLUMN, classify, corrected_table


class NoFixpoint(RuntimeError):
    """The rules keep changing the data (e.g. two rules with opposite fixes)."""


def _open_results(violations: DataFrame, rules: list[Rule]) -> DataFrame:
    spark = violations.sparkSession
    meta = spark.createDataFrame(
        [(r.rule_id, r.rule_type, r.fix_action, r.fix_logic, r.severity) for r in rules],
        "rule_id bigint, rule_type string, fix_action string, fix_logic string, severity string",
    )
    return violations.select(
        F.monotonically_increasing_id().alias("result_id"),
        F.lit(0).cast("bigint").alias("run_id"),
        "rule_id",
        "table_name",
        "record_id",
        "column_name",
        "current_value",
        "suggested_fix",
        F.lit("open").alias("fix_status"),
    ).join(F.broadcast(meta), "rule_id")


def _equal(a, b, dtype):
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return a.eqNullSafe(b) | (F.isnan(a) & F.isnan(b))
    return a.eqNullSafe(b)


def _mending(rules: list[Rule], table: DataFrame) -> tuple[list[Rule], bool]:
    """The rules whose fixes can be applied, and whether each looks at one row only."""
    compiled = [(r, compile_rule(r, table)) for r in rules if r.fix_action == "auto"]
    kept = [(r, c) for r, c in compiled if isinstance(c, RowCheck) or isinstance(c, SetCheck) and c.mends]
    return [r for r, _ in kept], all(isinstance(c, RowCheck) for _, c in kept)


def fixpoint(
    catalog: Catalog, table_name: str, rules: list[Rule], work_dir: str
) -> DataFrame:
    """Cells whose value changed, ``(record_id, column_name, original_value,
    final_value, rounds)``, after detection and patching reach a fixpoint.

    ``rounds`` is the round (from 1) in which the cell last changed.  Rows
    sharing a key but holding different original values give one row each.
    """
    spark = catalog.spark
    spec = catalog.spec(table_name)
    base = catalog.table(table_name)
    cols = base.columns
    fields = {f.name: f.dataType for f in base.schema.fields}
    rules, row_by_row = _mending(rules, base)
    current = base.select(
        *cols,
        *[F.col(c).alias(f"_orig_{c}") for c in cols],
        *[F.lit(None).cast("int").alias(f"_round_{c}") for c in cols],
    )
    seen = set()
    for rnd in count(1):
        data = catalog.with_frames({table_name: current.select(*cols)})
        plan = plan_detection(rules, data)
        classified = classify(_open_results(plan.violations, plan.executed), data, [table_name])
        path = f"{work_dir.rstrip('/')}/round={rnd:03d}/classified"
        classified.write.mode("errorifexists").parquet(path)
        classified = spark.read.parquet(path)
        if classified.where(F.col("action") == "apply").limit(1).count() == 0:
            break
        if rnd == 1 and row_by_row:
            mended = classified.where("action = 'apply'").select(F.col("record_id").alias("_mended")).distinct()
            current = current.join(mended, F.col(spec.key).cast("string") == F.col("_mended"), "left_semi")
        with_prev = current.select("*", *[F.col(c).alias(f"_prev_{c}") for c in cols])
        patched = corrected_table(with_prev, spec.key, table_name, classified).drop(FLAG_COLUMN)
        nxt = patched.select(
            *cols,
            *[f"_orig_{c}" for c in cols],
            *[
                F.when(~_equal(F.col(c), F.col(f"_prev_{c}"), fields[c]), F.lit(rnd))
                .otherwise(F.col(f"_round_{c}"))
                .alias(f"_round_{c}")
                for c in cols
            ],
        )
        path = f"{work_dir.rstrip('/')}/round={rnd:03d}/table"
        nxt.write.mode("errorifexists").parquet(path)
        current = spark.read.parquet(path)
        rows = F.xxhash64(*cols)
        state = tuple(current.agg(F.bit_xor(rows), F.sum(F.shiftrightunsigned(rows, 32))).first())
        if state in seen:
            raise NoFixpoint(f"{table_name}: the fixes of round {rnd} lead back to an earlier state")
        seen.add(state)

    if row_by_row and not seen:
        current = current.limit(0)
    out = None
    for c in cols:
        orig, fin = F.col(f"_orig_{c}"), F.col(c)
        part = current.where(~_equal(orig, fin, fields[c])).select(
            F.col(spec.key).cast("string").alias("record_id"),
            F.lit(c).alias("column_name"),
            _text(orig, fields[c]).alias("original_value"),
            _text(fin, fields[c]).alias("final_value"),
            F.col(f"_round_{c}").alias("rounds"),
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _text(c, dtype):
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return py_float_text(c)
    return c.cast("string")

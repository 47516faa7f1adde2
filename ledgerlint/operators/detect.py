"""Detection plan: all rules of all tables as one DataFrame of violations.

Per table, the row checks are fused into a single projection -- an array of
optional violation structs, exploded and filtered -- so N row rules cost one
scan instead of N (Catalyst does not merge a union of scans by itself).  A
table with exactly one row rule keeps a plain filter so that its predicate can
still be pushed into the Parquet reader.  Set checks are unioned next to it.

With a ``StagedCatalog`` the same-row checks run while each source is read,
once, and everything else works on a narrow copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog, StagedCatalog
from ledgerlint.operators.checks import (
    VIOLATION_COLUMNS,
    Compiled,
    NoCheck,
    RowCheck,
    SetCheck,
    compile_rule,
    record_id,
)
from ledgerlint.operators.rules import Rule

RESULT_COLUMNS = ["rule_id", "table_name"] + VIOLATION_COLUMNS


@dataclass
class DetectionPlan:
    """The compiled rules of a run and the lazy DataFrame of their violations."""

    executed: list[Rule] = field(default_factory=list)
    skipped: list[Rule] = field(default_factory=list)
    violations: DataFrame | None = None


def row_violations(table: DataFrame, key_col, checks: list[RowCheck], name: str) -> DataFrame:
    """Violations of several same-row checks in one pass over ``table``.

    Three projections keep every step inside whole-stage code generation:
    the conditions are evaluated first (one boolean per check), the explode
    then only handles small check indexes, and the output texts -- which may
    need the slower text helpers -- are built afterwards for violating rows
    alone, by a CASE on the check index.
    """

    def payload_at(values) -> Column:
        idx = F.col("_check")
        expr = None
        for i, v in enumerate(values):
            expr = F.when(idx == i, v) if expr is None else expr.when(idx == i, v)
        return expr

    out_cols = [
        payload_at([F.lit(rc.rule.rule_id).cast("bigint") for rc in checks]).alias("rule_id"),
        F.lit(name).alias("table_name"),
        F.col("_rid").alias("record_id"),
        payload_at([rc.column_name.cast("string") for rc in checks]).alias("column_name"),
        payload_at([rc.current_value.cast("string") for rc in checks]).alias("current_value"),
        payload_at([rc.suggested_fix.cast("string") for rc in checks]).alias("suggested_fix"),
    ]
    if len(checks) == 1:
        # A single check stays a plain filter, so its predicate can reach the reader.
        hits = table.where(checks[0].condition).select("*", key_col.alias("_rid"), F.lit(0).alias("_check"))
        return hits.select(*out_cols)
    flags = table.select("*", key_col.alias("_rid"), *[rc.condition.alias(f"_c{i}") for i, rc in enumerate(checks)])
    which = F.array(*[F.when(F.col(f"_c{i}"), F.lit(i)) for i in range(len(checks))])
    hits = flags.select("*", F.explode(which).alias("_check")).where(F.col("_check").isNotNull())
    return hits.select(*out_cols)


# Broken same-row rules are written as bits of 64-bit numbers, so many in each.
RULES_PER_COLUMN = 60


def _stage(catalog: StagedCatalog, by_table: dict[str, list[Compiled]]) -> dict[str, list[Compiled]]:
    """Write what the checks need of each table, in one pass over its source.

    Same-row rules are evaluated there and written as one bit each.  Columns
    that only they use are kept for the rows that break one and are null
    elsewhere.  Returns the checks, with conditions that read the bits.
    """
    reads = [c.reads for checks in by_table.values() for c in checks if isinstance(c, SetCheck)]
    tables = dict.fromkeys([*by_table, *(name for r in reads for name in r or ())])
    staged = {}
    for name in tables:
        source, checks = catalog.source_table(name), by_table.get(name, [])
        rows = [c for c in checks if isinstance(c, RowCheck)]
        whole = set(source.columns) if None in reads else {c for r in reads for c in r.get(name, ())}
        if name in catalog.specs:
            whole.add(catalog.spec(name).key)
        groups = [rows[i : i + RULES_PER_COLUMN] for i in range(0, len(rows), RULES_PER_COLUMN)]
        bits = [
            reduce(Column.bitwiseOR, (F.when(c.condition, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(group)))
            for group in groups
        ]
        marks = [f"broken rules {i}" for i in range(len(groups))]
        broken = reduce(Column.__or__, (F.col(m) != 0 for m in marks), F.lit(False))
        kept = [F.col(c) if c in whole else F.when(broken, F.col(c)).alias(c) for c in source.columns if rows or c in whole]
        catalog.keep(name, source.select("*", *[b.alias(m) for b, m in zip(bits, marks)]).select(*kept, *marks))
        by_bit = {
            id(c): replace(c, condition=F.col(mark).bitwiseAND(F.lit(1 << i).cast("long")) != 0)
            for mark, group in zip(marks, groups)
            for i, c in enumerate(group)
        }
        staged[name] = [by_bit.get(id(c), c) for c in checks]
    return staged


def plan_detection(rules: list[Rule], catalog: Catalog) -> DetectionPlan:
    """Compile ``rules`` (already filtered to the ones to run) against the
    catalog's tables.  Unknown rule types are skipped; a rule whose table has
    no registered key or whose column is missing raises."""
    plan = DetectionPlan()
    by_table: dict[str, list[Compiled]] = {}
    for rule in rules:
        spec = catalog.spec(rule.table_name)
        compiled = compile_rule(rule, catalog.source_table(spec.name))
        if compiled is None:
            plan.skipped.append(rule)
            continue
        plan.executed.append(rule)
        by_table.setdefault(rule.table_name, []).append(compiled)
    if isinstance(catalog, StagedCatalog):
        by_table = _stage(catalog, by_table)

    parts: list[DataFrame] = []
    for name, items in by_table.items():
        if not items:
            continue
        spec = catalog.spec(name)
        table = catalog.table(name)
        row_checks = [c for c in items if isinstance(c, RowCheck)]
        # One sketch pass finds the heavy keys of every column this table's
        # set checks join on.
        catalog.prefetch_heavy(name, [k for c in items if isinstance(c, SetCheck) for k in c.join_columns])
        if row_checks:
            parts.append(row_violations(table, record_id(spec), row_checks, name))
        for c in items:
            if isinstance(c, SetCheck):
                part = c.build(table, catalog)
                parts.append(
                    part.select(
                        F.lit(c.rule.rule_id).cast("bigint").alias("rule_id"),
                        F.lit(name).alias("table_name"),
                        *VIOLATION_COLUMNS,
                    )
                )
            elif not isinstance(c, (RowCheck, NoCheck)):
                raise TypeError(f"unexpected check {c!r}")
    if parts:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    else:
        out = catalog.spark.createDataFrame(
            [],
            "rule_id bigint, table_name string, record_id string, column_name string, "
            "current_value string, suggested_fix string",
        )
    plan.violations = out.select(*RESULT_COLUMNS)
    return plan


def rule_violations(rule: Rule, catalog: Catalog) -> DataFrame:
    """The violation rows of a single rule (``VIOLATION_COLUMNS``)."""
    plan = plan_detection([rule], catalog)
    return plan.violations.select(*VIOLATION_COLUMNS)

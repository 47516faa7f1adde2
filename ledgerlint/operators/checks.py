"""Rule compilers: each rule becomes a row-local Column predicate or a set-based plan.

Every check yields rows ``(record_id, column_name, current_value,
suggested_fix)``, all text:

* **Row checks** (null, format, allowed values, range, same-row date check)
  are a condition plus the two output expressions.  All row checks of one
  table are fused by :mod:`ledgerlint.operators.detect` into a single scan.
* **Set checks** (duplicates, references) need other rows.  They are
  expressed as aggregates and semi/anti joins: partial aggregation shrinks
  hot values before any shuffle, and AQE converts a join to broadcast when the
  measured side is small and splits skewed partitions otherwise.

New rule types can be added with :func:`register_check`, and checks that rules
of type ``custom_sql`` name with :func:`register_named_check`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.catalog import Catalog, TableSpec
from ledgerlint.functions.text import (
    differs_from_title,
    is_blank,
    java_match_pattern,
    py_float_text,
    strip_ws,
    title_case,
)
from ledgerlint.operators.joins import deal, skew_join
from ledgerlint.operators.rules import JsonNumber, Rule, truthy

VIOLATION_COLUMNS = ["record_id", "column_name", "current_value", "suggested_fix"]


def null_text() -> Column:
    return F.lit(None).cast("string")


@dataclass
class RowCheck:
    """A same-row rule: rows where ``condition`` is true are violations."""

    rule: Rule
    condition: Column
    column_name: Column
    current_value: Column
    suggested_fix: Column


@dataclass
class SetCheck:
    """A rule that needs other rows: ``build(table, catalog)`` returns the
    violation rows with columns ``VIOLATION_COLUMNS``.

    ``join_columns`` are those of the table that it joins or groups by.  ``reads``
    names the columns it uses of each table, besides keys; a detection run then
    keeps no others.  None means all columns of any table.  ``mends`` is False
    for a check that never suggests a value to put in place of another."""

    rule: Rule
    build: Callable[[DataFrame, Catalog], DataFrame]
    join_columns: tuple[str, ...] = ()
    reads: dict[str, tuple[str, ...]] | None = None
    mends: bool = True


@dataclass
class NoCheck:
    """A known rule that yields nothing (e.g. format without a sub-case)."""

    rule: Rule


Compiled = RowCheck | SetCheck | NoCheck


class RuleCompileError(ValueError):
    """A rule cannot be compiled against its table."""


def _field(table: DataFrame, name: str) -> T.StructField:
    for f in table.schema.fields:
        if f.name == name:
            return f
    raise RuleCompileError(f"column {name!r} not found; table has {table.columns}")


def value_text(table: DataFrame, name: str) -> Column:
    """The text a violation records for a column's value."""
    return type_text(F.col(name), _field(table, name).dataType)


def type_text(c: Column, dtype: T.DataType) -> Column:
    """Python's ``str`` of a value of type ``dtype``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return py_float_text(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def _is_floating(table: DataFrame, name: str) -> bool:
    return isinstance(_field(table, name).dataType, (T.DoubleType, T.FloatType))


def record_id(spec: TableSpec) -> Column:
    return F.col(spec.key).cast("string")


# --------------------------------------------------------------------------- row checks


def null_check(rule: Rule, table: DataFrame) -> Compiled:
    col = rule.column_name
    c = F.col(col)
    missing = c.isNull()
    if _is_floating(table, col):
        missing = missing | F.isnan(c)
    else:
        missing = missing | is_blank(c.cast("string"))
    return RowCheck(rule, missing, F.lit(col), null_text(), null_text())


def format_check(rule: Rule, table: DataFrame) -> Compiled:
    col = rule.column_name
    params = rule.params
    text = value_text(table, col)
    present = _non_null_values(table, col)
    if "regex" in params:
        pattern = java_match_pattern(str(params["regex"]))
        return RowCheck(rule, present & ~text.rlike(pattern), F.lit(col), text, null_text())
    if rule.logic == "trim" or truthy(params.get("trim")):
        fixed = strip_ws(text)
    elif rule.logic == "upper":
        fixed = F.upper(text)
    elif rule.logic == "lower":
        fixed = F.lower(text)
    elif rule.logic == "title_case":
        return RowCheck(rule, present & differs_from_title(text), F.lit(col), text, title_case(text))
    else:
        return NoCheck(rule)
    return RowCheck(rule, present & (text != fixed), F.lit(col), text, fixed)


def allowed_values_check(rule: Rule, table: DataFrame) -> Compiled:
    col = rule.column_name
    values = rule.params.get("values", [])
    # Only text entries can equal a text value; numbers never match.
    allowed = [v for v in values if isinstance(v, str) and not isinstance(v, JsonNumber)]
    text = value_text(table, col)
    present = _non_null_values(table, col)
    bad = present & ~text.isin(allowed) if allowed else present
    return RowCheck(rule, bad, F.lit(col), text, null_text())


def range_check(rule: Rule, table: DataFrame) -> Compiled:
    col = rule.column_name
    params = rule.params
    lo, hi = params.get("min"), params.get("max")
    # Text columns are cast strictly (a non-number fails the run); NaN, also a
    # text "nan", is never out of range.
    v = F.col(col).cast("double")
    present = v.isNotNull() & ~F.isnan(v)
    below = v < F.lit(float(lo)) if lo is not None else F.lit(False)
    above = v > F.lit(float(hi)) if hi is not None else F.lit(False)
    fix = null_text()
    if rule.logic == "cap_max" and hi is not None:
        fix = F.when(above, F.lit(_bound_text(hi))).otherwise(null_text())
    elif rule.logic == "cap_min" and lo is not None:
        fix = F.when(below, F.lit(_bound_text(lo))).otherwise(null_text())
    return RowCheck(rule, present & (below | above), F.lit(col), py_float_text(v), fix)


def _bound_text(bound) -> str:
    return str(bound)


def _date_value(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c.try_cast("timestamp_ntz"))


def custom_check(rule: Rule, table: DataFrame) -> Compiled:
    """The check that the rule's parameters name; an unknown name finds nothing."""
    build = _NAMED_CHECKS.get(rule.params.get("check_name"))
    return build(rule, table) if build else NoCheck(rule)


def end_before_start(rule: Rule, table: DataFrame) -> Compiled:
    params = rule.params
    eff_col = params.get("eff_column", "eff_date")
    end_col = params.get("end_column", "end_date")
    if eff_col not in table.columns or end_col not in table.columns:
        return NoCheck(rule)
    eff, end = F.col(eff_col).cast("string"), F.col(end_col).cast("string")
    cond = F.coalesce(_date_value(end) < _date_value(eff), F.lit(False))
    text = F.concat(F.lit(f"{end_col}="), end, F.lit(f" < {eff_col}="), eff)
    return RowCheck(rule, cond, F.lit(end_col), text, null_text())


def active_on_retired(rule: Rule, table: DataFrame) -> Compiled:
    if not rule.params.get("ref_table"):
        return NoCheck(rule)
    params = rule.params
    key_col, status_col = params.get("key_column", "product_id"), params.get("status_column", "status")
    cols = (key_col,) if key_col in table.columns else ()
    ref = params["ref_table"]
    own = (rule.table_name, key_col), (rule.table_name, status_col)
    reads = _reads(*own, (ref, params.get("ref_column", key_col)), (ref, status_col))
    return SetCheck(rule, lambda t, cat: _active_on_retired(rule, t, cat), cols, reads, mends=False)


# --------------------------------------------------------------------------- set checks


def _reads(*columns: tuple[str, str]) -> dict[str, tuple[str, ...]]:
    """Columns by table, from (table, column) pairs."""
    out: dict[str, tuple[str, ...]] = {}
    for table, column in columns:
        out[table] = (*out.get(table, ()), column)
    return out


def duplicate_check(rule: Rule, table: DataFrame) -> Compiled:
    _field(table, rule.column_name)
    cols = (rule.column_name,)
    find = _duplicates_later if rule.fix_action == "auto" and rule.logic == "delete_duplicates" else _duplicates_all
    return SetCheck(rule, lambda t, cat: find(rule, t, cat), cols, {rule.table_name: cols}, mends=False)


def _non_null_values(table: DataFrame, col: str) -> Column:
    c = F.col(col)
    if _is_floating(table, col):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _by_frequency(rule: Rule, table: DataFrame, catalog: Catalog, find: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``find(rows, frequent)`` of the rows with rare values and of those with frequent ones.

    Rows with rare values are dealt by value to tasks of a bounded number of
    rows; a value held by a third of the table would overload one of them.
    """
    col, name = rule.column_name, rule.table_name
    rows = table.where(_non_null_values(table, col)).select(*dict.fromkeys([col, catalog.spec(name).key]))
    hot = catalog.heavy(name, col)
    if not hot:
        return find(deal(rows, catalog.row_count(name), col), False)
    in_hot = F.col(col).isin(hot)
    return find(deal(rows.where(~in_hot), catalog.row_count(name), col), False).unionByName(find(rows.where(in_hot), True))


def _duplicates_all(rule: Rule, table: DataFrame, catalog: Catalog) -> DataFrame:
    """Every row whose value occurs at least twice.

    Rows with a frequent value are counted before any shuffle and stay where
    they are: the few repeated values are sent to them.
    """
    col = rule.column_name
    spec = catalog.spec(rule.table_name)

    def find(rows: DataFrame, frequent: bool) -> DataFrame:
        repeated = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(col)
        return rows.join(F.broadcast(repeated) if frequent else repeated, col)

    return _by_frequency(rule, table, catalog, find).select(
        record_id(spec).alias("record_id"),
        F.lit(col).alias("column_name"),
        value_text(table, col).alias("current_value"),
        null_text().alias("suggested_fix"),
    )


def _duplicates_later(rule: Rule, table: DataFrame, catalog: Catalog) -> DataFrame:
    """Every row of a repeated value except one row with the smallest key.

    Rows are first counted per (value, key) -- exact repeats collapse into one
    row with a multiplicity -- then the smallest key and the group size per
    value are found by a second partial aggregate.  Joining the two and
    emitting ``n - 1`` rows for the kept key and ``n`` rows for every other key
    needs no window over a whole group, so one huge group (a shared mailbox)
    never has to fit in one task.
    """
    col = rule.column_name
    spec = catalog.spec(rule.table_name)
    key = spec.key

    def find(rows: DataFrame, frequent: bool) -> DataFrame:
        if frequent and key != col:
            rows = deal(rows, catalog.row_count(rule.table_name), col, key)
        pairs = rows.groupBy(*dict.fromkeys([col, key])).agg(F.count(F.lit(1)).alias("_n"))
        groups = (
            pairs.groupBy(col)
            .agg(F.min(key).alias("_keep"), F.sum("_n").alias("_total"))
            .where(F.col("_total") > 1)
        )
        return pairs.join(F.broadcast(groups) if frequent else groups, col)

    kept = F.coalesce(F.col(key) == F.col("_keep"), F.lit(False))
    emit = F.col("_n") - F.when(kept, F.lit(1)).otherwise(F.lit(0))
    out = _by_frequency(rule, table, catalog, find).select(*dict.fromkeys([col, key]), emit.alias("_m")).where(F.col("_m") > 0)
    out = out.select("*", F.explode(F.array_repeat(F.lit(1), F.col("_m").cast("int"))))
    return out.select(
        record_id(spec).alias("record_id"),
        F.lit(col).alias("column_name"),
        value_text(table, col).alias("current_value"),
        F.lit("DELETE").alias("suggested_fix"),
    )


def ref_integrity_check(rule: Rule, table: DataFrame) -> Compiled:
    params = rule.params
    missing = [k for k in ("column", "ref_table", "ref_column") if not params.get(k)]
    if missing:
        raise RuleCompileError(f"rule {rule.rule_id}: parameters lack {missing}")
    _field(table, params["column"])
    reads = _reads((rule.table_name, params["column"]), (params["ref_table"], params["ref_column"]))
    return SetCheck(rule, lambda t, cat: _orphans(rule, t, cat), (params["column"],), reads, mends=False)


def _orphans(rule: Rule, table: DataFrame, catalog: Catalog) -> DataFrame:
    """Rows whose non-null foreign key matches no non-null key of the
    referenced table: a left anti join (broadcast when AQE measures the
    referenced keys as small, sort-merge with skew splitting otherwise)."""
    params = rule.params
    fk, ref_table, ref_col = params["column"], params["ref_table"], params["ref_column"]
    spec = catalog.spec(rule.table_name)
    ref = catalog.table(ref_table)
    fk_type = _field(table, fk).dataType
    ref_type = _field(ref, ref_col).dataType
    same = fk_type == ref_type
    left_key = F.col(fk) if same else F.col(fk).cast("string")
    right_key = F.col(ref_col) if same else F.col(ref_col).cast("string")
    keys = ref.select(right_key.alias("_ref_key")).where(F.col("_ref_key").isNotNull())
    rows = table.where(F.col(fk).isNotNull()).withColumn("_fk", left_key)
    hot = [] if table.isStreaming else catalog.heavy(rule.table_name, fk)
    hot = hot if same else [str(k) for k in hot]
    sizes = None if table.isStreaming else (catalog.row_count(rule.table_name), catalog.row_count(ref_table))
    orphans = skew_join(rows, keys, "_fk", "_ref_key", "left_anti", hot=hot, sizes=sizes)
    return orphans.select(
        record_id(spec).alias("record_id"),
        F.lit(fk).alias("column_name"),
        value_text(table, fk).alias("current_value"),
        null_text().alias("suggested_fix"),
    )


def _active_on_retired(rule: Rule, table: DataFrame, catalog: Catalog) -> DataFrame:
    """Active rows whose product is retired in the reference table: a semi
    join with the (filtered, usually small) set of retired product keys."""
    params = rule.params
    status_col = params.get("status_column", "status")
    key_col = params.get("key_column", "product_id")
    ref_col = params.get("ref_column", key_col)
    active = params.get("active_value", "Active")
    retired = params.get("retired_value", "Discontinued")
    spec = catalog.spec(rule.table_name)
    if status_col not in table.columns or key_col not in table.columns:
        return _empty_violations(table)
    ref = catalog.table(params["ref_table"])
    retired_keys = ref.where(F.col(status_col) == F.lit(retired)).select(
        F.col(ref_col).cast("string").alias("_ref_key")
    )
    rows = table.where((F.col(status_col) == F.lit(active)) & F.col(key_col).isNotNull())
    rows = rows.withColumn("_fk", F.col(key_col).cast("string"))
    hot = [str(k) for k in catalog.heavy(rule.table_name, key_col)]
    sizes = catalog.row_count(rule.table_name), catalog.row_count(params["ref_table"])
    hits = skew_join(rows, retired_keys, "_fk", "_ref_key", "left_semi", hot=hot, sizes=sizes)
    return hits.select(
        record_id(spec).alias("record_id"),
        F.lit(status_col).alias("column_name"),
        F.concat(
            F.lit(f"price {active} on {key_col}="),
            F.col(key_col).cast("string"),
            F.lit(f" ({retired})"),
        ).alias("current_value"),
        null_text().alias("suggested_fix"),
    )


def _empty_violations(table: DataFrame) -> DataFrame:
    return table.limit(0).select(*[null_text().alias(c) for c in VIOLATION_COLUMNS])


# --------------------------------------------------------------------------- registry

CheckCompiler = Callable[[Rule, DataFrame], Compiled]

_REGISTRY: dict[str, CheckCompiler] = {
    "null_check": null_check,
    "format": format_check,
    "allowed_values": allowed_values_check,
    "duplicate": duplicate_check,
    "ref_integrity": ref_integrity_check,
    "range": range_check,
    "custom_sql": custom_check,
}


_NAMED_CHECKS: dict[str, CheckCompiler] = {
    "end_before_eff": end_before_start,
    "active_on_discontinued": active_on_retired,
}


def register_named_check(name: str, compiler: CheckCompiler) -> None:
    """Let rules of type ``custom_sql`` name a check of your own in ``check_name``.

    ``compiler(rule, table)`` returns a ``RowCheck`` for what a row shows by
    itself, or a ``SetCheck`` whose ``build(table, catalog)`` may read other
    tables from the catalog.  The rule's parameters are in ``rule.params``.
    Added checks run with the configured rules; an error in one fails the run.
    """
    _NAMED_CHECKS[name] = compiler


def register_check(rule_type: str, compiler: CheckCompiler) -> None:
    """Add or replace the compiler of a rule type."""
    _REGISTRY[rule_type] = compiler


def compile_rule(rule: Rule, table: DataFrame) -> Compiled | None:
    """The check of a rule, or None for an unknown rule type (skipped)."""
    compiler = _REGISTRY.get(rule.rule_type)
    if compiler is None:
        return None
    if rule.rule_type not in ("custom_sql", "ref_integrity") and rule.column_name is not None:
        _field(table, rule.column_name)
    return compiler(rule, table)

"""Try rules on the current data before they are switched on; nothing is written to a ledger.

Many candidates say the same, so each distinct rule is tried once.  The
same-row rules of a table are counted in one scan.  A rule that would stop a
detection run is an outcome here: what fails is tried again in smaller parts
until the rule at fault stands alone.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.catalog import Catalog
from ledgerlint.operators.checks import NoCheck, RowCheck, SetCheck, compile_rule
from ledgerlint.operators.rules import KNOWN_RULE_TYPES, Rule

# Same-row rules counted by one scan; more would leave generated code.
RULES_PER_SCAN = 100


def _definition() -> Column:
    """A rule's definition as text: all that its findings depend on."""
    action = F.when(F.col("fix_logic").isNotNull(), F.col("fix_action"))
    return F.to_json(F.struct("table_name", "column_name", "rule_type", "parameters", "fix_logic", action.alias("fix_action")))


def _rule(definition: str) -> Rule:
    fields = dict.fromkeys(("rule_name", "column_name", "severity", "parameters", "fix_action", "fix_logic"))
    return Rule(**fields | json.loads(definition), rule_id=0, is_active=1)


def _isolated(rules: list, count) -> dict:
    """``count(rules)`` (a list of numbers) by rule; a rule that fails on its own has None."""
    if not rules:
        return {}
    try:
        return dict(zip((name for name, _ in rules), count(rules)))
    except PySparkException:
        if len(rules) == 1:
            return {rules[0][0]: None}
        half = len(rules) // 2
        return _isolated(rules[:half], count) | _isolated(rules[half:], count)


def _non_numeric(table: DataFrame, columns: set[str]) -> set[str]:
    """Those text columns that hold a value which is no number."""
    names = [f.name for f in table.schema if f.name in columns and isinstance(f.dataType, T.StringType)]
    if not names:
        return set()
    found = table.agg(*[F.bool_or(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull()).alias(c) for c in names]).first()
    return {c for c in names if found[c]}


def _try_table(name: str, definitions: list[str], catalog: Catalog) -> dict[str, int | None]:
    """Findings of each rule of one table; None for a rule that would stop a run."""
    table = catalog.table(name)
    outcome: dict[str, int | None] = {}
    row_checks, set_checks = [], []
    rules = {definition: _rule(definition) for definition in definitions}
    texts = _non_numeric(table, {r.column_name for r in rules.values() if r.rule_type == "range"})
    for definition, rule in rules.items():
        try:
            check = compile_rule(rule, table)
            if isinstance(check, SetCheck):
                check = check.build(table, catalog)
        except (PySparkException, LookupError, TypeError, ValueError):
            outcome[definition] = None
            continue
        if rule.rule_type == "range" and rule.column_name in texts:
            outcome[definition] = None
        elif isinstance(check, NoCheck):
            outcome[definition] = 0
        elif isinstance(check, RowCheck):
            row_checks.append((definition, check.condition))
        else:
            set_checks.append((definition, check))

    def count_rows(checks):
        return list(table.agg(*[F.count_if(condition).alias(str(i)) for i, (_, condition) in enumerate(checks)]).first())

    def count_found(checks):
        counts = [found.agg(F.count("*").alias("n")).select(F.lit(i).alias("i"), "n") for i, (_, found) in enumerate(checks)]
        return [r.n for r in sorted(reduce(DataFrame.unionAll, counts).collect())]

    for start in range(0, len(row_checks), RULES_PER_SCAN):
        outcome |= _isolated(row_checks[start : start + RULES_PER_SCAN], count_rows)
    return outcome | _isolated(set_checks, count_found)


def try_rules(candidates: DataFrame, catalog: Catalog) -> DataFrame:
    """``candidates`` (columns of a rule) with ``outcome`` and ``violations``.

    outcome is ``unknown_table``, ``skipped`` (a type that detection does not
    know), ``fails`` (it would stop a detection run) or ``runs``; violations is
    the number of findings the rule would report, null unless it runs.  Only the
    distinct definitions come to the driver, where rules are compiled.
    """
    candidates = candidates.withColumn("definition", _definition())
    kept = F.col("table_name").isin(*catalog.specs) & F.col("rule_type").isin(*KNOWN_RULE_TYPES)
    by_table: dict[str, list[str]] = {}
    for row in candidates.where(kept).select("table_name", "definition").distinct().orderBy("definition").collect():
        by_table.setdefault(row.table_name, []).append(row.definition)
    tried = [item for name, definitions in by_table.items() for item in _try_table(name, definitions, catalog).items()]
    found = catalog.spark.createDataFrame(tried, "definition string, violations bigint").withColumn("tried", F.lit(True))
    outcome = (
        F.when(~F.coalesce(F.col("table_name").isin(*catalog.specs), F.lit(False)), "unknown_table")
        .when(F.col("tried").isNull(), "skipped")
        .when(F.col("violations").isNull(), "fails")
        .otherwise("runs")
    )
    return candidates.join(found, "definition", "left").withColumn("outcome", outcome).drop("definition", "tried")

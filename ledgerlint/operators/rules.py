"""Validation rules as data: reading them, their parameters, and their vocabulary.

Rules are control data (tens to a few thousand rows), so they are collected
to the driver and compiled into Spark expressions there; the data they check
never leaves the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The rule types detection understands; any other type is skipped by a run.
KNOWN_RULE_TYPES = (
    "null_check",
    "format",
    "allowed_values",
    "duplicate",
    "ref_integrity",
    "range",
    "custom_sql",
)

# Named cross-field / cross-table checks of rule type custom_sql.
KNOWN_CHECK_NAMES = ("end_before_eff", "active_on_discontinued")

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("parameters", T.StringType()),
        T.StructField("fix_action", T.StringType()),
        T.StructField("fix_logic", T.StringType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)

RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]


class JsonNumber(str):
    """A JSON number kept as the text it was written with ('100' vs '100.0')."""

    @property
    def value(self) -> float | int:
        return int(self) if self.lstrip("-").isdigit() else float(self)

    def python_text(self) -> str:
        """``str()`` of the number as Python's json module would load it."""
        return str(self.value)


def parse_parameters(text: Any) -> tuple[dict, str]:
    """Rule parameters from their JSON text: ``(params, state)``.

    state is ``absent`` for null or empty text, ``malformed`` when the text is
    not a JSON object, else ``ok``; absent and malformed both give ``{}``.
    Numbers are kept as ``JsonNumber`` so the written form survives.
    """
    if isinstance(text, dict):
        return text, "ok"
    if text is None or text == "":
        return {}, "absent"
    try:
        value = json.loads(text, parse_int=JsonNumber, parse_float=JsonNumber)
    except (TypeError, ValueError):
        return {}, "malformed"
    if not isinstance(value, dict):
        return {}, "malformed"
    return value, "ok"


def truthy(value: Any) -> bool:
    """Python truthiness of a parsed JSON value."""
    if isinstance(value, JsonNumber):
        return value.value != 0
    return bool(value)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_name: str | None
    table_name: str
    column_name: str | None
    rule_type: str
    severity: str | None
    parameters: str | None
    fix_action: str | None
    fix_logic: str | None
    is_active: int | None

    @classmethod
    def from_row(cls, row) -> "Rule":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(**{c: d.get(c) for c in RULE_COLUMNS})

    @cached_property
    def params(self) -> dict:
        return parse_parameters(self.parameters)[0]

    @property
    def logic(self) -> str:
        """fix_logic lower-cased; empty when null."""
        return (self.fix_logic or "").lower()

    @property
    def known(self) -> bool:
        return self.rule_type in KNOWN_RULE_TYPES

    def as_row(self) -> tuple:
        return tuple(getattr(self, c) for c in RULE_COLUMNS)


def active_rules(rules: DataFrame) -> DataFrame:
    """Rules a detection run executes: ``is_active = 1`` (0 and null excluded)."""
    return rules.where(F.col("is_active") == 1).select(*RULE_COLUMNS)


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Bring the (small) rule table to the driver, ordered by rule_id."""
    return [Rule.from_row(r) for r in rules.select(*RULE_COLUMNS).orderBy("rule_id").collect()]

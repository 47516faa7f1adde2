"""Source checks over a folder catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.catalog import Catalog
from ledgerlint.sources.loader import source_health


def source_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Readability of every table named by the rules and of the three ledgers."""
    catalog = Catalog(spark, folder)
    return source_health(catalog, catalog.table("validation_rules"))

"""One entry point for every kind of source, and the source checks of a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint import fs
from ledgerlint.catalog import LEDGER_TABLES, Catalog, SourceSpec
from ledgerlint.operators.rules import collect_rules
from ledgerlint.sources import files, jdbc


def load_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read the table a ``SourceSpec`` names.

    ``file``: needs ``file_path``; the file must exist and end in csv, json or
    xlsx (any case; .xls is recognised but cannot be decoded).  ``database``:
    needs ``table_name`` and a JDBC ``url`` in ``options``.  ``parquet``: needs
    ``file_path``.
    """
    if spec.kind == "parquet":
        if not spec.file_path:
            raise ValueError("a parquet source needs file_path")
        return spark.read.parquet(spec.file_path)
    if spec.kind == "database":
        if not spec.table_name:
            raise ValueError("a database source needs table_name")
        opts = dict(spec.options)
        url = opts.pop("url")
        key = opts.pop("partition_key", None)
        parts = int(opts.pop("partitions", "4"))
        return jdbc.read_table(spark, url, spec.table_name, key, parts, opts.pop("where", None), opts)
    if spec.kind == "file":
        if not spec.file_path:
            raise ValueError("a file source needs file_path")
        if not fs.exists(spark, spec.file_path):
            raise FileNotFoundError(spec.file_path)
        ext = files.extension(spec.file_path)
        if ext == "csv":
            return files.read_csv_source(spark, spec.file_path)
        if ext == "json":
            return files.read_json_source(spark, spec.file_path)
        if ext == "xlsx":
            return files.read_workbook_folder(spark, spec.file_path, sheet=spec.sheet_name)
        if ext == "xls":
            raise ValueError(f"legacy .xls workbooks cannot be decoded: {spec.file_path}")
        raise ValueError(f"unsupported file type: {spec.file_path}")
    raise ValueError(f"unknown source kind {spec.kind!r}; use 'file', 'database' or 'parquet'")


def source_health(catalog: Catalog, rules: DataFrame) -> DataFrame:
    """Whether every table the rules and ledgers need can be read.

    Names: every rule's table (active or not), every ``ref_table`` in rule
    parameters, and the three ledgers; each checked once by reading at most
    one row.  Failures are reported, not raised.
    """
    names: list[str] = []
    for r in collect_rules(rules):
        for n in (r.table_name, r.params.get("ref_table")):
            if isinstance(n, str) and n and n not in names:
                names.append(n)
    for n in LEDGER_TABLES:
        if n not in names:
            names.append(n)
    rows = []
    for n in names:
        try:
            catalog.table(n).limit(1).collect()
            rows.append((n, True, None))
        except Exception as e:  # every failure becomes a row, the check goes on
            rows.append((n, False, str(e).strip() or type(e).__name__))
    return catalog.spark.createDataFrame(rows, "name string, ok boolean, error string")

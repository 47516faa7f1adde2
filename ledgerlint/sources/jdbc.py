"""Relational database tables over JDBC: parallel reads, truncate-and-insert writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, options: dict | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def _skipping(url: str, n: int) -> str:
    """SQL that takes the one row after the first ``n``."""
    return f"LIMIT 1 OFFSET {n}" if identifier_quote(url) == "`" else f"OFFSET {n} ROWS FETCH NEXT 1 ROWS ONLY"


def _literal(value) -> str:
    return "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, parts: int, where: str | None, options: dict) -> list:
    """Keys that cut a table into ``parts`` ranges of about the same number of rows.

    The database finds them in its own order of ``key``, each from the one
    before, so that together they take one pass over the key's index.
    """
    quoted = f"{identifier_quote(url)}{key}{identifier_quote(url)}"

    def first(query: str):
        row = _reader(spark, url, options).option("dbtable", f"({query}) q").load().first()
        return row[0] if row else None

    kept = f"{quoted} IS NOT NULL" + (f" AND ({where})" if where else "")
    rows = int(first(f"SELECT COUNT(*) AS n FROM {table} WHERE {kept}"))
    bounds: list = []
    while len(bounds) < parts - 1 and rows >= parts:
        beyond = f" AND {quoted} >= {_literal(bounds[-1])}" if bounds else ""
        found = first(f"SELECT {quoted} AS k FROM {table} WHERE {kept}{beyond} ORDER BY {quoted} {_skipping(url, rows // parts)}")
        if found is None:
            break
        if bounds and found == bounds[-1]:
            # One key fills a whole range; the next starts after it.
            found = first(f"SELECT MIN({quoted}) AS k FROM {table} WHERE {kept} AND {quoted} > {_literal(found)}")
            if found is None:
                break
        bounds.append(found)
    return bounds


def key_ranges(key: str, bounds: list, quote: str = '"') -> list[str]:
    """WHERE clauses for the ranges between ``bounds``; rows without a key are a part of their own."""
    name = f"{quote}{key}{quote}"
    lows = [None, *bounds]
    clauses = [
        " AND ".join([f"{name} >= {_literal(low)}"] * (low is not None) + [f"{name} < {_literal(high)}"] * (high is not None))
        for low, high in zip(lows, [*bounds, None])
    ]
    return [clause or f"{name} IS NOT NULL" for clause in clauses] + [f"{name} IS NULL"]


def identifier_quote(url: str) -> str:
    """How the database at ``url`` quotes names."""
    return "`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    parts: int = 4,
    where: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A database table read by ``parts`` parallel queries for ranges of ``key``;
    ``where`` is an extra filter evaluated by the database."""
    props = dict(options or {})
    if key is None:
        df = _reader(spark, url, props).option("dbtable", table).load()
        return df.where(where) if where else df
    preds = key_ranges(key, key_bounds(spark, url, table, key, parts, where, props), identifier_quote(url))
    if where:
        preds = [f"({p}) AND ({where})" for p in preds]
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def overwrite_table(df: DataFrame, url: str, table: str, options: dict | None = None) -> None:
    """Replace the rows of an existing table, keeping its definition
    (``TRUNCATE`` then insert)."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.mode("overwrite").save()

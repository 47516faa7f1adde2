"""Joins whose left side may hold a few very frequent keys.

A shuffle join sends all rows of one key to one task, so a key held by a
third of the table makes one task do a third of the work.  ``skew_join``
finds the heavy keys of the left side first (a frequent-items sketch, built
per task and merged: one cheap pass over the key column, no shuffle), then

* joins the rows of heavy keys with a broadcast of the right side's rows for
  those keys only -- at most 1 / ``min_share`` keys, deduplicated when only key
  existence matters, so the broadcast has a proven size bound -- and
* joins every other row by the ordinary plan (AQE may still choose a
  broadcast when it measures the right side as small).

The two parts are unioned; no row is dropped, capped or sampled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXISTENCE_JOINS = ("left_semi", "left_anti", "leftsemi", "leftanti")

# Rows a task gets when a whole table is dealt by a key.
TASK_ROWS = 250_000


_HEAVY_CACHE: dict = {}


def _most_heavy(min_share: float) -> int:
    """How many keys can hold ``min_share`` of the rows each."""
    return max(1, math.ceil(1 / min_share))


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to tasks of about ``TASK_ROWS`` of its ``rows`` each.

    Left to itself, Spark merges shuffled parts by their compressed size.  Keys
    compress so well that a task would then sort or group millions of them.
    Rows of one key stay together, so frequent keys need another way.
    """
    return df.repartition(max(1, math.ceil(rows / TASK_ROWS)), *keys)


def distinct_keys(df: DataFrame, key: str, rows: int, hot: list) -> DataFrame:
    """The different values of column ``key`` of ``df``; ``hot`` are its frequent ones."""
    keys = df.select(key)
    if not hot:
        return deal(keys, rows, key).distinct()
    in_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return deal(keys.where(~in_hot), rows, key).distinct().unionAll(keys.where(in_hot).distinct())


def heavy_keys(df: DataFrame, key: Column, min_share: float) -> list:
    """All keys holding at least ``min_share`` of the rows.

    Results are remembered per (plan, key), so a table joined by several
    checks on the same key is sketched once."""
    max_hot = _most_heavy(min_share)
    cache_key = (df.semanticHash(), str(key), min_share)
    if cache_key in _HEAVY_CACHE:
        return _HEAVY_CACHE[cache_key]
    row = df.agg(
        F.call_function("approx_top_k", key, F.lit(max_hot), F.lit(max(20 * max_hot, 1000))).alias("top"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if not row or not row["n"]:
        found = []
    else:
        floor = min_share * row["n"]
        found = [r["item"] for r in (row["top"] or []) if r["item"] is not None and r["count"] >= floor]
    if len(_HEAVY_CACHE) > 1000:
        _HEAVY_CACHE.clear()
    _HEAVY_CACHE[cache_key] = found
    return found


def heavy_keys_of_columns(
    df: DataFrame, columns: list[str], min_share: float = 0.02
) -> tuple[dict[str, list], int]:
    """Heavy keys of several columns of one table, and its row count, in a single pass."""
    max_hot = _most_heavy(min_share)
    tracked = max(20 * max_hot, 1000)
    row = df.agg(
        *[F.call_function("approx_top_k", F.col(c), F.lit(max_hot), F.lit(tracked)).alias(f"t{i}") for i, c in enumerate(columns)],
        *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)],
        F.count(F.lit(1)).alias("rows"),
    ).first()
    out = {}
    for i, c in enumerate(columns):
        floor = min_share * (row[f"n{i}"] or 0)
        items = row[f"t{i}"] or []
        out[c] = [r["item"] for r in items if r["item"] is not None and floor > 0 and r["count"] >= floor]
    return out, row["rows"]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    min_share: float = 0.02,
    hot: list | None = None,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)`` with the
    heavy keys of ``left`` joined by a bounded broadcast.

    ``how`` is an inner, left outer, semi or anti join; for inner and outer
    joins the right side must hold at most one row per key for the broadcast
    bound to hold, which is the case for the aggregated or key-unique sides
    this library joins.  Streaming inputs use the ordinary join.  ``hot``
    gives the heavy keys when the caller found them more cheaply (for
    example on the raw column before an aggregation).  With ``sizes``, the most
    rows that either side can have, two large sides are dealt to as many tasks
    as they need.
    """

    def join(lhs: DataFrame, rhs: DataFrame) -> DataFrame:
        if left_key == right_key:
            return lhs.join(rhs, left_key, how)
        return lhs.join(rhs, lhs[left_key] == rhs[right_key], how)

    def join_rest(lhs: DataFrame) -> DataFrame:
        if sizes and min(sizes) > TASK_ROWS:
            return join(deal(lhs, sum(sizes), left_key), deal(right, sum(sizes), right_key))
        return join(lhs, right)

    if left.isStreaming:
        return join(left, right)
    if hot is None:
        hot = heavy_keys(left, F.col(left_key), min_share)
    if not hot:
        return join_rest(left)
    in_hot = F.col(left_key).isin(hot)
    hot_right = right.where(F.col(right_key).isin(hot))
    if how.replace("_", "") in ("leftsemi", "leftanti"):
        hot_right = hot_right.select(right_key).distinct()
    heavy = join(left.where(in_hot), F.broadcast(hot_right))
    rest = join_rest(left.where(~in_hot | F.col(left_key).isNull()))
    return heavy.unionByName(rest)

"""Small file-system helpers over Hadoop's FileSystem API (any URI Spark can write).

Ledger and snapshot folders are committed by Spark's file output committer,
which writes ``_SUCCESS`` only after every task's output is in place; a folder
without it is an interrupted attempt and is never read.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def claim(spark: SparkSession, path: str) -> bool:
    """Create the empty file ``path``; False when another writer already has."""
    fs, p = _fs(spark, path)
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (``_SUCCESS`` present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the committed sub-folders of ``path``."""
    base = path.rstrip("/")
    return [f"{base}/{d}" for d in list_dirs(spark, base) if is_committed(spark, f"{base}/{d}")]


def committed_attempt(spark: SparkSession, parent: str) -> str | None:
    """The first committed attempt folder under ``parent``, or None.

    Writers never overwrite: every try writes a new attempt folder, and the
    first one that committed is the result.  Interrupted attempts are ignored.
    """
    done = committed_children(spark, parent)
    return done[0] if done else None


def new_attempt(parent: str) -> str:
    """A fresh attempt folder path under ``parent`` (ordered by creation time)."""
    import time
    import uuid

    return f"{parent.rstrip('/')}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

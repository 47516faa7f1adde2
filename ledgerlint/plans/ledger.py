"""The rule, run and result ledgers as append-only data.

A ledger is a read-only *base* (the tables as delivered: ``validation_rules``,
``validation_runs``, ``validation_results``) plus what this library appended
under its own ``root`` folder.  Nothing is updated in place:

* ``runs/``       one row per run status change; a run's current state is its
                  latest event (``running`` -> ``completed`` / ``failed``).
* ``results/run_id=N/``  the violations of run N, written by one Spark job;
                  visible only once committed, so a failed or interrupted run
                  leaves nothing readable.
* ``fix_events/run_id=N/``  the results fix application marked
                  ``auto_fixed``; committed in one write, so readers see all of
                  an apply's marks or none.
* ``rules/``      rules appended by rule registration, one folder per batch.
* ``index/``      one empty file per commit, which names its folder; readers
                  see what is listed there.

Readers union base and committed appends and overlay the events, which keeps
every change atomic on plain Parquet and lets the results ledger stay
partitioned by ``run_id`` (a run's rows are read by partition pruning).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import fs
from ledgerlint.operators.rules import RULE_COLUMNS, RULE_SCHEMA

RUN_COLUMNS = ["run_id", "triggered_by", "status", "started_at", "finished_at"]
RESULT_COLUMNS = [
    "result_id",
    "run_id",
    "rule_id",
    "table_name",
    "record_id",
    "column_name",
    "current_value",
    "suggested_fix",
    "severity",
    "fix_status",
    "fixed_by",
    "fixed_date",
]

RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("triggered_by", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("event_seq", T.IntegerType()),
        T.StructField("sources", T.StringType()),
    ]
)

FIX_EVENT_SCHEMA = "result_id bigint, run_id bigint, fix_status string, fixed_by string, fixed_date timestamp_ntz"


def utc_now() -> dt.datetime:
    """Wall-clock time in UTC without zone, the ledgers' timestamp form."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Ledger:
    """Rules, runs and results: a delivered base plus this library's appends."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_rules: DataFrame,
        base_runs: DataFrame,
        base_results: DataFrame,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_rules = base_rules.select(*RULE_COLUMNS)
        self.base_runs = base_runs.select(*RUN_COLUMNS)
        self.base_results = base_results.select(*RESULT_COLUMNS)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, root: str) -> "Ledger":
        """Base ledgers read from ``{folder}/{name}.parquet``; appends under ``root``."""
        folder = folder.rstrip("/")
        return cls(
            spark,
            root,
            spark.read.parquet(f"{folder}/validation_rules.parquet"),
            spark.read.parquet(f"{folder}/validation_runs.parquet"),
            spark.read.parquet(f"{folder}/validation_results.parquet"),
        )

    # ------------------------------------------------------------------ paths

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    def _committed(self, group: str) -> dict[str, str]:
        """Committed folder of every part of ``group`` (a run or a batch of rules).

        The index has one empty file per commit, named ``part@attempt``, so that
        one listing finds them all, however many there are.
        """
        found: dict[str, str] = {}
        for entry in fs.list_files(self.spark, f"{self.root}/index/{group}"):
            part, _, attempt = entry.partition("@")
            found.setdefault(part, f"{self.root}/{group}/{part}/{attempt}")
        return found

    def _commit(self, group: str, part: str, rows: DataFrame) -> bool:
        """Write ``rows`` as ``part`` of ``group``; False if an earlier attempt had been completed.

        A completed attempt that a stopped writer left out of the index is entered now.
        """
        if part in self._committed(group):
            return False
        parent = f"{self.root}/{group}/{part}"
        done = fs.committed_attempt(self.spark, parent)
        path = done or fs.new_attempt(parent)
        if not done:
            rows.write.mode("errorifexists").parquet(path)
        fs.claim(self.spark, f"{self.root}/index/{group}/{part}@{path.rsplit('/', 1)[1]}")
        return not done

    # ------------------------------------------------------------------ rules

    def rules(self) -> DataFrame:
        out = self.base_rules
        for p in self._committed("rules").values():
            out = out.unionByName(self.spark.read.schema(RULE_SCHEMA).parquet(p))
        return out

    def append_rules(self, rules: DataFrame, batch: str) -> str:
        """Write a batch of new rules in one commit; a batch already committed
        is not written again."""
        self._commit("rules", f"batch={batch}", rules.select(*RULE_COLUMNS))
        return self._committed("rules")[f"batch={batch}"]

    # ------------------------------------------------------------------ runs

    def _run_events(self) -> DataFrame | None:
        if not fs.exists(self.spark, self.runs_path):
            return None
        return self.spark.read.schema(RUN_EVENT_SCHEMA).parquet(self.runs_path)

    def runs(self) -> DataFrame:
        """Current state of every run: base runs overlaid by the latest event."""
        base = self.base_runs.select(
            *RUN_COLUMNS, F.lit(0).alias("event_seq"), F.lit(None).cast("string").alias("sources")
        )
        events = self._run_events()
        if events is None:
            return self.base_runs
        allv = base.unionByName(events)
        latest = allv.groupBy("run_id").agg(
            F.max_by(
                F.struct("triggered_by", "status", "started_at", "finished_at", "sources"),
                "event_seq",
            ).alias("s")
        )
        return latest.select("run_id", "s.triggered_by", "s.status", "s.started_at", "s.finished_at")

    def run_sources(self, run_id: int) -> dict:
        events = self._run_events()
        if events is None:
            return {}
        row = events.where(F.col("run_id") == run_id).where(F.col("sources").isNotNull()).first()
        return json.loads(row["sources"]) if row else {}

    def next_run_id(self) -> int:
        m = self.runs().agg(F.max("run_id")).first()[0]
        r = self.results_raw().agg(F.max("run_id")).first()[0]
        return max(m or 0, r or 0) + 1

    def claim_run_id(self) -> int:
        """A run id that no other run has, also when several start at once."""
        run_id = self.next_run_id()
        while not fs.claim(self.spark, f"{self.root}/claims/run_id={run_id}"):
            run_id += 1
        return run_id

    def record_run_event(
        self,
        run_id: int,
        status: str,
        triggered_by: str | None,
        started_at: dt.datetime,
        finished_at: dt.datetime | None,
        seq: int,
        sources: dict | None = None,
    ) -> None:
        row = (
            run_id,
            triggered_by,
            status,
            started_at,
            finished_at,
            seq,
            json.dumps(sources) if sources is not None else None,
        )
        self.spark.createDataFrame([row], RUN_EVENT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.runs_path)

    # ------------------------------------------------------------------ results

    def results_raw(self, run_id: int | None = None) -> DataFrame:
        """Base results plus committed appended runs, without fix events.

        Committed run folders are read by one scan; for one run only its own
        folder is opened."""
        base = self.base_results if run_id is None else self.base_results.where(F.col("run_id") == run_id)
        committed = self._committed("results")
        paths = list(committed.values()) if run_id is None else [p for p in [committed.get(f"run_id={run_id}")] if p]
        if not paths:
            return base
        return base.unionByName(self.spark.read.parquet(*paths).select(*RESULT_COLUMNS))

    def fix_events(self, exclude_run: int | None = None, run_id: int | None = None) -> DataFrame | None:
        """The latest fix mark of every result, of all runs or of one."""
        paths = [
            p
            for name, p in self._committed("fix_events").items()
            if name != f"run_id={exclude_run}" and (run_id is None or name == f"run_id={run_id}")
        ]
        if not paths:
            return None
        ev = self.spark.read.schema(FIX_EVENT_SCHEMA).parquet(*paths)
        return ev.groupBy("result_id").agg(
            F.max_by(F.struct("fix_status", "fixed_by", "fixed_date"), "fixed_date").alias("e")
        )

    def results(self, exclude_fixes_of_run: int | None = None, run_id: int | None = None) -> DataFrame:
        """Current results ledger, of all runs or of one: appended rows and applied fix marks included."""
        raw = self.results_raw(run_id)
        ev = self.fix_events(exclude_fixes_of_run, run_id)
        if ev is None:
            return raw
        j = raw.join(ev, "result_id", "left")
        return j.select(
            "result_id",
            "run_id",
            "rule_id",
            "table_name",
            "record_id",
            "column_name",
            "current_value",
            "suggested_fix",
            "severity",
            F.coalesce("e.fix_status", "fix_status").alias("fix_status"),
            F.when(F.col("e").isNotNull(), F.col("e.fixed_by")).otherwise(F.col("fixed_by")).alias(
                "fixed_by"
            ),
            F.when(F.col("e").isNotNull(), F.col("e.fixed_date"))
            .otherwise(F.col("fixed_date"))
            .alias("fixed_date"),
        )

    def max_result_id(self) -> int:
        return self.results_raw().agg(F.max("result_id")).first()[0] or 0

    def write_results(self, run_id: int, rows: DataFrame) -> None:
        """Write one run's results (``RESULT_COLUMNS``) in a single commit."""
        self._commit("results", f"run_id={run_id}", rows.select(*RESULT_COLUMNS))

    def write_fix_events(self, run_id: int, events: DataFrame) -> bool:
        """Commit the fix marks of one apply; False when already committed."""
        return self._commit("fix_events", f"run_id={run_id}", events)

    def fixes_committed(self, run_id: int) -> bool:
        return f"run_id={run_id}" in self._committed("fix_events")


def latest_completed_run_id(runs: DataFrame) -> int | None:
    """Greatest run_id with status exactly 'completed' (start times ignored)."""
    return runs.where(F.col("status") == "completed").agg(F.max("run_id")).first()[0]

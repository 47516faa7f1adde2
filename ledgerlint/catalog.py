"""Tables under validation: their keys, their dependencies, and where they are read from.

A ``Catalog`` hands out one lazy ``DataFrame`` per table name and run, so every
rule of a run sees the same source definition (the table is *loaded* once;
Spark may still scan it more than once, each time pruned to the columns a
check needs).  Tables come from a folder of Parquet datasets by default; a
per-table ``SourceSpec`` can point a table at a CSV, JSON or workbook file or
at a JDBC table instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """A checked table: its name, single-column primary key and parent tables."""

    name: str
    key: str
    parents: tuple[str, ...] = ()


# The business master tables checked by the rules: business units, customer
# accounts, products and price lines, with their keys and references.
MASTER_TABLES: dict[str, TableSpec] = {
    "business_units": TableSpec("business_units", "sbg_id"),
    "accounts": TableSpec("accounts", "customer_id", ("business_units",)),
    "products": TableSpec("products", "product_id", ("business_units",)),
    "prices": TableSpec("prices", "price_id", ("products",)),
}

LEDGER_TABLES = ("validation_rules", "validation_runs", "validation_results")


def write_order(specs: Mapping[str, TableSpec]) -> list[str]:
    """Parents before children (a topological order, ties by name)."""
    done: list[str] = []
    pending = dict(specs)
    while pending:
        ready = sorted(
            n for n, s in pending.items() if all(p in done or p not in specs for p in s.parents)
        )
        if not ready:
            raise ValueError(f"cyclic table references among {sorted(pending)}")
        # The first ready table goes next; this keeps siblings in name order.
        done.append(ready[0])
        del pending[ready[0]]
    return done


# Options of a database source that are never written down.
CREDENTIALS = ("user", "password")


@dataclass(frozen=True)
class SourceSpec:
    """Where one table is read from instead of the catalog folder.

    kind ``file`` reads ``file_path`` (csv, json, xlsx folder), kind
    ``database`` reads ``table_name`` over JDBC with ``options``, kind
    ``parquet`` reads a Parquet dataset.
    """

    kind: str
    file_path: str | None = None
    table_name: str | None = None
    sheet_name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def record(self) -> dict:
        """What a run stores to open the same source again; credentials are left out."""
        kept = {k: v for k, v in self.options.items() if k.lower() not in CREDENTIALS}
        fields = {"kind": self.kind, "file_path": self.file_path, "table_name": self.table_name, "sheet_name": self.sheet_name}
        return {k: v for k, v in fields.items() if v is not None} | ({"options": kept} if kept else {})


class Catalog:
    """Resolves table names to DataFrames: Parquet under ``base_path``, an
    explicit DataFrame, or a ``SourceSpec`` override."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str | None = None,
        overrides: Mapping[str, SourceSpec] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        specs: Mapping[str, TableSpec] | None = None,
    ):
        self.spark = spark
        self.base_path = base_path.rstrip("/") if base_path else None
        self.overrides = dict(overrides or {})
        self.frames = dict(frames or {})
        self.specs = dict(specs or MASTER_TABLES)
        self._loaded: dict[str, DataFrame] = {}
        self._heavy: dict[tuple[str, str], list] = {}
        self._rows: dict[str, int] = {}

    def with_frames(self, frames: Mapping[str, DataFrame]) -> "Catalog":
        """A catalog that serves the given DataFrames in place of some tables."""
        merged = {**self.frames, **frames}
        return Catalog(self.spark, self.base_path, self.overrides, merged, self.specs)

    def with_recorded_sources(self, recorded: Mapping[str, dict]) -> "Catalog":
        """A catalog that reads tables from where an earlier run read them.

        ``recorded`` holds a ``SourceSpec.record`` per table; other tables stay
        as they are here.  Credentials come from this catalog's own overrides.
        """
        overrides = dict(self.overrides)
        for name, fields in recorded.items():
            own = overrides[name].options if name in overrides else {}
            secrets = {k: v for k, v in own.items() if k.lower() in CREDENTIALS}
            overrides[name] = SourceSpec(**{**fields, "options": {**fields.get("options", {}), **secrets}})
        return Catalog(self.spark, self.base_path, overrides, self.frames, self.specs)

    def path(self, name: str) -> str:
        if self.base_path is None:
            raise KeyError(f"no data for table {name!r}")
        return f"{self.base_path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._loaded:
            return self._loaded[name]
        if name in self.frames:
            df = self.frames[name]
        elif name in self.overrides:
            from ledgerlint.sources.loader import load_source

            df = load_source(self.spark, self.overrides[name])
        else:
            df = self.spark.read.parquet(self.path(name))
        self._loaded[name] = df
        return df

    def source_table(self, name: str) -> DataFrame:
        """The table as its source holds it, with all columns."""
        return self.table(name)

    def heavy_share(self) -> float:
        """Share of a table's rows from which a join key counts as heavy.

        Session setting ``spark.ledgerlint.heavyKeyShare`` (default 0.02); on a
        cluster with thousands of shuffle partitions a lower share is already
        many times a partition's fair load."""
        return float(self.spark.conf.get("spark.ledgerlint.heavyKeyShare", "0.02"))

    def prefetch_heavy(self, name: str, columns) -> None:
        """Find the heavy keys of several columns of a table in one pass."""
        from ledgerlint.operators.joins import heavy_keys_of_columns

        todo = [c for c in dict.fromkeys(columns) if (name, c) not in self._heavy]
        if todo:
            found, self._rows[name] = heavy_keys_of_columns(self.table(name), todo, self.heavy_share())
            for c, keys in found.items():
                self._heavy[(name, c)] = keys

    def heavy(self, name: str, column: str) -> list:
        """Heavy values of a table's ``column`` (see ``heavy_share``), cached."""
        if (name, column) not in self._heavy:
            self.prefetch_heavy(name, [column])
        return self._heavy[(name, column)]

    def row_count(self, name: str) -> int:
        """Number of rows of a table, counted once."""
        if name not in self._rows:
            self._rows[name] = self.table(name).count()
        return self._rows[name]

    def spec(self, name: str) -> TableSpec:
        try:
            return self.specs[name]
        except KeyError:
            raise ValueError(
                f"No primary key registered for table '{name}'; add a TableSpec for it."
            ) from None

    def sources_used(self) -> dict[str, dict]:
        """Where the tables read so far came from (given DataFrames have no source)."""
        read = [n for n in self._loaded if n not in self.frames]
        return {n: (self.overrides.get(n) or SourceSpec("parquet", file_path=self.path(n))).record() for n in read}


class StagedCatalog(Catalog):
    """Serves each table of another catalog from a copy that was made once.

    Many checks then share one read of the source, and all see the same rows.
    A detection plan writes copies with only what its rules need; any other
    table is copied whole at its first use.
    """

    def __init__(self, source: Catalog, folder: str):
        super().__init__(source.spark, source.base_path, source.overrides, source.frames, source.specs)
        self.source = source
        self.folder = folder
        self._sources: dict[str, DataFrame] = {}

    def source_table(self, name: str) -> DataFrame:
        if name not in self._sources:
            self._sources[name] = self.source.table(name)
        return self._sources[name]

    def keep(self, name: str, copy: DataFrame) -> None:
        """Write ``copy`` and serve it as table ``name`` from now on."""
        path = f"{self.folder}/{name}"
        copy.write.parquet(path)
        self._loaded[name] = self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self.keep(name, self.source_table(name))
        return self._loaded[name]

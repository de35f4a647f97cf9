"""Tables published together under one folder, all old or all new for readers.

Parquet has no multi-table transactions and overwriting a folder is not
atomic, so a store keeps every published version side by side:

* ``<root>/data/<run>/<table>/``  Parquet files of one table written by one run;
* ``<root>/commits/<run>/``       a small JSON record naming, per table, the
                                  data folder and whether it replaces or
                                  appends to the table, plus a version number.

A run first writes all its data folders, then its commit record. Spark
writes the record through its output committer, so a record appears only
complete; a run stopped before that leaves folders no record names, which
readers never see. Readers take, per table, the newest replacing version and
the appends after it. Nothing is ever deleted, so readers of an older
version keep working while a new one is published.

A large table may be kept in numbered parts, each replaced by itself, so that a
change rewrites only the parts it touches. A part is recorded as a table named
``<table>/<part>``.

Version numbers assume one writer per store at a time (a scheduled job or
a load); concurrent writers need an outside lock.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = ("version BIGINT, run STRING, table_name STRING, mode STRING, path STRING, "
                 "rows BIGINT, committed_at TIMESTAMP")

REPLACE = "replace"
APPEND = "append"


def rows_observed(obs: Observation) -> int:
    """The ``rows`` that an observation counted.

    The planner drops branches it knows to be empty together with their
    observation, which then fails to report; that counts as no rows.
    """
    try:
        return int(obs.get["rows"])
    except Py4JJavaError:
        return 0


class TableStore:
    """A folder of tables with versioned, all-or-nothing publishing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._held: list | None = None
        # An empty first record folder, so the commit log always exists;
        # "ignore" leaves an existing one as it is.
        (spark.createDataFrame([], COMMIT_SCHEMA).coalesce(1)
         .write.mode("ignore").json(f"{self.root}/commits/genesis"))

    # ------------------------------------------------------------------ reading

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/*")

    @contextmanager
    def one_version(self) -> Iterator[None]:
        """Answer all reads inside from the state at its beginning, whatever is committed since."""
        self._held = self.log()
        try:
            yield
        finally:
            self._held = None

    def log(self) -> list:
        """Committed records, oldest first (one row per table per version)."""
        if self._held is not None:
            return self._held
        return sorted(self._commits().collect(), key=lambda r: (r.version, r.table_name))

    def latest_version(self) -> int:
        rows = self._commits().agg(F.max("version")).collect()
        return int(rows[0][0] or 0)

    def paths(self, name: str) -> list[str]:
        """Data folders that make up the current content of ``name``."""
        records = [r for r in self.log() if r.table_name == name]
        start = max((i for i, r in enumerate(records) if r.mode == REPLACE), default=None)
        if start is None:
            return []
        return [r.path for r in records[start:] if r.rows is None or r.rows > 0
                or r.mode == REPLACE]

    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """The current content of ``name``, or None when it was never published."""
        paths = self.paths(name)
        if not paths:
            return None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def part_paths(self, name: str) -> dict[int, str]:
        """The newest data folder of every part of ``name``."""
        prefix = f"{name}/"
        return {int(r.table_name.removeprefix(prefix)): r.path for r in self.log()
                if r.table_name.startswith(prefix)}

    def read_parts(self, name: str, schema: str, parts: Collection[int] | None = None
                   ) -> DataFrame:
        """All rows of a table kept in parts, or those of some parts; none if there are none."""
        paths = [path for part, path in self.part_paths(name).items()
                 if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ------------------------------------------------------------------ writing

    def publish(self, tables: Mapping[str, DataFrame], mode: str = REPLACE,
                modes: Mapping[str, str] | None = None) -> dict[str, int]:
        """Write ``tables`` in the given order, then commit them as one version.

        Returns the number of rows written per table, counted while writing.
        """
        run = self.new_run()
        written: list[tuple[str, str, str, int]] = []
        for name, df in tables.items():
            path, rows = self.write(run, name, df)
            written.append((name, (modes or {}).get(name, mode), path, rows))
        self.commit(run, written)
        return {name: rows for name, _, _, rows in written}

    @staticmethod
    def new_run() -> str:
        """A name for a run that no other run has."""
        return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def write(self, run: str, name: str, df: DataFrame) -> tuple[str, int]:
        """Write a data folder of a run, invisible until the run commits; its path and rows."""
        path = f"{self.root}/data/{run}/{name}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return path, rows_observed(obs)

    def write_parts(self, run: str, name: str, df: DataFrame, part: str
                    ) -> list[tuple[str, str, str, None]]:
        """Write one folder per value of the column ``part``; the records to commit for them."""
        path = f"{self.root}/data/{run}/{name}"
        df.hint("rebalance", part).write.partitionBy(part).parquet(path)
        # One number per part.
        written = self.spark.read.parquet(path).select(part).distinct().collect()
        return [(f"{name}/{r[0]}", REPLACE, f"{path}/{part}={r[0]}", None) for r in written]

    def commit(self, run: str, written: list[tuple[str, str, str, int | None]]) -> int:
        """Make already written data folders visible as the next version."""
        version = self.latest_version() + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(version, run, name, mode, path, count, now)
                for name, mode, path, count in written]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.json(f"{self.root}/commits/{run}"))
        return version

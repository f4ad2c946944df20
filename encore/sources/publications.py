"""Which folders hold the current rows of a group of tables.

Jobs that change several tables write all new rows to new folders first.  One small
file then names every table's folders, and with it all tables change at once: a reader
sees the rows of one publication or of the next, never a mixture, and a job that stops
before this last write has changed nothing.  The file needs no catalog, so a later
process finds the tables by their location alone.

One job at a time may publish to a location.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import SPECS

_SCHEMA = "version bigint, run string, buckets int, folders map<string, array<string>>"


@dataclass(frozen=True)
class Publication:
    version: int = 0
    run: str | None = None
    buckets: int | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


class Publications:
    """The publications of one location, and the steps of runs not yet published."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self._seen: Publication | None = None
        self.made: list[str] = []  # all folders that this object named, and nobody else can have

    def _rows(self, kind: str) -> DataFrame:
        try:
            return self.spark.read.schema(_SCHEMA).parquet(f"{self.location}/{kind}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _SCHEMA)

    def _add(self, kind: str, row: Publication) -> None:
        rows = self.spark.createDataFrame([(row.version, row.run, row.buckets, row.folders)], _SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.location}/{kind}")

    def current(self, look_again: bool = False) -> Publication:
        """The newest publication; what another process published since the first call
        is only seen with ``look_again``."""
        if self._seen is None or look_again:
            rows = self._rows("_published").orderBy(F.col("version").desc()).take(1)
            self._seen = Publication(*rows[0]) if rows else Publication()
        return self._seen

    def publish(self, folders: dict[str, list[str]], run: str | None = None, buckets: int | None = None) -> None:
        """Make ``folders`` the rows of these tables; other tables keep theirs."""
        now = self.current()
        inside = {t: [f.removeprefix(f"{self.location}/") for f in found] for t, found in folders.items()}
        new = Publication(now.version + 1, run or uuid.uuid4().hex, buckets or now.buckets, {**now.folders, **inside})
        self._add("_published", new)
        self._seen = new

    def note_step(self, run: str, step: str, folders: list[str]) -> None:
        """Record a finished step of a run, for a restart."""
        self._add("_steps", Publication(0, run, None, {step: [f.removeprefix(f"{self.location}/") for f in folders]}))

    def steps(self, run: str) -> dict[str, list[str]]:
        found = self._rows("_steps").where(F.col("run") == run).collect()
        return {step: self.paths(folders) for r in found for step, folders in r.folders.items()}

    def paths(self, folders: list[str]) -> list[str]:
        return [f"{self.location}/{f}" for f in folders]

    def new_folder(self, table: str) -> str:
        self.made.append(f"{self.location}/{table}/v-{uuid.uuid4().hex}")
        return self.made[-1]

    def write(self, table: str, rows: DataFrame) -> str:
        """A new folder with ``rows``, sorted by the table's sort key within its files."""
        folder, key = self.new_folder(table), SPECS[table].sort_key if table in SPECS else None
        (rows.sortWithinPartitions(key) if key else rows).write.parquet(folder)
        return folder

    def write_split(self, table: str, rows: DataFrame, accepted: Column) -> tuple[str, str]:
        """Write ``rows`` once, into a folder of accepted and one of rejected rows."""
        folder = self.new_folder(table)
        rows.withColumn("_status", F.when(accepted, "valid").otherwise("rejected")).write.partitionBy("_status").parquet(folder)
        both = f"{folder}/_status=valid", f"{folder}/_status=rejected"
        for part in both:
            try:
                self.spark.read.schema(rows.schema).parquet(part)
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                # A folder without rows must still be readable.
                self.spark.createDataFrame([], rows.schema).coalesce(1).write.parquet(part)
        return both

    def read(self, table: str) -> DataFrame:
        """The published rows of a table.  A table that was never published fails."""
        folders = self.current().folders.get(table)
        if not folders:
            raise LookupError(f"no table {table} is stored under {self.location}")
        reader = self.spark.read.schema(SPECS[table].ddl()) if table in SPECS else self.spark.read
        return reader.parquet(*self.paths(folders))

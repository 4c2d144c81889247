"""Tables that are kept as a full copy plus the rows that changed since.

A run writes only the rows it changed, each with its key, the day and whether it was inserted, updated or deleted.
Readers see whole tables as they stand after any day. A folder holds

* ``commits``: one small file for each commit, naming a full copy and the changed rows on top of it;
* ``full-...``: complete tables as they stood after some day;
* ``changes-...``: changed rows of each table, sorted by day.

A commit is written last, as a single file, so a run that dies leaves folders that nobody reads, and readers see all
tables of a run or none. Old folders stay, so a reader keeps the version it started with. One run writes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from clinicspark.sources.tables import KEYS, SCHEMAS, ClinicTables, load_table, table_path

_COMMIT = "number int, base string, base_day date, last_day date, changes array<string>"


@dataclass(frozen=True)
class Commit:
    """One version: the full tables ``base``, which include changes up to ``base_day``, and the ``changes`` since."""

    number: int
    base: str
    base_day: date | None
    last_day: date | None
    changes: tuple[str, ...]


class VersionedTables:
    """The tables of one folder, with every version that was committed to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, root: str, path: str) -> "VersionedTables":
        """Start a new folder from the tables stored at ``root``, which is read there until changes are folded."""
        held = cls(spark, path)
        held._seal(Commit(0, root, None, None, ()))
        return held

    def commits(self) -> list[Commit]:
        """All versions, oldest first."""
        rows = self.spark.read.schema(_COMMIT).json(f"{self.path}/commits").collect()
        return sorted((Commit(*row[:4], tuple(row.changes)) for row in rows), key=lambda c: c.number)

    def append(self, changes: dict[str, DataFrame]) -> Commit:
        """Write and commit changed rows (``changed_on``, ``change`` and the table's columns) of days after the last one.

        Days that were committed before are left out, so running a day again changes nothing.
        """
        last = self.commits()[-1]
        folder = f"changes-{uuid.uuid4().hex}"
        written, days = [], []
        for name, rows in changes.items():
            new = rows.where(F.col("changed_on") > F.lit(last.last_day)) if last.last_day else rows
            written.append(table_path(folder, name))
            # each file in order of days, so that readers of some days pass over the other rows
            new.sortWithinPartitions("changed_on").write.option("compression", "zstd").parquet(f"{self.path}/{written[-1]}")
            days.append(self._changed(name, written).agg(F.max("changed_on")).first()[0])
        if not any(days):
            return last
        return self._seal(Commit(last.number + 1, last.base, last.base_day, max(d for d in days if d),
                                 (*last.changes, *written)))

    def read(self, day: date | None = None) -> ClinicTables:
        """Every table as it stands after ``day``, or after all changes."""
        commit = [c for c in self.commits() if day is None or c.base_day is None or c.base_day <= day][-1]
        return ClinicTables(self.spark, commit.base, {
            name: self._after(name, commit, day) for name in KEYS})

    def fold(self, day: date) -> Commit:
        """Write full tables as they stand after ``day``, and let later readers start from them."""
        last = self.commits()[-1]
        return self._seal(Commit(last.number + 1, self._write_full(self.read(day)), day, last.last_day, last.changes))

    def changes(self) -> DataFrame:
        """``date``, ``table_name``, how many rows each day inserted, updated and deleted, and the rows then held."""
        first, last = self.commits()[0], self.commits()[-1]
        found = None
        for name in sorted(KEYS):
            count = {c: F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("inserted", "updated", "deleted")}
            days = self._changed(name, last.changes).groupBy("changed_on").agg(*count.values())
            stored = load_table(self.spark, first.base, name).count()
            rows = days.select(F.col("changed_on").alias("date"), F.lit(name).alias("table_name"), *count, F.lit(stored).alias("stored"))
            found = rows if found is None else found.unionByName(rows)
        grown = F.sum(F.col("inserted") - F.col("deleted")).over(Window.partitionBy("table_name").orderBy("date"))
        return found.select("date", "table_name", "inserted", "updated", "deleted", (F.col("stored") + grown).alias("rows_after"))

    def _write_full(self, db: ClinicTables) -> str:
        folder = f"{self.path}/full-{uuid.uuid4().hex}"
        for name in KEYS:
            db.table(name).write.option("compression", "zstd").parquet(table_path(folder, name))
        return folder

    def _seal(self, commit: Commit) -> Commit:
        row = (commit.number, commit.base, commit.base_day, commit.last_day, list(commit.changes))
        self.spark.createDataFrame([row], _COMMIT).coalesce(1).write.mode("append").json(f"{self.path}/commits")
        return commit

    @staticmethod
    def _own(name: str, written: Iterable[str]) -> list[str]:
        return [w for w in written if w == table_path(w.split("/")[0], name)]

    def _changed(self, name: str, written: Iterable[str]) -> DataFrame:
        """Changed rows of one table, from those of the ``written`` folders that are its own."""
        schema = StructType([StructField("change", StringType()), *SCHEMAS[name].fields, StructField("changed_on", DateType())])
        own = [self.spark.read.schema(schema).parquet(f"{self.path}/{w}") for w in self._own(name, written)]
        return reduce(DataFrame.unionByName, own, self.spark.createDataFrame([], schema))

    def _after(self, name: str, commit: Commit, day: date | None) -> DataFrame:
        """One table after ``day``: the full copy without the rows that changed, and their last state."""
        key, columns = KEYS[name], SCHEMAS[name].fieldNames()
        base = load_table(self.spark, commit.base, name)
        if not self._own(name, commit.changes):
            return base
        changed = self._changed(name, commit.changes)
        if commit.base_day:
            changed = changed.where(F.col("changed_on") > F.lit(commit.base_day))
        if day:
            changed = changed.where(F.col("changed_on") <= F.lit(day))
        last = changed.groupBy(key).agg(F.max_by(F.struct("change", *[c for c in columns if c != key]), "changed_on").alias("v"))
        return base.join(last.select(key), key, "left_anti").unionByName(
            last.where("v.change <> 'deleted'").select(key, *[F.col(f"v.{c}").alias(c) for c in columns if c != key]))

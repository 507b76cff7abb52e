"""One stored ride table that every run continues, and that reports and ad hoc queries read.

Landings are loaded by landing date.  A load writes the winning row of each key and date into a folder of its
own; a snapshot holds the resolved table, and dates loaded since are merged into it on read.  When these become
many, a load writes a new snapshot.  What a reader sees is named by the latest version, a single row written last,
so nobody sees a half-finished load, and a failed one leaves the table as it was.

A date can be loaded again and in any order: its last load counts.  Folders that no version names any more are
left for the operator of the table to delete once no reader uses them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, functions as F, types as T

from ..functions.money import MONEY_DECIMAL
from ..schemas import ENRICHED_FIELDS, INTEGER_FIELDS, RIDE_SCHEMA, ROUTE_KEY
from ..session import read_if_written
from .upsert import conform, rejected_rows, storable_rows, win_order, with_tie_break

RIDE_KEY = ["generated_id"]
_TEXT, _DATE = T.StringType(), T.DateType()
_VERSIONS = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("snapshot", _TEXT), T.StructField("newer", T.ArrayType(_DATE)),
    T.StructField("loads", T.MapType(_DATE, _TEXT)), T.StructField("marks", T.MapType(_DATE, _TEXT)), T.StructField("source", _TEXT)])
_ROWS_PER_RANGE = 250_000
_COLUMNS = [c.lower() for c in ENRICHED_FIELDS]
_TIMES = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
_ENRICHED = [T.StructField(f.name, T.TimestampType() if f.name in _TIMES else f.dataType) for f in RIDE_SCHEMA.fields] + [
    T.StructField("PULocationName", _TEXT), T.StructField("DOLocationName", _TEXT), T.StructField("trip_duration", T.DoubleType()), T.StructField("batch_id", T.LongType())]
_PLACE = [T.StructField("load", _TEXT), T.StructField("landing_date", _DATE)]
_TABLE = [T.StructField(f.name.lower(), T.IntegerType() if f.name in INTEGER_FIELDS else f.dataType) for f in _ENRICHED]
_FOLDERS = {"rides": T.StructType(_TABLE + _PLACE), "rejects": T.StructType([*_ENRICHED, T.StructField("reason", _TEXT), *_PLACE])}


def _in_ranges(rows: DataFrame, *by: str) -> DataFrame:
    """The rows dealt into ranges that a task can sort in memory, however well they compress."""
    return rows.repartitionByRange(rows.count() // _ROWS_PER_RANGE + 1, *by)


@dataclass(frozen=True)
class RideStore:
    """The stored table under ``root`` with one row per ``key``.

    ``most_newer`` is how many dates are merged on read before a load writes a new snapshot.
    """
    spark: SparkSession
    root: str
    key: tuple[str, ...] = tuple(ROUTE_KEY)
    most_newer: int = 14

    def version(self) -> Row | None:
        """The latest version: its snapshot, the dates loaded since, and each date's load and mark."""
        versions = read_if_written(self.spark, f"{self.root}/versions", _VERSIONS)
        return versions.orderBy(F.desc("version")).first() if versions is not None else None

    def _of_dates(self, folder: str, loads: dict[dt.date, str]) -> DataFrame:
        """Rows of each date's load; other loads and dates are not read."""
        days: dict[str, list[dt.date]] = {}
        for day, load in loads.items():
            days.setdefault(load, []).append(day)
        held = reduce(Column.__or__, [(F.col("load") == load) & F.col("landing_date").isin(part) for load, part in days.items()], F.lit(False))
        return self.spark.read.schema(_FOLDERS[folder]).parquet(f"{self.root}/{folder}").filter(held).drop("load")

    def _best_of_dates(self, rows: DataFrame) -> DataFrame:
        """The winning row of each key and landing date, in files that hold few dates, so that readers of some dates skip most.

        Rows are dealt into ranges first: a range holds all rows of a key and date, so they are moved and sorted only once.
        """
        place = F.row_number().over(Window.partitionBy("landing_date", *self.key).orderBy(*win_order()))
        return with_tie_break(_in_ranges(rows, "landing_date", *self.key)).withColumn("_place", place).filter("_place = 1").drop("_place", "tie_break")

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The row of each key's latest date; there is one a date, and batches count landing hours."""
        place = F.row_number().over(Window.partitionBy(*self.key).orderBy(F.desc("batch_id")))
        return rows.withColumn("_place", place).filter("_place = 1").drop("_place")

    def _held(self, snapshot: str | None, newer: dict[dt.date, str]) -> DataFrame:
        """Rows of the snapshot and of the dates loaded since."""
        loaded = self._of_dates("rides", newer).drop("landing_date")
        return self._snapshot(snapshot).unionByName(loaded) if snapshot else loaded

    def _snapshot(self, name: str) -> DataFrame:
        return self.spark.read.schema(T.StructType(_TABLE)).parquet(f"{self.root}/snapshots/{name}")

    def load(self, enriched: DataFrame, marks: dict[dt.date, str], source: str | None = None) -> None:
        """Load whole landing dates from enriched rides with ``batch_id`` and ``landed_at``.

        ``marks`` names the dates, each with a text that tells what was loaded; ``source`` does so for the whole input.
        """
        before = self.version() or Row(**dict.fromkeys(_VERSIONS.names))
        loads, newer, snapshot = dict(before.loads or {}), set(before.newer or []), before.snapshot
        if marks:
            load, rows = uuid.uuid4().hex[:12], enriched.withColumn("landing_date", F.to_date("landed_at")).filter(F.col("landing_date").isin(list(marks)))
            stored = storable_rows(rows) if self.key == tuple(ROUTE_KEY) else rows
            keyed = conform(stored, ("batch_id", "landing_date"))
            if self.key != tuple(ROUTE_KEY):
                keyed = keyed.dropna(subset=list(self.key))
            self._best_of_dates(keyed).write.parquet(f"{self.root}/rides/load={load}")
            if self.key == tuple(ROUTE_KEY):
                rejects = rejected_rows(rows).drop("landed_at").repartitionByRange("landing_date", "generated_id")
                rejects.sortWithinPartitions("landing_date").write.parquet(f"{self.root}/rejects/load={load}")
            # A date whose rows are in the snapshot already may have lost some: the table is then built from the loads.
            if snapshot and set(marks) & (set(loads) - newer):
                snapshot, newer = None, set(loads)
            loads |= dict.fromkeys(marks, load)
            newer |= set(marks)
            if snapshot is None or len(newer) > self.most_newer:
                held, snapshot = self._held(snapshot, {day: loads[day] for day in newer}), load
                self._latest(_in_ranges(held, *self.key)).write.parquet(f"{self.root}/snapshots/{snapshot}")
                newer = set()
        number = (before.version or 0) + 1
        entry = (number, snapshot, sorted(newer), loads, (before.marks or {}) | marks, source)
        # Of two loads at once the second finds the version taken and fails, and can be repeated.
        self.spark.createDataFrame([entry], _VERSIONS).coalesce(1).write.mode("error").parquet(f"{self.root}/versions/number={number}")

    def table(self) -> DataFrame:
        """The current table."""
        now = self.version()
        newer = {day: now.loads[day] for day in now.newer}
        return (self._latest(self._held(now.snapshot, newer)) if newer else self._snapshot(now.snapshot)).select(*_COLUMNS)

    def rejects(self) -> DataFrame:
        """Loaded rides with a null key field, and why they are not in the table."""
        return self._of_dates("rejects", self.version().loads)

    def register(self, view: str = "ride_table") -> None:
        """Offer the current table to SQL."""
        self.table().createOrReplaceTempView(view)

    def daily_figures(self) -> DataFrame:
        """What each landing date added to the table and replaced in it, and the table's size and amount after it.

        Later landings win, so the row of a date stands until the key's next date.
        """
        loads = self.version().loads
        by_key, amount = Window.partitionBy(*self.key).orderBy("landing_date"), F.col("total_amount").cast(MONEY_DECIMAL)
        rows = self._of_dates("rides", loads).select(*self.key, "landing_date", amount.alias("amount"))
        rows = rows.withColumns({"place": F.row_number().over(by_key), "replaced_amount": F.lag("amount").over(by_key)})
        changes = rows.groupBy("landing_date").agg(
            F.count_if(F.col("place") == 1).alias("inserted"), F.count_if(F.col("place") > 1).alias("replaced"),
            (F.coalesce(F.sum("amount"), F.lit(0)) - F.coalesce(F.sum("replaced_amount"), F.lit(0))).alias("change"))
        days = self.spark.createDataFrame([(day,) for day in sorted(loads)], T.StructType([T.StructField("landing_date", _DATE)]))
        # One row per calendar date, so the running sums are small.
        so_far = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return days.join(changes, "landing_date", "left").na.fill(0, ["inserted", "replaced"]).select(
            "landing_date", "inserted", "replaced", F.sum("inserted").over(so_far).alias("table_rows"),
            F.coalesce(F.bround(F.sum("change").over(so_far), 2), F.lit(0)).cast("double").alias("table_amount"))

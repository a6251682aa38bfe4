"""A table with one row per key that micro-batches merge into.

Rows are kept in parts, by event day and a hash of the key. A batch rewrites only the parts
it touches, as new files under ``data/version=<batch>``, and then lists which version of each
part is current in ``parts/batch_id=<batch>``. A batch that Spark replays after a failure
starts from the list of the batch before it, so it counts nothing twice. No state is kept
between batches.

A day starts as one part. When its parts outgrow ``part_rows`` rows on average, the day is written
anew with two, four, ... times as many, so that merges of a busy day spread over as many tasks as
its size asks for. Versions that neither the current list nor the one before it names are removed
if this run wrote them, which keeps the disk used in proportion to the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.streaming.sinks import BATCH_COL, batch_path, path_exists, remove_path, write_batch

PART_ROWS = 1_000_000


class Part(NamedTuple):
    """A part of the table: its day is cut into ``cuts`` parts by the hash of the key."""

    name: str
    day: str
    cuts: int
    version: int
    n_rows: int


@dataclass
class KeyedTable:
    """``keys``, and the columns that merge by sum (``sums``), smallest (``lows``) or largest value
    (``highs``), map names to types; ``day`` gives the event day of a row.

    Rows with equal ``placed_by``, by default all keys, share a part. ``keep`` drops rows that the
    table no longer needs after a merge; it sees whole groups of ``placed_by``."""

    path: str
    keys: dict[str, str]
    day: Column
    sums: dict[str, str] = field(default_factory=dict)
    lows: dict[str, str] = field(default_factory=dict)
    highs: dict[str, str] = field(default_factory=dict)
    placed_by: tuple[str, ...] = ()
    keep: Callable[[DataFrame], DataFrame] | None = None
    part_rows: int = PART_ROWS
    _written: set[str] = field(default_factory=set)

    @property
    def schema(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in {**self.keys, **self.lows, **self.highs, **self.sums}.items())

    @property
    def _lists(self) -> str:
        return f"{self.path}/parts"

    def _last_list(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest batch that listed the parts, or the newest one before a batch."""
        if not path_exists(spark, self._lists):
            return None
        lists = spark.read.parquet(self._lists)
        return lists.where("true" if before is None else F.col(BATCH_COL) < before).agg(F.max(BATCH_COL)).first()[0]

    def _parts(self, spark: SparkSession, batch_id: int | None) -> dict[str, Part]:
        """The parts that a batch listed."""
        if batch_id is None:
            return {}
        return {r.name: Part(*r) for r in spark.read.parquet(batch_path(self._lists, batch_id)).select(*Part._fields).collect()}

    def _folder(self, part: Part) -> str:
        return f"{self.path}/data/version={part.version}/part={part.name}"

    def _read(self, spark: SparkSession, parts: list[Part]) -> DataFrame:
        paths = [self._folder(part) for part in parts]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _placed(self, rows: DataFrame, cuts: dict[str, int]) -> DataFrame:
        """Adds ``part`` and its number, ``part_no``, from the number of parts of each day."""
        firsts = accumulate(cuts.values(), initial=0)
        days = [(day, n, first) for (day, n), first in zip(cuts.items(), firsts)]
        days = rows.sparkSession.createDataFrame(days, "day string, cuts long, first long")
        day = F.coalesce(self.day.cast("string"), F.lit("none"))
        number = F.pmod(F.xxhash64(*(self.placed_by or self.keys)), F.col("cuts"))
        # One row per day of the table.
        rows = rows.withColumn("day", day).join(F.broadcast(days), "day")
        rows = rows.withColumn("part", F.concat_ws("_", "day", "cuts", number))
        return rows.withColumn("part_no", (F.col("first") + number).cast("int")).drop("day", "cuts", "first")

    def _merged(self, rows: DataFrame, cuts: dict[str, int]) -> DataFrame:
        """One row per key, with its ``part``. A task merges one part."""
        values = [F.min(n).alias(n) for n in self.lows] + [F.max(n).alias(n) for n in self.highs]
        values += [F.sum(n).alias(n) for n in self.sums]
        rows = self._placed(rows, cuts).drop("part").repartitionById(max(1, sum(cuts.values())), "part_no")
        merged = rows.groupBy("part_no", *self.keys).agg(*values).drop("part_no")
        return self._placed(self.keep(merged) if self.keep else merged, cuts).drop("part_no")

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Adds rows shaped like the table's, several per key if need be.

        They are shuffled once, with the rows of the parts they touch."""
        spark = changes.sparkSession
        changes = changes.select(*self.keys, *self.lows, *self.highs, *self.sums).persist()
        previous = self._last_list(spark, batch_id)
        parts = self._parts(spark, previous)
        day = F.coalesce(self.day.cast("string"), F.lit("none"))
        cuts = {}
        for name, n_new in changes.groupBy(day).count().collect():
            old = [p for p in parts.values() if p.day == name]
            share = (sum(p.n_rows for p in old) + n_new) / self.part_rows
            cuts[name] = max([1 << max(0, math.ceil(math.log2(share))), *(p.cuts for p in old)])
        placed = self._placed(changes, cuts)
        # Names of parts are as few as the table is large by ``part_rows``.
        touched = {r.part for r in placed.select("part").distinct().collect()}
        old = [p for p in parts.values() if p.name in touched or p.cuts < cuts.get(p.day, 0)]
        merged = self._merged(changes.unionByName(self._read(spark, old)), cuts)
        if self.keep:
            merged = merged.repartition("part")
        data = f"{self.path}/data/version={batch_id}"
        merged.write.mode("overwrite").partitionBy("part").parquet(data)
        changes.unpersist()
        current = {p.name: p for p in parts.values() if p not in old}
        if touched:
            sizes = spark.read.schema(f"{self.schema}, part string").parquet(data).groupBy("part").count().collect()
            for name, n_rows in sizes:
                of_day = name.rsplit("_", 2)[0]
                current[name] = Part(name, of_day, cuts[of_day], batch_id, n_rows)
        listed = spark.createDataFrame(sorted(current.values()), "name string, day string, cuts long, version long, n_rows long")
        write_batch(listed.coalesce(1), self._lists, batch_id)
        new = {self._folder(p) for p in current.values() if p.version == batch_id} | {batch_path(self._lists, batch_id)}
        # Should Spark replay this batch, it starts from the parts listed before.
        needed = new | {self._folder(p) for p in parts.values()} | {batch_path(self._lists, previous)}
        for folder in self._written - needed:
            remove_path(spark, folder)
        self._written = self._written & needed | new

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, list(self._parts(spark, self._last_list(spark)).values()))

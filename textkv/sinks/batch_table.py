"""A stored table that batches are merged into, each row once.

A merge writes the rows that the table doesn't hold yet into a part of its own
and then adds the part to a log.  Readers see only logged parts, so:

* what decides is the row (a sale, a file), not the day it came with: a late
  delivery for a day merged long ago is merged like any other;
* several data sets written by one merge, such as counts and the files counted,
  become visible together;
* a merge that stopped before logging leaves nothing that a reader sees, and the
  next one merges the same rows again.

Compaction writes all rows as one new part that stands for the parts before it.
Merges into one table must not run at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.sources.tables import read_or_empty

LOG_SCHEMA = "number bigint, part string, replaces_earlier boolean"
PART_COL = "merge_part"


class BatchTable:
    """``schemas`` names the table's data sets and their columns."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self._own_parts: list[str] = []

    def _log(self) -> list:
        """One row per merge since the table was last compacted, in order."""
        log = sorted(read_or_empty(self.spark, LOG_SCHEMA, f"{self.root}/log").collect())
        starts = [i for i, r in enumerate(log) if r.replaces_earlier]
        return log[starts[-1]:] if starts else log

    def commit_each(self, frames: dict[str, DataFrame], batch: str, batches: list) -> None:
        """Add the rows of each of ``batches`` (values of column ``batch``) as a part of its own, in order."""
        log, token = self._log(), uuid.uuid4().hex
        for name, frame in frames.items():
            part = F.concat(F.lit(f"{token}-"), F.col(batch).cast("string"))
            columns = [c.split()[0] for c in self.schemas[name].split(", ")]
            (frame.withColumn(PART_COL, part).select(*columns, PART_COL).repartition(PART_COL)
             .write.mode("append").partitionBy(PART_COL).parquet(f"{self.root}/{name}"))
        parts = [f"{token}-{b}" for b in batches]
        self._own_parts += parts
        if parts:
            self._enter(log, parts, False)

    def _enter(self, log: list, parts: list[str], replaces_earlier: bool) -> None:
        """Add ``parts`` to the log; one file makes all of them visible at once."""
        number = log[-1].number + 1 if log else 0
        entries = [(number + i, part, replaces_earlier) for i, part in enumerate(parts)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def commit(self, frames: dict[str, DataFrame], replaces_earlier: bool = False) -> None:
        """Add the rows of ``frames`` (by data set) to the table in one step."""
        log, part = self._log(), uuid.uuid4().hex
        for name, frame in frames.items():
            frame.write.parquet(self._folder(name, part))
        self._own_parts.append(part)
        self._enter(log, [part], replaces_earlier)

    def _folder(self, name: str, part: str) -> str:
        return f"{self.root}/{name}/{PART_COL}={part}"

    def rows(self, name: str) -> DataFrame:
        """Every row of a data set; parts that aren't logged are not read."""
        parts = [r.part for r in self._log()]
        stored = read_or_empty(self.spark, f"{self.schemas[name]}, {PART_COL} string",
                               f"{self.root}/{name}")
        return stored.where(F.col(PART_COL).isin(parts)).drop(PART_COL)

    def unseen(self, df: DataFrame, name: str, key: list[str]) -> DataFrame:
        """The rows of ``df`` whose ``key`` no row of the data set has."""
        return df.join(self.rows(name).select(key), key, "left_anti")

    def compact(self, combine: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Replace all parts by one, each data set passed through its ``combine`` function.

        The parts that this object wrote are removed then.  Those of earlier runs
        are no longer read, but left for the table's owner to remove.
        """
        import pyarrow.fs as pafs

        replaced = list(self._own_parts)
        self.commit({name: combine.get(name, lambda rows: rows)(self.rows(name))
                     for name in self.schemas}, replaces_earlier=True)
        self._own_parts = self._own_parts[len(replaced):]
        for folder in [self._folder(name, part) for name in self.schemas for part in replaced]:
            fs, path = (pafs.FileSystem.from_uri(folder) if "://" in folder
                        else (pafs.LocalFileSystem(), folder))
            # A part may hold no rows of some data set.
            if fs.get_file_info(path).type != pafs.FileType.NotFound:
                fs.delete_dir(path)


def in_batches(values: list, per_run: int | None) -> list[list]:
    """``values`` in runs of ``per_run`` (all in one if None)."""
    step = per_run or max(1, len(values))
    return [values[i:i + step] for i in range(0, len(values), step)]

"""A one-file-per-key export kept current by publishing snapshots.

An export writes new files for the keys that changed and never touches those of
earlier exports.  One entry in a log then makes its list of files visible, so
readers see the old snapshot or the new one.  An export that stopped before that
entry leaves files that no snapshot lists, and can be run again.

Only changed keys are listed by each export.  The files of a snapshot follow from
the lists up to it: for every key the latest file.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.sinks.batch_table import BatchTable
from textkv.sinks.named_files import write_named_files

LISTED = "written date, key string, filename string, n_lines bigint"


class SnapshotExport:
    """The export below ``root``.  Snapshots are named by dates and published in order.

    Exports to one root must not run at the same time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = BatchTable(spark, f"{self.root}/_snapshots", {"files": LISTED})
        self._published: list[date] | None = None

    def snapshots(self) -> list[date]:
        """The published snapshots in order, as of when this object first read them or published one."""
        if self._published is None:
            self._published = sorted(r.written for r in self.written_files().select("written").distinct().collect())
        return list(self._published)

    def publish(self, rows: DataFrame, snapshot: date, key: str, value: str) -> bool:
        """Write a file for each ``key`` of ``rows`` and publish them as part of ``snapshot``.

        ``rows`` holds all lines of the keys that changed.  Returns False, having
        done nothing, if the snapshot is there already; one older than the latest
        is refused, since it would alter those after it.
        """
        published = self.snapshots()
        if snapshot in published:
            return False
        if published and snapshot < published[-1]:
            raise ValueError(f"snapshot {snapshot} is older than the latest, {published[-1]}")
        # A folder of its own, also for each run of an export that stopped before.
        files = write_named_files(rows, self.root, key=key, value=value, naming="{key}", extension="txt", mode="append",
                                  prefix=f"{snapshot}-{uuid.uuid4().hex[:12]}/key-", shorten=True)
        self.table.commit({"files": files.select(
            F.lit(snapshot).alias("written"), "key", "filename", "n_lines")})
        self._published = [*published, snapshot]
        return True

    def written_files(self) -> DataFrame:
        """Every published file once: ``written, key, filename, n_lines``."""
        return self.table.rows("files")

    def files(self, snapshots: list[date] | None = None) -> DataFrame:
        """The files of the given snapshots (default: all): ``snapshot`` and :meth:`written_files`' columns."""
        wanted = self.snapshots() if snapshots is None else snapshots
        following = F.lead("written").over(Window.partitionBy("key").orderBy("written"))
        listed = self.written_files().withColumn("_until", following)
        shown = F.filter(F.array(*[F.lit(s) for s in wanted]).cast("array<date>"), lambda s: (
            s >= F.col("written")) & (F.col("_until").isNull() | (s < F.col("_until"))))
        return listed.select(F.explode(shown).alias("snapshot"), "written", "key", "filename", "n_lines")

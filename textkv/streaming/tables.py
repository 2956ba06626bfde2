"""Tables that streaming queries keep current, written once per micro-batch.

Each micro-batch writes its rows into its own ``epoch=<id>`` partition with
dynamic partition overwrite.  A batch that Spark replays after a restart
(same id, same input offsets) rewrites the same partition, so replays never
double anything; the query's checkpoint makes sure no batch is skipped.

Between two stretches of streaming a table can be compacted: what it holds is written
as one base part, and then an entry in a log makes readers take that part and the
batches after it.  A compaction that stops before its entry leaves the table as it was.
Parts that are no longer read stay for the table's owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.sources.tables import read_or_empty

LOG_SCHEMA = "upto bigint, part string"


class EpochTable:
    """Rows written per micro-batch, read back as the latest row per key or as all rows."""

    def __init__(self, path: str, key: list[str] | None = None):
        self.path = path.rstrip("/")
        self.key = key or []

    def write_batch(self, df: DataFrame, epoch_id: int) -> None:
        (df.withColumn("epoch", F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.path))

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every row that counts: the base part's, if there is one, and those of later batches."""
        stored = read_or_empty(spark, f"{schema}, epoch bigint", self.path)
        # One entry for each compaction.
        base = read_or_empty(spark, LOG_SCHEMA, f"{self.path}-log").orderBy(F.desc("upto"), F.desc("part")).first()
        if base is None:
            return stored
        part = spark.read.schema(f"{schema}, epoch bigint").parquet(f"{self.path}-base/{base.part}")
        return part.unionByName(stored.where(F.col("epoch") > base.upto))

    def latest(self, spark: SparkSession, schema: str) -> DataFrame:
        """The most recent row of each key (an upsert applied on read)."""
        return self._latest(self.rows(spark, schema)).drop("epoch")

    def _latest(self, stored: DataFrame) -> DataFrame:
        others = [c for c in stored.columns if c not in self.key]
        picked = stored.groupBy(*self.key).agg(
            F.max_by(F.struct(*others), F.col("epoch")).alias("_row"))
        return picked.select(*self.key, "_row.*")

    def compact(self, spark: SparkSession, schema: str,
                combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Store what the table holds as one part, while no stream writes to it.

        Rows pass through ``combine``; without it, a table with a key keeps the latest
        row of each, and one without keeps all.
        """
        stored = self.rows(spark, schema)
        upto = stored.agg(F.max("epoch")).first()[0]
        if upto is None:
            return
        if combine is None:
            combine = self._latest if self.key else lambda rows: rows
        part = uuid.uuid4().hex
        (combine(stored).withColumn("epoch", F.lit(upto).cast("long"))
         .select(*stored.columns).write.parquet(f"{self.path}-base/{part}"))
        entry = spark.createDataFrame([(upto, part)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}-log")

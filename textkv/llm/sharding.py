"""Shards of near equal size from sampled splitters.

Records are ordered by a key.  A sample in which a record's chance grows with
its size gives quantiles of the key, which cut the order into many small
ranges; ranges that a frequent key overfills are subdivided.  The ranges'
measured sizes then place every record at an exact position in the whole, and
each shard takes an equal stretch of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.llm.tables import written

RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 50


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    sorted_list = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = F.sequence(F.lit(1), F.lit(len(splitters).bit_length()))

    def halve(s: Column, _: Column) -> Column:
        mid = F.floor((s["lo"] + s["hi"]) / 2).cast("int")
        right = (s["lo"] < s["hi"]) & (F.get(sorted_list, mid) <= key)
        return F.struct(F.when(right, mid + 1).otherwise(s["lo"]).alias("lo"),
                        F.when(right | (s["lo"] >= s["hi"]), s["hi"]).otherwise(mid).alias("hi"))

    start = F.struct(F.lit(0).alias("lo"), F.lit(len(splitters)).alias("hi"))
    return F.aggregate(steps, start, halve, lambda s: s["lo"])


def assign_shards(rows: DataFrame, key: str, size: str, tie: str, shards: int,
                  whole_group: float = 0.01) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to ``rows``.

    ``key`` is a bigint column that orders the records, ``size`` a positive
    number, ``tie`` orders equal keys.  Shards differ in size by about the
    largest record.  Records with equal keys share a shard as long as together
    they hold at most ``whole_group`` of a shard; larger groups are split.
    Null keys are one key; repeated rows are placed one by one; an empty table
    gives an empty result.  ``rows`` is read several times, so pass a stored
    table of few columns.
    """
    total, n = rows.agg(F.sum(size), F.count(F.lit(1))).first()
    if not n:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(n / ROWS_PER_RANGE))
    k = F.coalesce(F.col(key), F.lit(0))
    # A record's expected number of draws is its share of the total size.
    chance = (F.pmod(F.xxhash64(key, tie, F.lit("draw")), F.lit(1 << 20)) + 0.5) / (1 << 20)
    draws = F.floor(F.col(size) / total * ranges * SAMPLES_PER_RANGE + chance).cast("int")
    quantiles = [i / ranges for i in range(1, ranges)]
    splitters = (rows.select(F.explode(F.array_repeat(k, draws)).alias("k"))
                 .agg(F.percentile_approx("k", quantiles, 100 * ranges)).first()[0])
    placed = rows.withColumn("_range", _range_of(k, sorted(set(splitters or []))))

    # One row per range, so both tables below are bounded by the parameters.
    pieces = placed.groupBy("_range").agg(
        F.ceil(F.sum(size) / (2 * total / ranges)).cast("int").alias("_pieces"))
    placed = placed.join(F.broadcast(pieces), "_range")
    # Only keys too large to stay whole are split, at most shards / whole_group of them.
    largest = whole_group * total / shards
    hot = (placed.where("_pieces > 1").groupBy(k.alias("_hot")).agg(F.sum(size).alias("_group"))
           .where(F.col("_group") > largest).select("_hot"))
    placed = placed.join(F.broadcast(hot), k == F.col("_hot"), "left")
    part_of = F.when(F.col("_hot").isNull(), F.xxhash64(k)).otherwise(F.xxhash64(tie))
    placed = placed.withColumn("_piece", F.pmod(part_of, F.col("_pieces")).cast("int"))
    before = Window.orderBy("_range", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_range", "_piece")
              .agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
              .select("_range", "_piece",
                      F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size_before"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")))

    piece = Window.partitionBy("_range", "_piece").orderBy(k, tie)
    group = Window.partitionBy("_range", "_piece", k)
    placed = (placed.join(F.broadcast(starts), ["_range", "_piece"])
              .withColumn("_end", F.col("_size_before") + F.sum(size).over(
                  piece.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_rank", F.col("_rows_before") + F.row_number().over(piece) - 1)
              .withColumn("_group", F.sum(size).over(group))
              .withColumn("_group_end", F.max("_end").over(group)))
    together = F.col("_group") <= largest
    middle = F.when(together, F.col("_group_end") - F.col("_group") / 2).otherwise(
        F.col("_end") - F.col(size) / 2)
    placed = placed.withColumn(
        "shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *rows.columns, "shard", (F.col("_rank") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of near equal bytes, ordered by a hash of the text.

    A document's size is the bytes of its text (none if null) and eight for its
    id.  Copies of a text have one key and so stay together where they fit.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shards")
    return assign_shards(rows, "key", "size", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

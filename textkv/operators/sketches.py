"""Bounded-memory estimates: heavy hitters, reproducible samples.

Distinct counts and quantiles use Spark's own mergeable sketches
(``approx_count_distinct`` is HyperLogLog++, ``percentile_approx`` a
Greenwald-Khanna summary); this module adds what Spark lacks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkv.session import shared_dir, ship_package


def heavy_hitters(df: DataFrame, item: str, capacity: int) -> DataFrame:
    """Mergeable frequent-items summary (Misra-Gries) of column ``item``.

    Each input partition keeps at most ``capacity`` counters: every Arrow
    batch is counted exactly, added to the counters, and when more than
    ``capacity`` items are held the (capacity+1)-th largest count is
    subtracted from all of them and non-positive counters are dropped.  The
    subtracted amounts are recorded, so for every item

        count_est = counter + total_subtracted  lies in  [true, true + T/(capacity+1)]

    where T is the number of items.  Output rows: ``item, counter`` plus one
    row with a null item carrying the partition's subtracted total and item
    count in ``counter``/``n``.  Only ``capacity`` rows per partition shuffle.
    """
    ship_package(df.sparkSession)
    summaries = df.select(F.col(item).alias("item")).mapInArrow(
        _misra_gries(capacity), "item string, counter bigint, n bigint")
    return summaries


def _misra_gries(capacity: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        # Counters are two Arrow arrays; each batch is merged with a grouped
        # sum, so no Python object is made per item.
        items = pa.array([], pa.string())
        counts = pa.array([], pa.int64())
        subtracted = 0
        total = 0
        for batch in batches:
            present = batch.column("item").drop_null()
            total += len(present)
            if len(present) == 0:
                continue
            vc = pc.value_counts(present)
            merged = pa.table({
                "item": pa.concat_arrays([items, vc.field("values").cast(pa.string())]),
                "c": pa.concat_arrays([counts, vc.field("counts").cast(pa.int64())]),
            }).group_by("item").aggregate([("c", "sum")])
            items = merged.column("item").combine_chunks()
            counts = merged.column("c_sum").combine_chunks()
            if len(items) > capacity:
                order = pc.array_sort_indices(counts, order="descending")
                cut = counts[order[capacity].as_py()].as_py()
                subtracted += cut
                keep = pc.greater(counts, cut)
                items = items.filter(keep)
                counts = pc.subtract(counts.filter(keep), cut)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([items, pa.array([None], pa.string())]),
             pa.concat_arrays([counts, pa.array([subtracted], pa.int64())]),
             pa.concat_arrays([pa.array([0] * len(items), pa.int64()),
                               pa.array([total], pa.int64())])],
            names=["item", "counter", "n"])
    return run


def _estimated_counts(df: DataFrame, item: str, capacity: int) -> tuple[DataFrame, int]:
    """``item, count_est`` of the items that the summaries hold, and the number of all items."""
    shared_dir(df.sparkSession)
    # At most ``capacity`` rows per partition; stored once, read twice below.
    summaries = heavy_hitters(df, item, capacity).checkpoint()
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(
        F.sum("counter").alias("counter"))
    totals = summaries.where(F.col("item").isNull()).agg(
        F.sum("counter").alias("subtracted"), F.sum("n").alias("total"))
    # One row of totals: the number of items and the error bound.
    subtracted, total = totals.first()
    est = F.col("counter") + F.lit(int(subtracted or 0))
    return merged.select(F.col("item").alias(item), est.alias("count_est")), int(total or 0)


def frequent_items(df: DataFrame, item: str, min_share: float, error_share: float) -> DataFrame:
    """Items whose share of all occurrences may reach ``min_share``, with counts
    that overestimate by at most ``error_share`` of all occurrences.

    ``item, count_est``: every item with a true share >= ``min_share`` is
    listed; listed items have a true share >= ``min_share - error_share``.
    """
    counts, total = _estimated_counts(df, item, int(1.0 / error_share))
    return counts.where(F.col("count_est") >= F.lit(min_share * total))


def measured_fanout(df: DataFrame, key: str, min_share: float = 0.01, groups: int | None = None) -> dict[str, int]:
    """A fan-out for the hot keys of ``df``, found in one scan with bounded memory.

    Keys that hold at least ``min_share`` of the rows, so a few for each hundredth,
    are spread over a like share of ``groups`` partial groups (default: four for
    each shuffle partition), two at least.
    """
    groups = groups or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts, total = _estimated_counts(df, key, math.ceil(10 / min_share))
    hot = counts.where(F.col("count_est") >= F.lit(min_share * total)).collect()
    return {row[key]: max(2, math.ceil(groups * row.count_est / total)) for row in hot}


def bernoulli_sample(df: DataFrame, key: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of ``seed``
    and the row's ``key`` columns only, so reruns keep the same rows whatever
    the partitioning."""
    return df.where(sample_keep(key, fraction, seed))


def sample_keep(key: list[str], fraction: float, seed: int) -> Column:
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) for c in key])
    # Uniform in [0, 1) from the low 53 bits of the hash.
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)

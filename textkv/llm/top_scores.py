"""Exact highest inner products by a common floor, in two scans of all vectors.

A vector's score is the sum of the scores of its segments.

1. Every block of vectors lists each query's best vectors by each segment
   alone, with their whole scores.  The k-th best of all lists is a floor: no
   vector below it can be among the k best.
2. The floors go back to the blocks.  Whole scores are computed again, those
   that reach the floor are collected, and the k best remain.

A vector that reaches a floor has at least one segment that reaches the floor
divided by the number of segments.  That leaves out no further vector here, as
a block holds all segments of its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.llm.tables import written
from textkv.session import ship_package

SEGMENTS = 2
LOWEST = -(1 << 63)
BLOCK_ROWS = 4096
QUERY_ROWS = 512
# Query blocks are broadcast, so many bytes of them at a time.
BROADCAST_BYTES = 64 << 20


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows ``id, vector, floor`` packed into blocks of vectors of one length."""

    def pack(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids, floors = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "floor"))
            lists = batch.column("vector")
            dims = lists.value_lengths().to_numpy(zero_copy_only=False)
            values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(dims)
            for d in np.unique(dims):
                same = np.flatnonzero(dims == d)
                for low in range(0, len(same), rows):
                    some = same[low:low + rows]
                    some = some[np.argsort(ids[some])]
                    matrix = values[(ends[some] - d)[:, None] + np.arange(d)]
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([int(d)], pa.int32()), "ids": [ids[some].tobytes()],
                        "vectors": [matrix.astype("i8").tobytes()], "floors": [floors[some].tobytes()]})

    return vectors.mapInArrow(pack, "dims int, ids binary, vectors binary, floors binary")


def _best(scores, k: int):
    """Marks each row's ``k`` highest scores above ``LOWEST``; the first columns win ties."""
    import numpy as np

    if scores.shape[1] > k:
        cut = np.partition(scores, -k, axis=1)[:, -k][:, None]
        above, equal = scores > cut, scores == cut
        best = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        best = np.ones(scores.shape, bool)
    return best & (scores > LOWEST)


def _products(queries, vectors):
    """Whole-number products; in floating point, which is far faster, where that is exact."""
    import numpy as np

    largest = np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0))
    if largest * queries.shape[1] < 2.0 ** 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype("i8")
    return queries @ vectors.T


def _scores(blocks: DataFrame, queries: DataFrame, k: int, first: bool) -> DataFrame:
    """What the blocks list for each query: ``query_id, vec_id, score``."""

    def score(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids, floors = (np.frombuffer(row[c], "i8")
                                          for c in ("ids", "query_ids", "query_floors"))
                vectors = np.frombuffer(row["vectors"], "i8").reshape(len(ids), -1)
                asked = np.frombuffer(row["query_vectors"], "i8").reshape(len(query_ids), -1)
                edges = [row["dims"] * i // SEGMENTS for i in range(SEGMENTS + 1)]
                parts = [_products(asked[:, a:b], vectors[:, a:b]) for a, b in zip(edges, edges[1:])]
                whole = np.where(query_ids[:, None] == ids, LOWEST, sum(parts))
                if first:
                    listed = [_best(np.where(whole == LOWEST, LOWEST, p), k) for p in parts]
                else:
                    floor = floors[:, None]
                    listed = [(p >= floor // SEGMENTS) & (whole >= floor) for p in parts]
                listed = _best(np.where(np.logical_or.reduce(listed), whole, LOWEST), k)
                q, v = np.nonzero(listed)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": query_ids[q], "vec_id": ids[v], "score": whole[q, v]})

    asked = queries.select("dims", *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "floors")])
    return blocks.join(F.broadcast(asked), "dims").mapInArrow(
        score, "query_id long, vec_id long, score long")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_scores(vectors: DataFrame, is_query: Column, k: int, id_col: str = "id",
               vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Vectors are arrays of whole numbers.  Every vector but the query's own is a
    candidate; ties go to the smaller id.  Rows with a null id, vector or
    component take no part; of rows that share an id the least vector counts;
    vectors of different lengths aren't compared.  Scores are 64-bit integers.
    """
    ship_package(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asked"),
                           F.col(vector_col).cast("array<bigint>").alias("vector"))
            .where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
            .withColumn("floor", F.lit(LOWEST)))
    rows = written(rows, "vectors")
    blocks = written(_blocks(rows.drop("asked"), BLOCK_ROWS), "blocks")
    asked = rows.where("asked").drop("asked")
    size = asked.agg(F.sum(8 * F.size("vector") + 16)).first()[0] or 0
    parts = max(1, math.ceil(size / BROADCAST_BYTES))

    def scan(queries: DataFrame, first: bool) -> DataFrame:
        return _ranked(reduce(DataFrame.unionAll, [
            _scores(blocks, _blocks(queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part),
                                    QUERY_ROWS), k, first) for part in range(parts)]), k)

    floors = (scan(asked, True).where(F.col("rank") == k)
              .select(F.col("query_id").alias("id"), F.col("score").alias("reached")))
    # A query with fewer than k candidates keeps the lowest floor.
    asked = written(asked.join(floors, "id", "left").select(
        "id", "vector", F.coalesce("reached", "floor").alias("floor")), "floors")
    return scan(asked, False).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` best matches of every twentieth embedding among all others.

    Components are scaled by 64 and rounded down; vectors with a component that
    is null or not finite take no part.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * 64))
    return top_scores(rows.where(finite).select("vec_id", whole.alias("v")),
                      F.col("vec_id") % 20 == 0, k, "vec_id", "v")

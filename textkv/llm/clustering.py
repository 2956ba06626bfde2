"""Vectors clustered around centroids, read mostly as approximations (a VA-file).

Vectors are integers.  They are stored in blocks: each component as one of 16 cells
of its dimension, which takes half a byte, and apart from that in full, at a fixed
place of the block's file.  For a centroid, a small table gives the least and the
greatest squared difference that each cell allows.  Their sums bound a vector's
distance, and where one centroid's interval lies below all others, the vector is
assigned without having been read.  Only the rest are fetched from the file.

A round adds up, for each centroid, the vectors that have just come to it, less
those that have left.  As the centroids settle, fewer vectors are read in each round.
No round keeps assignments: it derives them from the centroids before and after,
so a lost task is simply run again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.llm.tables import written
from textkv.session import new_run_dir, ship_package

CELLS = 16
# Rows of a block that lie closer together than this are fetched in one read.
READ_GAP = 64
# Distances of 64-component vectors fit 64 bits as long as components stay below this.
LARGEST = 1 << 27
BLOCKS = "path string, ids array<long>, lows binary, highs binary, cells binary"


def usable(vector: str, components: int) -> Column:
    """Whether a vector has exactly so many components, none of them null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == components) & finite, F.lit(False))


def to_integers(vectors: pa.ListArray, components: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8")
    scaled = np.floor(flat * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"a component reaches {LARGEST // scale}, too much for exact distances")
    return scaled.astype("i4").reshape(-1, components)


def _file(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


@dataclass
class Block:
    """Approximations of the vectors in one file."""

    path: str
    lows: np.ndarray  # [component, cell], as are highs
    highs: np.ndarray
    cells: np.ndarray  # [vector, pair of components]: two cells in each byte

    @staticmethod
    def write(path: str, vectors: np.ndarray) -> Block:
        """Store vectors in full at ``path`` and approximate them, cells being equally filled."""
        fs, name = _file(path)
        with fs.open_output_stream(name) as out:
            out.write(np.ascontiguousarray(vectors, "<i4"))
        n, components = vectors.shape
        ordered = np.sort(vectors, axis=0)
        lows = ordered[np.arange(CELLS) * n // CELLS].T
        highs = np.concatenate([lows[:, 1:] - 1, ordered[-1:].T], axis=1)
        cells = np.stack([np.searchsorted(lows[d, 1:], vectors[:, d], side="right")
                          for d in range(components)], axis=1).astype("u1")
        if components % 2:
            cells = np.pad(cells, ((0, 0), (0, 1)))
        return Block(path, lows, highs, cells[:, ::2] * CELLS + cells[:, 1::2])

    @staticmethod
    def read(row: dict, components: int) -> Block:
        lows, highs = (np.frombuffer(row[c], "<i4").reshape(components, CELLS) for c in ("lows", "highs"))
        return Block(row["path"], lows, highs, np.frombuffer(row["cells"], "u1").reshape(-1, -(-components // 2)))

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Each vector's nearest centroid, or -1 where the intervals of several overlap."""
        lows, highs, at = self.lows.astype("i8"), self.highs.astype("i8"), centroids[:, :, None]
        least = np.maximum(np.maximum(lows - at, at - highs), 0) ** 2
        most = np.maximum(np.abs(lows - at), np.abs(highs - at)) ** 2
        bounds = []
        for table in (least, most):
            if table.shape[1] % 2:
                table = np.pad(table, ((0, 0), (0, 1), (0, 0)))
            # One entry for each byte, that is for the cells of two components.
            pairs = (table[:, ::2, :, None] + table[:, 1::2, None, :]).reshape(len(centroids), -1, CELLS * CELLS)
            total = np.zeros((len(centroids), len(self.cells)), "i8")
            for pair in range(pairs.shape[1]):
                total += pairs[:, pair, self.cells[:, pair]]
            bounds.append(total)
        able = bounds[0] <= bounds[1].min(axis=0)
        return np.where(able.sum(axis=0) == 1, able.argmax(axis=0), -1)

    def fetch(self, rows: np.ndarray, components: int) -> np.ndarray:
        """The full vectors of ``rows`` (ascending), read by range."""
        if not len(rows):
            return np.zeros((0, components), "i8")
        width = 4 * components
        runs = np.split(rows, np.flatnonzero(np.diff(rows) > READ_GAP) + 1)
        fs, name = _file(self.path)
        with fs.open_input_file(name) as file:
            found = [np.frombuffer(file.read_at(int(run[-1] - run[0] + 1) * width, int(run[0]) * width), "<i4")
                     .reshape(-1, components)[run - run[0]] for run in runs]
        return np.concatenate(found).astype("i8")


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, one row for each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids])


def store_blocks(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """Writes the ``vector`` of every row (with its ``id``) to block files; one row for each block."""
    folder = new_run_dir(vectors.sparkSession, "vectors")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                # A task that is run again writes files of its own.
                block = Block.write(f"{folder}/{uuid.uuid4().hex}",
                                    to_integers(batch.column("vector"), components, scale))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.path]), pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary())
                       for x in (block.lows.astype("<i4"), block.highs.astype("<i4"), block.cells))],
                    ["path", "ids", "lows", "highs", "cells"])

    return written(vectors.select("id", "vector").mapInArrow(store, BLOCKS), "blocks")


def _moved(blocks: DataFrame, before: np.ndarray | None, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By how much each centroid's number of vectors and their sum change.

    ``before`` are the centroids of the round before, None if there was none.
    """
    components = now.shape[1]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((len(now), components + 1), "i8")
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row, components)
                new = block.nearest(now)
                old = np.full(len(new), -2) if before is None else block.nearest(before)
                rows = np.flatnonzero((new != old) | (new == -1))
                vectors = block.fetch(rows, components)
                new, old = new[rows], old[rows]
                for found, centroids in ((new, now), (old, before)):
                    open_ = found == -1
                    if open_.any():
                        found[open_] = distances(vectors[open_], centroids).argmin(axis=0)
                counted = np.pad(vectors, ((0, 0), (1, 0)), constant_values=1)
                for c in range(len(now)):
                    change[c] += counted[(new == c) & (old != c)].sum(axis=0)
                    change[c] -= counted[(old == c) & (new != c)].sum(axis=0)
        cluster, place = np.indices(change.shape, "i4")
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, change)],
                                         ["cluster", "place", "change"])

    found = (blocks.select("path", "lows", "highs", "cells")
             .mapInArrow(move, "cluster int, place int, change long")
             .groupBy("cluster", "place").agg(F.sum("change").alias("change")).collect())
    total = np.zeros((len(now), components + 1), "i8")
    for r in found:
        total[r.cluster, r.place] = r.change
    return total[:, 0], total[:, 1:]


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    components: int = 64, scale: int = 1024, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Vectors count as integers, floor(``scale`` * x).  Centroids start as those whose
    SHA-256 of "``seed``:id" is smallest; each round assigns all vectors to the nearest
    (equally near: the first) and moves centroids to the floor of their vectors' mean.
    Centroids without vectors stay.  ``distance`` is squared; the inertias are its
    sums over the cluster and over all.

    Vectors of another length, null ones and those with a null, infinite or NaN
    component take no part.  Repeated rows count each; null ids are drawn last.  Of
    fewer vectors than ``clusters``, each is a centroid; an empty table gives no rows.
    Components too large for exact distances raise an error.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(vector_col, components)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    blocks = store_blocks(rows, components, scale)
    now = to_integers(pa.array([r.vector for r in first], pa.list_(pa.float64())), components, scale).astype("i8")

    counts, sums, before = np.zeros(len(now), "i8"), np.zeros_like(now), None
    for _ in range(rounds if len(now) else 0):
        new_counts, new_sums = _moved(blocks, before, now)
        counts, sums, before = counts + new_counts, sums + new_sums, now
        now = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], now)

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in now.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row, components)
                cluster = block.nearest(now)
                # The distances themselves are asked for, so every vector is read once here.
                vectors = block.fetch(np.arange(len(cluster)), components)
                open_ = cluster == -1
                if open_.any():
                    cluster[open_] = distances(vectors[open_], now).argmin(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(cluster.astype("i4")),
                     pa.array(((vectors - now[cluster]) ** 2).sum(axis=1))], ["id", "cluster", "distance"])

    assigned = written(blocks.mapInArrow(assign, "id long, cluster int, distance long"), "assigned")
    # One row for each cluster.
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    named = F.get(F.array(*map(F.lit, digests)), "cluster") if digests else F.lit(None).cast("string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", named.alias("centroid_sha256"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return cluster_vectors(vectors).withColumnRenamed("id", "vec_id")

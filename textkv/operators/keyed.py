"""Per-key grouping and combining: sums, user combiners, hot-key fan-out.

Design for skew: one key may hold a third of all rows.  Every operator here
either pre-aggregates before its shuffle (so a hot key ships one small
partial per map partition), or spreads a hot key over several partial groups
(fan-out) before the final merge.  Partial groups are chosen by a hash of
stable row content, never by ``rand()``, so a retried task rebuilds the same
groups.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkv.session import ship_package

Fanout = int | dict | Column | None


def fanout_column(key: str, fanout: Fanout) -> Column:
    """Number of partial groups for each row's key; null or below 2 means one group.

    ``fanout`` is an int (same for every key), a dict from key to int (other
    keys get one group), or a Column expression over the key.
    """
    if fanout is None:
        n = F.lit(1)
    elif isinstance(fanout, int):
        n = F.lit(fanout)
    elif isinstance(fanout, dict):
        n = F.lit(1)
        for k, v in fanout.items():
            n = F.when(F.col(key) == F.lit(k), F.lit(v)).otherwise(n)
    else:
        n = fanout
    return F.when(n.isNull() | (n < 2), F.lit(1)).otherwise(n).cast("int")


def salt_column(key: str, fanout: Fanout, stable_cols: list[str]) -> Column:
    """Partial-group index of each row, a hash of ``stable_cols`` modulo the fan-out."""
    n = fanout_column(key, fanout)
    return F.pmod(F.xxhash64(*[F.col(c) for c in stable_cols]), n).cast("int")


def sum_per_key(df: DataFrame, key: str, value: str, fanout: Fanout = None,
                stable_cols: list[str] | None = None) -> DataFrame:
    """``key, n_rows, n_values, total``: rows, non-null values and their sum per key.

    With a fan-out, each key is first summed within its partial groups and
    the partials are then added; the result is the same as without.
    """
    if fanout is None:
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n_values"),
            F.sum(value).alias("total"))
    salted = df.withColumn("_salt", salt_column(key, fanout, stable_cols or [key, value]))
    partial = salted.groupBy(key, "_salt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n_values"),
        F.sum(value).alias("total"))
    return partial.groupBy(key).agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_values").cast("long").alias("n_values"),
        F.sum("total").alias("total"))


class CombineFn:
    """A user combiner in four steps: create, add, merge, extract.

    ``add_many`` may be overridden with a vectorized form of ``add``.
    Accumulators must be picklable; they travel between the partial and
    final steps as bytes.
    """

    def create(self):
        raise NotImplementedError

    def add(self, acc, value):
        raise NotImplementedError

    def add_many(self, acc, values: list):
        for v in values:
            acc = self.add(acc, v)
        return acc

    def merge(self, accs: list):
        raise NotImplementedError

    def extract(self, acc) -> tuple:
        raise NotImplementedError


def combine_per_key(df: DataFrame, key: str, value: str, fn: CombineFn, output_schema: str,
                    fanout: Fanout = None, stable_cols: list[str] | None = None) -> DataFrame:
    """Apply the combiner ``fn`` to each key's values: one row ``key, *extract(acc)``.

    Plan: a map-side step (``mapInArrow``) builds one accumulator per key (and
    partial group) in each input partition, so only accumulators are
    shuffled; with a fan-out those are merged per partial group first.  A key's
    accumulators come sorted together and are merged as they pass, few at a time, so
    memory doesn't grow with their number.  ``output_schema`` describes the
    extracted fields (without the key).
    """
    ship_package(df.sparkSession)
    salted = df.select(F.col(key).alias("k"), F.col(value).alias("v"),
                       salt_column(key, fanout, stable_cols or [key, value]).alias("s"))
    partial = salted.mapInArrow(_partial_step(fn), "k string, s int, acc binary")
    if fanout is not None:
        partial = (partial.repartition("k", "s").sortWithinPartitions("k", "s")
                   .mapInArrow(_merge_step(fn), "k string, s int, acc binary"))
    out = (partial.select("k", F.lit(0).alias("s"), "acc").repartition("k").sortWithinPartitions("k")
           .mapInArrow(_merge_step(fn, output_schema), f"k string, {output_schema}"))
    return out.withColumnRenamed("k", key)


# A task hands its accumulators on after so many values, which bounds its memory.
PARTIAL_VALUES = 1_000_000


def _partial_step(fn: CombineFn):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def partial(accs: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in accs], pa.string()),
                 pa.array([s for _, s in accs], pa.int32()),
                 pa.array([pickle.dumps(a) for a in accs.values()], pa.binary())],
                names=["k", "s", "acc"])

        accs: dict = {}
        values = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            grouped = pa.Table.from_batches([batch]).group_by(["k", "s"]).aggregate(
                [("v", "list")])
            for k, s, vals in zip(grouped.column("k").to_pylist(),
                                  grouped.column("s").to_pylist(),
                                  grouped.column("v_list").to_pylist()):
                acc = accs.get((k, s))
                accs[(k, s)] = fn.add_many(fn.create() if acc is None else acc, vals)
            values += batch.num_rows
            if values >= PARTIAL_VALUES:
                yield partial(accs)
                accs, values = {}, 0
        if accs:
            yield partial(accs)
    return run


# So many accumulators are merged at once.
MERGE_WIDTH = 8


class MergeTree:
    """Merges accumulators as they come, ``MERGE_WIDTH`` of one level into one of the next.

    It holds fewer than that many on each level, and each takes part in a number of
    merges that grows with the logarithm of their number.
    """

    def __init__(self, fn: CombineFn):
        self.fn = fn
        self.levels: list[list] = []

    def add(self, acc, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(acc)
        if len(self.levels[level]) == MERGE_WIDTH:
            full, self.levels[level] = self.levels[level], []
            self.add(self.fn.merge(full), level + 1)

    def result(self):
        return self.fn.merge([acc for level in self.levels for acc in level])


def _merge_step(fn: CombineFn, output_schema: str | None = None):
    """Merges runs of equal ``k, s``; extracts the result if there is an ``output_schema``."""
    from pyspark.sql.types import _parse_datatype_string
    fields = _parse_datatype_string(output_schema).fields if output_schema else []

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        names = ["k", *([f.name for f in fields] or ["s", "acc"])]
        kinds = [pa.string(), *([to_arrow_type(f.dataType) for f in fields] or [pa.int32(), pa.binary()])]

        def merged(group: tuple, tree: MergeTree) -> tuple:
            acc = tree.result()
            return (group[0], *fn.extract(acc)) if fields else (*group, pickle.dumps(acc))

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        group, tree, rows = None, None, []
        for batch in batches:
            for k, s, acc in zip(*batch.columns):
                here = (k.as_py(), s.as_py())
                if here != group:
                    if tree:
                        rows.append(merged(group, tree))
                    group, tree = here, MergeTree(fn)
                tree.add(pickle.loads(acc.as_buffer()))
            # Extracted rows are small; merged accumulators may not be.
            if len(rows) >= (4096 if fields else 1):
                yield batch_of(rows)
                rows = []
        if tree:
            rows.append(merged(group, tree))
        if rows:
            yield batch_of(rows)
    return run


class CollectValues(CombineFn):
    """Collects a key's values, duplicates kept, as a multiset (value -> count).

    The accumulator grows with the distinct values of a key, not with its
    occurrences.  Extracts ``n_values, n_distinct, digest`` where ``digest``
    is the MD5 of the values sorted by code point and joined with '\\n'.
    """

    def create(self):
        return {}

    def add(self, acc, value):
        acc[value] = acc.get(value, 0) + 1
        return acc

    def add_many(self, acc, values):
        from collections import Counter
        for v, c in Counter(values).items():
            acc[v] = acc.get(v, 0) + c
        return acc

    def merge(self, accs):
        out = {}
        for a in accs:
            for v, c in a.items():
                out[v] = out.get(v, 0) + c
        return out

    def extract(self, acc):
        h = hashlib.md5()
        first = True
        for v in sorted(acc, key=lambda s: s.encode("utf-8")):
            value = v.encode("utf-8")
            n = acc[v]
            if first:
                h.update(value)
                n -= 1
                first = False
            # Every later occurrence adds '\n' + value; repeats are hashed in
            # blocks of about 1 MB, so a frequent value needs no large string.
            line = b"\n" + value
            per_block = max(1, (1 << 20) // len(line))
            if n >= per_block:
                block = line * per_block
                while n >= per_block:
                    h.update(block)
                    n -= per_block
            if n:
                h.update(line * n)
        return (sum(acc.values()), len(acc), h.hexdigest())


class MeanOf(CombineFn):
    """Keeps a partial sum and count of non-null numbers; extracts ``n, mean``."""

    def create(self):
        return (0.0, 0)

    def add(self, acc, value):
        return acc if value is None else (acc[0] + value, acc[1] + 1)

    def add_many(self, acc, values):
        present = [v for v in values if v is not None]
        return (acc[0] + float(sum(present)), acc[1] + len(present))

    def merge(self, accs):
        return (sum(a[0] for a in accs), sum(a[1] for a in accs))

    def extract(self, acc):
        return (acc[1], acc[0] / acc[1] if acc[1] else None)

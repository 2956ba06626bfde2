"""Digests over each key's sorted values, with hot keys sorted by many tasks.

Rows are range-partitioned by key and value, so the values of a hot key lie in
several tasks as ordered ranges.  Each task sorts its range.  A key that lies within one
task is done there.  What a task holds of its first and its last key may go on in other
tasks; it is handed on as a run (large ones in a file), and one task hashes a key's runs in
order.  It doesn't sort and holds little of them at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkv.session import new_run_dir, ship_package
from textkv.sources.exact import open_output, open_path

EMPTY_MD5 = hashlib.md5(b"").hexdigest()
# Larger runs go to files in the shared folder.
INLINE_BYTES = 1 << 20
RUNS = "k string, part int, n_values bigint, n_null bigint, digest string, content binary, path string"


def sorted_digest(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, n_values, n_null, digest`` per key.

    ``digest`` is the hex MD5 of the key's non-null values, sorted by code
    point and joined with '\\n' (the MD5 of '' when there are none).
    """
    spark = df.sparkSession
    ship_package(spark)
    by_value = F.col("v").asc_nulls_first()
    runs = (df.select(F.col(key).alias("k"), F.col(value).alias("v"))
            .repartitionByRange("k", by_value).sortWithinPartitions("k", by_value)
            .mapInArrow(_sorted_runs(new_run_dir(spark, "sorted-runs")), RUNS))
    out = (runs.repartition("k").sortWithinPartitions("k", "part")
           .mapInArrow(_joined_runs, "k string, n_values bigint, n_null bigint, digest string"))
    return out.withColumnRenamed("k", key)


class Run:
    """The values of one key in a task, joined by '\\n': hashed, and kept while others may follow."""

    def __init__(self, key: str | None, folder: str):
        self.key, self.folder = key, folder
        self.md5, self.n_values, self.n_null = hashlib.md5(), 0, 0
        self.content, self.file, self.path = bytearray(), None, None

    def add(self, values) -> None:
        import pyarrow as pa
        import pyarrow.compute as pc

        self.n_null += values.null_count
        present = pc.drop_null(values) if values.null_count else values
        if not len(present):
            return
        # One Arrow join for many values: no Python string for each.
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(present)], pa.int32()), present), "\n")
        for data in (b"\n" if self.n_values else b"", joined[0].as_buffer()):
            self.md5.update(data)
            self.content += data
        self.n_values += len(present)
        if len(self.content) > INLINE_BYTES:
            if self.file is None:
                self.path = f"{self.folder}/{uuid.uuid4().hex}"
                self.file = open_output(self.path)
            self.file.write(bytes(self.content))
            self.content.clear()

    def row(self, part: int, whole: bool) -> tuple:
        """The run as a row, with its content unless it is the ``whole`` key."""
        if self.file is not None:
            self.file.write(bytes(self.content))
            self.file.close()
            self.content.clear()
        return (self.key, part, self.n_values, self.n_null, self.md5.hexdigest() if whole else None,
                None if whole else bytes(self.content), None if whole else self.path)


def _bounds(keys) -> list[int]:
    """Where runs of equal keys start in an Arrow array, and its end."""
    import pyarrow.compute as pc

    n = len(keys)
    before, after = keys.slice(0, n - 1), keys.slice(1)
    differ = pc.fill_null(pc.not_equal(before, after), pc.not_equal(pc.is_null(before), pc.is_null(after)))
    return [0, *[i + 1 for i in pc.indices_nonzero(differ).to_pylist()], n]


def _sorted_runs(folder: str):
    def run(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        current, rows, first = None, [], True
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, values = batch.columns
            bounds = _bounds(keys)
            for low, high in zip(bounds[:-1], bounds[1:]):
                key = keys[low].as_py()
                if current is None or current.key != key:
                    if current is not None:
                        rows.append(current.row(part, whole=not first))
                        first = False
                    current = Run(key, folder)
                current.add(values.slice(low, high - low))
            if len(rows) >= 4096:
                yield _batch(rows)
                rows = []
        if current is not None:
            rows.append(current.row(part, whole=False))
        if rows:
            yield _batch(rows)
    return run


def _batch(rows: list[tuple]):
    import pyarrow as pa

    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
    names = ["k", "part", "n_values", "n_null", "digest", "content", "path"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _joined_runs(batches: Iterator) -> Iterator:
    """One row for each key: whole ones as they are, the runs of others hashed in order."""
    import pyarrow as pa

    def batch_of(rows: list) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          ["k", "n_values", "n_null", "digest"])

    state, rows = None, []  # key, values, nulls, digest so far
    for batch in batches:
        for r in batch.to_pylist():
            if state is None or state[0] != r["k"]:
                if state is not None:
                    rows.append((*state[:3], state[3] if isinstance(state[3], str) else state[3].hexdigest()))
                state = [r["k"], 0, 0, r["digest"] or hashlib.md5()]
            if r["digest"] is None and r["n_values"]:
                if state[1]:
                    state[3].update(b"\n")
                if r["path"] is None:
                    state[3].update(r["content"])
                else:
                    with open_path(r["path"]) as file:
                        while data := file.read(INLINE_BYTES):
                            state[3].update(data)
            state[1] += r["n_values"]
            state[2] += r["n_null"]
        if len(rows) >= 4096:
            yield batch_of(rows)
            rows = []
    if state is not None:
        rows.append((*state[:3], state[3] if isinstance(state[3], str) else state[3].hexdigest()))
    if rows:
        yield batch_of(rows)

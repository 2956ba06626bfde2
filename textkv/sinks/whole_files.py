"""Ordered lines written to one file per name, large files by many tasks.

Lines are range-partitioned by file and place, so a file far larger than the others
lies in several tasks as ordered parts.  Each task sorts, compresses and stores its
parts.  Then each file's parts are joined byte by byte: plain text, gzip and bzip2 can
all be read from files that were simply put one behind the other.
"""

from __future__ import annotations

import bz2
import gzip
import shutil
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkv.session import ship_package
from textkv.sinks.named_files import move_into_place, output_exists, remove_folder
from textkv.sources.exact import open_output, open_path

PARTS = "filename string, part int, staged string, n_lines bigint"
EXTENSIONS = {"gz": ".gz", "bz2": ".bz2"}
LINES_AT_ONCE = 1000


def _compressor(stream, filename: str):
    """A writer to ``stream`` that compresses as the file's extension says."""
    if filename.endswith(EXTENSIONS["gz"]):
        return gzip.GzipFile(filename="", mode="wb", fileobj=stream, mtime=0)
    return bz2.BZ2File(stream, "wb") if filename.endswith(EXTENSIONS["bz2"]) else stream


def _write_parts(staging: str):
    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        task = TaskContext.get()
        done, current = [], None  # [filename, staged, stream, writer, n_lines]

        def close() -> None:
            current[3].close()
            if current[2] is not current[3]:
                current[2].close()
            done.append((current[0], task.partitionId(), current[1], current[4]))

        for batch in batches:
            for low in range(0, batch.num_rows, LINES_AT_ONCE):
                names, lines = (batch.column(c).slice(low, LINES_AT_ONCE) for c in ("filename", "line"))
                n = len(names)
                changes = pc.indices_nonzero(pc.not_equal(names.slice(1), names.slice(0, n - 1))).to_pylist()
                bounds = [0, *[i + 1 for i in changes], n]
                for start, end in zip(bounds[:-1], bounds[1:]):
                    name = names[start].as_py()
                    if current is None or current[0] != name:
                        if current is not None:
                            close()
                        staged = f"{staging}/{task.taskAttemptId()}-{len(done)}"
                        stream = open_output(staged)
                        current = [name, staged, stream, _compressor(stream, name), 0]
                    some = lines.slice(start, end - start).drop_null()
                    if len(some):
                        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some), "\n")
                        current[3].write(joined[0].as_buffer())
                        current[3].write(b"\n")
                        current[4] += len(some)
        if current is not None:
            close()
        if done:
            kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)],
                                             ["filename", "part", "staged", "n_lines"])
    return write


def _join_parts(root: str, staging: str):
    def join(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for name, parts in zip(*(batch.column(c).to_pylist() for c in ("filename", "parts"))):
                whole = parts[0]["staged"]
                if len(parts) > 1:
                    # The parts stay, so that a task that is run again finds them.
                    whole = f"{staging}/joined/{attempt}-{name}"
                    with open_output(whole) as out:
                        for part in parts:
                            with open_path(part["staged"]) as file:
                                shutil.copyfileobj(file, out, 1 << 20)
                move_into_place(whole, f"{root}/{name}")
            yield batch.select(["filename", "n_lines"])
    return join


def write_whole_files(lines: DataFrame, root: str, name: str, line: str, order_by: str) -> DataFrame:
    """Write the lines of each ``name`` in order to a file below ``root``: ``filename, n_lines``.

    Every line ends in '\\n' and is otherwise kept as it is.  Null lines are left
    out; a name that has no others gets an empty file.  Names ending in ``.gz`` or
    ``.bz2`` are compressed so.  They are plain names, without folders.  The list of
    files is stored under ``_manifest``, last of all; an existing output is refused.
    """
    root = root.rstrip("/")
    if output_exists(root):
        raise FileExistsError(f"output {root} exists")
    spark = lines.sparkSession
    ship_package(spark)
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    # The list of parts is stored: only those of tasks that succeeded are joined.
    (lines.select(F.col(name).alias("filename"), F.col(line).alias("line"), F.col(order_by).alias("_place"))
     .repartitionByRange("filename", "_place").sortWithinPartitions("filename", "_place").drop("_place")
     .mapInArrow(_write_parts(f"{staging}/parts"), PARTS).write.parquet(f"{staging}/list"))
    parts = spark.read.schema(PARTS).parquet(f"{staging}/list")
    # At most as many parts of a file as there were tasks.
    files = parts.groupBy("filename").agg(F.array_sort(F.collect_list(F.struct("part", "staged"))).alias("parts"),
                                          F.sum("n_lines").alias("n_lines"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "filename string, n_lines bigint"
    files.repartition(tasks, "filename").mapInArrow(_join_parts(root, staging), schema).write.parquet(f"{root}/_manifest")
    remove_folder(staging)
    return spark.read.schema(schema).parquet(f"{root}/_manifest")

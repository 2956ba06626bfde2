"""Keyed sink that writes one named text file per key, with a manifest.

Spark's own file writer cannot choose file names, so this sink is a Python
data source.  The plan in front of it is ``Exchange(hash key) -> Sort(key)``:
each key arrives at exactly one task as one unbroken run, and the sort spills
to disk, so a key of any size streams through with bounded memory.

A write has three steps, none of which passes the files through the driver:

* Each task writes its keys to files under a staging folder named after the
  write's token and the task attempt, so retried or speculative attempts
  never share a file, and lists them in a file of its own.
* When every task has succeeded, a Spark job names the files and checks the names.
* A second one moves them into place on the executors and stores the manifest,
  which appears (under ``_manifest/``) when all files are there.  A task that is run
  again finds what it has moved already.  A write that fails before leaves no final files.

Names depend on the key only (``prefix + naming + ext`` with ``{key}``
percent-encoded and ``{uid}`` the task's bundle id; see
:mod:`textkv.functions.naming`), except for shard names, which number the files in
code-point order of their keys.  Leading ``_`` and ``.`` are encoded, so
Hadoop-style readers never skip a data file; the ``_manifest`` and
``_staging-*`` folders are hidden from them on purpose.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, WriterCommitMessage)

from textkv.functions.naming import extension_text, key_file_name_text, shard_name, short_name_text
from textkv.operators.ordering import ordered_index
from textkv.session import ship_package
from textkv.sources.tables import read_or_empty

FORMAT = "textkv_named_files"
MANIFEST_DIR = "_manifest"
MANIFEST_SCHEMA = "token string, uid string, filename string, key string, n_values bigint, n_lines bigint"
WRITE_COL = "write"
COMMITTED = "committed.json"
STAGED_SCHEMA = "uid string, filename string, staged string, key string, n_values bigint, n_lines bigint"
MOVE_THREADS = 16
MAX_NAME_BYTES = 255
_REGISTERED: set[int] = set()


def _fs(root: str):
    import pyarrow.fs as pafs
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Where a task listed the files that it staged."""
    listing: str | None = None


def _opt(options: dict, name: str) -> str | None:
    """Options are strings; a JSON encoding keeps None apart from ''."""
    raw = options.get(name)
    return None if raw is None else json.loads(raw)


class NamedFilesWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.root = options["path"].rstrip("/")
        self.token = options["token"]
        self.header = _opt(options, "header")
        self.footer = _opt(options, "footer")
        self.prefix = _opt(options, "prefix") or ""
        self.naming = _opt(options, "naming") or "{key}-{uid}"
        self.extension = _opt(options, "extension")
        self.shard_template = _opt(options, "shard_template")
        self.shorten = bool(_opt(options, "shorten"))

    def _staging(self) -> str:
        return f"{self.root}/_staging-{self.token}"

    def write(self, iterator: Iterator) -> WrittenFiles:
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.taskAttemptId() if ctx else 0
        uid = f"{self.token[:8]}{part:05d}"
        fs, root = _fs(self.root)
        stage = f"{_fs(self._staging())[1]}/{attempt}"
        fs.create_dir(stage, recursive=True)
        header = None if self.header is None else (self.header + "\n").encode("utf-8")
        footer = None if self.footer is None else (self.footer + "\n").encode("utf-8")
        done: list = []
        seen: set[str] = set()
        current = None  # [name, key, stream, staged, n_values, n_lines]

        def final_name(name: str, key: str) -> str:
            return short_name_text(name, key, self.extension, MAX_NAME_BYTES) if self.shorten else name

        def close():
            if current is None:
                return
            if footer is not None:
                current[2].write(footer)
                current[5] += 1
            current[2].close()
            done.append((uid, current[0], current[3], current[1], current[4], current[5]))

        for batch in iterator:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column("key")
            names = batch.column("name") if "name" in batch.schema.names else None
            values = batch.column("value")
            breaks = pc.count_substring(values, "\n")
            times = batch.column("times") if "times" in batch.schema.names else None
            group = names if names is not None else keys
            starts = pc.indices_nonzero(
                pc.not_equal(group.slice(1), group.slice(0, n - 1))).to_pylist()
            bounds = [0] + [i + 1 for i in starts] + [n]
            for s, e in zip(bounds[:-1], bounds[1:]):
                key = keys[s].as_py()
                if names is not None:
                    name = final_name(names[s].as_py().replace("{uid}", uid), key)
                elif self.shard_template is not None:
                    # Shard names need every key; the commit assigns them.
                    name = key
                else:
                    name = final_name(key_file_name_text(self.prefix, self.naming, key, self.extension, uid), key)
                if current is None or current[0] != name:
                    close()
                    if name in seen:
                        raise ValueError(f"rows of file {name!r} are not contiguous in the task")
                    seen.add(name)
                    staged = f"{stage}/{len(done):07d}"
                    stream = fs.open_output_stream(staged)
                    current = [name, key, stream, staged, 0, 0]
                    if header is not None:
                        stream.write(header)
                        current[5] += 1
                chunk = values.slice(s, e - s)
                if times is not None:
                    n_times = times.slice(s, e - s)
                    for value, count in zip(chunk.to_pylist(), n_times.to_pylist()):
                        write_repeated(current[2], f"{value}\n".encode(), count)
                    written = pc.sum(n_times).as_py()
                    current[4] += written
                    current[5] += written + pc.sum(pc.multiply(n_times, breaks.slice(s, e - s))).as_py()
                    continue
                joined = pc.binary_join(
                    pa.ListArray.from_arrays(pa.array([0, e - s], pa.int32()), chunk), "\n")
                current[2].write(joined[0].as_buffer())
                current[2].write(b"\n")
                current[4] += e - s
                current[5] += (e - s) + pc.sum(breaks.slice(s, e - s)).as_py()
        close()
        if not done:
            return WrittenFiles()
        import pyarrow.parquet as pq

        columns = ["uid", "filename", "staged", "key", "n_values", "n_lines"]
        listing = f"{self._staging()}/{attempt}/files.parquet"
        pq.write_table(pa.table(dict(zip(columns, map(list, zip(*done))))), f"{stage}/files.parquet", filesystem=fs)
        return WrittenFiles(listing)

    def commit(self, messages: list) -> None:
        # One name for each task; :func:`_publish` reads the listings.
        fs, path = _fs(f"{self._staging()}/{COMMITTED}")
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(json.dumps([m.listing for m in messages if m is not None and m.listing]).encode())

    def abort(self, messages: list) -> None:
        remove_folder(self._staging())


def write_repeated(stream, line: bytes, times: int) -> None:
    """Write ``line`` so many times, in blocks of about a megabyte."""
    most = max(1, (1 << 20) // len(line))
    block = line * min(times, most)
    for _ in range(times // most):
        stream.write(block)
    stream.write(line * (times % most))


def remove_folder(path: str) -> None:
    import pyarrow.fs as pafs
    fs, name = _fs(path)
    if fs.get_file_info(name).type != pafs.FileType.NotFound:
        fs.delete_dir(name)


def move_into_place(staged: str, target: str) -> None:
    """Move a staged file to its final place, unless that has been done already."""
    import pyarrow.fs as pafs
    fs, final = _fs(target)
    source = _fs(staged)[1]
    if fs.get_file_info(source).type == pafs.FileType.NotFound and fs.get_file_info(final).type == pafs.FileType.File:
        return
    fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
    fs.move(source, final)


def _on_files(files: DataFrame, act: Callable) -> DataFrame:
    """``files`` as it is, after ``act(fs, rows)`` has run for each batch of its rows on the executors.

    A task can be run again, so ``act`` must bear finding its work done.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            with ThreadPoolExecutor(max_workers=MOVE_THREADS) as pool:
                list(pool.map(act, batch.to_pylist()))
            yield batch

    return files.repartition(tasks, "filename").mapInArrow(run, files.schema)


def _publish(spark: SparkSession, root: str, token: str, name: Column | None, overwrite: bool) -> None:
    """Name the staged files of write ``token``, move them into place and store its manifest.

    ``name`` is an expression over ``key, _index, _count`` for names that need every key.
    """
    staging = f"{root}/_staging-{token}"
    fs, path = _fs(f"{staging}/{COMMITTED}")
    with fs.open_input_stream(path) as committed:
        listings = json.loads(committed.read())
    files = (spark.read.schema(STAGED_SCHEMA).parquet(*listings) if listings
             else spark.createDataFrame([], STAGED_SCHEMA))
    if name is not None:
        files = ordered_index(files, "key").withColumn("filename", visible_name(name)).drop("_index", "_count")
    # A name that the store refuses, or one for two files, would stop the moves halfway.
    longest = F.array_max(F.transform(F.split("filename", "/"), F.octet_length))
    long, twice, example = files.groupBy("filename").agg(F.count(F.lit(1)).alias("n"), F.first(longest).alias("bytes")).agg(
        F.count_if(F.col("bytes") > MAX_NAME_BYTES), F.count_if(F.col("n") > 1), F.max_by("filename", "bytes")).first()
    if long or twice:
        remove_folder(staging)
        raise ValueError(f"{long} file names are too long, such as {example[:80]!r}...; write with shorten=True"
                         if long else "two files of one write got the same final name")

    def move(file: dict) -> None:
        move_into_place(file["staged"], f"{root}/{file['filename']}")

    def remove(file: dict) -> None:
        import pyarrow.fs as pafs
        fs, target = _fs(f"{root}/{file['filename']}")
        if fs.get_file_info(target).type == pafs.FileType.File:
            fs.delete_file(target)

    moved = _on_files(files, move).select(F.lit(token).alias("token"), "uid", "filename", "key", "n_values", "n_lines")
    moved.write.parquet(f"{root}/{MANIFEST_DIR}/{WRITE_COL}={token}")
    # Earlier files go last, when everything that replaces them is in place.
    if overwrite:
        every = read_manifest(spark, root)
        old = every.where(F.col("token") != token)
        tokens = [r.token for r in old.select("token").distinct().collect()]
        if tokens:
            kept = every.where(F.col("token") == token).select("filename")
            _on_files(old.select("filename").distinct().join(kept, "filename", "left_anti"), remove).count()
            for earlier in tokens:
                remove_folder(f"{root}/{MANIFEST_DIR}/{WRITE_COL}={earlier}")
    remove_folder(staging)


def file_digests(files: DataFrame, root: str, compression: str | None = None) -> DataFrame:
    """``files`` (with ``filename`` under ``root``) and what each holds: lines, bytes, last line, MD5.

    Adds ``n_read, n_bytes, last_line, digest``; files are streamed on the executors.
    ``compression`` "detect" reads files ending in ``.gz`` or ``.bz2`` uncompressed.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(file: dict) -> dict:
        fs, path = _fs(f"{root.rstrip('/')}/{file['filename']}")
        md5, lines, size, last = hashlib.md5(), 0, 0, b""
        with fs.open_input_stream(path, compression=compression) as stream:
            while data := stream.read(1 << 20):
                md5.update(data)
                lines += data.count(b"\n")
                size += len(data)
                # All since the last line feed but one.
                last = (last + data).rstrip(b"\n").rsplit(b"\n", 1)[-1] + b"\n" * data.endswith(b"\n")
        return {**file, "n_read": lines, "n_bytes": size, "last_line": last.rstrip(b"\n").decode(), "digest": md5.hexdigest()}

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            found = [read(file) for file in batch.to_pylist()]
            if found:
                kinds = [("n_read", pa.int64()), ("n_bytes", pa.int64()), ("last_line", pa.string()), ("digest", pa.string())]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([*batch.schema, *kinds]))

    schema = files.schema.add("n_read", "long").add("n_bytes", "long").add("last_line", "string").add("digest", "string")
    return files.repartition(tasks, "filename").mapInArrow(run, schema)


class NamedFilesDataSource(DataSource):
    """Write-only data source: rows ``name, key, value`` become one file per name."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "key string, value string"

    def writer(self, schema, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options)


def register(spark: SparkSession) -> None:
    if id(spark) not in _REGISTERED:
        spark.dataSource.register(NamedFilesDataSource)
        _REGISTERED.add(id(spark))


def output_exists(root: str) -> bool:
    import pyarrow.fs as pafs
    fs, path = _fs(root)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        return False
    if info.type == pafs.FileType.File:
        return True
    return len(fs.get_file_info(pafs.FileSelector(path, recursive=False))) > 0


def refuse_nulls(df: DataFrame, key: str, value: str, keep: list[str] | None = None) -> DataFrame:
    """Fail the job on a null key or value instead of writing it."""
    bad = F.col(key).isNull() | F.col(value).isNull()
    return df.select(
        *(keep or []),
        F.when(bad, F.raise_error(F.lit("keyed write refuses null keys and values")))
        .otherwise(F.col(key)).alias(key), F.col(value))


def visible_name(name: Column) -> Column:
    """Encode a leading '.' or '_' of a whole name (an empty key under an empty
    prefix), so that readers which skip hidden files still see the file."""
    return (F.when(name.startswith("."), F.concat(F.lit("%2E"), F.substring(name, 2, 1 << 20)))
            .when(name.startswith("_"), F.concat(F.lit("%5F"), F.substring(name, 2, 1 << 20)))
            .otherwise(name))


def write_named_files(df: DataFrame, root: str, key: str = "key", value: str = "value",
                      prefix: str = "", naming: str = "{key}-{uid}",
                      extension: str | None = None, header: str | None = None,
                      footer: str | None = None, shard_template: str | None = None,
                      mode: str = "error", num_partitions: int | None = None,
                      names: str | None = None, shorten: bool = False,
                      order_by: list[str] | None = None, times: str | None = None) -> DataFrame:
    """Write one file per distinct ``key`` under ``root`` and return this write's manifest.

    Names are ``prefix + naming + ext`` with ``{key}`` percent-encoded and
    ``{uid}`` the writing bundle's id; with ``shard_template`` they are
    ``prefix + template(index, count) + ext`` with keys numbered in code-point
    order.  ``header``/``footer``: optional first and last line of every file
    (None omits it, "" writes an empty line).  ``mode``: "error" (default)
    refuses an existing output, "overwrite" replaces the files of earlier
    writes recorded in its manifest, "append" adds files.  ``names`` names a
    column of ``df`` that holds each row's file name relative to ``root``
    instead (one name per key).  ``shorten`` ends names that are too long for a
    file system with a hash of the key; without it such a name fails the write
    before anything is published.  ``order_by`` names columns that order each file's lines.
    ``times`` names a column that says how often each row's value is written, so that
    repeated values need not be shuffled and sorted one by one.
    """
    root = root.rstrip("/")
    if mode not in ("error", "errorifexists", "overwrite", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode in ("error", "errorifexists") and output_exists(root):
        raise FileExistsError(f"output {root} exists; pass mode='overwrite' to replace it")
    spark = df.sparkSession
    ship_package(spark)
    register(spark)
    token = uuid.uuid4().hex
    places = [f"_order{i}" for i in range(len(order_by or []))]
    order = [F.col(c).alias(p) for c, p in zip(order_by or [], places)]
    repeats = ["times"] if times is not None else []
    order += [F.col(times).cast("long").alias("times")] if repeats else []
    if names is not None:
        rows = refuse_nulls(df.select(F.col(names).alias("name"), F.col(key).alias("key"), F.col(value).alias("value"),
                                      *order), "key", "value", ["name", *places, *repeats])
    else:
        # Names depend on the key only; the writer computes each once per file.
        rows = refuse_nulls(df.select(F.col(key).alias("key"), F.col(value).alias("value"), *order),
                            "key", "value", [*places, *repeats])
    group = "name" if "name" in rows.columns else "key"
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A fixed partition count: adaptive execution must not coalesce the keys
    # into a few tasks, since each task writes its keys' files sequentially.
    ordered = rows.repartition(parts, group).sortWithinPartitions(group, *places).drop(*places)
    (ordered.write.format(FORMAT)
     .mode("overwrite" if mode == "overwrite" else "append")
     .option("token", token)
     .option("header", json.dumps(header))
     .option("footer", json.dumps(footer))
     .option("prefix", json.dumps(prefix))
     .option("naming", json.dumps(naming))
     .option("extension", json.dumps(extension))
     .option("shard_template", json.dumps(shard_template))
     .option("shorten", json.dumps(shorten))
     .save(root))
    numbered = None if shard_template is None or names is not None else F.concat(
        F.lit(prefix), shard_name(F.lit(shard_template), F.col("_index"), F.col("_count")),
        F.lit(extension_text(extension)))
    _publish(spark, root, token, numbered, mode == "overwrite")
    return read_manifest(spark, root, token)


def read_manifest(spark: SparkSession, root: str, token: str | None = None) -> DataFrame:
    """The manifest of the writes under ``root`` (only write ``token`` if given)."""
    path = f"{root.rstrip('/')}/{MANIFEST_DIR}"
    manifest = read_or_empty(spark, MANIFEST_SCHEMA, path).drop(WRITE_COL)
    if token is not None:
        manifest = manifest.where(F.col("token") == token)
    return manifest


def relative_name(raw_path, root: str):
    """File name under ``root`` from a metadata path (a URI: '%' arrives as '%25')."""
    path = F.url_decode(F.replace(raw_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^.*?\\Q" + root.split("://")[-1].rstrip("/") + "\\E/", "")


def _text_under(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.schema("value string").option("lineSep", "\n")
            .option("recursiveFileLookup", "true").text(root.rstrip("/")))


def read_named_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the data files under ``root``: ``file_name`` (relative, decoded), ``line``.

    Lines end at '\\n' only, so a '\\r' before it stays part of the line.
    """
    df = _text_under(spark, root)
    return df.select(relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
                     F.col("value").alias("line"))


def named_file_stats(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    """Per data file under ``root``: ``file_name, n_lines`` (and ``n_distinct`` lines).

    Rows are grouped by the raw file path; names are decoded once per file.
    """
    df = _text_under(spark, root).select(F.col("_metadata.file_path").alias("p"),
                                         F.col("value").alias("line"))
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    if distinct:
        aggs.append(F.countDistinct("line").alias("n_distinct"))
    per_file = df.groupBy("p").agg(*aggs)
    return per_file.select(relative_name(F.col("p"), root).alias("file_name"),
                           *[a for a in ["n_lines", "n_distinct"] if a in per_file.columns])

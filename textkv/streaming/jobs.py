"""Structured Streaming jobs over delivered lines, sales and routed records.

Every job takes a streaming DataFrame (any source: files landing in a
folder, a queue), a checkpoint location and an output location, and runs
until the available input is processed (``availableNow``).  Stopping and
restarting with the same checkpoint continues where the job left off.

Running totals count every delivery, however late or out of order it comes, so
repeated deliveries are found by key alone, without a watermark: a watermark
would also drop first deliveries behind it.  The keys seen stay in the state
store, which therefore grows with the number of distinct records; it lies in
RocksDB, on disk.  Only the hourly sales close behind a watermark, on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.functions.text import is_blank, utc_day
from textkv.operators.lines import distinct_lines, explode_words
from textkv.session import RECOMMENDED_CONF
from textkv.sources.exact import partition_text, read_exact_lines
from textkv.streaming.tables import EpochTable


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and its result."""
    checkpoint: str
    output: str


# Every batch commits each partition of the state, changed or not, so there are only so many a core.
STATE_PARTITIONS_PER_CORE = 2
STATE_STORE = "spark.sql.streaming.stateStore"
# Queries of one session may start at the same time; its settings are changed by one of them at once.
_STARTING = Lock()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for the state of a query that starts within; one that resumes keeps those it has."""
    partitions = "spark.sql.shuffle.partitions"
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    wanted = {
        partitions: str(min(int(spark.conf.get(partitions)), most)),
        f"{STATE_STORE}.providerClass": RECOMMENDED_CONF[f"{STATE_STORE}.providerClass"],
        f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _run(spark: SparkSession, query_writer, checkpoint: str, name: str | None = None) -> None:
    writer = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    with _STARTING, _state_settings(spark):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def unique_lines(lines: DataFrame) -> DataFrame:
    """Lines with repeated deliveries of one (file_id, line_no) dropped."""
    return lines.dropDuplicates(["file_id", "line_no"])


def unique_sales(sales: DataFrame) -> DataFrame:
    """Sales with repeated deliveries of one record_id dropped."""
    return sales.dropDuplicates(["record_id"])


def stream_word_counts(lines: DataFrame, run: StreamRun) -> None:
    """Keep running case-sensitive word counts; each batch upserts the words it changed."""
    counts = explode_words(unique_lines(lines)).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    table = EpochTable(run.output, ["word"])
    _run(lines.sparkSession, counts.writeStream.outputMode("update").foreachBatch(table.write_batch), run.checkpoint)


WORD_COUNTS = "word string, count bigint"


def word_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return EpochTable(output, ["word"]).latest(spark, WORD_COUNTS)


def compact_word_counts(spark: SparkSession, output: str) -> None:
    """Store one record for each word, between two runs of :func:`stream_word_counts`."""
    EpochTable(output, ["word"]).compact(spark, WORD_COUNTS)


def stream_blank_lines(lines: DataFrame, run: StreamRun) -> None:
    """Keep per-file counts of non-null and blank lines."""
    per_file = unique_lines(lines).groupBy("file_id").agg(
        F.count("line").alias("n_lines"),
        F.count_if(is_blank("line")).cast("long").alias("empty_lines"))
    table = EpochTable(run.output, ["file_id"])
    _run(lines.sparkSession, per_file.writeStream.outputMode("update").foreachBatch(table.write_batch), run.checkpoint)


BLANK_LINES = "file_id bigint, n_lines bigint, empty_lines bigint"


def blank_lines_table(spark: SparkSession, output: str) -> DataFrame:
    return EpochTable(output, ["file_id"]).latest(spark, BLANK_LINES)


def compact_blank_lines(spark: SparkSession, output: str) -> None:
    """Store one record for each file, between two runs of :func:`stream_blank_lines`."""
    EpochTable(output, ["file_id"]).compact(spark, BLANK_LINES)


def stream_sales_totals(sales: DataFrame, run: StreamRun) -> None:
    """Keep per-person sale counts and totals, each record_id once; upsert per batch."""
    totals = unique_sales(sales).where(F.col("person").isNotNull()).groupBy("person").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count("amount").alias("n_amounts"),
        F.sum("amount").alias("total"))
    table = EpochTable(run.output, ["person"])
    _run(sales.sparkSession, totals.writeStream.outputMode("update").foreachBatch(table.write_batch), run.checkpoint)


SALES_TOTALS = "person string, n_sales bigint, n_amounts bigint, total double"


def sales_totals_table(spark: SparkSession, output: str) -> DataFrame:
    return EpochTable(output, ["person"]).latest(spark, SALES_TOTALS)


def compact_sales_totals(spark: SparkSession, output: str) -> None:
    """Store one record for each person, between two runs of :func:`stream_sales_totals`."""
    EpochTable(output, ["person"]).compact(spark, SALES_TOTALS)


def stream_windowed_sales(sales: DataFrame, run: StreamRun, lateness: str = "2 hours",
                          window: str = "1 hour") -> None:
    """Sales per person and hour of sale, emitted once the watermark closes the hour.

    The watermark trails the latest ``sold_at`` seen by ``lateness``.  An hour
    closes (is emitted, and its state dropped) in the first micro-batch that
    starts with the watermark past its end; sales arriving in that batch still
    count, sales arriving later are dropped (Spark filters late rows against
    the previous batch's watermark).  Output is appended to a Parquet table
    through Spark's exactly-once file sink.
    """
    timed = (sales.withWatermark("sold_at", lateness)
             .dropDuplicates(["record_id", "sold_at"])
             .where(F.col("person").isNotNull()))
    hourly = timed.groupBy(F.window("sold_at", window), "person").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total"))
    out = hourly.select("person", F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "n_sales", "total")
    _run(sales.sparkSession, out.writeStream.outputMode("append").format("parquet").option("path", run.output),
         run.checkpoint)


def windowed_sales_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("person string, window_start timestamp, window_end timestamp, "
                             "n_sales bigint, total double").parquet(output)


KEY_DIR_PREFIX = "k"


def stream_keyed_files(records: DataFrame, run: StreamRun, quarantine: str) -> None:
    """Append each batch's payloads to text files in their key's directory.

    Directories are ``key=k<route_key>`` so that the empty key has its own
    directory.  Each batch writes new files under ``epoch=<id>`` inside the
    key directory (a replayed batch rewrites only its own files), records
    ``route_key, n_values`` per key in a manifest, and quarantines records
    without key or payload.
    """
    data_path = f"{run.output}/data"
    manifest = EpochTable(f"{run.output}/manifest")
    held = EpochTable(quarantine)
    # Given a number, adaptive execution doesn't leave all the small files to one task.
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        ok = F.col("route_key").isNotNull() & F.col("payload").isNotNull()
        held.write_batch(batch.where(~ok).select("entry_id", "route_key", "payload"), epoch_id)
        good = batch.where(ok)
        manifest.write_batch(good.groupBy("route_key").agg(F.count(F.lit(1)).alias("n_values")),
                             epoch_id)
        (good.select(F.concat(F.lit(KEY_DIR_PREFIX), F.col("route_key")).alias("key"),
                     F.lit(epoch_id).cast("long").alias("epoch"), F.col("payload").alias("value"))
         .repartition(parts, "key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("key", "epoch").text(data_path))
        batch.unpersist()

    _run(records.sparkSession, records.writeStream.foreachBatch(write), run.checkpoint)


def keyed_files_lines(spark: SparkSession, output: str) -> DataFrame:
    """``route_key, line`` for every line of the keyed files (lines end at '\\n')."""
    df = read_exact_lines(spark, f"{output}/data")
    key = F.substr(partition_text(F.col("path"), "key"), F.lit(len(KEY_DIR_PREFIX) + 1))
    return df.select(key.alias("route_key"), "line")


def keyed_files_manifest(spark: SparkSession, output: str) -> DataFrame:
    return EpochTable(f"{output}/manifest").rows(spark, "route_key string, n_values bigint")


def stream_new_files_word_counts(files: DataFrame, lines: DataFrame, run: StreamRun) -> None:
    """Count the words of each newly listed file as it appears.

    ``files`` streams the listing (``file_id, modified_at``); ``lines`` is the
    lines table, which may hold repeated deliveries.  Each batch counts the
    words of its new files and stores them, with the file ids, as that batch's
    rows; the running counts are their sum.  A file listed again is skipped, one
    listed late is not.
    """
    counts = EpochTable(f"{run.output}/counts")
    seen = EpochTable(f"{run.output}/files")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        done = seen.rows(spark, "file_id bigint").where(F.col("epoch") != epoch_id)
        fresh = batch.groupBy("file_id").agg(F.max(utc_day("modified_at")).alias("day")) \
            .join(done.select("file_id"), "file_id", "left_anti").persist()
        # Repeats are removed among the new files' lines only.
        own = distinct_lines(lines.join(fresh, "file_id"), keep=["line", "day"])
        words = explode_words(own, keep=["day"])
        per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                             F.max("day").alias("last_day"))
        counts.write_batch(per_word, epoch_id)
        seen.write_batch(fresh.select("file_id"), epoch_id)
        fresh.unpersist()

    _run(files.sparkSession, files.writeStream.foreachBatch(write), run.checkpoint)


NEW_FILES_COUNTS = "word string, count bigint, last_day date"


def _by_word(stored: DataFrame) -> DataFrame:
    return stored.groupBy("word").agg(F.sum("count").cast("long").alias("count"),
                                      F.max("last_day").alias("last_day"))


def new_files_word_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return _by_word(EpochTable(f"{output}/counts").rows(spark, NEW_FILES_COUNTS))


def compact_new_files_word_counts(spark: SparkSession, output: str) -> None:
    """Store one record for each word, between two runs of :func:`stream_new_files_word_counts`.

    The files counted stay on record, as one part.
    """
    EpochTable(f"{output}/counts").compact(spark, NEW_FILES_COUNTS, _by_word)
    EpochTable(f"{output}/files").compact(spark, "file_id bigint")

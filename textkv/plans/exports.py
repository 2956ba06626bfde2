"""Exports that are kept whole over time: weekly snapshots by key, and restored text files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.functions.text import MICROS_PER_DAY, utc_week
from textkv.operators.lines import distinct_lines
from textkv.plans.routing import refusal_reasons, split_refused
from textkv.session import new_run_dir
from textkv.sinks.named_files import file_digests
from textkv.sinks.snapshots import SnapshotExport
from textkv.sinks.whole_files import EXTENSIONS, write_whole_files
from textkv.sources.tables import read_table


def export_weeks(records: DataFrame, export: SnapshotExport) -> None:
    """Publish a snapshot for each week with records that the export doesn't have yet.

    A week's export rewrites the keys that have records of that week, with all their
    payloads up to its end.  Weeks begin on Mondays, UTC.
    """
    week = utc_week("emitted_at")
    # A handful of dates, however many records there are.
    weeks = sorted(r.week for r in records.select(week.alias("week")).distinct().collect())
    published = set(export.snapshots())
    for monday in [w for w in weeks if w not in published]:
        # Plain comparisons of the stored column reach the Parquet scan.
        start, end = (F.timestamp_micros(F.unix_date(F.lit(day)).cast("long") * MICROS_PER_DAY)
                      for day in (monday, monday + timedelta(days=7)))
        so_far = records.where(F.col("emitted_at") < end)
        changed = so_far.where(F.col("emitted_at") >= start).select("route_key").distinct()
        export.publish(so_far.join(changed, "route_key", "left_semi"), monday, "route_key", "payload")


def route_export_snapshots(spark: SparkSession, data_dir: str, output: str | None = None,
                           quarantine: str | None = None) -> DataFrame:
    """Export the routed records week by week and report each snapshot's files as they read back.

    Run again over the same ``output``, it adds the weeks that are missing.  Records
    without key or payload are stored apart.
    """
    records = read_table(spark, data_dir, "routed_records")
    refusal_reasons(records).write.mode("overwrite").parquet(quarantine or new_run_dir(spark, "quarantine"))
    export = SnapshotExport(spark, output or new_run_dir(spark, "snapshots"))
    export_weeks(split_refused(records)[0], export)
    # Every file is read once, though many snapshots may list it.
    held = file_digests(export.written_files().select("filename"), export.root).select("filename", "n_read")
    return export.files().join(held, "filename").select(
        F.col("snapshot").alias("week"), F.col("key").alias("route_key"), F.col("written").alias("written_week"),
        F.col("n_read").alias("n_lines"))


def restore_text_files(spark: SparkSession, data_dir: str, output: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Rebuild each listed path's file from its lines, compressed as listed, and report what it holds.

    Of several files listed with one path the one changed last stands, then the one
    with the highest id.  Files are named by id; ``_paths`` under the output tells
    which path each is.  Null lines are stored apart, by file and line number.
    """
    last = F.max(F.struct("modified_at", "file_id", "compression")).alias("last")
    extension = F.lit("")
    for compression, ending in EXTENSIONS.items():
        extension = F.when(F.col("last.compression") == compression, ending).otherwise(extension)
    standing = read_table(spark, data_dir, "text_files").groupBy("path").agg(last).select(
        "path", "last.file_id", F.concat(F.lit("file-"), "last.file_id", F.lit(".txt"), extension).alias("filename"))
    lines = read_table(spark, data_dir, "text_lines")
    (lines.where("line IS NULL").select("file_id", "line_no").distinct()
     .write.mode("overwrite").parquet(quarantine or new_run_dir(spark, "refused-lines")))
    # Files without lines stay in the join, so that they are written too.
    named = standing.select("file_id", "filename").join(
        distinct_lines(lines.where("line IS NOT NULL")), "file_id", "left")
    root = output or new_run_dir(spark, "restored")
    files = write_whole_files(named, root, name="filename", line="line", order_by="line_no")
    standing.join(files, "filename").write.parquet(f"{root}/_paths")
    restored = spark.read.schema("path string, file_id bigint, filename string, n_lines bigint").parquet(f"{root}/_paths")
    return file_digests(restored, root, compression="detect").select("path", "file_id", "n_lines", "n_bytes", "digest")

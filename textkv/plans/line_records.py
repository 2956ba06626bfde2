"""Lines as records: messages parsed from log lines, and a cleaned table of all lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.functions.text import utc_day
from textkv.operators.lines import distinct_lines
from textkv.session import new_run_dir
from textkv.sinks.text import partition_name, partition_value
from textkv.sources.tables import read_table

# Year, day of the year, UTC time, level and message: '2026-035 10:38:44 INFO queue depth is 12'.
LOG_LINE = (r"(?s)\A([0-9]{4})-([0-9]{3}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) "
            r"([A-Za-z]+) (.+)\z")


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines by level and message pattern (numbers as '#'), with their times and peak hour.

    Lines are counted by hour first, so a frequent pattern is one row per hour
    when its peak is looked for.
    """
    lines = distinct_lines(read_table(spark, data_dir, "text_lines")).where(F.col("line").rlike(LOG_LINE))

    def part(i: int):
        return F.regexp_extract("line", LOG_LINE, i)

    first_day = F.unix_date(F.make_date(part(1).cast("int"), F.lit(1), F.lit(1)))
    next_year = F.unix_date(F.make_date(part(1).cast("int") + 1, F.lit(1), F.lit(1)))
    rows = lines.select(first_day.alias("first_day"), next_year.alias("next_year"),
                        part(2).cast("int").alias("day"),
                        (part(3).cast("int") * 3600 + part(4).cast("int") * 60 + part(5).cast("int")).alias("second"),
                        F.upper(part(6)).alias("level"),
                        F.regexp_replace(part(7), "[0-9]+", "#").alias("pattern"))
    rows = rows.where((F.col("day") >= 1) & (F.col("day") <= F.col("next_year") - F.col("first_day")))
    at = (F.col("first_day") + F.col("day") - 1).cast("long") * 86400 + F.col("second")
    hours = rows.select("level", "pattern", at.alias("at")).groupBy(
        "level", "pattern", F.floor(F.col("at") / 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    peak = F.max(F.struct("n", (-F.col("hour")).alias("back")))
    return hours.groupBy("level", "pattern").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
        peak.alias("peak")).select(
        "level", "pattern", "n", F.timestamp_seconds("first").alias("first_at"),
        F.timestamp_seconds("last").alias("last_at"),
        F.timestamp_seconds(F.col("peak.back") * -3600).alias("peak_hour"), F.col("peak.n").alias("peak_n"))


def text_table_load(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Load the cleaned lines into a table by source and day; returns what each partition holds.

    A file's source is the folder it lies in, its day that of its last change.
    Null lines and lines of unlisted files go to the quarantine table with the
    reason.  A load replaces the partitions that it brings and leaves others.
    """
    table = table_dir or new_run_dir(spark, "line-table")
    files = read_table(spark, data_dir, "text_files").select(
        "file_id", F.regexp_extract("path", r"/([^/]*)/[^/]*\z", 1).alias("source"),
        utc_day("modified_at").alias("day"))
    rows = distinct_lines(read_table(spark, data_dir, "text_lines")).join(files, "file_id", "left")
    reason = F.when(F.col("day").isNull(), "unlisted file").when(F.col("line").isNull(), "null line")
    (rows.select("file_id", "line_no", reason.alias("reason")).where("reason IS NOT NULL")
     .write.mode("overwrite").parquet(quarantine_dir or new_run_dir(spark, "refused-lines")))

    unmarked = F.when(F.col("line_no") == 1, F.regexp_replace("line", "\\A\ufeff", "")).otherwise(F.col("line"))
    good = rows.where(reason.isNull()).select(
        "file_id", "line_no", F.regexp_replace(unmarked, r"\r\z", "").alias("line"),
        partition_name("source").alias("source"), "day")
    # Rebalancing gives each partition few files, and a large one several tasks.
    (good.hint("rebalance", "source", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source", "day").parquet(table))
    stored = spark.read.schema("file_id bigint, line_no bigint, line string, source string, day date").parquet(table)
    per_file = stored.groupBy("source", "day", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("line")).alias("chars"))
    # An empty name is stored, and read back, as a missing one.
    return per_file.groupBy(F.coalesce(partition_value("source"), F.lit("")).alias("source"), "day").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_lines"), F.sum("chars").alias("n_chars"))

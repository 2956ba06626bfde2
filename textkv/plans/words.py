"""Word and line analytics over delivered text lines.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (a few also write side outputs).
Lines are keyed by ``(file_id, line_no)``; repeated deliveries of a line are
exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.functions.text import (WORD_PATTERN, ascii_lower, is_blank, utc_day,
                                   word_length_key, words)
from textkv.operators.lines import (blank_metric, count_words, distinct_lines,
                                    earliest_delivery, explode_words, line_flags)
from textkv.session import new_run_dir, shared_dir
from textkv.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return distinct_lines(read_table(spark, data_dir, "text_lines"), keep=keep)


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, count`` over lines that are already one row per line."""
    return count_words(lines)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines, case-sensitive."""
    return word_counts(_lines(spark, data_dir))


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its line and 1-based position in the line."""
    return explode_words(_lines(spark, data_dir), keep=["file_id", "line_no"], pos="pos")


def blank_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: non-null lines and blank lines.

    The job-wide blank-line counter is kept as an observation on the same pass;
    it is available as ``df.blank_lines_observation`` after the first action.
    """
    lines, obs = blank_metric(_lines(spark, data_dir), name="empty_lines")
    out = lines.groupBy("file_id").agg(
        F.count("line").alias("n_lines"),
        F.count_if(is_blank("line")).cast("long").alias("empty_lines"))
    out.blank_lines_observation = obs
    return out


def key_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct word with its length as a decimal string key and its occurrences."""
    counts = word_counts(_lines(spark, data_dir))
    return counts.select(word_length_key("word").alias("key"), F.col("word").alias("value"),
                         F.col("count").alias("n"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each file."""
    return count_words(_lines(spark, data_dir, keep=["line"]), by=["file_id"])


def file_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: line, null, blank and word counts and the longest line."""
    per_file = _lines(spark, data_dir).groupBy("file_id").agg(
        F.count("line").alias("n_lines"),
        F.count_if(F.col("line").isNull()).cast("long").alias("null_lines"),
        F.count_if(is_blank("line")).cast("long").alias("blank_lines"),
        F.sum(F.regexp_count("line", F.lit(WORD_PATTERN))).cast("long").alias("n_words"),
        F.max(F.length("line")).alias("max_chars"))
    files = read_table(spark, data_dir, "text_files").select("file_id", "path")
    joined = files.join(per_file, "file_id", "left")
    return joined.select(
        "file_id", "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_lines", "null_lines", "blank_lines", "n_words")],
        F.col("max_chars").cast("int").alias("max_chars"))


def case_folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts regardless of ASCII letter case, with the number of spellings seen."""
    counts = word_counts(_lines(spark, data_dir))
    return counts.groupBy(ascii_lower("word").alias("word")).agg(
        F.sum("count").cast("long").alias("count"),
        F.count(F.lit(1)).alias("n_forms"))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact totals: word occurrences, distinct words, distinct folded words, lines."""
    lines = _lines(spark, data_dir)
    counts = word_counts(lines)
    folded = counts.select(ascii_lower("word").alias("f")).distinct()
    zero = F.lit(0).cast("long")
    parts = (
        counts.select(F.col("count").alias("w"), F.lit(1).cast("long").alias("d"),
                      zero.alias("f"), zero.alias("l"))
        .unionByName(folded.select(zero.alias("w"), zero.alias("d"),
                                   F.lit(1).cast("long").alias("f"), zero.alias("l")))
        .unionByName(lines.select(zero.alias("w"), zero.alias("d"), zero.alias("f"),
                                  F.col("line").isNotNull().cast("long").alias("l"))))
    return parts.agg(
        F.coalesce(F.sum("w"), zero).alias("n_words"),
        F.coalesce(F.sum("d"), zero).alias("n_distinct"),
        F.coalesce(F.sum("f"), zero).alias("n_distinct_folded"),
        F.coalesce(F.sum("l"), zero).alias("n_lines"))


def line_quality_report(spark: SparkSession, data_dir: str,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Per file: lines, repeated deliveries, and counts of each kind of damaged line.

    Null lines are written with their ``file_id`` and ``line_no`` to a
    quarantine table (``quarantine_dir``, default a fresh run folder).
    """
    raw = read_table(spark, data_dir, "text_lines").select("file_id", "line_no", "line")
    # Copies are identical, so grouping on the line too keeps one group per line.
    per_line = raw.groupBy("file_id", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))
    quarantine = quarantine_dir or new_run_dir(spark, "null-lines")
    (per_line.where(F.col("line").isNull()).select("file_id", "line_no")
     .write.mode("overwrite").parquet(quarantine))
    line = F.col("line")
    flags = line_flags(line)
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("copies") - 1).cast("long").alias("n_repeated"),
        F.count_if(line.isNull()).cast("long").alias("n_null"),
        *[F.count_if(flags[k]).cast("long").alias(f"n_{k}")
          for k in ("bom", "replacement", "cr", "control", "long", "nonascii")])


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, by count descending then word ascending."""
    counts = word_counts(_lines(spark, data_dir))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each file.

    The rank filter lets Spark apply a per-partition group limit before the
    window's shuffle, so each file ships at most ``k`` rows per partition.
    """
    counts = count_words(_lines(spark, data_dir), by=["file_id"])
    w = Window.partitionBy("file_id").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("file_id", F.col("rank").cast("int").alias("rank"), "word", "count")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, distinct words and share of all occurrences per word length."""
    counts = word_counts(_lines(spark, data_dir))
    hist = counts.groupBy(F.length("word").cast("int").alias("word_length")).agg(
        F.sum("count").cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_distinct"))
    # One row per length: the window over all rows sees a few dozen rows.
    total = F.sum("n_words").over(Window.partitionBy())
    return hist.withColumn("share", F.col("n_words") / total)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, the files containing it and its total occurrences."""
    per_file = count_words(_lines(spark, data_dir), by=["file_id"])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("count").cast("long").alias("count"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency times natural-log inverse document frequency per file and word."""
    per_file = count_words(_lines(spark, data_dir), by=["file_id"])
    shared_dir(spark)
    per_file = per_file.checkpoint()
    n_files = per_file.select("file_id").distinct().count()
    file_totals = per_file.groupBy("file_id").agg(F.sum("count").alias("m"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = per_file.join(file_totals, "file_id").join(doc_freq, "word")
    tf = F.col("count") / F.col("m")
    idf = F.log(F.lit(float(n_files)) / F.col("df"))
    return scored.select("file_id", "word", tf.alias("tf"), idf.alias("idf"),
                         (tf * idf).alias("score"))


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each pair of consecutive words within a line."""
    ws = _lines(spark, data_dir).select(words("line").alias("ws")).where(F.size("ws") >= 2)
    n = F.size("ws") - 1
    pairs = ws.select(F.explode(F.arrays_zip(F.slice("ws", 1, n), F.slice("ws", 2, n)))
                      .alias("p"))
    return pairs.groupBy(F.col("p.0").alias("first_word"), F.col("p.1").alias("second_word")) \
        .agg(F.count(F.lit(1)).alias("count"))


def collocations(spark: SparkSession, data_dir: str, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Pairs of adjacent words, ignoring case, that occur far more often than chance would have it.

    The score is the log-likelihood ratio of the pair's four-cell table; 10.83 is
    exceeded by chance in one of a thousand cases.
    """
    shared_dir(spark)
    pairs = bigram_count(spark, data_dir).groupBy(
        ascii_lower("first_word").alias("first_word"), ascii_lower("second_word").alias("second_word")).agg(
        F.sum("count").cast("long").alias("count")).checkpoint()
    total = float(pairs.agg(F.sum("count")).first()[0] or 0)
    firsts = pairs.groupBy("first_word").agg(F.sum("count").alias("n_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("count").alias("n_second"))
    rows = pairs.where(F.col("count") >= min_count).join(firsts, "first_word").join(seconds, "second_word")
    k, a, b = F.col("count"), F.col("n_first"), F.col("n_second")

    def cell(n, first, second):
        return F.when(n > 0, n * F.log(n / (first * second / F.lit(total)))).otherwise(0.0)

    score = 2 * (cell(k, a, b) + cell(a - k, a, total - b) + cell(b - k, total - a, b)
                 + cell(total - a - b + k, total - a, total - b))
    return rows.select("first_word", "second_word", "count", (a * b / F.lit(total)).alias("expected"),
                       score.alias("score")).where((k > F.col("expected")) & (F.col("score") >= min_score))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank line texts found at two or more (file_id, line_no) positions."""
    lines = _lines(spark, data_dir).where(F.col("line").isNotNull() & ~is_blank("line"))
    per_file = lines.groupBy("line", "file_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy("line").agg(F.sum("n").cast("long").alias("n_positions"),
                                       F.count(F.lit(1)).alias("n_files"))
    return out.where(F.col("n_positions") >= 2)


def dedup_line_rows(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One row per (file_id, line_no) with its line and earliest read_at, stored as a table."""
    dedup = earliest_delivery(read_table(spark, data_dir, "text_lines"))
    target = table_dir or new_run_dir(spark, "dedup-lines")
    dedup.write.mode("overwrite").parquet(target)
    return spark.read.schema("file_id bigint, line_no bigint, line string, read_at timestamp") \
        .parquet(target)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: lines delivered more than 24 hours after the file was written."""
    lines = _lines(spark, data_dir, keep=["read_at"])
    files = read_table(spark, data_dir, "text_files").select("file_id", "path", "modified_at")
    delay_us = F.unix_micros("read_at") - F.unix_micros("modified_at")
    joined = lines.join(files, "file_id").select("file_id", "path", delay_us.alias("d"))
    out = joined.groupBy("file_id", "path").agg(
        F.count_if(F.col("d") > 24 * 3600 * 1_000_000).cast("long").alias("n_late"),
        (F.max("d") / 3.6e9).alias("max_delay_hours"))
    return out.where(F.col("n_late") > 0)


def daily_line_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of delivery: rows delivered, distinct lines, repeats, blank and null lines, words.

    Repeats are exact copies delivered the same day, so each day is counted
    on its own; one pass over the rows, then one row per line, then per day.
    """
    raw = read_table(spark, data_dir, "text_lines")
    per_line = raw.groupBy("file_id", "line_no", "line", utc_day("read_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("day").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        F.count_if(is_blank("line")).cast("long").alias("blank_lines"),
        F.count_if(F.col("line").isNull()).cast("long").alias("null_lines"),
        F.coalesce(F.sum(F.regexp_count("line", F.lit(WORD_PATTERN))), F.lit(0)).cast("long")
        .alias("n_words"))

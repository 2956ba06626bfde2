"""Whole jobs: word counts written as text, words written one file per length,
and the checks of what those writes left in storage.

A job takes an input location (required) and an output location; without an
output it writes ``counts.txt`` under the staging location, and with
neither it refuses to start.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from textkv.functions.text import format_pair, word_length_key
from textkv.operators.keyed import CollectValues, combine_per_key
from textkv.operators.lines import blank_metric, count_words, distinct_lines, explode_words
from textkv.operators.udfs import apply_table_function, word_offsets_udtf
from textkv.session import new_run_dir
from textkv.sinks.named_files import named_file_stats, write_named_files
from textkv.sinks.text import read_lines, write_lines
from textkv.sources.tables import SCHEMAS, read_table, table_path
from textkv.sources.text import literal_lines


def resolve_output(output: str | None, staging_location: str | None) -> str:
    """The output, else ``counts.txt`` under the staging location; neither is an error."""
    if output:
        return output
    if staging_location:
        return staging_location.rstrip("/") + "/counts.txt"
    raise ValueError("no output location: give an output or a staging location")


def read_line_input(spark: SparkSession, input_path: str, input_format: str = "table") -> DataFrame:
    """Input lines with a fixed schema.

    ``table``: a Parquet lines table (``file_id, line_no, line, read_at``),
    one row per line key.  ``text``: text files, one row per line.
    """
    if not input_path:
        raise ValueError("an input location is required")
    if input_format == "table":
        lines = spark.read.schema(SCHEMAS["text_lines"]).parquet(input_path)
        return distinct_lines(lines)
    if input_format == "text":
        return spark.read.schema("value string").text(input_path).select(
            F.col("value").alias("line"))
    raise ValueError(f"unknown input format {input_format!r}")


@dataclass
class JobResult:
    output: str
    empty_lines: int


def word_count_job(spark: SparkSession, input_path: str, output: str | None = None,
                   staging_location: str | None = None,
                   input_format: str = "table") -> JobResult:
    """Count words of the input, write 'word: count' lines, report blank lines.

    One pass: the blank-line counter is observed on the lines on their way
    to the tokenizer, so it costs no extra scan.  The metric is also saved
    as ``_metrics.json`` next to the output.
    """
    target = resolve_output(output, staging_location)
    lines, obs = blank_metric(read_line_input(spark, input_path, input_format),
                              name="empty_lines")
    counts = count_words(lines)
    write_lines(counts.select(format_pair("word", "count").alias("line")), target)
    empty = int(obs.get.get("empty_lines", 0))
    _save_metrics(target, {"empty_lines": empty})
    return JobResult(target, empty)


def _save_metrics(output: str, metrics: dict) -> None:
    import pyarrow.fs as pafs
    fs, path = (pafs.FileSystem.from_uri(output) if "://" in output
                else (pafs.LocalFileSystem(), output))
    with fs.open_output_stream(f"{path}/_metrics.json") as fh:
        fh.write(json.dumps(metrics).encode("utf-8"))


def literal_word_count(spark: SparkSession, lines: list[str], output: str) -> JobResult:
    """Count the words of in-memory lines and write 'word: count' lines."""
    obs_lines, obs = blank_metric(literal_lines(spark, lines), name="empty_lines")
    write_lines(count_words(obs_lines).select(format_pair("word", "count").alias("line")), output)
    return JobResult(output, int(obs.get.get("empty_lines", 0)))


def file_word_count(spark: SparkSession, data_dir: str, output: str | None = None,
                    staging_location: str | None = None) -> DataFrame:
    """Run the word-count job over the lines table and read its text output back."""
    if output is None and staging_location is None:
        staging_location = new_run_dir(spark, "wordcount-staging")
    result = word_count_job(spark, table_path(data_dir, "text_lines"), output, staging_location)
    back = read_lines(spark, result.output)
    back.empty_lines = result.empty_lines
    return back


def _length_pairs(lines: DataFrame) -> DataFrame:
    """Every word occurrence keyed by its length: ``key, value``."""
    words = explode_words(lines)
    return words.select(word_length_key("word").alias("key"), F.col("word").alias("value"))


def _counted_length_pairs(lines: DataFrame) -> DataFrame:
    """:func:`_length_pairs` with one row for each distinct word and how many ``times`` it occurs.

    Most words are of a few lengths, so one task writes a large part of all occurrences;
    it only has to sort the distinct words.
    """
    return _length_pairs(lines).groupBy("key", "value").agg(F.count(F.lit(1)).alias("times"))


def words_by_length_job(spark: SparkSession, input_path: str, output: str | None = None,
                        staging_location: str | None = None, mode: str = "error",
                        input_format: str = "table") -> tuple[str, DataFrame]:
    """Write every word occurrence into one file per word length; return (root, manifest).

    Files are named ``key + uid + '.txt'`` under the output prefix.
    """
    root = resolve_output(output, staging_location)
    pairs = _counted_length_pairs(read_line_input(spark, input_path, input_format))
    manifest = write_named_files(pairs, root, key="key", value="value", prefix="",
                                 naming="{key}{uid}", extension=".txt", mode=mode, times="times")
    return root, manifest


def words_by_length_files(spark: SparkSession, data_dir: str, output: str | None = None,
                          mode: str = "error") -> DataFrame:
    """Write words one file per length and report each file as read back from storage."""
    root, manifest = words_by_length_job(
        spark, table_path(data_dir, "text_lines"), output or new_run_dir(spark, "bylength"),
        mode=mode)
    per_file = named_file_stats(spark, root, distinct=True)
    return manifest.select("key", F.col("filename").alias("file_name")) \
        .join(per_file, "file_name").select("key", "file_name", "n_lines", "n_distinct")


def check_manifest(spark: SparkSession, root: str, manifest: DataFrame) -> None:
    """Fail unless the manifest lists exactly the data files under ``root``, with
    their line counts."""
    stored = named_file_stats(spark, root).withColumnRenamed("n_lines", "stored_lines")
    listed = manifest.select(F.col("filename").alias("file_name"), "n_lines")
    diff = listed.join(stored, "file_name", "full_outer").where(
        F.col("n_lines").isNull() | F.col("stored_lines").isNull()
        | (F.col("n_lines") != F.col("stored_lines")))
    bad = diff.limit(5).collect()
    if bad:
        raise AssertionError(f"manifest and storage differ, e.g. {bad}")


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-key manifest of the by-length write, checked against storage."""
    root, manifest = words_by_length_job(spark, table_path(data_dir, "text_lines"),
                                         new_run_dir(spark, "bylength"))
    check_manifest(spark, root, manifest)
    return manifest.groupBy("key").agg(F.count(F.lit(1)).alias("n_files"),
                                       F.sum("n_lines").cast("long").alias("n_lines"))


def shard_named_files(spark: SparkSession, data_dir: str, base: str = "words",
                      template: str = "-SSSSS-of-NNNNN", extension: str = ".txt",
                      output: str | None = None) -> DataFrame:
    """One file per word length named by its shard index and the file count."""
    root = output or new_run_dir(spark, "shards")
    pairs = _counted_length_pairs(distinct_lines(read_table(spark, data_dir, "text_lines")))
    manifest = write_named_files(pairs, root, key="key", value="value", prefix=base,
                                 shard_template=template, extension=extension,
                                 times="times")
    per_file = named_file_stats(spark, root)
    return manifest.select("key", F.col("filename").alias("file_name")) \
        .join(per_file, "file_name").select("key", "file_name", "n_lines")


def combine_words_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each length key's words with a user combiner (partial, then final)."""
    pairs = _length_pairs(distinct_lines(read_table(spark, data_dir, "text_lines")))
    return combine_per_key(pairs, "key", "value", CollectValues(),
                           "n_values bigint, n_distinct bigint, digest string")


def flat_map_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line through a user table function giving (char_offset, word) rows."""
    lines = distinct_lines(read_table(spark, data_dir, "text_lines"))
    return apply_table_function(lines, word_offsets_udtf(), "line", ["file_id", "line_no"],
                                ["char_offset", "word"])


def text_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the non-null lines as text and read them back; null lines are counted apart."""
    lines = distinct_lines(read_table(spark, data_dir, "text_lines"))
    rejected = Observation("rejected")
    counted = lines.observe(rejected, F.count_if(F.col("line").isNull()).alias("null_lines"))
    target = output or f"{new_run_dir(spark, 'roundtrip')}/lines"
    write_lines(counted.where(F.col("line").isNotNull()), target)
    back = read_lines(spark, target)
    back.null_lines = int(rejected.get.get("null_lines", 0))
    return back

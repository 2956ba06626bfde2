"""Keeping word counts current as new files are listed, one listing date at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.functions.text import utc_day
from textkv.operators.lines import distinct_lines, explode_words
from textkv.session import new_run_dir
from textkv.sinks.batch_table import BatchTable, in_batches
from textkv.sources.tables import read_table

SCHEMAS = {"counts": "word string, count bigint, last_day date", "files": "file_id bigint"}


def _by_word(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("count").cast("long").alias("count"),
                                      F.max("last_day").alias("last_day"))


class IncrementalWordCounts:
    """A stored word-count table that each listed file is counted into once.

    A merge stores its files' counts together with their ids, so a rerun or
    restart counts no file twice and a file listed late is counted when it comes.
    The current table adds up the merges.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.stored = BatchTable(spark, root, SCHEMAS)

    def merge(self, files: DataFrame, lines: DataFrame, batches_per_run: int | None = None) -> None:
        """Merge the files (``file_id, modified_at``) not merged yet, by listing date.

        ``lines`` may hold repeated deliveries.  They are removed after the
        lines of other files, so only the new files' lines are shuffled.
        """
        dated = files.groupBy("file_id").agg(F.max(utc_day("modified_at")).alias("day"))
        todo = self.stored.unseen(dated, "files", ["file_id"])
        days = [r.day for r in todo.select("day").distinct().orderBy("day").collect()]
        for some in in_batches(days, batches_per_run):
            # Files of another run's days are unaffected by what this loop commits.
            new = todo.where(F.col("day").isin(some))
            own = distinct_lines(lines.join(new, "file_id"), keep=["line", "day"])
            counts = explode_words(own, keep=["day"]).groupBy("word").agg(
                F.count(F.lit(1)).alias("count"), F.max("day").alias("last_day"))
            self.stored.commit({"counts": counts, "files": new.select("file_id")})

    def merge_by_date(self, files: DataFrame, lines: DataFrame) -> None:
        """Like :meth:`merge`, with a merge of its own for every listing date.

        All dates are counted in one pass over the lines and stored apart.
        """
        dated = files.groupBy("file_id").agg(F.max(utc_day("modified_at")).alias("day"))
        new = self.stored.unseen(dated, "files", ["file_id"])
        days = [r.day for r in new.select("day").distinct().orderBy("day").collect()]
        own = distinct_lines(lines.join(new, "file_id"), keep=["line", "day"])
        counts = explode_words(own, keep=["day"]).groupBy("word", "day").agg(
            F.count(F.lit(1)).alias("count"), F.max("day").alias("last_day"))
        self.stored.commit_each({"counts": counts, "files": new}, "day", days)

    def compact(self) -> None:
        """Store one row per word in place of one per word and merge."""
        self.stored.compact({"counts": _by_word})

    def table(self) -> DataFrame:
        return _by_word(self.stored.rows("counts"))


def _merged(spark: SparkSession, data_dir: str, root: str | None,
            batches_per_run: int | None) -> IncrementalWordCounts:
    table = IncrementalWordCounts(spark, root or new_run_dir(spark, "incremental"))
    table.merge(read_table(spark, data_dir, "text_files").select("file_id", "modified_at"),
                read_table(spark, data_dir, "text_lines"), batches_per_run=batches_per_run)
    return table


def incremental_word_count_merge(spark: SparkSession, data_dir: str, root: str | None = None,
                                 batches_per_run: int | None = None) -> DataFrame:
    """Merge the counts of listed files date by date and return the stored table."""
    return _merged(spark, data_dir, root, batches_per_run).table()


def compact_word_count_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored table after merging date by date and compacting it.

    ``n_records`` is the number of stored records that hold the word: one.
    """
    table = IncrementalWordCounts(spark, root or new_run_dir(spark, "incremental"))
    table.merge_by_date(read_table(spark, data_dir, "text_files").select("file_id", "modified_at"),
                        read_table(spark, data_dir, "text_lines"))
    table.compact()
    stored = table.stored.rows("counts")
    return stored.groupBy("word").agg(F.sum("count").cast("long").alias("count"),
                                      F.max("last_day").alias("last_day"),
                                      F.count(F.lit(1)).alias("n_records"))

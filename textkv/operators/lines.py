"""Operators over delivered lines: de-duplication, tokenizing and side metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from textkv.functions.text import is_blank, words
from textkv.sources.tables import stored_bytes

LINE_KEY = ["file_id", "line_no"]
# Stored bytes of the lines that one task de-duplicates; in memory they take several times as much.
TASK_BYTES = 16 << 20


def distinct_lines(lines: DataFrame, key: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per line key.

    Repeated deliveries of a line are exact copies, so dropping repeated rows
    of the carried columns keeps exactly one row per key.  Grouping on all
    carried columns stays in the hash aggregate (a ``first(line)`` would fall
    back to a sort-based aggregate).  Rows are shuffled on the key alone,
    which already places every copy of a line in one partition: hashing two
    numbers instead of whole lines, and no map-side table of full lines, since
    copies are too rare for a partial step to shrink the shuffle.  Only the
    key and ``keep`` columns are carried, so the scan reads just those.

    A task holds all lines of its partition in memory, so large tables get more
    partitions than the session sets.
    """
    key = key or LINE_KEY
    keep = [c for c in (keep if keep is not None else ["line"]) if c not in key]
    rows = lines.select(*key, *keep)
    parts = math.ceil(stored_bytes(lines) / TASK_BYTES)
    if parts > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(parts, *key).distinct()
    return rows.repartition(*key).distinct()


def earliest_delivery(lines: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per line key with its line and the earliest ``read_at``."""
    key = key or LINE_KEY
    return lines.groupBy(*key, "line").agg(F.min("read_at").alias("read_at"))


def explode_words(df: DataFrame, line: str = "line", keep: list[str] | None = None,
                  pos: str | None = None, word: str = "word") -> DataFrame:
    """One row per word occurrence, with ``keep`` columns and an optional 1-based ``pos``.

    Null lines and lines without words give no rows.  The explode runs in the
    JVM, fused with the scan in one code-generated stage.
    """
    keep = keep or []
    if pos is None:
        return df.select(*keep, F.explode(words(line)).alias(word))
    exploded = df.select(*keep, F.posexplode(words(line)).alias("_pos0", word))
    return exploded.select(*keep, (F.col("_pos0") + 1).cast("int").alias(pos), word)


def count_words(df: DataFrame, line: str = "line", by: list[str] | None = None) -> DataFrame:
    """Count each distinct word (case-sensitive), optionally per ``by`` columns.

    Plan: scan -> explode -> partial HashAggregate -> Exchange(word) -> final
    HashAggregate, so each partition ships one row per word it saw.
    """
    by = by or []
    return explode_words(df, line, keep=by).groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("count"))


def blank_metric(df: DataFrame, line: str = "line", name: str = "emptyLines",
                 observation: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Attach a job-wide counter of blank lines to the pass over ``df``.

    The counter is read from the observation after the first action on the
    returned DataFrame; it does not change the rows.
    """
    obs = observation or Observation(name)
    observed = df.observe(obs, F.count_if(is_blank(line)).alias(name))
    return observed, obs


def line_flags(line: Column) -> dict[str, Column]:
    """Per-line damage flags used by the line quality report."""
    return {
        "bom": line.startswith("\ufeff"),
        "replacement": F.instr(line, "\ufffd") > 0,
        "cr": line.endswith("\r"),
        "control": line.rlike("[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"),
        "long": F.length(line) > 10000,
        "nonascii": line.rlike("[^\\x00-\\x7F]"),
    }

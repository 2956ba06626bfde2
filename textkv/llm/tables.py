"""Helpers that the operators of this package share."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkv.session import new_run_dir
from textkv.sinks.named_files import remove_folder

# Shuffle files otherwise stay until the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders made by `written` within the innermost function that passes its steps.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Several later steps can then read it without computing it again, and a
    lost executor loses none of it.  The shuffle files that it took are removed.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, name)
    if (steps := _steps.get()) is not None:
        steps.append(folder)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(f"{folder}/rows")
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def stored_alone(name: str) -> Callable:
    """Decorates a function so that the table it returns is :func:`written`, and what it
    wrote on the way is removed.
    """
    def decorate(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(make)
        def run(*args, **kwargs) -> DataFrame:
            steps: list[str] = []
            outer = _steps.set(steps)
            try:
                table = make(*args, **kwargs)
            finally:
                _steps.reset(outer)
            result = written(table, name)
            for folder in steps:
                remove_folder(folder)
            return result
        return run
    return decorate


# Keys that hold at least this share of all rows are common; there are at most a million.
COMMON_SHARE = 1e-6


def joined_by_share(rows: DataFrame, found: DataFrame, key: str, n: str, total: int,
                    share: float | None = None) -> DataFrame:
    """``rows`` joined with ``found``, one row for each ``key`` that ``n`` of the ``total`` rows have.

    Common keys would crowd single tasks, so they are sent to where the rows are.
    They hold at least ``share`` of all rows (by default :data:`COMMON_SHARE`).
    """
    common = F.col(n) >= (share or COMMON_SHARE) * total
    few = F.broadcast(found.where(common))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(found.where(~common), key))


def crc_bucket(id_col: str, buckets: int) -> Column:
    """The CRC-32 of the id's decimal text modulo ``buckets``: a fixed split of documents."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def ascii_lowered(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` is far faster than ``translate`` and equal to it on pure ASCII,
    which a text is if it has as many bytes as characters.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))

"""Hooks for user logic: scalar functions, table functions and their runners.

Built-in operators never need these; they exist for a user's own per-row
logic.  Both run on Arrow batches (vectorized pandas UDF, Arrow-optimized
UDTF), never row-at-a-time pickled Python.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from textkv.functions.text import WORD_PATTERN
from textkv.session import ship_package

_WORD_RE = re.compile(WORD_PATTERN)


def format_count(key: pd.Series, n: pd.Series) -> pd.Series:
    """User scalar function: ``key + ': ' + n`` in decimal, one Arrow batch at a time."""
    return key + ": " + n.astype("int64").astype(str)


class WordOffsets:
    """User table function: one row per word of a line with its 0-based
    code-point offset.  A null line emits nothing."""

    def eval(self, line: str | None):
        if line is None:
            return
        for m in _WORD_RE.finditer(line):
            yield m.start(), m.group(0)


def format_count_udf():
    """:func:`format_count` as a vectorized pandas UDF."""
    return pandas_udf(format_count, "string")


def word_offsets_udtf():
    """:class:`WordOffsets` as a table function.

    Without Arrow, which would make a table of its own for the few words of each line.
    """
    return udtf(WordOffsets, returnType="char_offset int, word string", useArrow=False)


def apply_table_function(df: DataFrame, fn, arg: str, keep: list[str],
                         outputs: list[str]) -> DataFrame:
    """Run table function ``fn`` on column ``arg`` of each row (a lateral join).

    Returns ``keep`` columns plus the function's ``outputs``; rows for which
    the function emits nothing produce no output rows.
    """
    ship_package(df.sparkSession)
    return df.lateralJoin(fn(F.col(arg).outer())).select(*keep, *outputs)


def apply_scalar(df: DataFrame, fn, args: list[str], name: str) -> Column:
    """Column of a user scalar function over ``args``."""
    ship_package(df.sparkSession)
    return fn(*[F.col(a) for a in args]).alias(name)

"""Line sources: in-memory lines, text files and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line string"


def literal_lines(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """A DataFrame ``line string`` holding the given in-memory strings."""
    return spark.createDataFrame([(s,) for s in lines], LINE_SCHEMA)


def read_text(spark: SparkSession, path: str | list[str], line_sep: str | None = None,
              with_path: bool = False) -> DataFrame:
    """Read text files as one row per line, terminator removed.

    By default ``\\n``, ``\\r\\n`` and a lone ``\\r`` each end a line and gzip or
    bzip2 files are decompressed by extension.  ``line_sep="\\n"`` splits on
    ``\\n`` only, keeping a ``\\r`` before it.  ``with_path`` adds the source file.
    """
    reader = spark.read.schema("value string")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    cols = [F.col("value").alias("line")]
    if with_path:
        cols.append(F.col("_metadata.file_path").alias("path"))
    return df.select(*cols)


def int_range(spark: SparkSession, start: int, end: int, step: int = 1,
              num_partitions: int | None = None) -> DataFrame:
    """End-exclusive range of longs in column ``id``."""
    return spark.range(start, end, step, num_partitions)

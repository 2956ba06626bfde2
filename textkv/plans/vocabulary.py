"""Searching the text files, trends of their words, and probable misspellings.

Words are those of :mod:`textkv.functions.text`, with A-Z mapped to a-z.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.functions.text import WORD_PATTERN, ascii_lower, utc_week
from textkv.operators.lines import count_words, distinct_lines
from textkv.session import shared_dir
from textkv.sources.tables import read_table

SEARCHES = ("export tool", "Rights reserved", "tab separated values", "don't edit", "upload timeout")
# Longer words are compared by their halves, shorter ones by what is left when a letter goes.
LONG_WORD = 33


def _folded_lines(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    lines = distinct_lines(read_table(spark, data_dir, "text_lines"), keep=["line", *(keep or [])])
    return lines.withColumn("line", ascii_lower("line"))


def search_text_files(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES,
                      k: int = 10) -> DataFrame:
    """The ``k`` files that match each search best, by the summed tf-idf of its words.

    Only counts of searched words leave the pass over the lines; all other
    words of a file add up to one number.
    """
    asked = {s: set(re.findall(WORD_PATTERN, s.translate(str.maketrans(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))) for s in searches}
    pairs = spark.createDataFrame([(s, w) for s, words in asked.items() for w in sorted(words)],
                                  "search string, word string")
    wanted = sorted(set().union(*asked.values()))
    words = _folded_lines(spark, data_dir).select(
        "file_id", F.explode(F.regexp_extract_all("line", F.lit(WORD_PATTERN), 0)).alias("word"))
    shared_dir(spark)
    counts = (words.groupBy("file_id", F.when(F.col("word").isin(wanted), F.col("word")).alias("word"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("m", F.sum("n").over(Window.partitionBy("file_id"))).checkpoint())
    n_files = counts.select("file_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.col("n") / F.col("m") * F.log(F.lit(float(n_files)) / F.col("df"))
    found = (counts.join(spread, "word").join(pairs, "word").groupBy("search", "file_id")
             .agg(F.sum("n").alias("n_hits"), F.sum(score).alias("score")).where("score > 0"))
    best = Window.partitionBy("search").orderBy(F.round("score", 12).desc(), "file_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    files = read_table(spark, data_dir, "text_files").select("file_id", "path")
    return ranked.join(files, "file_id", "left").select(
        "search", "rank", "file_id", "path", "n_hits", "score")


def trending_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per week, the ``k`` words whose share of all words rose most against the week before.

    Rises are compared as exact fractions: within a week they have one common
    denominator, so their numerators decide.
    """
    lines = _folded_lines(spark, data_dir, ["read_at"]).withColumn("week", utc_week("read_at"))
    shared_dir(spark)
    counts = count_words(lines, by=["week"]).checkpoint()
    totals = counts.groupBy("week").agg(F.sum("count").alias("total"))
    before = totals.select(F.date_add("week", 7).alias("week"), F.col("total").alias("prev_total"))
    weeks = Window.partitionBy("word").orderBy("week")
    last = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("count").over(weeks))
    rows = (counts.withColumn("prev_count", F.coalesce(last, F.lit(0)))
            .join(totals.join(before, "week"), "week"))

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    rows = rows.withColumn("by", product("count", "prev_total") - product("prev_count", "total"))
    best = Window.partitionBy("week").orderBy(F.desc("by"), "word")
    ranked = rows.where("by > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    rise = F.col("count") / F.col("total") - F.col("prev_count") / F.col("prev_total")
    return ranked.select("week", "rank", "word", "count", "prev_count", rise.alias("rise"))


def _shortened(words: DataFrame) -> DataFrame:
    """Each word as it is (``at`` 0) and without each of its characters (``at``, ``letter``)."""
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    rows = words.where(F.length("word") <= LONG_WORD).select("word", "count", at)
    rest = F.concat(F.substr("word", F.lit(1), F.col("at") - 1), F.substr("word", F.col("at") + 1))
    return rows.select("word", "count", "at", F.substr("word", F.col("at"), F.lit(1)).alias("letter"),
                       F.when(F.col("at") == 0, F.col("word")).otherwise(rest).alias("key"))


def _halves(words: DataFrame) -> DataFrame:
    """The start and the end of each long word, one of which a single change leaves alone.

    The length of both follows from that of the shorter word of a pair, which
    may be the word itself or one a character shorter.
    """
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    rows = words.where(F.length("word") >= LONG_WORD).select("word", "count", shorter)
    half = F.floor((F.col("shorter") - 1) / 2).cast("int")
    ends = F.array(F.concat(F.lit("<"), F.left("word", half)), F.concat(F.lit(">"), F.right("word", half)))
    return rows.where(F.col("shorter") >= LONG_WORD).select("word", "count", "shorter", F.explode(ends).alias("key"))


def _one_change(a: Column, b: Column) -> Column:
    """Whether one added, removed or replaced character or one swap of neighbours parts a and b."""
    x, y = F.split(a, ""), F.split(b, "")
    differ = F.filter(F.sequence(F.lit(0), F.length(a) - 1), lambda i: F.get(x, i) != F.get(y, i))
    i, j = F.get(differ, F.lit(0)), F.get(differ, F.lit(1))
    swapped = (F.size(differ) == 2) & (j == i + 1) & (F.get(x, i) == F.get(y, j)) & (F.get(x, j) == F.get(y, i))
    return F.when(F.length(a) == F.length(b), (F.size(differ) == 1) | swapped).otherwise(
        F.levenshtein(a, b, 1) == 1)


def spelling_suggestions(spark: SparkSession, data_dir: str, min_length: int = 4,
                         ratio: int = 100) -> DataFrame:
    """Words one change away from a word at least ``ratio`` times as frequent, with that word.

    Two such words are equal once the right character is taken out of each, so
    an equi-join on shortened words finds all pairs; the places and characters
    taken out tell whether the pair is one change apart.
    """
    shared_dir(spark)
    counts = count_words(_folded_lines(spark, data_dir)).checkpoint()
    rare, common = counts.where(F.length("word") >= min_length), counts.where(F.col("count") >= ratio)

    def pairs(keyed, on: list[str]) -> DataFrame:
        right = keyed(common)
        right = right.select(*[F.col(c).alias(c if c in on else f"other_{c}") for c in right.columns])
        return keyed(rare).join(right, on).where(F.col("other_count") >= ratio * F.col("count"))

    same_place = (F.col("at") == 0) | (F.col("other_at") == 0) | (F.col("at") == F.col("other_at"))
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("letter") == F.col("other_letter"))
    columns = ["word", "count", "other_word", "other_count"]
    found = pairs(_shortened, ["key"]).where(same_place | swapped).select(columns).unionByName(
        pairs(_halves, ["key", "shorter"]).where(_one_change(F.col("word"), F.col("other_word"))).select(columns))
    best = F.min(F.struct((-F.col("other_count")).alias("n"), F.col("other_word").alias("word")))
    return found.groupBy("word", "count").agg(best.alias("best")).select(
        "word", "count", F.col("best.word").alias("suggestion"), (-F.col("best.n")).alias("suggestion_count"))

"""Estimates over words and sales in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.functions.text import utc_day
from textkv.operators.lines import count_words, distinct_lines, explode_words
from textkv.operators.sketches import bernoulli_sample, frequent_items
from textkv.plans.sales import unique_sales
from textkv.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(read_table(spark, data_dir, "text_lines"))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words (1% standard error) and the exact total."""
    words = explode_words(_lines(spark, data_dir))
    return words.agg(F.approx_count_distinct("word", rsd).cast("long").alias("n_distinct_est"),
                     F.count(F.lit(1)).alias("n_words"))


def heavy_hitter_words(spark: SparkSession, data_dir: str, min_share: float = 0.001,
                       error_share: float = 0.0001) -> DataFrame:
    """Words reaching ``min_share`` of all occurrences, counted within ``error_share``."""
    words = explode_words(_lines(spark, data_dir))
    return frequent_items(words, "word", min_share, error_share)


def approx_sale_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per person: exact count and approximate 50th, 90th and 99th percentile amounts.

    ``percentile_approx`` keeps a mergeable summary per person, so the hot
    person's partials are combined map-side like any aggregate; its rank
    error is about n / accuracy.
    """
    sales = unique_sales(spark, data_dir, ["person", "amount"]) \
        .where(F.col("person").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("person").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "person", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def sampled_word_count(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Word counts over a reproducible Bernoulli sample of lines, scaled up by 1/fraction."""
    sample = bernoulli_sample(_lines(spark, data_dir), ["file_id", "line_no"], fraction, seed)
    counts = count_words(sample)
    return counts.select("word", F.col("count").alias("sample_count"),
                         (F.col("count") / F.lit(fraction)).alias("count_est"))


def approx_distinct_sellers_daily(spark: SparkSession, data_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Per UTC day of sale: exact distinct sales and estimated distinct sellers."""
    sales = unique_sales(spark, data_dir, ["person", "sold_at"]).where(F.col("person").isNotNull())
    return sales.groupBy(utc_day("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.approx_count_distinct("person", rsd).cast("long").alias("sellers_est"))

"""Per-person sales analytics over delivered sale records.

A sale may be delivered more than once; its copies share ``record_id`` and
are identical, so each ``record_id`` counts once.  Persons compare exactly
(``'rep-0qz7'``, ``'REP-0QZ7'`` and ``' rep-0qz7'`` are three keys) and one
person may hold a large share of all sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.functions.text import utc_day, utc_day_text
from textkv.operators.keyed import Fanout, MeanOf, combine_per_key, sum_per_key
from textkv.operators.sketches import measured_fanout
from textkv.operators.udfs import apply_scalar, format_count_udf
from textkv.session import new_run_dir
from textkv.sources.tables import SCHEMAS, read_table
from textkv.sinks.batch_table import BatchTable, in_batches


def unique_sales(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """One row per ``record_id``.

    Copies of a sale are identical, so dropping repeated rows of the carried
    columns keeps one row per id, in a hash aggregate.  Rows shuffle on
    ``record_id`` alone, which places all copies together; copies are too
    rare for a map-side step to shrink the shuffle.
    """
    sales = read_table(spark, data_dir, "sales_records")
    cols = cols or ["person", "amount", "sold_at", "loaded_at"]
    return sales.select("record_id", *cols).repartition("record_id").distinct()


def _person_totals(sales: DataFrame, fanout: Fanout = None) -> DataFrame:
    sums = sum_per_key(sales.where(F.col("person").isNotNull()), "person", "amount",
                       fanout=fanout, stable_cols=["record_id"])
    return sums.select("person", F.col("n_rows").alias("n_sales"),
                       F.col("n_values").alias("n_amounts"), "total")


def sales_total_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: sales, sales with an amount, and the total amount (null if none)."""
    return _person_totals(unique_sales(spark, data_dir, ["person", "amount"]))


def hot_key_fanout_sum(spark: SparkSession, data_dir: str,
                       fanout: Fanout = None) -> DataFrame:
    """:func:`sales_total_per_person` with hot persons summed over partial groups first.

    Without a given ``fanout`` the persons' measured shares of the deliveries decide.
    Partial groups come from a hash of ``record_id``, so retries rebuild them.
    """
    if fanout is None:
        fanout = measured_fanout(read_table(spark, data_dir, "sales_records"), "person")
    return _person_totals(unique_sales(spark, data_dir, ["person", "amount"]), fanout=fanout)


def mean_sale_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: non-null amounts and their mean, through a user sum-and-count combiner."""
    sales = unique_sales(spark, data_dir, ["person", "amount"]).where(F.col("person").isNotNull())
    return combine_per_key(sales, "person", "amount", MeanOf(), "n bigint, mean double")


def format_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """'person: n' lines, n = the person's sales, formatted by a user scalar function."""
    sales = unique_sales(spark, data_dir, ["person"]).where(F.col("person").isNotNull())
    counts = sales.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(apply_scalar(counts, format_count_udf(), ["person", "n"], "line"))


def top_sellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` persons with the highest total, by total descending then person."""
    totals = sales_total_per_person(spark, data_dir).where(F.col("total").isNotNull())
    order = [F.col("total").desc(), F.col("person").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "person", "total", "n_sales")


def daily_sales_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and UTC day of sale: sales and total amount."""
    sales = unique_sales(spark, data_dir, ["person", "amount", "sold_at"]) \
        .where(F.col("person").isNotNull())
    return sales.groupBy("person", utc_day("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total"))


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of sale: sales, sales loaded over 24 hours late, their amount, worst delay."""
    sales = unique_sales(spark, data_dir, ["amount", "sold_at", "loaded_at"])
    delay = F.unix_micros("loaded_at") - F.unix_micros("sold_at")
    late = delay > 24 * 3600 * 1_000_000
    return sales.groupBy(utc_day("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_if(late).cast("long").alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_amount"),
        (F.max(delay) / 3.6e9).alias("max_delay_hours"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC arrival day: rows, distinct records or lines, and repeats."""
    sales = read_table(spark, data_dir, "sales_records").select(
        F.lit("sales").alias("feed"), utc_day("loaded_at").alias("day"),
        F.col("record_id").cast("string").alias("id"))
    lines = read_table(spark, data_dir, "text_lines").select(
        F.lit("lines").alias("feed"), utc_day("read_at").alias("day"),
        F.concat_ws(":", "file_id", "line_no").alias("id"))
    # Copies are identical, so they share a day: count copies per id first
    # (partial aggregation keeps the shuffle to distinct ids), then per day.
    per_id = sales.unionByName(lines).groupBy("feed", "day", "id").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_id.groupBy("feed", "day").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"))


def sales_merge_by_record(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                          batches_per_run: int | None = None) -> DataFrame:
    """Merge the daily delivery batches into a table keyed by ``record_id``.

    Batches are the UTC dates of ``loaded_at``; ``batches_per_run`` merges them
    in several runs.  See :func:`merge_sales`.
    """
    table = BatchTable(spark, table_dir or new_run_dir(spark, "sales-table"),
                       {"sales": SCHEMAS["sales_records"]})
    merge_sales(table, read_table(spark, data_dir, "sales_records"), batches_per_run)
    return stored_sales(table)


def merge_sales(table: BatchTable, sales: DataFrame, batches_per_run: int | None = None) -> None:
    """Merge the deliveries that ``table`` doesn't hold yet, whatever day they came on."""
    new = table.unseen(sales, "sales", ["record_id", "loaded_at"]).withColumn(
        "day", utc_day("loaded_at"))
    days = [r.day for r in new.select("day").distinct().orderBy("day").collect()]
    for some in in_batches(days, batches_per_run):
        # Repeated deliveries are exact copies.
        table.commit({"sales": new.where(F.col("day").isin(some)).drop("day").distinct()})


def stored_sales(table: BatchTable) -> DataFrame:
    """One row per ``record_id``: its earliest delivery."""
    first = table.rows("sales").groupBy("record_id").agg(
        F.min_by(F.struct("person", "amount", "sold_at", "loaded_at"), "loaded_at").alias("row"))
    return first.select("record_id", "row.*")


def person_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller keys equal after trimming spaces and folding A-Z to a-z, with their spellings."""
    sales = read_table(spark, data_dir, "sales_records").where(F.col("person").isNotNull())
    norm = F.translate(F.regexp_replace("person", r"^ +| +\z", ""),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    per_person = sales.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_person.groupBy(norm.alias("norm")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("person")).alias("variants"),
        F.sum("n").cast("long").alias("n_rows"))
    return grouped.where(F.col("n_variants") >= 2)

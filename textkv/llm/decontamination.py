"""Benchmark passages in training documents.

The benchmark's n-grams (windows of ten words) are broadcast; documents are
scanned for them.  A window covers exactly one of the short grams that start at
every seventh word of a document, so the scan looks up one gram in seven words
and compares the whole window only where a gram is found.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.llm.tables import ascii_lowered

# Characters between words, in text whose A-Z are lower-cased, and as it came.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# One broadcast holds at most so many probes and bytes of their text; a larger
# benchmark is looked up in several scans.
MAX_PROBES = 200_000
MAX_PROBE_BYTES = 64 << 20


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lowered(text), BREAKS), "")


def _gram_words(length: int) -> int:
    return max(1, length * 2 // 5)


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, n: int) -> DataFrame:
    """Each item's distinct windows: ``item, window`` (an array of words)."""
    words = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             _words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(n))
    return words.select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - length + 1),
        lambda i: F.slice("w", i, length))).alias("window")).distinct()


def _occurrences(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Where windows of ``length`` words stand in ``docs`` (``id, version, words``)."""
    g = _gram_words(length)
    step = length - g + 1
    probes = windows.where(F.size("window") == length).select(
        "window", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.lit(step)),
            lambda i: F.xxhash64(F.slice("window", i, g)))).alias("offset", "gram"))
    n_probes, size = probes.agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.array_join("window", " ")))).first()
    parts = max(1, math.ceil(max(n_probes / MAX_PROBES, (size or 0) / MAX_PROBE_BYTES)))
    scanned = docs.where(F.size("words") >= length).select(
        "id", "version", "words", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.size("words") - g + 1, F.lit(step)),
            lambda i: F.xxhash64(F.slice("words", i, g)))).alias("nth", "gram"))
    start = F.col("nth") * step - F.col("offset")
    same = (start >= 0) & (
        F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    return reduce(DataFrame.unionAll, [
        scanned.join(F.broadcast(probes.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)),
                     "gram").where(same)
        .select("id", "version", start.alias("start"), (start + length).alias("end"),
                F.xxhash64("window").alias("window_id")) for part in range(parts)])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", n: int = 10) -> DataFrame:
    """Contaminated documents: ``id, version, n_hit, items``.

    ``n_hit`` counts the document's words that stand inside any occurrence of a
    benchmark window, ``items`` lists the items (as sorted strings) whose
    windows occur; ``version`` is a hash of the text, which tells rows that
    share an id apart.  Items shorter than ``n`` words are one window; texts
    without words, null ones included, match nothing.  An item without an id
    marks words but is not listed.  Repeated rows count once.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col, n)
    distinct = windows.select("window").distinct()
    lengths = [r[0] for r in distinct.select(F.size("window")).distinct().collect()]
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        _words(F.col(text_col)).alias("words"))
    # An empty benchmark still gives a (void) scan, and so an empty result.
    hits = reduce(DataFrame.unionAll, [_occurrences(texts, distinct, length)
                                       for length in sorted(lengths) or [n]])

    doc = ["id", "version"]
    earlier = Window.partitionBy(doc).orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    new_from = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    by_window = (hits.withColumn("new", F.greatest(F.col("end") - new_from, F.lit(0)))
                 .groupBy(*doc, "window_id").agg(F.sum("new").alias("new")))
    items = windows.groupBy(F.xxhash64("window").alias("window_id")).agg(
        F.collect_set("item").alias("items"))
    return (by_window.join(items, "window_id").groupBy(doc)
            .agg(F.sum("new").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window."""
    found = find_contamination(docs, benchmark, id_col, text_col, **options)
    return docs.join(found, docs[id_col].eqNullSafe(found["id"])
                     & (F.xxhash64(docs[text_col]) == found["version"]), "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and from which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("v"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (counted.join(found, counted["doc_id"].eqNullSafe(found["id"])
                         & (counted["v"] == found["version"]), "left")
            .select("doc_id", "n_words", hit.alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    (hit > 0).alias("contaminated")))

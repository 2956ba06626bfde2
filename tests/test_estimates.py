"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from textkv.plans import estimates, sales, words


def test_approx_distinct_words(spark, sf001):
    est = estimates.approx_distinct_words(spark, sf001).first()
    exact = words.distinct_word_count(spark, sf001).first()
    assert est.n_words == exact.n_words
    assert abs(est.n_distinct_est - exact.n_distinct) <= 0.05 * exact.n_distinct


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in words.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.count_est for r in estimates.heavy_hitter_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert counts[w] <= est <= counts[w] + 0.0001 * total


def test_quantile_ranks(spark, sf001):
    amounts = sales.unique_sales(spark, sf001, ["person", "amount"]) \
        .where("person IS NOT NULL AND amount IS NOT NULL") \
        .groupBy("person").agg(F.sort_array(F.collect_list("amount")).alias("a"))
    by_person = {r.person: r.a for r in amounts.collect()}
    for r in estimates.approx_sale_quantiles(spark, sf001).collect():
        a = by_person[r.person]
        n = len(a)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(a) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_scaled(spark, sf001):
    a = {tuple(r) for r in estimates.sampled_word_count(spark, sf001).collect()}
    b = {tuple(r) for r in estimates.sampled_word_count(spark, sf001).collect()}
    assert a == b
    assert all(abs(est - sc / 0.01) < 1e-9 for _, sc, est in a)


def test_sellers_per_day(spark, sf001):
    exact = sales.unique_sales(spark, sf001, ["person", "sold_at"]).where("person IS NOT NULL") \
        .groupBy(F.to_date("sold_at").alias("day")) \
        .agg(F.count("*").alias("n"), F.countDistinct("person").alias("p"))
    want = {r.day: (r.n, r.p) for r in exact.collect()}
    for r in estimates.approx_distinct_sellers_daily(spark, sf001).collect():
        n, p = want[r.day]
        assert r.n_sales == n
        assert abs(r.sellers_est - p) <= 0.05 * p


def test_misra_gries_bounds_with_small_batches(spark):
    from collections import Counter

    from textkv.operators.sketches import frequent_items

    # Made-up items with a long tail, nulls included, counted in three-row batches.
    items = ["a"] * 40 + ["b"] * 25 + ["c"] * 12 + [f"t{i}" for i in range(60)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in items], "item string").repartition(4)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r.item: r.count_est for r in frequent_items(df, "item", 0.1, 0.05).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    exact = Counter(v for v in items if v is not None)
    total = sum(exact.values())
    assert {"a", "b"} <= set(got)
    for item, est in got.items():
        assert exact[item] <= est <= exact[item] + 0.05 * total
        assert exact[item] >= (0.1 - 0.05) * total

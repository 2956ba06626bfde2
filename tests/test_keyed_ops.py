"""Per-key sums, digests and user combiners: results independent of partitioning and fan-out."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from textkv.operators.keyed import CollectValues, MeanOf, MergeTree, combine_per_key, salt_column, sum_per_key
from textkv.operators.sorted_groups import sorted_digest


def _sales(spark, partitions):
    # Made-up sale amounts, exact in binary so the order of addition does not matter,
    # with one hot key holding most of the rows.
    rows = [(1, "p1", 1.5), (2, "p1", 2.25), (3, "p1", -0.75), (4, "p2", 10.0)]
    rows += [(100 + i, "hot", 0.5) for i in range(10000)]
    rows += [(20000, "p3", None)]
    return spark.createDataFrame(rows, "id long, key string, value double").repartition(partitions)


def test_partial_groups_do_not_depend_on_partitioning(spark):
    def groups(partitions):
        df = _sales(spark, partitions)
        return {(r.id, r.g) for r in df.select(
            "id", salt_column("key", {"hot": 16}, ["id"]).alias("g")).collect()}

    one = groups(1)
    assert one == groups(7) == groups(16)
    assert {g for i, g in one if i >= 100 and i < 10100} == set(range(16))
    assert {g for i, g in one if i < 100 or i >= 10100} == {0}


@pytest.mark.parametrize("partitions", [1, 4, 16])
@pytest.mark.parametrize("fanout", [None, 1, 8, {"hot": 16}, "rule"])
def test_sum_per_key_same_for_any_fanout(spark, partitions, fanout):
    if fanout == "rule":
        fanout = F.when(F.col("key") == "hot", 8)
    got = {r.key: (r.n_rows, r.n_values, r.total) for r in
           sum_per_key(_sales(spark, partitions), "key", "value", fanout=fanout,
                       stable_cols=["id"]).collect()}
    assert got == {"p1": (3, 3, 3.0), "p2": (1, 1, 10.0), "hot": (10000, 10000, 5000.0),
                   "p3": (1, 0, None)}


def _md5(values):
    return hashlib.md5("\n".join(sorted(values, key=lambda s: s.encode())).encode()).hexdigest()


def _words(spark, partitions):
    # Made-up words with duplicates, non-ASCII text and an empty value.
    vals = ["b", "a", "b", "", "é", "Z", "a\nb", "zz"] * 50 + [f"w{i}" for i in range(300)]
    rows = [(str(len(v) % 3), v) for v in vals] + [("hot", f"h{i % 97}") for i in range(3000)]
    return spark.createDataFrame(rows, "key string, value string").repartition(partitions), rows


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize("fanout", [None, {"hot": 8}])
def test_collect_combiner_matches_brute_force(spark, partitions, fanout):
    df, rows = _words(spark, partitions)
    got = {r.key: tuple(r)[1:] for r in combine_per_key(
        df, "key", "value", CollectValues(), "n_values bigint, n_distinct bigint, digest string",
        fanout=fanout).collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k]
        expected[k] = (len(vals), len(set(vals)), _md5(vals))
    assert got == expected


def test_mean_combiner(spark):
    got = {r.key: (r.n, r.mean) for r in combine_per_key(
        _sales(spark, 3), "key", "value", MeanOf(), "n bigint, mean double").collect()}
    assert got == {"p1": (3, 1.0), "p2": (1, 10.0), "hot": (10000, 0.5), "p3": (0, None)}


def test_sorted_digest_streams_groups(spark):
    df, rows = _words(spark, 4)
    nulls = spark.createDataFrame([("hot", None), ("only-null", None)], "key string, value string")
    got = {r.key: tuple(r)[1:] for r in sorted_digest(df.unionByName(nulls), "key", "value")
           .collect()}
    assert got["only-null"] == (0, 1, hashlib.md5(b"").hexdigest())
    hot = [v for k, v in rows if k == "hot"]
    assert got["hot"] == (len(hot), 1, _md5(hot))


def test_sorted_digest_runs_across_small_batches(spark):
    # Made-up values: empty strings, nulls, embedded newlines and non-ASCII,
    # in batches of three rows so that every key's run spans several batches.
    rows = [("a", v) for v in ["x", "", None, "y\nz", "é", "x", None, ""]]
    rows += [("b", None), ("c", "q")] + [("d", f"v{i % 5}") for i in range(17)]
    df = spark.createDataFrame(rows, "key string, value string").repartition(3)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r.key: tuple(r)[1:] for r in sorted_digest(df, "key", "value").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    for key in {k for k, _ in rows}:
        present = [v for k, v in rows if k == key and v is not None]
        n_null = sum(1 for k, v in rows if k == key and v is None)
        assert got[key] == (len(present), n_null, _md5(present))


def test_a_hot_key_is_sorted_by_several_tasks(spark, monkeypatch):
    # About 20 MB of one key between two small ones: its runs go through files.
    df = spark.range(40_000).selectExpr("'hot' AS key", "concat(sha2(string(id % 30000), 512), repeat('x', 400)) AS value")
    others = spark.createDataFrame([("a", "1"), ("z", None), ("z", "2"), (None, "3")], "key string, value string")
    digests = sorted_digest(df.unionByName(others), "key", "value")
    got = {r.key: tuple(r)[1:] for r in digests.collect()}
    values = [hashlib.sha512(str(i % 30000).encode()).hexdigest() + "x" * 400 for i in range(40_000)]
    assert got == {"hot": (40_000, 0, _md5(values)), "a": (1, 0, _md5(["1"])), "z": (1, 1, _md5(["2"])),
                   None: (1, 0, _md5(["3"]))}
    assert "rangepartitioning" in digests._jdf.queryExecution().toString().lower()


def test_merging_holds_few_accumulators():
    tree, held = MergeTree(CollectValues()), 0
    for i in range(5000):
        tree.add({i % 7: 1})
        held = max(held, sum(map(len, tree.levels)))
    assert held < 40 and tree.result() == {i: len(range(i, 5000, 7)) for i in range(7)}


def test_collect_extract_hashes_repeats_like_the_joined_text():
    fn = CollectValues()
    cases = [["a"] * 300000 + ["b"] * 3 + [""] * 2, ["x"], [""], ["a\nb", "é", "é", "zz"]]
    for values in cases:
        acc = fn.add_many(fn.create(), values)
        joined = "\n".join(sorted(values, key=lambda s: s.encode("utf-8")))
        want = (len(values), len(set(values)), hashlib.md5(joined.encode("utf-8")).hexdigest())
        assert fn.extract(acc) == want

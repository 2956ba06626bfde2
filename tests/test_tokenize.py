"""Tokenizer, blank-line test and the word-count composite on small built inputs."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textkv.functions.text import is_blank, words
from textkv.operators.lines import blank_metric, count_words, distinct_lines
from textkv.plans.jobs import literal_word_count
from textkv.sources.text import literal_lines

VERSE = [
    "To be, or not to be: that is the question: ",
    "Whether 'tis nobler in the mind to suffer ",
    "The slings and arrows of outrageous fortune, ",
    "Or to take arms against a sea of troubles, ",
]


def test_verse_word_counts(spark):
    counts = {r.word: r["count"] for r in count_words(literal_lines(spark, VERSE)).collect()}
    assert sum(counts.values()) == 34
    assert len(counts) == 29
    assert counts["to"] == 3
    assert counts["be"] == counts["of"] == counts["the"] == 2
    assert counts["'tis"] == counts["To"] == counts["The"] == counts["Or"] == 1


def test_literal_job_writes_pairs(spark, scratch):
    result = literal_word_count(spark, VERSE, f"{scratch}/out")
    lines = {r.value for r in spark.read.text(f"{scratch}/out").collect()}
    assert len(lines) == 29
    assert "to: 3" in lines and "'tis: 1" in lines
    assert result.empty_lines == 0


EDGE = [
    ("", [], True),
    ("   ", [], True),
    ("\t", [], True),
    ("\x01", [], True),
    ("\u00a0", [], False),
    ("\u2028", [], False),
    ("\u3000", [], False),
    ("123 ,,,", [], False),
    ("don't 'tis ''", ["don't", "'tis", "''"], False),
    ("caf\u00e9 na\u00efve", ["caf", "na", "ve"], False),
    ("a-b_c9d", ["a", "b", "c", "d"], False),
    (" lead", ["lead"], False),
    ("The the THE", ["The", "the", "THE"], False),
    ("a\U0001F600b", ["a", "b"], False),
    ("x\r", ["x"], False),
    ("\r", [], True),
]


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in EDGE] + [(None,)], "line string")
    got = df.select("line", words("line").alias("w"), is_blank("line").alias("b")).collect()
    by_line = {r.line: r for r in got}
    for line, expected_words, blank in EDGE:
        assert by_line[line].w == expected_words, line
        assert by_line[line].b == blank, line
    null_row = by_line[None]
    assert null_row.w is None and null_row.b is None


def test_blank_counter_observed_once(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in EDGE] + [(None,)], "line string")
    observed, obs = blank_metric(df, name="empty_lines")
    count_words(observed).collect()
    assert obs.get["empty_lines"] == sum(1 for _, _, blank in EDGE if blank)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ' -_9\u00e9\t\u00a0\U0001F600x")),
                        max_size=30), min_size=1, max_size=20))
def test_tokens_equal_python_findall(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.w for r in df.select("i", words("line").alias("w")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == re.findall(r"[a-zA-Z']+", s)


def test_word_count_plan_stays_in_the_jvm(spark):
    counts = count_words(literal_lines(spark, VERSE))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1
    assert "Generate" in plan


def test_count_words_by_file_keeps_key(spark):
    df = spark.createDataFrame([(1, "a b a"), (2, "a")], "file_id long, line string")
    got = sorted(tuple(r) for r in count_words(df, by=["file_id"]).collect())
    assert got == [(1, "a", 2), (1, "b", 1), (2, "a", 1)]


def test_large_tables_are_deduplicated_in_more_partitions(spark, scratch):
    # Digests stand in for text, since they hardly compress.
    rows = spark.range(300_000).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("line_no"),
                                       F.sha2(F.col("id").cast("string"), 512).alias("line"))
    path = f"{scratch}/all lines"
    rows.union(rows.where("line_no < 1000")).write.parquet(path)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = distinct_lines(spark.read.parquet(path)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) > 1
    assert sum(r["count"] for r in found) == 300_000

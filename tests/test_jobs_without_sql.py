"""Plans whose output has no fixed SQL form, checked by their laws and by brute force."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from textkv.plans import jobs, words
from textkv.operators.udfs import apply_table_function, word_offsets_udtf
from textkv.sources.tables import read_table


def test_table_function_offsets_law(spark, sf0001):
    rows = jobs.flat_map_udtf(spark, sf0001).collect()
    lines = {(r.file_id, r.line_no): r.line for r in
             read_table(spark, sf0001, "text_lines").dropDuplicates(["file_id", "line_no"])
             .collect()}
    expected = sorted((f, n, m.start(), m.group(0)) for (f, n), line in lines.items()
                      if line is not None for m in re.finditer(r"[a-zA-Z']+", line))
    assert sorted(tuple(r) for r in rows) == expected


def test_table_function_on_odd_lines(spark):
    # Made-up lines with accents, emoji and a null.
    df = spark.createDataFrame([(1, "café don't"), (2, None), (3, "\U0001F600ab c")],
                               "id int, line string")
    got = sorted(tuple(r) for r in apply_table_function(
        df, word_offsets_udtf(), "line", ["id"], ["char_offset", "word"]).collect())
    assert got == [(1, 0, "caf"), (1, 5, "don't"), (3, 1, "ab"), (3, 4, "c")]


def test_words_by_length_files(spark, sf0001):
    got = {r.key: r for r in jobs.words_by_length_files(spark, sf0001).collect()}
    expected = words.key_by_length(spark, sf0001).groupBy("key").agg(
        F.sum("n").alias("n"), F.count("*").alias("d")).collect()
    assert {k: (r.n_lines, r.n_distinct) for k, r in got.items()} == \
        {r.key: (r.n, r.d) for r in expected}
    for k, r in got.items():
        assert r.file_name.startswith(k) and r.file_name.endswith(".txt")


def test_word_count_scan_reads_only_needed_columns(spark, sf0001):
    plan = words.word_count(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string>" in plan
    assert "read_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_word_count_shuffles_lines_on_their_key_only(spark, sf0001):
    plan = words.word_count(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 2
    assert any("hashpartitioning(file_id#" in ln and "line#" not in ln for ln in exchanges)


def test_filters_reach_the_scan(spark, sf0001):
    records = read_table(spark, sf0001, "routed_records").where(F.col("route_key").isNotNull())
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(route_key)]" in plan


def test_words_of_lines_pass_without_a_table_for_each_line(spark):
    df = spark.createDataFrame([(1, "a b")], "id long, line string")
    found = apply_table_function(df, word_offsets_udtf(), "line", ["id"], ["char_offset", "word"])
    plan = found._jdf.queryExecution().toString()
    assert "BatchEvalPythonUDTF" in plan and "ArrowEvalPythonUDTF" not in plan

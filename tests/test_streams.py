"""Streaming jobs on small built inputs: restarts, repeats, late rows and quarantine."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from textkv.streaming import jobs as S

SALES = "record_id long, person string, amount double, sold_at timestamp, loaded_at timestamp"
RECORDS = "entry_id long, route_key string, payload string, emitted_at timestamp"


def _land(spark, rows, schema_with_strings, casts, path):
    df = spark.createDataFrame(rows, schema_with_strings)
    for col in casts:
        df = df.withColumn(col, F.to_timestamp(col))
    df.coalesce(1).write.mode("append").parquet(path)


def _sales_rows(spark, rows, path):
    _land(spark, rows, "record_id long, person string, amount double, sold_at string, "
                       "loaded_at string", ["sold_at", "loaded_at"], path)


def test_sales_totals_count_each_record_once_across_restarts(spark, scratch):
    # Made-up sales; record 2 is delivered twice, the second time after a restart.
    landing, run = f"{scratch}/in", S.StreamRun(f"{scratch}/ck", f"{scratch}/out")
    _sales_rows(spark, [(1, "p", 1.5, "2026-01-01 10:00:00", "2026-01-01 10:05:00"),
                        (2, "q", 2.0, "2026-01-01 10:00:00", "2026-01-01 10:06:00"),
                        (3, None, 9.0, "2026-01-01 10:00:00", "2026-01-01 10:07:00")], landing)
    S.stream_sales_totals(spark.readStream.schema(SALES).parquet(landing), run)
    _sales_rows(spark, [(2, "q", 2.0, "2026-01-01 10:00:00", "2026-01-01 10:06:00"),
                        (4, "p", None, "2026-01-02 10:00:00", "2026-01-02 10:05:00")], landing)
    S.stream_sales_totals(spark.readStream.schema(SALES).parquet(landing), run)
    got = {r.person: (r.n_sales, r.n_amounts, r.total)
           for r in S.sales_totals_table(spark, run.output).collect()}
    assert got == {"p": (2, 1, 1.5), "q": (1, 1, 2.0)}


def test_hourly_sales_drop_late_arrivals(spark, scratch):
    # Made-up sales: the 10:45 sale arrives after the batch that closed its hour.
    landing, run = f"{scratch}/in", S.StreamRun(f"{scratch}/ck", f"{scratch}/out")
    _sales_rows(spark, [(1, "p", 1.0, "2026-01-01 10:05:00", "2026-01-01 10:06:00"),
                        (2, "p", 2.0, "2026-01-01 10:30:00", "2026-01-01 10:31:00"),
                        (3, "p", 4.0, "2026-01-01 14:00:00", "2026-01-01 14:01:00")], landing)
    _sales_rows(spark, [(5, "p", 16.0, "2026-01-01 14:30:00", "2026-01-01 14:31:00")], landing)
    _sales_rows(spark, [(4, "p", 8.0, "2026-01-01 10:45:00", "2026-01-03 09:00:00")], landing)
    stream = spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).parquet(landing)
    S.stream_windowed_sales(stream, run, lateness="2 hours")
    rows = S.windowed_sales_table(spark, run.output).collect()
    ten = [r for r in rows if r.window_start.hour == 10]
    assert [(r.person, r.n_sales, r.total) for r in ten] == [("p", 2, 3.0)]


def test_keyed_file_sink_appends_once_and_quarantines(spark, scratch):
    # Made-up records: an empty key, a key with '/', a payload with a line break,
    # a null key and a null payload; the second arrival comes after a restart.
    landing = f"{scratch}/in"
    run = S.StreamRun(f"{scratch}/ck", f"{scratch}/out")
    quarantine = f"{scratch}/held"

    def land(rows):
        _land(spark, rows, "entry_id long, route_key string, payload string, emitted_at string",
              ["emitted_at"], landing)

    land([(1, "", "e1", "2026-01-01 00:00:00"), (2, "a/b", "x\ny", "2026-01-01 00:01:00"),
          (3, None, "lost", "2026-01-01 00:02:00")])
    S.stream_keyed_files(spark.readStream.schema(RECORDS).parquet(landing), run, quarantine)
    land([(4, "a/b", "z", "2026-01-02 00:00:00"), (5, "c", None, "2026-01-02 00:01:00")])
    S.stream_keyed_files(spark.readStream.schema(RECORDS).parquet(landing), run, quarantine)
    S.stream_keyed_files(spark.readStream.schema(RECORDS).parquet(landing), run, quarantine)
    lines = sorted((r.route_key, r.line) for r in S.keyed_files_lines(spark, run.output).collect())
    assert lines == [("", "e1"), ("a/b", "x"), ("a/b", "y"), ("a/b", "z")]
    written = {r.route_key: r.n for r in S.keyed_files_manifest(spark, run.output)
               .groupBy("route_key").agg(F.sum("n_values").alias("n")).collect()}
    assert written == {"": 1, "a/b": 2}
    held = sorted(r.entry_id for r in spark.read.parquet(quarantine).collect())
    assert held == [3, 5]


def test_new_files_are_counted_once(spark, scratch):
    # Made-up listing: file 1 is listed again in the second arrival.
    lines = spark.createDataFrame([(1, 1, "a b"), (2, 1, "b c"), (3, 1, "c")],
                                  "file_id long, line_no long, line string")
    landing, run = f"{scratch}/in", S.StreamRun(f"{scratch}/ck", f"{scratch}/out")
    schema = "file_id long, modified_at timestamp"

    def land(rows):
        _land(spark, rows, "file_id long, modified_at string", ["modified_at"], landing)

    land([(1, "2026-01-01 00:00:00"), (2, "2026-01-02 00:00:00")])
    S.stream_new_files_word_counts(spark.readStream.schema(schema).parquet(landing), lines, run)
    land([(1, "2026-01-01 00:00:00"), (3, "2026-01-03 00:00:00")])
    S.stream_new_files_word_counts(spark.readStream.schema(schema).parquet(landing), lines, run)
    got = {r.word: (r["count"], str(r.last_day))
           for r in S.new_files_word_counts_table(spark, run.output).collect()}
    assert got == {"a": (1, "2026-01-01"), "b": (2, "2026-01-02"), "c": (2, "2026-01-03")}


def test_state_is_on_disk_in_few_partitions(spark, scratch):
    # Made-up sales.  The session asks for more partitions than a small cluster has use for.
    _sales_rows(spark, [(1, "p", 1.5, "2026-01-01 10:00:00", "2026-01-01 10:05:00")], f"{scratch}/in")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", f"{S.STATE_STORE}.providerClass")}
    asked = {"spark.sql.shuffle.partitions": "60", f"{S.STATE_STORE}.providerClass":
             "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}
    try:
        for k, v in asked.items():
            spark.conf.set(k, v)
        S.stream_sales_totals(spark.readStream.schema(SALES).parquet(f"{scratch}/in"),
                              S.StreamRun(f"{scratch}/ck", f"{scratch}/out"))
        assert {k: spark.conf.get(k) for k in asked} == asked
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    with open(f"{scratch}/ck/offsets/0") as offsets:
        kept = json.loads(offsets.read().splitlines()[1])["conf"]
    assert int(kept["spark.sql.shuffle.partitions"]) == 2 * spark.sparkContext.defaultParallelism
    assert kept[f"{S.STATE_STORE}.providerClass"].endswith("RocksDBStateStoreProvider")


def test_keyed_files_of_a_batch_are_written_by_several_tasks(spark, scratch):
    # Made-up records with a key each.
    _land(spark, [(i, f"k{i}", "x", "2026-01-01 00:00:00") for i in range(40)],
          "entry_id long, route_key string, payload string, emitted_at string", ["emitted_at"], f"{scratch}/in")
    S.stream_keyed_files(spark.readStream.schema(RECORDS).parquet(f"{scratch}/in"),
                         S.StreamRun(f"{scratch}/ck", f"{scratch}/out"), f"{scratch}/held")
    tasks = {name.split("-")[1] for _, _, names in os.walk(f"{scratch}/out/data") for name in names
             if name.startswith("part-")}
    assert len(tasks) > 1

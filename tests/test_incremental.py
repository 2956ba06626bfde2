"""Stored tables fed by batches and by streams: every row merged exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from textkv.plans.incremental import SCHEMAS, IncrementalWordCounts
from textkv.plans.sales import merge_sales, stored_sales
from textkv.sinks.batch_table import PART_COL, BatchTable
from textkv.streaming import jobs as S


SALES = "record_id long, person string, amount double, sold_at timestamp, loaded_at timestamp"


def _sales(spark, rows):
    """Made-up sales ``record_id, person, amount, loaded_at``."""
    return spark.createDataFrame(rows, "record_id long, person string, amount double, t string").select(
        "record_id", "person", "amount", F.to_timestamp("t").alias("sold_at"),
        F.to_timestamp("t").alias("loaded_at"))


def _stored(table):
    return sorted((r.record_id, r.person, r.amount, str(r.loaded_at)[:13])
                  for r in stored_sales(table).collect())


def test_sales_merge_once_however_grouped(spark, scratch):
    # Record 2 is delivered again a day later.
    rows = [(1, "p", 1.0, "2026-01-01"), (2, "q", 2.0, "2026-01-01"), (2, "q", 2.0, "2026-01-02"),
            (3, None, None, "2026-01-02"), (4, "p", 4.0, "2026-01-03")]
    for per_run in (None, 1, 2):
        table = BatchTable(spark, f"{scratch}/{per_run}", {"sales": SALES})
        merge_sales(table, _sales(spark, rows), per_run)
        merge_sales(table, _sales(spark, rows), per_run)
        assert table.rows("sales").count() == 5
        assert _stored(table) == [(1, "p", 1.0, "2026-01-01 00"), (2, "q", 2.0, "2026-01-01 00"),
                                  (3, None, None, "2026-01-02 00"), (4, "p", 4.0, "2026-01-03 00")]


def test_late_sale_of_a_merged_day_is_merged(spark, scratch):
    table = BatchTable(spark, scratch + "/t", {"sales": SALES})
    merge_sales(table, _sales(spark, [(1, "p", 1.0, "2026-01-01 08:00:00")]))
    merge_sales(table, _sales(spark, [(1, "p", 1.0, "2026-01-01 08:00:00"),
                                      (2, "q", 2.0, "2026-01-01 09:00:00")]))
    assert [r[0] for r in _stored(table)] == [1, 2]


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_id long, t string").select(
        "file_id", F.to_timestamp("t").alias("modified_at"))


def _counts(table):
    return {r.word: (r["count"], str(r.last_day)) for r in table.table().collect()}


def test_word_counts_take_late_files_and_survive_stops_and_compaction(spark, scratch):
    # Line (1, 1) is delivered twice; file 3 is listed late, for a day merged before.
    lines = spark.createDataFrame([(1, 1, "a b"), (1, 1, "a b"), (2, 1, "b"), (3, 1, "a c"), (9, 1, "x")],
                                  "file_id long, line_no long, line string")
    first, all_files = [(1, "2026-01-01"), (2, "2026-01-02")], [
        (1, "2026-01-01"), (2, "2026-01-02"), (3, "2026-01-01")]
    table = IncrementalWordCounts(spark, scratch + "/t")
    table.merge(_files(spark, first), lines, batches_per_run=1)
    # A merge that wrote its counts and stopped before it was logged.
    (spark.createDataFrame([("c", 1, None)], SCHEMAS["counts"])
     .write.parquet(f"{table.stored.root}/counts/{PART_COL}=stopped"))
    assert _counts(table) == {"a": (1, "2026-01-01"), "b": (2, "2026-01-02")}
    table.compact()
    table.merge(_files(spark, all_files), lines)
    want = {"a": (2, "2026-01-01"), "b": (2, "2026-01-02"), "c": (1, "2026-01-01")}
    assert _counts(table) == want
    for _ in range(2):
        table.compact()
        assert _counts(table) == want
        assert table.stored.rows("counts").count() == 3
    table.merge(_files(spark, all_files), lines)
    assert _counts(IncrementalWordCounts(spark, scratch + "/t")) == want


def test_stream_word_counts_survive_restart(spark, scratch):
    # Made-up lines delivered in two arrivals; line (1, 2) is delivered twice.
    schema = "file_id long, line_no long, line string, read_at timestamp"
    first = [(1, 1, "a b a", "2026-01-01 00:00:00"), (1, 2, "b", "2026-01-01 01:00:00"),
             (1, 2, "b", "2026-01-01 01:00:00")]
    second = [(2, 1, "a c", "2026-01-02 00:00:00"), (2, 2, None, "2026-01-02 00:01:00"),
              (1, 2, "b", "2026-01-01 01:00:00")]
    landing = f"{scratch}/landing"
    run = S.StreamRun(f"{scratch}/ckpt", f"{scratch}/out")

    def arrive(rows):
        spark.createDataFrame(rows, "file_id long, line_no long, line string, t string") \
            .select("file_id", "line_no", "line", F.to_timestamp("t").alias("read_at")) \
            .coalesce(1).write.mode("append").parquet(landing)

    def stream():
        return spark.readStream.schema(schema).parquet(landing)

    arrive(first)
    S.stream_word_counts(stream(), run)
    arrive(second)
    S.stream_word_counts(stream(), run)
    S.stream_word_counts(stream(), run)
    got = {r.word: r["count"] for r in S.word_counts_table(spark, run.output).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_streams_count_unordered_deliveries_at_any_batch_size(spark, scratch):
    # Made-up sales over many days, in no order of time; record 7 is delivered twice.
    rows = [(i, f"p{i % 3}", 1.0, f"2026-01-{1 + i * 7 % 28:02d}") for i in range(40)]
    for i in range(8):
        _sales(spark, rows[i::8] + rows[7:8] * (i == 2)).coalesce(1).write.mode("append").parquet(
            f"{scratch}/in")
    for per_batch in (1, 2, 100):
        run = S.StreamRun(f"{scratch}/ck{per_batch}", f"{scratch}/out{per_batch}")
        S.stream_sales_totals(spark.readStream.schema(SALES).option("maxFilesPerTrigger", per_batch)
                              .parquet(f"{scratch}/in"), run)
        got = {r.person: r.n_sales for r in S.sales_totals_table(spark, run.output).collect()}
        assert got == {"p0": 14, "p1": 13, "p2": 13}


def test_word_counts_merge_each_date_apart(spark, scratch):
    # Made-up lines; file 3 is listed late, for a date merged already.
    lines = spark.createDataFrame([(1, 1, "a b"), (1, 1, "a b"), (2, 1, "b"), (3, 1, "a c")],
                                  "file_id long, line_no long, line string")
    table = IncrementalWordCounts(spark, scratch + "/t")
    table.merge_by_date(_files(spark, [(1, "2026-01-01"), (2, "2026-01-02")]), lines)
    assert table.stored.rows("counts").where("word = 'b'").count() == 2
    table.compact()
    for _ in range(2):
        table.merge_by_date(_files(spark, [(1, "2026-01-01"), (2, "2026-01-02"), (3, "2026-01-01")]), lines)
    table.compact()
    assert _counts(table) == {"a": (2, "2026-01-01"), "b": (2, "2026-01-02"), "c": (1, "2026-01-01")}
    assert table.stored.rows("counts").count() == 3


def test_compacted_stream_tables_read_the_same(spark, scratch):
    from textkv.streaming.tables import LOG_SCHEMA, EpochTable

    def batch(*rows):
        return spark.createDataFrame(rows, "word string, n long")

    table = EpochTable(scratch + "/t", ["word"])
    table.compact(spark, "word string, n long")
    table.write_batch(batch(("a", 1), ("b", 1)), 0)
    table.write_batch(batch(("a", 2)), 1)
    for _ in range(2):
        table.compact(spark, "word string, n long")
        assert sorted(map(tuple, table.rows(spark, "word string, n long").collect())) == [("a", 2, 1), ("b", 1, 1)]
    # The last batch comes again after a restart, then a new one.
    table.write_batch(batch(("a", 2)), 1)
    table.write_batch(batch(("c", 5), ("b", 3)), 2)
    # A compaction that stopped before its entry in the log.
    batch(("x", 9)).withColumn("epoch", F.lit(2).cast("long")).write.parquet(f"{scratch}/t-base/stopped")
    want = [("a", 2), ("b", 3), ("c", 5)]
    assert sorted(map(tuple, table.latest(spark, "word string, n long").collect())) == want
    table.compact(spark, "word string, n long")
    assert sorted(map(tuple, table.latest(spark, "word string, n long").collect())) == want
    assert table.rows(spark, "word string, n long").count() == 3
    assert spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/t-log").count() == 3

"""Misspellings, log messages and the loaded line table on small made-up lines."""

from __future__ import annotations

from datetime import datetime

from textkv.plans import line_records, vocabulary


def _tables(spark, folder, lines):
    at = datetime(2026, 1, 5)
    spark.createDataFrame([(1, i + 1, line, at) for i, line in enumerate(lines)],
                          "file_id long, line_no long, line string, read_at timestamp"
                          ).write.parquet(f"{folder}/text_lines.parquet")
    spark.createDataFrame([(1, "obj://a//x.txt", None, 1, at)],
                          "file_id long, path string, compression string, size_bytes long, modified_at timestamp"
                          ).write.parquet(f"{folder}/text_files.parquet")
    return folder


def test_misspellings_of_short_and_long_words(spark, scratch):
    long = "abcdefghijklmnopqrstuvwxyz" * 2
    near = {"hte": None, "form": "from", "fromm": "from", "frmo": "from", "fram": "from", "mfro": None,
            long[1:]: long, long + "a": long, long[:9] + "q" + long[10:]: long,
            long[:25] + "az" + long[27:]: long, long[:9] + "qq" + long[11:]: None}
    lines = ["From the " + long] * 100 + list(near)
    found = vocabulary.spelling_suggestions(spark, _tables(spark, scratch + "/words", lines)).collect()
    assert {r.word: r.suggestion for r in found} == {w: s for w, s in near.items() if s}


def test_log_lines_of_other_forms_are_left_out(spark, scratch):
    lines = ["2024-366 23:59:59 Info took 12 of 3456 s", "2026-366 00:00:00 INFO no such day", None, "",
             "2026-000 00:00:00 INFO no such day", "2026-001 24:00:00 INFO no such hour", "2026-001 00:00:00 INFO ",
             "2024-366 23:00:00 INFO took 1 of 2 s", " 2026-001 00:00:00 INFO late start"]
    got = line_records.log_message_patterns(spark, _tables(spark, scratch + "/log", lines)).collect()
    assert [(r.level, r.pattern, r.n, r.peak_n) for r in got] == [("INFO", "took # of # s", 2, 2)]


def test_loading_lines_again_changes_nothing(spark, scratch):
    data = _tables(spark, scratch + "/load", ["\ufeffa\r", "\ufeffb", None, ""])
    for _ in range(2):
        rows = line_records.text_table_load(spark, data, scratch + "/table", scratch + "/refused").collect()
        assert [(r.source, r.n_files, r.n_lines, r.n_chars) for r in rows] == [("", 1, 3, 3)]
        assert [tuple(r) for r in spark.read.parquet(scratch + "/refused").collect()] == [(1, 3, "null line")]

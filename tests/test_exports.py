"""Exports that are kept whole: snapshots of keyed files, ordered files joined from parts."""

from __future__ import annotations

import bz2
import gzip
import os
from datetime import date, datetime

import pytest

from textkv.operators.sketches import measured_fanout
from textkv.plans.exports import export_weeks
from textkv.sinks.batch_table import BatchTable
from textkv.sinks.snapshots import SnapshotExport
from textkv.sinks.whole_files import write_whole_files

WEEKS = [date(2026, 1, 5), date(2026, 1, 12)]


def _records(spark):
    rows = [("a", "one", datetime(2026, 1, 5)), ("b", "two\nlines", datetime(2026, 1, 11, 23, 59)),
            ("", "\ufeffthree", datetime(2026, 1, 6)), ("a", "four", datetime(2026, 1, 12))]
    return spark.createDataFrame(rows, "route_key string, payload string, emitted_at timestamp")


def _contents(export, snapshot):
    found = {}
    for r in export.files([snapshot]).collect():
        with open(f"{export.root}/{r.filename}", "rb") as file:
            found[r.key] = (r.written, sorted(file.read().decode().split("\n")[:-1]))
    return found


def test_each_week_is_a_snapshot_that_stays(spark, scratch):
    export = SnapshotExport(spark, f"{scratch}/export")
    export_weeks(_records(spark).where("emitted_at < '2026-01-12'"), export)
    first = {"a": (WEEKS[0], ["one"]), "b": (WEEKS[0], ["lines", "two"]), "": (WEEKS[0], ["\ufeffthree"])}
    assert _contents(export, WEEKS[0]) == first
    # Another process goes on with the next week.
    export = SnapshotExport(spark, export.root)
    export_weeks(_records(spark), export)
    assert export.snapshots() == WEEKS
    assert _contents(export, WEEKS[0]) == first
    assert _contents(export, WEEKS[1]) == {**first, "a": (WEEKS[1], ["four", "one"])}
    assert export.written_files().count() == 4  # unchanged keys were not written again


def test_repeating_an_export_changes_nothing(spark, scratch):
    export = SnapshotExport(spark, f"{scratch}/export")
    export_weeks(_records(spark), export)
    before = sorted(os.walk(export.root))
    export_weeks(_records(spark), SnapshotExport(spark, export.root))
    assert not export.publish(_records(spark), WEEKS[1], "route_key", "payload")
    assert sorted(os.walk(export.root)) == before
    with pytest.raises(ValueError, match="older"):
        export.publish(_records(spark), date(2025, 12, 29), "route_key", "payload")


def test_an_export_stopped_before_its_log_entry_can_be_run_again(spark, scratch, monkeypatch):
    export = SnapshotExport(spark, f"{scratch}/export")
    export_weeks(_records(spark).where("emitted_at < '2026-01-12'"), export)
    before = _contents(export, WEEKS[0])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(BatchTable, "_enter", stop)
        with pytest.raises(KeyboardInterrupt):
            export_weeks(_records(spark), export)
    again = SnapshotExport(spark, export.root)
    assert again.snapshots() == WEEKS[:1] and _contents(again, WEEKS[0]) == before
    export_weeks(_records(spark), again)
    assert _contents(again, WEEKS[1])["a"] == (WEEKS[1], ["four", "one"])


def test_a_large_file_is_joined_from_the_parts_of_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = [f"\ufeffline {i}\r" for i in range(5000)]
        rows = [(name, i, line) for name in ("big.gz", "big.bz2", "big") for i, line in enumerate(lines)]
        rows += [("empty.gz", None, None), ("nulls", 1, None), ("small", 2, ""), ("small", 7, "x"), ("small", 3, None)]
        df = spark.createDataFrame(rows, "name string, n long, line string").repartition(5)
        files = write_whole_files(df, f"{scratch}/out", "name", "line", "n")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r.filename: r.n_lines for r in files.collect()} == {
        "big.gz": 5000, "big.bz2": 5000, "big": 5000, "empty.gz": 0, "nulls": 0, "small": 2}
    text = "".join(line + "\n" for line in lines).encode()

    def stored(name, opened=open):
        with opened(f"{scratch}/out/{name}", "rb") as file:
            return file.read()

    assert stored("big") == stored("big.gz", gzip.open) == stored("big.bz2", bz2.open) == text
    assert stored("big.bz2").count(b"BZh9") > 1  # each part is a stream of its own
    assert stored("empty.gz", gzip.open) == stored("nulls") == b"" and stored("small") == b"\nx\n"
    assert not [f for f in os.listdir(f"{scratch}/out") if f.startswith("_staging")]
    with pytest.raises(FileExistsError):
        write_whole_files(df, f"{scratch}/out", "name", "line", "n")


def test_fanout_is_measured_for_hot_keys_only(spark):
    keys = ["hot"] * 6000 + ["warm"] * 500 + [f"k{i}" for i in range(3500)] + [None] * 500
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    found = measured_fanout(df, "k", min_share=0.04, groups=20)
    assert found == {"hot": 12, "warm": 2} or found == {"hot": 13, "warm": 2}
    assert measured_fanout(df.where("k = 'none'"), "k") == {}

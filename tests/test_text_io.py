"""Reading text files and writing plain lines."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from textkv.sources.tables import read_or_empty
from textkv.sources.text import int_range, read_text


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_line_terminators_bom_and_bad_bytes(spark, scratch):
    _write(f"{scratch}/a.txt", b"a\nb\r\nc\rd\n\ne")
    _write(f"{scratch}/b.txt", b"\xef\xbb\xbfx\n")
    _write(f"{scratch}/c.txt", b"a\xffb\n")
    _write(f"{scratch}/d.txt", b"")
    got = sorted(r.line for r in read_text(spark, scratch).collect())
    assert got == sorted(["a", "b", "c", "d", "", "e", "x", "a\ufffdb"])


def test_compressed_files(spark, scratch):
    _write(f"{scratch}/g.txt.gz", gzip.compress(b"g\nz\n"))
    _write(f"{scratch}/h.txt.bz2", bz2.compress(b"g\nz\n"))
    assert sorted(r.line for r in read_text(spark, scratch).collect()) == ["g", "g", "z", "z"]


def test_an_empty_table_takes_no_tasks(spark, scratch):
    empty = read_or_empty(spark, "word string, count bigint", f"{scratch}/nothing")
    assert empty.dtypes == [("word", "string"), ("count", "bigint")] and empty.collect() == []
    assert empty.rdd.getNumPartitions() == 0


def test_missing_glob_fails(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_text(spark, f"{scratch}/nothing-*.txt").collect()


def test_newline_only_reader_keeps_carriage_returns(spark, scratch):
    _write(f"{scratch}/r.txt", b"a\r\nb\rc\n")
    got = [r.line for r in read_text(spark, scratch, line_sep="\n").collect()]
    assert got == ["a\r", "b\rc"]


def test_doubled_range(spark):
    doubled = int_range(spark, 1, 100000, 1, 10).selectExpr("id * 2 AS value")
    assert doubled.rdd.getNumPartitions() == 10
    row = doubled.selectExpr("count(*) n", "min(value) lo", "max(value) hi", "sum(value) s").first()
    assert tuple(row) == (99999, 2, 199998, 9999900000)


def test_word_count_job_output_defaults(spark, scratch, sf0001):
    from textkv.plans.jobs import resolve_output, word_count_job
    from textkv.sources.tables import table_path
    assert resolve_output(None, "obj://stage/tmp/") == "obj://stage/tmp/counts.txt"
    assert resolve_output("", "obj://stage/tmp") == "obj://stage/tmp/counts.txt"
    with pytest.raises(ValueError):
        resolve_output(None, None)
    with pytest.raises(ValueError):
        word_count_job(spark, "", output=f"{scratch}/x")
    result = word_count_job(spark, table_path(sf0001, "text_lines"), staging_location=scratch)
    assert result.output == f"{scratch}/counts.txt"
    assert os.path.exists(f"{scratch}/counts.txt/_metrics.json")

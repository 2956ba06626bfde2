"""Keyed sinks: one directory per key, one named file per key, manifests and modes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from textkv.sinks.named_files import read_manifest, read_named_files, write_named_files
from textkv.sources.text import literal_lines
from textkv.operators.lines import explode_words

VERSE = [
    "To be, or not to be: that is the question: ",
    "Whether 'tis nobler in the mind to suffer ",
    "The slings and arrows of outrageous fortune, ",
    "Or to take arms against a sea of troubles, ",
]


def _pairs(spark):
    words = explode_words(literal_lines(spark, VERSE))
    return words.select(F.length("word").cast("string").alias("key"), F.col("word").alias("value"))


def _data_files(root):
    out = []
    for folder, dirs, files in os.walk(root):
        dirs[:] = [d for d in dirs if not d.startswith(("_", "."))]
        out += [os.path.join(folder, f) for f in files if not f.startswith(("_", "."))]
    return out


def test_words_by_length_named_files(spark, scratch):
    root = f"{scratch}/bylen"
    manifest = write_named_files(_pairs(spark), root, prefix="", naming="{key}{uid}",
                                 extension="txt")
    rows = manifest.collect()
    assert len(rows) == 8 and sum(r.n_lines for r in rows) == 34
    files = _data_files(root)
    assert sorted(os.path.basename(f) for f in files) == sorted(r.filename for r in rows)
    by_key = {r.key: r for r in rows}
    with open(os.path.join(root, by_key["1"].filename), "rb") as fh:
        assert fh.read() == b"a\n"
    with open(os.path.join(root, by_key["8"].filename), "rb") as fh:
        assert sorted(fh.read().decode().splitlines()) == ["question", "troubles"]
    assert by_key["3"].filename == "3" + by_key["3"].uid + ".txt"
    assert not [d for d in os.listdir(root) if d.startswith("_staging")]


@pytest.mark.parametrize("header,footer,expected", [
    (None, None, b"a\n"), ("BEGIN", "END", b"BEGIN\na\nEND\n"), ("", None, b"\na\n")])
def test_header_and_footer(spark, scratch, header, footer, expected):
    root = f"{scratch}/framed"
    pairs = _pairs(spark).where(F.col("key") == "1")
    write_named_files(pairs, root, prefix="", naming="{key}", extension=None,
                      header=header, footer=footer)
    with open(f"{root}/1", "rb") as fh:
        assert fh.read() == expected


def test_names_extensions_and_shards(spark, scratch):
    df = spark.createDataFrame([("3", "x"), ("a/b", "y"), ("C", "1"), ("A", "2"), ("B", "3")],
                               "key string, value string")
    root = f"{scratch}/n1"
    write_named_files(df.where("key = '3'"), root, prefix="", naming="{key}{uid}",
                      extension=".txt")
    (only,) = _data_files(root)
    assert os.path.basename(only).startswith("3") and only.endswith(".txt")
    root = f"{scratch}/n2"
    write_named_files(df.where("key = 'a/b'"), root, prefix="len-", naming="{key}",
                      extension=".txt")
    assert [os.path.basename(f) for f in _data_files(root)] == ["len-a%2Fb.txt"]
    root = f"{scratch}/n3"
    write_named_files(df.where("key in ('A', 'B', 'C')"), root, prefix="file",
                      shard_template="-SSS-of-NNN", extension=".txt")
    names = {r.key: r.filename for r in read_manifest(spark, root).collect()}
    assert names == {"A": "file-000-of-003.txt", "B": "file-001-of-003.txt",
                     "C": "file-002-of-003.txt"}


def test_empty_input_writes_no_files(spark, scratch):
    empty = spark.createDataFrame([], "key string, value string")
    rows = write_named_files(empty, f"{scratch}/e").collect()
    assert rows == [] and _data_files(f"{scratch}/e") == []


def test_modes(spark, scratch):
    df = spark.createDataFrame([("k1", "a"), ("k2", "b")], "key string, value string")
    root = f"{scratch}/m"
    write_named_files(df, root, naming="{key}", extension="txt")
    with pytest.raises(FileExistsError):
        write_named_files(df, root, naming="{key}", extension="txt")
    assert sorted(os.path.basename(f) for f in _data_files(root)) == ["k1.txt", "k2.txt"]
    write_named_files(df.where("key = 'k2'"), root, naming="{key}", extension="txt",
                      mode="overwrite")
    assert [os.path.basename(f) for f in _data_files(root)] == ["k2.txt"]


def test_failed_write_leaves_no_files(spark, scratch):
    df = spark.createDataFrame([("k1", "a"), ("k2", None)], "key string, value string")
    root = f"{scratch}/fail"
    with pytest.raises(Exception):
        write_named_files(df, root, naming="{key}", extension="txt")
    assert _data_files(root) == []
    assert not [d for d in os.listdir(root) if d.startswith("_staging")] if os.path.exists(root) \
        else True


def test_hidden_prefixes_are_encoded(spark, scratch):
    df = spark.createDataFrame([("_x", "a"), (".y", "b"), ("", "c")], "key string, value string")
    root = f"{scratch}/h"
    write_named_files(df, root, prefix="", naming="{key}", extension="txt")
    names = sorted(os.path.basename(f) for f in _data_files(root))
    assert names == ["%2Etxt", "%2Ey.txt", "%5Fx.txt"]


ODD_KEYS = ["", "a", "_lead", ".dot", "a/b", "tn-0003%2F", "Zoë-ünï", "数据-07", "x y",
            "a\\b", "~-._", "k" * 180, "\U0001F600"]


def test_long_names_fail_before_anything_is_replaced_or_are_shortened(spark, scratch):
    import pytest

    from textkv.sinks.named_files import read_named_files, write_named_files

    def lines():
        return sorted(r.line for r in read_named_files(spark, scratch + "/out").collect())

    rows = spark.createDataFrame([("a", "1"), ("\u4e2d" * 100, "2")], "key string, value string")
    write_named_files(rows.where("key = 'a'"), scratch + "/out", naming="{key}")
    with pytest.raises(Exception, match="too long"):
        write_named_files(rows, scratch + "/out", naming="{key}", mode="overwrite")
    assert lines() == ["1"]
    write_named_files(rows, scratch + "/out", naming="{key}", mode="overwrite", shorten=True)
    assert lines() == ["1", "2"]


def test_values_are_written_as_often_as_their_row_says(spark, scratch):
    # Made-up words; one value holds a line break, and one fills more than a block.
    rows = [("k", "a", 3), ("k", "x\ny", 2), ("j", "b" * 1000, 2500)]
    df = spark.createDataFrame(rows, "key string, value string, times long")
    manifest = write_named_files(df, f"{scratch}/out", naming="{key}", times="times")
    assert sorted((r.key, r.n_values, r.n_lines) for r in manifest.collect()) == [("j", 2500, 2500), ("k", 5, 7)]
    with open(f"{scratch}/out/k") as k, open(f"{scratch}/out/j") as j:
        assert sorted(k.read().splitlines()) == ["a"] * 3 + ["x"] * 2 + ["y"] * 2
        assert j.read() == ("b" * 1000 + "\n") * 2500

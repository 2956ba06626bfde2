"""Tokens of two tokenizers aligned over the bytes of a text.

A is a byte-level vocabulary of the ``tokenizers`` library, B one of ``sentencepiece``,
which puts a space before each text; A is given that space.  The positions at which
tokens of both end cut the text into groups, and tokens of one group are linked.

The tokenizers' own spans give the ends coarsely.  Where a character is cut into
several tokens, all of them span the whole character; their decoded bytes tell where
each of them ends.

Neither vocabulary joins the end of a word with the white space that follows it.  Texts
are therefore cut there, and each distinct piece is aligned once and kept for a while.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.llm.tables import joined_by_share, written
from textkv.session import ship_package

# Pieces of a text: white space and the word after it, U+001C to U+001F being no white
# space to either tokenizer.  What a text ends with stays with its last word.  Marks at
# the end of a word are a piece of their own: neither vocabulary joins them with letters
# (only "²." is a token, so U+00B2 ends no such word).
SPACE, MARKS = r"[^\S\x1c-\x1f]", "[!#$%&*,.?]+"
PIECE = re.compile(rf"{SPACE}*[^\W\d_]+(?<!\u00b2)(?={MARKS}(?:{SPACE}|\Z))"
                   rf"|{SPACE}*[\S\x1c-\x1f]+(?:{SPACE}+\Z)?|{SPACE}+")
PIECES_KEPT = 400_000
TEXTS_AT_ONCE = 256
# Groups with more links than this are counted by their distinct ids.
MANY_LINKS = 4096
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


@dataclass
class Pieces:
    """Aligned pieces of text, numbered in order."""

    groups: list[str]
    counts: np.ndarray  # [piece, 3]: tokens of A and of B, groups; no groups if not spelt exactly
    sizes: np.ndarray  # how many of the entries below are the piece's
    pairs: np.ndarray  # id of A * 2**32 + id of B
    links: np.ndarray  # how often the pair is linked

    @staticmethod
    def joined(parts: list[Pieces]) -> Pieces:
        return Pieces([g for p in parts for g in p.groups], *(
            np.concatenate([getattr(p, c) for p in parts]) for c in ("counts", "sizes", "pairs", "links")))


def no_pieces(n: int = 0) -> Pieces:
    """``n`` pieces that some tokenizer doesn't spell."""
    nothing = np.zeros(0, "i8")
    return Pieces([""] * n, np.zeros((n, 3), "i8"), np.zeros(n, "i8"), nothing, nothing)


def entries_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions from each start on, ``sizes`` of them, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def byte_values() -> dict[str, int]:
    """The byte for each character that byte-level vocabularies write.

    Printable characters of Latin-1 stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_positions(text: str) -> np.ndarray:
    """Where each character begins in UTF-8, and where the text ends."""
    code = np.frombuffer(text.encode("utf-32-le"), "<u4")
    width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
    return np.concatenate([[0], np.cumsum(width)])


class Aligner:
    """Aligns texts; keeps the pieces seen lately."""

    def __init__(self, a_file: str, b_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        value, size_a, size_b = byte_values(), self.a.get_vocab_size(), self.b.get_piece_size()
        # Special tokens may use other characters; no text is encoded to them.
        self.bytes_a = [bytes(value.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(size_a)]
        self.is_byte = np.array([self.b.is_byte(i) for i in range(size_b)])
        names = [self.b.id_to_piece(i) for i in range(size_b)]
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if byte else name.replace("▁", " ").encode()
                        for name, byte in zip(names, self.is_byte)]
        self.length_a, self.length_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.known = no_pieces()

    def _ends(self, text: str, got_a, got_b: list, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple:
        """Where the tokens of each side end, in bytes: by their spans, and inside characters by their bytes."""
        starts, stops = np.fromiter(chain.from_iterable(got_a.offsets), "i8").reshape(-1, 2).T
        shared = np.append(starts[1:] < stops[:-1], False)
        ends_a = np.where(shared, np.cumsum(self.length_a[ids_a]), byte_positions(text)[stops])
        # B's spans are in bytes already, but lack the space that it puts first.
        spans = np.array([p.end for p in got_b]) + 1
        return ends_a, np.where(self.is_byte[ids_b], np.cumsum(self.length_b[ids_b]), spans)

    def _align(self, pieces: list[str]) -> Pieces:
        """Align pieces, written one after the other."""
        text = " a" + "".join(pieces)  # a word of its own, so that every piece follows one
        raw = text.encode()
        got_a, got_b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces
        list_a, list_b = got_a.ids, [p.id for p in got_b]
        if (b"".join(map(self.bytes_a.__getitem__, list_a)) != raw
                or b"".join(map(self.bytes_b.__getitem__, list_b)) != raw):
            half = len(pieces) // 2
            return Pieces.joined([self._align(pieces[:half]), self._align(pieces[half:])]) if half else no_pieces(1)
        ids_a, ids_b = np.array(list_a), np.array(list_b)
        ends_a, ends_b = self._ends(text, got_a, got_b, ids_a, ids_b)
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        upto_a, upto_b = (np.searchsorted(ends, common, "right") for ends in (ends_a, ends_b))
        from_a, from_b = (np.append(0, upto[:-1]) for upto in (upto_a, upto_b))
        text_a, text_b = list(map(str, list_a)), list(map(str, list_b))
        groups = [f"{text_a[i]}|{text_b[j]}" if k - i == m - j == 1 else
                  f"{','.join(text_a[i:k])}|{','.join(text_b[j:m])}"
                  for i, k, j, m in zip(*(x.tolist() for x in (from_a, upto_a, from_b, upto_b)))]
        # The groups of each piece; the first one is the word put before them.
        edges = np.searchsorted(common, np.cumsum([2] + [len(p.encode()) for p in pieces]), "right")
        counts = np.diff([np.append(0, upto_a)[edges], np.append(0, upto_b)[edges], edges]).T

        n_b = upto_b - from_b
        size = (upto_a - from_a) * n_b
        size[:edges[0]] = 0
        many = np.flatnonzero(size > MANY_LINKS)
        size[many] = 0
        group, place = np.repeat(np.arange(len(size)), size), entries_of(np.zeros_like(size), size)
        pairs = (ids_a[from_a[group] + place // n_b[group]] << 32) + ids_b[from_b[group] + place % n_b[group]]
        links = np.ones(len(pairs), "i8")
        for g in many:
            (a, times_a), (b, times_b) = (np.unique(x, return_counts=True) for x in (
                ids_a[from_a[g]:upto_a[g]], ids_b[from_b[g]:upto_b[g]]))
            pairs = np.append(pairs, (a[:, None] << 32) + b)
            links = np.append(links, np.outer(times_a, times_b))
            group = np.append(group, np.full(len(a) * len(b), g))
        if len(many):
            order = np.argsort(group, kind="stable")
            group, pairs, links = group[order], pairs[order], links[order]
        return Pieces([";".join(groups[i:k]) for i, k in zip(edges[:-1].tolist(), edges[1:].tolist())],
                      counts, np.diff(np.searchsorted(group, edges)), pairs, links)

    def _learn(self, new: set[str]) -> None:
        # Marks must follow a letter, and nothing can follow a piece that ends in white space.
        closed = [p for p in new if p[0].isspace() and not p[-1].isspace()]
        open_ = list(new.difference(closed))
        runs = [closed[i:i + 4096] for i in range(0, len(closed), 4096)] + [[p] for p in open_]
        self.number.update(zip(closed + open_, range(len(self.number), len(self.number) + len(new))))
        self.known = Pieces.joined([self.known, *map(self._align, runs)])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Per text: numbers of tokens, groups and links, the groups' digest, id pairs and their links."""
        split = [PIECE.findall(" " + text) if text else [] for text in texts]
        every = set().union(*split)
        if len(self.number) + len(every) > PIECES_KEPT:
            self._forget()
        self._learn(every.difference(self.number))
        known, n = self.known, len(texts)
        text = np.repeat(np.arange(n), list(map(len, split)))
        piece = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), "i8", len(text))
        spelt = np.bincount(text, known.counts[piece, 2] == 0, n) == 0
        text, piece = text[spelt[text]], piece[spelt[text]]
        counts = np.zeros((n, 3), "i8")
        np.add.at(counts, text, known.counts[piece])

        one, times = np.unique(text * len(self.number) + piece, return_counts=True)
        text, piece = np.divmod(one, max(1, len(self.number)))
        sizes = known.sizes[piece]
        at = entries_of((np.cumsum(known.sizes) - known.sizes)[piece], sizes)
        text, pairs, links = np.repeat(text, sizes), known.pairs[at], known.links[at] * np.repeat(times, sizes)
        order = np.lexsort((pairs, text))
        text, pairs = text[order], pairs[order]
        first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(pairs) != 0))[:len(text)])
        links = np.add.reduceat(links[order], first) if len(first) else links
        text, pairs = text[first], pairs[first]
        total = np.zeros(n, "i8")
        np.add.at(total, text, links)

        group = known.groups.__getitem__
        digests = [hashlib.sha256(";".join(map(group, map(self.number.__getitem__, p))).encode()).hexdigest()
                   if p and ok else "" for p, ok in zip(split, spelt)]
        offsets = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
        return [*map(pa.array, counts.T), pa.array(total), pa.array(digests, pa.string()),
                *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs, links))]


@lru_cache(maxsize=1)
def aligner_for(a_file: str, b_file: str) -> Aligner:
    """The aligner that all tasks of a Python worker share."""
    return Aligner(a_file, b_file)


def align_texts(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: ``id``, numbers of tokens, groups and links, ``groups_sha256``, ``pairs, links``.

    The digest is that of the groups written as ``a1,a2|b1;a3|b2,b3`` with decimal ids.
    Null and empty texts have no tokens, nor have those that a tokenizer doesn't spell
    exactly: their numbers are 0 and the digest is ''.  Strings that name special
    tokens are plain text.  Both files must be readable on every executor.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(a_file, b_file)
        for batch in batches:
            # Few texts at a time, as their pairs take as much room as the texts.
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *aligner.align(part.column("text").to_pylist())],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])

    return rows.mapInArrow(align, f"id {rows.schema['id'].dataType.simpleString()}, {COUNTS}, "
                                  "pairs array<long>, links array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: rows that hold the pair, and whether no pair of its A id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts.withColumn("a", F.shiftright("pair", 32)), "pairs")
    # One row for each id of A's vocabulary.
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_corpus(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """:func:`align_texts` held against the whole corpus: adds ``n_best, count_sum``.

    The count of an id pair is the number of rows in which it is linked.  ``count_sum``
    adds it up over a row's links; ``n_best`` is how many links have the highest
    count of their A id, ties included.  Every row counts, repeated ones too.
    """
    aligned = written(align_texts(docs, a_file, b_file, id_col, text_col).withColumn(
        "row", F.monotonically_increasing_id()), "aligned")
    counts = written(pair_counts(aligned), "pair-counts")
    entries = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("e")).select(
        "row", F.col("e.pairs").alias("pair"), F.col("e.links").alias("links"))
    found = joined_by_share(entries, counts, "pair", "n", counts.agg(F.sum("n")).first()[0] or 0)
    sums = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    return aligned.drop("pairs", "links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies, aligned and held against the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_corpus(docs, os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")

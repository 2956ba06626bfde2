"""Documents packed into token sequences of one length with little padding.

Documents are tokenized and cut into full windows and a rest.  The rests are
packed best-fit decreasing: longest first, each into the open window that it
fills most tightly.  A segment tree over the remaining capacities finds that
window in a dozen steps.  Groups of documents are packed apart, each in one task.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.session import ship_package

DOCS_PER_GROUP = 4000
WORDS_KEPT = 500_000
LATIN_END = 0x250
MARKS = ".,;:!?$%&*#"
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers, word by word.

    For tokenizers that never join or look across white space.  Natural text
    repeats its words, so ids are kept for the words seen lately.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}
        self.letters = self._letters()
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else r"(?!)")

    def encode(self, texts: list[str]) -> list[bytes]:
        # The vocabulary is lower-case; only ASCII is lower-cased alike everywhere.  Special
        # tokens, which begin with "<|", are told from other text by their case.
        split = [(text.lower() if text.isascii() and "<|" not in text else text).replace("\n", " ").split(" ")
                 for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _letters(self) -> dict[int, str]:
        """Latin letters and what the tokenizer's model sees of each, wherever it stands in a word.

        Words of such letters need not be normalized and split one by one, which
        takes far longer than the model itself.
        """
        rules, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def seen(text: str) -> list[str]:
            text = rules.normalize_str(text) if rules else text
            return [part for part, _ in split.pre_tokenize_str(text)] if split else [text]

        found = {i: seen(chr(i)) for i in range(LATIN_END) if chr(i).isalpha()}
        found = {i: parts[0] for i, parts in found.items() if len(parts) == 1}
        word = "".join(map(chr, found))
        added = self.tokenizer.get_added_tokens_decoder().values()
        if seen(2 * word) != [2 * "".join(found.values())] or any(token.content.isalpha() for token in added):
            return {}
        return found

    def _ids(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each of ``words`` with its token ids."""
        others = []
        for word in words:
            if self.plain.fullmatch(word):
                seen = word if word.isascii() and word.islower() else word.translate(self.letters)
                yield word, [token.id for token in self.tokenizer.model.tokenize(seen)]
            else:
                others.append(word)
        for word, got in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            yield word, got.ids

    def _learn(self, new: set[str]) -> None:
        # Marks after a letter are tokens of their own, so such words need no encoding of theirs.
        stems = {w: stem for w in new if (stem := w.rstrip(MARKS)) != w and stem[-1:].isalpha()}
        marks = {w[len(stem):] for w, stem in stems.items()}
        for word, ids in self._ids(list(((new - stems.keys()) | set(stems.values()) | marks) - self.known.keys())):
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, with the words it knows."""
    return WordEncoder(tokenizer_file)


class OpenWindows:
    """Windows with room left, by remaining capacity, in a segment tree.

    Leaf ``c`` holds the windows with ``c`` tokens of room; every node counts
    those below it.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = {}

    def add(self, room: int, window: int) -> None:
        self.windows.setdefault(room, []).append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.count[node]:
            # Up to the first subtree on the right that isn't empty, then down its left edge.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(window, offset)`` for each of ``lengths``, which come longest first."""
    tree, windows, out = OpenWindows(capacity), 0, []
    for length in lengths:
        room, window = tree.take_tightest(length) or (capacity, windows)
        windows = max(windows, window + 1)
        out.append((window, capacity - room))
        if room > length:
            tree.add(room - length, window)
    return out


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's pieces: ``id, start, length, ids_crc32, doc_tokens``.

    A document is its text's token ids and ``end_id``, cut into full windows of
    ``capacity`` and a rest; a null text is empty.  ``tokenizer_file`` must be
    readable on every executor.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator) -> Iterator:
        encoder = encoder_for(tokenizer_file)
        for batch in batches:
            # Few texts at a time: their words are held as Python strings.
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                out: list[tuple] = []
                for i, ids in enumerate(encoder.encode(part.column("text").to_pylist())):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at:at + 4 * capacity]
                        out.append((i, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                who, *rest = map(pa.array, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(who), *rest],
                    ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place: ``id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.

    Sequence ``s`` is its pieces in order of ``offset``; it holds at most
    ``capacity`` tokens.  Every row of ``docs`` is packed, repeated ones too;
    ids may be null.  An empty table gives no pieces.
    """
    groups = max(1, math.ceil(docs.count() / DOCS_PER_GROUP))
    pieces = tokenized_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
    pieces = pieces.withColumn("grp", F.pmod(F.xxhash64("id", "ids_crc32", "start"), F.lit(groups)))

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending")])
        placed = best_fit(table.column("length").to_pylist(), capacity)
        window, offset = zip(*placed)
        # Each group numbers its own windows; the group's number keeps them apart.
        sequence = [w * groups + key[0].as_py() for w in window]
        return (table.drop_columns(["grp"]).append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    kind = pieces.schema["id"].dataType.simpleString()
    return pieces.groupBy("grp").applyInArrow(
        place, f"id {kind}, {PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the word vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer).withColumnRenamed("id", "doc_id")

"""Near-duplicate documents: an n-gram Jaccard join with signature trees.

**Blocks.**  Two sets with a Jaccard similarity of at least ``t`` differ in at
most ``d = (1 - t) / (1 + t) * (a + b)`` shingles.  Cut the space of hashes into
``d + 1`` segments, and at least one segment holds the same shingles in both.
Documents that share a segment's content are joined into blocks; documents in
different blocks can't be similar.  Chance agreements can chain thousands of
unlike documents together, so large blocks are formed anew by pairs of segments,
which similar documents share as well and others hardly ever.

**Trees.**  In a block, a tree over the documents holds in each node the
OR-combined bitmap of their shingles and the range of their sizes.  The tree is
traversed against itself: a pair of nodes is left out if no two documents below
it could overlap enough, or if all of them are linked already.  Pairs of
documents that remain are compared exactly.

Large blocks are cut into chunks that share some documents, the pivots.  Links
through the pivots join nearly all that belongs together.  Only documents outside
the block's largest group are then compared with every other chunk, so the work
doesn't grow with the square of a group of copies, and no link is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.llm.components import components
from textkv.llm.shingles import Shingler, mixed
from textkv.llm.tables import stored_alone, written
from textkv.session import ship_package

CHUNK = 1024
PIVOTS = 16
LEAF = 16
# A size class spans this ratio; all its sets are cut into equally many segments.
CLASS_RATIO = 1.5
# An empty segment says nothing and is left out, though in small sets it may be
# the one that agrees.  Sets of fewer segments than this are therefore cut in several ways.
SEGMENTS = 48
MOST_TURNS = 8
# Segments are paired with so many that follow.  Where a third of 48 segments
# agree, the odds that no two of them are this close are below one in a million.
PAIR_REACH = 12
BROADCAST_ROWS = 1_000_000


def segment_keys(shingles: np.ndarray, percent: int, paired: bool = False) -> np.ndarray:
    """Hashes of the content of a set's segments, for each size class it can meet partners in.

    If ``paired``, each hash stands for two segments that are close to each other.
    """
    size, t = len(shingles), percent / 100
    if not size:
        return shingles
    keys = [shingles[:0]]
    for k in _classes(size, t):
        segments = math.floor((1 - t) / (1 + t) * 2 * CLASS_RATIO ** (k + 1) + 1e-9) + 1
        if segments == 1:  # only equal sets are similar
            continue
        for turn in range(min(MOST_TURNS, math.ceil(SEGMENTS / segments))):
            hashes = np.sort(mixed(shingles + np.uint64(turn))) if turn else shingles
            keys.append(_contents(hashes, segments, (k * MOST_TURNS + turn) << 32))
    found = np.concatenate(keys)
    return paired_keys(found) if paired else found


def paired_keys(keys: np.ndarray, shared: np.ndarray | None = None) -> np.ndarray:
    """A hash for every two of a set's segment ``keys`` that are close to each other.

    Given the keys that are ``shared`` with other sets, only those are paired: no other
    set has a pair with one of the rest.
    """
    at = np.arange(len(keys)) if shared is None else np.flatnonzero(np.isin(keys, shared))
    pairs = [keys[:0]]
    for apart in range(1, min(PAIR_REACH, len(at)) + 1):
        to = np.roll(at, -apart)
        close = (to - at - 1) % len(keys) < PAIR_REACH
        pairs.append(mixed(keys[at[close]] + mixed(keys[to[close]])))
    return np.concatenate(pairs)


def _classes(size: int, t: float) -> tuple[int, ...]:
    """The size classes in which a set of this size can meet similar ones."""
    own = math.floor(math.log(size + 0.5, CLASS_RATIO))
    return (own, own + 1) if size >= t * CLASS_RATIO ** (own + 1) - 1 else (own,)


@lru_cache(maxsize=256)
def _edges(segments: int) -> np.ndarray:
    return np.array([(i << 64) // segments for i in range(segments)], "u8")


def _contents(hashes: np.ndarray, segments: int, place: int) -> np.ndarray:
    """A hash of each segment that holds any of the sorted ``hashes``."""
    cuts = np.append(np.searchsorted(hashes, _edges(segments)), len(hashes))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(mixed(hashes))])[cuts]
    places = np.arange(place + 1, place + 1 + segments, dtype="u8")
    return mixed(np.diff(sums) + mixed(places))[np.diff(cuts) > 0]


class SignatureTree:
    """OR-combined bitmaps and size ranges over documents, level by level from the leaves."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(2 * np.median(self.sizes), 512, 16384)).bit_length()
        self.bitmaps = np.zeros((len(sets), bits), np.float32)
        for row, s in zip(self.bitmaps, sets):
            row[(s & np.uint64(bits - 1)).astype(int)] = 1
        self.filled = self.bitmaps.sum(axis=1)
        self.levels = []  # [bitmaps, smallest, largest, least filled], leaves first
        edges = np.arange(0, len(sets), LEAF)
        level = [np.maximum.reduceat(self.bitmaps, edges), np.minimum.reduceat(self.sizes, edges),
                 np.maximum.reduceat(self.sizes, edges), np.minimum.reduceat(self.filled, edges)]
        while True:
            self.levels.append(level)
            if len(level[0]) == 1:
                break
            pairs = np.arange(0, len(level[0]), 2)
            level = [f.reduceat(x, pairs) for f, x in zip(
                (np.maximum, np.minimum, np.maximum, np.minimum), level)]

    def _enough(self, common, small, large, filled, small2, large2, filled2):
        """Whether sets can be similar, given the bits that they have in common.

        Each bit of a set that the other side lacks stands for a shingle that
        the other side lacks.
        """
        most = np.minimum(large - np.maximum(filled - common, 0), large2 - np.maximum(filled2 - common, 0))
        return most * (100 + self.percent) >= self.percent * (small + small2)

    def link(self, labels: np.ndarray) -> np.ndarray:
        """Give similar documents one label (the smaller), starting from ``labels``."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            span = LEAF << level
            below = np.concatenate([labels[a * span:(a + 1) * span], labels[b * span:(b + 1) * span]])
            if (below == below[0]).all():
                continue
            bitmaps, small, large, filled = self.levels[level]
            if a != b and not self._enough(bitmaps[a] @ bitmaps[b], small[a], large[a], filled[a],
                                           small[b], large[b], filled[b]):
                continue
            if level:
                n = len(self.levels[level - 1][0])
                stack += [(level - 1, x, y) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1)
                          if x < n and y < n and (a != b or x <= y)]
            else:
                self._compare(a, b, labels)
        return labels

    def _compare(self, a: int, b: int, labels: np.ndarray) -> None:
        x, y = (slice(i * LEAF, (i + 1) * LEAF) for i in (a, b))
        common = self.bitmaps[x] @ self.bitmaps[y].T
        size, filled = (v[x][:, None] for v in (self.sizes, self.filled))
        able = self._enough(common, size, size, filled, self.sizes[y], self.sizes[y], self.filled[y])
        for i, j in np.argwhere(able & (labels[x][:, None] != labels[y])) + [x.start, y.start]:
            if labels[i] == labels[j]:
                continue
            both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
            if 100 * both >= self.percent * (self.sizes[i] + self.sizes[j] - both):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low


def _text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document's ``id, n_shingles, node`` (a hash of its set) and segment ``keys``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(n)
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                s = shingler.shingles(text.as_py())
                sizes.append(len(s))
                nodes.append(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(),
                                            "little", signed=True))
                keys.append(segment_keys(s, percent).view("i8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "node", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {kind}, n_shingles long, node long, keys array<long>")


def _paired(nodes: DataFrame) -> DataFrame:
    """``node, keys`` with keys for pairs of segments, made from the ``shared`` ones of single segments."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few sets at a time: each gets up to a dozen times its keys.
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                single, shared = ([k.values.to_numpy().view("u8") for k in some.column(c)] for c in ("keys", "shared"))
                keys = [paired_keys(*k).view("i8") for k in zip(single, shared)]
                yield pa.RecordBatch.from_arrays([some.column("node"), pa.array(keys, pa.list_(pa.int64()))],
                                                 ["node", "keys"])

    return nodes.mapInArrow(pair, "node long, keys array<long>")


def _links(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``node, to`` between the labels of similar members of each task's blocks.

    ``members`` has ``id, node, block, label, task``; nodes with equal labels
    are linked already.
    """
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    rows = texts.join(members, texts["id"].eqNullSafe(members["id"])).select(
        "task", "block", "node", "label", "text")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shingler, found = Shingler(n), {"node": [], "to": []}
        blocks: dict[int, dict[int, tuple]] = {}
        for block, node, label, text in zip(*(table.column(c) for c in ("block", "node", "label", "text"))):
            blocks.setdefault(block.as_py(), {})[node.as_py()] = (label.as_py(), text)
        for docs in blocks.values():
            sets = [(shingler.shingles(text.as_py()), label) for label, text in docs.values()]
            # Copies mostly share their smallest shingle, and so come together.
            sets.sort(key=lambda s: (s[0][:1].tolist(), len(s[0])))
            before = np.array([s[1] for s in sets])
            after = SignatureTree([s[0] for s in sets], percent).link(before.copy())
            for old, new in set(zip(before.tolist(), after.tolist())):
                if old != new:
                    found["node"].append(old)
                    found["to"].append(new)
        return pa.table(found, schema=pa.schema([("node", pa.int64()), ("to", pa.int64())]))

    return (rows.groupBy("task").applyInArrow(compare, "node long, to long")
            .distinct())


@stored_alone("near-duplicates")
def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component``: groups of documents linked by similarity.

    Two documents are linked if the Jaccard similarity of their sets of
    ``n``-word shingles is at least ``percent`` / 100; a component is named by
    the smallest id in it.  A text of fewer than ``n`` words is one shingle;
    one without words, null ones included, is linked with nothing.  Every row
    gives a row, repeated ones too; ids may be null.
    """
    ship_package(docs.sparkSession)
    texts = _text(docs, id_col, text_col)
    sets = written(_sets(texts, n, percent), "sets")
    groups = written(_similar(sets, texts, n, percent), "groups")
    labelled = sets.join(groups, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("c"))
    first = labelled.where("n_shingles > 0").groupBy("c").agg(F.min("id").alias("component"))
    return labelled.join(first, "c", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
        .otherwise(F.col("id")).alias("component"))


def without_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that with the smallest id, of each group of near duplicates.

    Rows equal in id and text are one document, of which one row stays.  Different
    texts may share an id or have none; null ids come last.
    """
    # Named by id and text, every document has a name, and no other has the same.
    name = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                    F.xxhash64(text_col).alias("version"))
    groups = near_duplicates(docs.select(name.alias("name"), text_col), n, percent, "name", text_col)
    first = groups.where("id <=> component").select(F.xxhash64("id").alias("_name"))
    return (docs.withColumn("_name", F.xxhash64(name)).dropDuplicates(["_name"])
            .join(first, "_name", "left_semi").select(docs.columns))


def _nodes(sets: DataFrame) -> DataFrame:
    """One row of each node of ``sets``: ``node, keys``.  Only rows of nodes with copies are shuffled."""
    rows = sets.select("node", "keys")
    copied = sets.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
    if copied.count() <= BROADCAST_ROWS:
        copied = F.broadcast(copied)
    return rows.join(copied, "node", "left_anti").unionByName(
        rows.join(copied, "node", "left_semi").dropDuplicates(["node"]))


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """``node, key, to``: each key that a node shares with smaller ones, and the smallest of them."""
    keys = nodes.select("node", F.explode("keys").alias("key"))
    first = F.min("node").over(Window.partitionBy("key").orderBy("node"))
    return written(keys.withColumn("to", first).where("node != to"), "shared-keys")


def _sizes(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def _similar(sets: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, component`` for the nodes that are linked with another one."""
    nodes = _nodes(sets)
    keys = _shared_keys(nodes)
    # Nodes that share a key are joined into blocks.
    blocks = components(keys.select("node", "to"))
    large = _sizes(blocks).where(F.col("size") > CHUNK)
    if not large.isEmpty():
        chained = blocks.join(large, "component", "left_semi").select("node")
        if chained.count() <= BROADCAST_ROWS:
            chained = F.broadcast(chained)
        # Most keys are a node's own.  Pairs of the others are few enough to be shuffled.
        held = keys.select("node", "key").unionByName(keys.select(F.col("to").alias("node"), "key"))
        held = held.join(chained, "node", "left_semi").groupBy("node").agg(F.collect_set("key").alias("shared"))
        pairs = _shared_keys(_paired(nodes.join(chained, "node", "left_semi").join(held, "node")))
        blocks = blocks.join(large, "component", "left_anti").select("node", "component").unionByName(
            components(pairs.select("node", "to")).select("node", "component"))

    sizes = _sizes(blocks)
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    ids = sets.groupBy("node").agg(F.min("id").alias("id"))
    members = written(blocks.join(sizes, "component").join(ids, "node").select(
        "id", "node", F.col("component").alias("block"), "size", chunks.alias("chunks"),
        F.pmod(F.xxhash64("node"), chunks).cast("int").alias("chunk")), "members")

    # Small blocks share tasks; each chunk of a large block is one.
    tasks = max(1, math.ceil(members.count() / CHUNK))
    task = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("block"), F.lit(tasks))).otherwise(
        F.xxhash64("block", "chunk"))
    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("size")) < PIVOTS
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    spread = members.withColumn("chunk", F.explode(F.when(pivot, every).otherwise(F.array("chunk"))))
    links = written(_links(spread.select("id", "node", "block", F.col("node").alias("label"),
                                         task.alias("task")), texts, n, percent), "links")
    groups = components(links)

    large = members.where("chunks > 1").join(groups, "node", "left").withColumn(
        "label", F.coalesce("component", "node")).drop("component")
    largest = (large.groupBy("block", "label").count().groupBy("block")
               .agg(F.max_by("label", "count").alias("main")))
    large = written(large.join(largest, "block").withColumn("left", F.col("label") != F.col("main")), "large")
    left = large.where("left").groupBy("block").agg(
        F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("parts"))
    if left.isEmpty():
        return groups
    # Each part of the leftovers meets every chunk of its block.
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.col("parts")).cast("int")
    large = large.join(left, "block")
    own = large.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    guests = large.where("left").withColumn("part", part).withColumn("chunk", F.explode(every))
    met = own.unionByName(guests).select(
        "id", "node", "block", "label", F.xxhash64("block", "chunk", "part").alias("task")).distinct()
    return components(links.unionAll(_links(met, texts, n, percent)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, n=3, percent=90).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))

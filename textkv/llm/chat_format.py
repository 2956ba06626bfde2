r"""Chats of many layouts brought into one form and written out for training.

Records are JSON objects.  The nested field paths of a record that some layout knows
are hashed, and the hash selects that layout: a declaration of which fields hold the
turns.  A record with other fields beside them, such as an id, is recognised all the same.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line
feed.  No text can forge these marks: every ``<|`` in it becomes ``<\|``, every ``<\|``
becomes ``<\\|`` and so on, which reading undoes.  The loss mask marks what assistants say.

A conversation of very many turns can be written in parts, each with its own mask, so
that it is spread over many tasks.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Conversations of more turns are written in parts, if they hold such a share of all
# rows.  There are at most a million of them.
LONG_TURNS, LONG_SHARE, TURNS_PER_PART = 1024, 1e-6, 64
START, END, LINE_FEED = "<|im_start|>", "<|im_end|>\n", "<|lf|>"
TEXTS_OF_ANY_LENGTH = {"maxStringLen": str((1 << 31) - 1)}


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either ``each`` names a list with an object for every turn, or the record is
    one turn (``role`` is set), or ``turns`` gives the role and text fields of all turns.
    """

    name: str
    each: str | None = None
    number: str | None = None
    role: str | None = None
    text: str | None = None
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    # Other names of the usual roles.
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        own = [p for p in (self.number, self.role, self.text) if p]
        return sorted([f"{self.each}[].{p}" for p in own] if self.each else
                      own + [field for _, fields in self.turns for field in fields])

    def canonical(self, record: Column, lists: dict[str, Column]) -> Column:
        """The record's turns as an array of ``turn, role, text``."""
        def one(number: Column, role: Column, text: Column) -> Column:
            for other, usual in self.roles:
                role = F.when(role == other, usual).otherwise(role)
            return F.struct(number.cast("long").alias("turn"), role.alias("role"), text.alias("text"))

        if self.each:
            return F.transform(lists[self.each], lambda m, i: one(i, m[self.role], m[self.text]))
        if self.role:
            return F.array(one(record[self.number].try_cast("long"), record[self.role], record[self.text]))
        # Empty fields, such as the input of an instruction that needs none, add nothing.
        return F.array(*[one(F.lit(i), F.lit(role), F.concat_ws("\n\n", *[
            F.when(record[f] != "", record[f]) for f in fields])) for i, (role, fields) in enumerate(self.turns)])


def _exchange(name: str, asked: tuple[str, ...], answered: str) -> list[Layout]:
    """One question and its answer, without and with a system text."""
    turns = (("user", asked), ("assistant", (answered,)))
    return [Layout(name, turns=turns), Layout(f"{name} with system", turns=(("system", ("system",)), *turns))]


LAYOUTS = (
    Layout("turn", number="turn", role="role", text="text"),
    Layout("messages", each="messages", role="role", text="content"),
    Layout("conversations", each="conversations", role="from", text="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    *_exchange("prompt and response", ("prompt",), "response"),
    *_exchange("prompt and completion", ("prompt",), "completion"),
    *_exchange("question and answer", ("question",), "answer"),
    *_exchange("instruction", ("instruction",), "output"),
    *_exchange("instruction with input", ("instruction", "input"), "output"),
)


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, id_col: str, record_col: str,
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``id, layout, turn, role, text``: one row for each turn of each JSON record.

    A record of no known layout, one without turns, a null one and one that is no
    JSON object give one row, with a null layout.
    """
    known = sorted({p for layout in layouts for p in layout.paths()})
    names = sorted({layout.each for layout in layouts if layout.each})
    rows = records.select(F.col(id_col).alias("id"), F.from_json(
        record_col, "map<string,string>", TEXTS_OF_ANY_LENGTH).alias("record"))
    rows = rows.select("id", "record", *[F.from_json(
        F.col("record")[n], "array<map<string,string>>", TEXTS_OF_ANY_LENGTH).alias(f"list_{n}") for n in names])
    lists = {n: F.col(f"list_{n}") for n in names}

    def inside(name: str) -> Column:
        keys = F.flatten(F.transform(lists[name], lambda m: F.coalesce(F.map_keys(m), F.array())))
        return F.transform(F.coalesce(keys, F.array()), lambda k: F.concat(F.lit(f"{name}[]."), k))

    paths = F.concat(F.map_keys("record"), *map(inside, names))
    rows = rows.withColumn("shape", _fingerprint(F.array_sort(F.array_intersect(
        paths, F.array(*map(F.lit, known))))))
    layout, turns = F.lit(None).cast("string"), F.array(F.lit(None).cast("struct<turn:bigint,role:string,text:string>"))
    for each in layouts:
        own = F.col("shape") == _fingerprint(F.array(*map(F.lit, each.paths())))
        layout = F.when(own, each.name).otherwise(layout)
        turns = F.when(own, each.canonical(F.col("record"), lists)).otherwise(turns)
    return rows.select("id", layout.alias("layout"), F.explode(turns).alias("t")).select("id", "layout", "t.*")


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in every ``<|``, ``<\\|``, ``<\\\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, learn: str = "assistant", turns_per_part: int | None = None) -> DataFrame:
    """``id, part, n_turns, text, loss`` from rows ``id, turn, role, text``.

    Turns come in order of their number, then role and text; those without a number
    come first.  With ``turns_per_part``, a part holds so many turn numbers, and one with a
    null number those without any; else ``part`` is null.  ``loss`` lists ``start, length`` of
    every text whose role is ``learn``, in characters of the part.  Null roles and texts
    are empty; repeated rows are turns of their own; null ids are one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n"))
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(None).cast("long")
    rows = turns.select("id", part.alias("part"), "turn", role.alias("role"),
                        head.alias("head"), escaped(text).alias("said"))
    order = Window.partitionBy("id", "part").orderBy("turn", "role", "said")
    size = F.length("head") + F.length("said") + len(END)
    rows = rows.withColumn("end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    span = F.struct((F.col("end") - len(END) - F.length("said")).cast("int").alias("start"),
                    F.length("said").alias("length"))
    turn = F.struct("end", F.concat("head", "said", F.lit(END)).alias("text"),
                    F.when(F.col("role") == learn, span).alias("span"))
    parts = rows.groupBy("id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return parts.select("id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.text", "").alias("text"),
                        F.array_compact("turns.span").alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    def turn(t: Column) -> Column:
        head = F.substring_index(t, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(LINE_FEED), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(t, F.length(head) + 2)).alias("text"))

    found = F.split(text, re.escape(END))
    return F.transform(F.slice(found, 1, F.size(found) - 1), turn)


def read_loss(text: Column, loss: Column) -> Column:
    """All that the mask marks in a formatted text, as it was said."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(text, s["start"] + 1, s["length"]))), "")


def read_back(parts: DataFrame) -> DataFrame:
    """``id, part, n_turns, chars, said, loss``: every role and text, each ending in a line feed,
    and what the mask marks."""
    said = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parts.select("id", "part", F.col("n_turns").cast("long").alias("n_turns"),
                        F.length("text").cast("long").alias("chars"), F.array_join(said, "").alias("said"),
                        read_loss(F.col("text"), F.col("loss")).alias("loss"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Formats chats kept as rows ``conv_id, turn, role, text`` and reads them back.

    Per conversation: turns, the digest of all roles and texts (each ending in a line
    feed), length and digest of what the loss mask marks, and the formatted length.
    """
    record = F.to_json(F.struct(F.col("turn").cast("long").alias("turn"), "role", "text"), {"ignoreNullFields": "false"})
    records = rows.select("conv_id", record.alias("record"))
    least = max(LONG_TURNS, math.ceil(LONG_SHARE * rows.count()))
    long = F.broadcast(rows.groupBy("conv_id").count().where(F.col("count") > least).select(F.col("conv_id").alias("_long")))
    is_long = F.col("conv_id").eqNullSafe(F.col("_long"))
    whole = read_back(format_chats(canonical_turns(records.join(long, is_long, "left_anti"), "conv_id", "record")))
    parts = read_back(format_chats(canonical_turns(records.join(long, is_long, "left_semi"), "conv_id", "record"),
                                   turns_per_part=TURNS_PER_PART))
    # A digest needs the whole conversation; its turns are in order and joined already.
    joined = parts.groupBy("id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("chars"),
        F.array_sort(F.collect_list(F.struct("part", "said", "loss"))).alias("parts"))
    joined = joined.select("id", "n_turns", "chars", *[F.array_join(f"parts.{c}", "").alias(c) for c in ("said", "loss")])
    return whole.drop("part").unionByName(joined).select(
        F.col("id").alias("conv_id"), "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"))

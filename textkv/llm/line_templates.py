"""Boilerplate lines, found as templates that recur across documents.

Lines are parsed down a tree of fixed depth: by their number of tokens, then by
their leading tokens.  The lines of a leaf are compared, and where several are equal
but for one word, that word is a variable field: "posted here by ann in the forum" and
"posted here by bob in the forum" have one template.  Tokens holding a digit are
fields everywhere.  Lines that differ in more words say different things.

Templates that recur across documents are dropped everywhere but where they first
stand.  A word may carry what a line has to say, so where one varies, more documents
must share the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.llm.tables import joined_by_share, stored_alone, written

NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
FIELD = "\u0000"
# Beside a word that varies, a line needs so many others to be recognised by.
WORDS_ALIKE = 5
# Templates that hold this share of all lines, a hundred thousand at most, are looked up without a shuffle.
COMMON_LINES = 1e-5


def _tokens(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _with_templates(lines: DataFrame, depth: int, min_tokens: int) -> DataFrame:
    """``lines`` with ``template``, a hash of the line with its numbers as fields, ``tokens`` and
    ``fields``, 1 if it has any; and the ``leaf`` of the tree where lines can be compared.

    Tokens are split by single spaces.  A line of which more than half is fields
    has too little left to recognise it by and stands for itself.  So does one of
    fewer than ``min_tokens`` tokens, but for the numbers in a long line of a script
    without spaces.  Such a line without any letter (a blank one, a rule, a bracket,
    a figure) has no template.

    ``tokens`` is the number of 15-byte units if that is more: scripts without
    spaces take about so many bytes for a word or two.
    """
    # Columns of their own, as parts of one expression would be computed several times.
    line, split, few = (F.col(c) for c in ("line", "split", "few"))
    lines = lines.withColumn("split", _tokens(line))
    tokens = F.greatest(split, F.floor(F.octet_length(line) / 15).cast("int"))
    wide = (split < min_tokens) & (tokens >= min_tokens) & (F.octet_length(line) >= 2 * F.length(line))
    lines = lines.withColumn("few", F.when(split >= min_tokens, F.regexp_replace(line, NUMBERED, FIELD))
                             .when(wide, F.regexp_replace(line, r"\p{Nd}+", FIELD)).otherwise(line))
    lines = lines.withColumn("numbers", F.length(few) - F.length(F.replace(few, F.lit(FIELD), F.lit(""))))
    plain = (split >= min_tokens) & (2 * F.col("numbers") > split)
    lines = lines.withColumn("few", F.when(plain, line).otherwise(few)).withColumn(
        "fields", F.when(plain | (F.col("numbers") == 0), 0).otherwise(1))
    template = F.when((split >= min_tokens) | line.rlike(r"\p{L}"), F.xxhash64(split, few))
    compared = (split > F.greatest(F.lit(depth), F.lit(WORDS_ALIKE))) & (split >= min_tokens)
    leaf = F.when(compared, F.xxhash64(split, F.substring_index(few, " ", depth)))
    return lines.select("id", "version", "at", tokens.alias("tokens"), "fields", template.alias("template"),
                        leaf.alias("leaf"), F.when(compared, few).alias("line"))


def _with_one_field(rows: DataFrame, templates: DataFrame, depth: int, enough: Column) -> DataFrame:
    """Rows of lines that are equal but for one word, in enough documents, with ``shared``, a hash of the rest.

    ``templates`` are those that don't recur by themselves, so each is in few documents.
    """
    # A leaf with one template only has nothing to compare.
    leaves = (templates.where("leaf IS NOT NULL").groupBy("leaf")
              .agg(F.min("template").alias("low"), F.max("template").alias("high")).where("low < high").select("leaf"))
    compared = templates.join(leaves, "leaf", "left_semi").select("template")
    rows = written(rows.join(compared, "template", "left_semi"), "compared-lines")
    one = rows.groupBy("template").agg(F.first("leaf").alias("leaf"), F.first("line").alias("line"))
    words = F.transform(F.split("line", " "), lambda w, i: F.xxhash64(w, i))
    one = one.withColumn("words", words).withColumn("all", F.aggregate(
        "words", F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)))
    # The hash of all words but one, for each one after the leading tokens.
    others = F.transform(F.col("words"), lambda w, i: F.when(i >= depth, F.xxhash64("leaf", F.col("all").bitwiseXOR(w), i)))
    shared = one.select("template", F.explode(F.array_compact(others)).alias("shared"))
    several = (shared.groupBy("shared").count().where("count > 1").select("shared"))
    shared = shared.join(several, "shared")
    found = (rows.select("template", "version", "tokens", "fields").join(shared, "template").groupBy("shared")
             .agg(F.count_distinct("version").alias("docs"), F.max("tokens").alias("tokens"),
                  (F.max("fields") + 1).alias("fields")).where(F.col("docs") >= enough))
    best = shared.join(found, "shared").groupBy("template").agg(F.max_by("shared", F.struct("docs", "shared")).alias("shared"))
    return written(rows.join(best, "template").select("shared", "id", "version", "at"), "alike-lines")


@stored_alone("lost-lines")
def _lost_lines(docs: DataFrame, id_col: str, text_col: str, depth: int, min_docs: int, min_tokens: int,
                long_line: int, min_docs_short: int) -> DataFrame:
    """``id, version, lost``: the positions of each text's lines that recur, sorted."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                       F.posexplode(F.split(text_col, "\n", -1)).alias("at", "line"))
    clean = F.trim(F.regexp_replace("line", r"\s+", " "))
    rows = written(_with_templates(rows.select("id", "version", "at", clean.alias("line")), depth, min_tokens),
                   "lines").where("template IS NOT NULL")
    enough = 1 + F.pow(F.lit(2.0), "fields") * (
        F.when(F.col("tokens") >= long_line, 2).when(F.col("tokens") >= min_tokens, min_docs)
        .otherwise(min_docs_short) - 1)

    # Most templates stand in one text only.  Least and greatest values tell them
    # apart cheaply, so that distinct texts are counted for the others alone.
    here, total = F.struct("id", "version", "at"), rows.count()
    several = written(rows.groupBy("template").agg(
        F.min("version").alias("low"), F.max("version").alias("high"), F.count(F.lit(1)).alias("n"),
        F.max("tokens").alias("tokens"), F.max("fields").alias("fields"), F.max("leaf").alias("leaf"),
        F.min(here).alias("first")), "templates")
    shared = several.where("low < high")
    # Each text counts once for a template, however often the line stands in it.
    texts = joined_by_share(rows.select("template", "version"), shared.select("template", "n"), "template", "n", total,
                            COMMON_LINES)
    counted = texts.select("template", "version").distinct().groupBy("template").agg(F.count(F.lit(1)).alias("docs"))
    # Numbers alone carry little, so they ask for no more documents.
    recurring = written(shared.join(counted, "template").withColumn("fields", F.lit(0)).where(F.col("docs") >= enough)
                        .select("template", "n", "first"), "recurring")

    alike = _with_one_field(rows, several.join(recurring, "template", "left_anti"), depth, enough)
    first = alike.groupBy("shared").agg(F.min(here).alias("first"))

    return (joined_by_share(rows.select("template", "id", "version", "at"), recurring, "template", "n", total, COMMON_LINES)
            .select("id", "version", "at", "first")
            .unionByName(alike.join(first, "shared").select("id", "version", "at", "first"))
            .where(~here.eqNullSafe(F.col("first")))
            .groupBy("id", "version").agg(F.array_sort(F.collect_set("at")).alias("lost")))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         depth: int = 3, min_docs: int = 3, min_tokens: int = 4,
                         long_line: int = 50, min_docs_short: int = 10) -> DataFrame:
    """``docs`` with recurring lines taken out of the text, plus ``n_lines, n_dropped``.

    A template recurs if it stands in ``min_docs`` documents (two at least), or in two if it
    has ``long_line`` tokens.  If a word varies, twice as many documents are needed beyond
    the first, and four times as many if numbers vary as well.  Lines of fewer than
    ``min_tokens`` tokens often recur by chance and must stand in ``min_docs_short``; those
    without letters are layout or figures and stay.  Where a line has few spaces, its bytes
    tell how many tokens it counts for.  Documents of equal text count as one here, so that
    whole copies keep their text; edited copies count each.  The first line of a template,
    by id (nulls first) and position, stays.  Null and empty texts come back as they are.
    Rows equal in id and text are one document and are treated alike.  Columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    lost = _lost_lines(docs, id_col, text_col, depth, min_docs, min_tokens, long_line, min_docs_short)
    joined = docs.join(lost, docs[id_col].eqNullSafe(lost["id"])
                       & (F.xxhash64(docs[text_col]) == lost["version"]), "left")
    lines = F.split(docs[text_col], "\n", -1)
    columns = [_without(lines, docs[text_col], lost["lost"]).alias(text_col) if c == text_col else docs[c]
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size(lost["lost"]), F.lit(0)).alias("n_dropped"))


def _without(lines: Column, text: Column, lost: Column) -> Column:
    """The text without the lines at the sorted positions ``lost``: the stretches between them."""
    edges = F.concat(F.array(F.lit(-1)), lost, F.array(F.size(lines)))
    stretches = F.transform(F.sequence(F.lit(0), F.size(lost)), lambda i: F.slice(
        lines, F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1))
    return F.when(lost.isNull(), text).otherwise(
        F.array_join(F.flatten(stretches), "\n"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without its recurring lines, and how many it lost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_recurring_lines(docs.select("doc_id", "text"))

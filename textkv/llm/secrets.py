"""Secrets in texts, told apart by who owns them.

Candidates are found by pattern and hashed.  The hashes are counted over the
whole corpus by distinct repository and distinct owner: a value that many
owners hold, or that stands in many repositories, is an example copied from
documentation, while a varied value in few repositories of one owner looks like
a live credential.  The count also makes a
wider pattern usable: bare tokens of mixed letters and digits, far too common
to report on their own, are reported where they belong to a single owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.llm.tables import written

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+))""")
# Kinds in the order in which spans with the same start are listed: name,
# pattern, group holding the value, and the value's least length.
KINDS = [
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    ("bare", "(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])"
             "(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]+", 0, 20),
]
BARE = len(KINDS) - 1


def _matches(text: Column, rank: int) -> Column:
    """Each match of a kind with its length and that of the text since the last one."""
    _, pattern, group, least = KINDS[rank]
    gaps = F.split(text, pattern, -1)

    def one(match: Column, i: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(F.lit(rank).alias("rank"), i.alias("i"),
                        F.length(F.get(gaps, i)).alias("gap"), F.length(match).alias("len"),
                        (F.length(value) >= least).alias("long_enough"),
                        F.sha2(value, 256).alias("digest"),
                        (F.size(F.array_distinct(F.split(value, ""))) >= 8).alias("varied"))

    # Most texts match nothing: one cheap search spares them the rest.
    return F.when(F.regexp_like(text, F.lit(pattern)),
                  F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), one))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repo_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = 3, example_repos: int = 10) -> DataFrame:
    """One row per document: ``id, secrets``.

    ``secrets`` is an array, in order of ``start`` and kind, of ``start, rank,
    end`` (code points, end exclusive; ``rank`` indexes :data:`KINDS`),
    ``n_repos, n_owners``, and ``verdict``: "example" from ``example_owners``
    owners or ``example_repos`` repositories on, else "live" for varied values of
    one owner, else "unclear".  Matches
    of the bare kind appear only as "live", and only where no other kind found
    the same value in the document.

    A null text is empty; an unknown repository or owner counts as one.
    Rows equal in id and text are one document and give one row; an id may be
    null.  Other columns are ignored.
    """
    base = docs.select(F.col(id_col).alias("id"), F.col(repo_col).alias("repo"),
                       F.col(owner_col).alias("owner"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = base.select(
        "id", "repo", "owner", F.xxhash64("text").alias("version"),
        F.explode_outer(F.flatten(F.array_compact(F.array(
            *[_matches(F.col("text"), k) for k in range(len(KINDS))])))).alias("m"))
    rows = found.select("id", "version", "repo", "owner", "m.*")
    # Copies of one document would disturb the running sums below.
    rows = (rows.repartition("id", "version")
            .groupBy("id", "version", "rank", "i", "gap", "len", "long_enough", "digest", "varied")
            .agg(F.min("repo").alias("repo"), F.min("owner").alias("owner")))
    so_far = Window.partitionBy("id", "version", "rank").orderBy("i")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("len")).over(so_far))
    same_value = Window.partitionBy("id", "version", "digest")
    rows = (rows.where(F.col("rank").isNull() | F.col("long_enough"))
            .withColumn("first_rank", F.min("rank").over(same_value)))
    rows = written(rows.select(
        "id", "version", "repo", "owner", "rank", "varied", "first_rank", "end",
        (F.col("end") - F.col("len")).alias("start"),
        # Documents without a match get a key of their own, not a shared null.
        F.coalesce("digest", F.hex("version")).alias("digest")), "secrets")

    spread = (rows.where(F.col("rank").isNotNull())
              .select("digest", "owner", "repo").distinct()
              .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repos"))
              .groupBy("digest").agg(F.sum("repos").alias("n_repos"),
                                     F.count(F.lit(1)).alias("n_owners")))
    verdict = (F.when((F.col("n_owners") >= example_owners) | (F.col("n_repos") >= example_repos), "example")
               .when((F.col("n_owners") == 1) & F.col("varied"), "live")
               .otherwise("unclear"))
    judged = rows.join(spread, "digest", "left").withColumn("verdict", verdict)
    shown = F.col("rank").isNotNull() & (
        (F.col("rank") < BARE) | ((F.col("verdict") == "live") & (F.col("first_rank") == BARE)))
    return judged.groupBy("id", "version").agg(F.array_sort(F.collect_list(
        F.when(shown, F.struct("start", "rank", "end", "n_repos", "n_owners", "verdict"))))
        .alias("secrets")).drop("version")


def _listed(secrets: Column) -> Column:
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"], s["end"])))


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with the digest of the spans that patterns alone give."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    s = F.col("secrets")

    def count(field: str, value) -> Column:
        return F.size(F.filter(s, lambda x: x[field] == value)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"),
        *[count("rank", k).alias(f"n_{KINDS[k][0]}") for k in range(BARE)],
        F.sha2(_listed(F.filter(s, lambda x: x["rank"] < BARE)), 256).alias("base_sha256"),
        _listed(s).alias("spans"),
        count("verdict", "live").alias("n_live"), count("verdict", "example").alias("n_example"))

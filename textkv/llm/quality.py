"""Document quality by a regularised quadratic discriminant.

A document is described by a few statistics of its characters, words and lines,
transformed towards normal distributions.  Each class gets a mean and a shrunk
covariance; a score is the logistic difference of the two log densities, whose
Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.llm.shingles import Shingler
from textkv.llm.tables import crc_bucket, written
from textkv.session import ship_package

SHRINKAGE = 0.1
FEATURES = ("words", "letters per word", "upper case", "digits", "symbols", "punctuation",
            "other alphabets", "distinct words", "most frequent word", "repeated neighbours",
            "repeated lines", "words per line")


def _bytes_of(characters: str) -> list[int]:
    return list(characters.encode())


UPPER, DIGITS = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_of("0123456789")
PUNCTUATION, SYMBOLS = _bytes_of(".,;:'\"!?()-"), _bytes_of("#$%&*+/<=>@[\\]^_`{|}~")


def statistics(text: str, shingler: Shingler) -> np.ndarray:
    """The transformed values of :data:`FEATURES`; defined for an empty text, too."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = shingler.words(raw), text.split("\n")
    size, n = max(1, len(raw)), max(1, len(words))
    repeats = np.unique(words, return_counts=True)[1] if len(words) else np.ones(1)

    def rare(share: float) -> float:
        return np.log(share + 0.002)

    return np.array([
        np.log1p(len(words)), np.log((size - counts[[9, 10, 13, 32]].sum()) / n + 1),
        rare(counts[UPPER].sum() / size), rare(counts[DIGITS].sum() / size),
        rare(counts[SYMBOLS].sum() / size), rare(counts[PUNCTUATION].sum() / size),
        rare(counts[128:].sum() / size), np.log(len(repeats) + 1) / np.log(n + 2),
        rare(repeats.max() / n), rare((words[1:] == words[:-1]).sum() / n),
        rare(1 - len(set(lines)) / len(lines)), np.log(n / len(lines) + 1)])


@dataclass
class Discriminant:
    """Two normal densities: means, inverse Cholesky factors and constants of classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        away = np.einsum("cij,ncj->nci", self.factors, x[:, None, :] - self.means)
        density = self.constants - (away ** 2).sum(axis=2) / 2
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, x``: the statistics of every text (null: empty)."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(1)
        for batch in batches:
            x = [statistics(t.as_py(), shingler) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(x, pa.list_(pa.float64()))], ["id", "x"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, x array<double>")


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on all rows ``x, label`` (0 or 1) from sums that Spark adds up.

    Covariances shrink towards the diagonal of the pooled one.  A class without
    rows gets the pooled density, and so decides nothing but by its share.
    """
    d = len(FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, d)
            label = batch.column("label").to_numpy()
            for c in (0, 1):
                of = x[label == c]
                sums[c] += np.concatenate([[len(of)], of.sum(axis=0), (of.T @ of).ravel()])
        yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "value": sums.ravel()})

    rows = (labelled.select("x", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
            .mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value")).collect())
    sums = np.zeros(2 * (1 + d + d * d))
    for at, value in rows:
        sums[at] = value
    sums = sums.reshape(2, -1)

    def normal(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(1.0, s[0])
        mean = s[1:d + 1] / n
        return mean, s[d + 1:].reshape(d, d) / n - np.outer(mean, mean)

    mean, pooled = normal(sums.sum(axis=0))
    target = np.diag(np.diag(pooled) + 1e-3)
    means, factors, constants = [], [], []
    for s in sums:
        m, cov = normal(s) if s[0] else (mean, pooled)
        root = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * target)
        means.append(m)
        factors.append(np.linalg.inv(root))
        constants.append(np.log((s[0] + 1) / (sums[:, 0].sum() + 2)) - np.log(np.diag(root)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """``id, score``: each document's probability of class 1."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(x))],
                                             ["id", "score"])

    return described.mapInArrow(
        compute, f"id {described.schema['id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out from the fit."""
    docs = written(describe(spark.read.parquet(f"{data_dir}/documents.parquet")), "statistics")
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").where(crc_bucket("doc_id", 3) != 1)
              .groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("label")))
    model = fit_discriminant(docs.join(labels, "id"))
    return score(docs, model).select(
        F.col("id").alias("doc_id"), (crc_bucket("id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

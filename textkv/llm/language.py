"""The language of a text, from its words first and their letters second.

A word that the training documents know adds the logarithm of its frequency in
each language.  For an unknown word the longest character n-grams of which any
are known stand in; the n-grams get shorter until one is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkv.llm.tables import crc_bucket, written
from textkv.session import ship_package

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
GRAMS = (5, 4, 3, 2, 1)
# The model is fitted on so many labelled documents (about) and keeps so many
# words and n-grams of each language, the most frequent; it is sent to every task.
FIT_DOCS = 20_000
WORDS_PER_LANGUAGE = 25_000
GRAMS_PER_LANGUAGE = 25_000
# Scores of so many other words are kept by each task.
RECENT_WORDS = 50_000


def text_words(text: str) -> Counter:
    """How often each lower-cased run of letters occurs."""
    found = Counter(WORD.findall(text.lower()))
    # The pattern also lets numerals such as "½" pass, which aren't letters.
    for word in [w for w in found if not w.isalpha() and not any(map(str.isalpha, w))]:
        del found[word]
    return found


def word_grams(word: str, n: int) -> list[str]:
    """The character n-grams of a word with its ends marked."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language: one row for each known word or n-gram."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray

    def unknown_word(self, word: str) -> np.ndarray:
        for n in GRAMS:
            rows = [self.grams[g] for g in word_grams(word, n) if g in self.grams]
            if rows:
                # A letter stands in n of the n-grams.
                return self.gram_scores[rows].sum(axis=0) / n
        return np.zeros(len(self.languages), np.float32)


class Predictor:
    """Scores texts; keeps the scores of the unknown words seen lately."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.rows = dict(self.model.words)
        self.free = len(self.rows)
        self.scores = np.concatenate([self.model.word_scores, np.zeros(
            (RECENT_WORDS, len(self.model.languages)), np.float32)])

    def _row(self, word: str) -> int:
        row = self.rows[word] = self.free
        self.scores[row] = self.model.unknown_word(word)
        self.free += 1
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        found = text_words(text or "")
        if not found or not self.model.languages:
            return UNDETERMINED, 0.0
        total = self.model.prior.astype(float)
        words, counts = list(found), np.fromiter(found.values(), float, len(found))
        for low in range(0, len(words), RECENT_WORDS):
            some = words[low:low + RECENT_WORDS]
            if self.free + len(some) > len(self.scores):
                self._forget()
            known = self.rows
            rows = [known[w] if w in known else self._row(w) for w in some]
            total = total + counts[low:low + RECENT_WORDS] @ self.scores[rows]
        likely = np.exp(total - total.max())
        best = int(likely.argmax())
        return self.model.languages[best], float(likely[best] / likely.sum())


def _log_frequencies(counted: DataFrame, key: str, limit: int, languages: list[str],
                     totals: np.ndarray) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log frequencies of the ``limit`` most frequent values of ``key`` in each language."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
    kept = counted.withColumn("place", place).where(F.col("place") <= limit).select(key).distinct()
    rows = (counted.join(kept, key, "left_semi").groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")).orderBy(key).collect())
    counts = np.array([[r.by_lang.get(x, 0) for x in languages] for r in rows], float)
    scores = np.log((counts.reshape(len(rows), len(languages)) + 0.1) / (totals + 0.1 * (len(rows) + 1)))
    return {r[key]: i for i, r in enumerate(rows)}, scores.astype(np.float32)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", fit_docs: int = FIT_DOCS,
                       words_per_language: int = WORDS_PER_LANGUAGE,
                       grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``fit_docs`` of the rows with a text and a language, chosen by id.

    Rows with a null id or equal ids are chosen or left together; repeated rows count each.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    share = fit_docs / max(1, rows.count())
    sample = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30)).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, Counter] = {}
            for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang"))):
                by_lang.setdefault(lang, Counter()).update(text_words(text))
            for lang, found in by_lang.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(found), pa.string()),
                    "word": pa.array(list(found), pa.string()),
                    "n": pa.array(list(found.values()), pa.int64())})

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                for size in GRAMS:
                    for gram in word_grams(word, size):
                        found[lang, gram] += n
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([k[0] for k in found], pa.string()),
                "gram": pa.array([k[1] for k in found], pa.string()),
                "n": pa.array(list(found.values()), pa.int64())})

    counted = written(sample.mapInArrow(words, "lang string, word string, n long")
                      .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = {r.lang: r.n for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    size = np.array([totals[x] for x in languages], float)
    gram_counts = (counted.mapInArrow(grams, "lang string, gram string, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    known, word_scores = _log_frequencies(counted, "word", words_per_language, languages, size)
    known_grams, gram_scores = _log_frequencies(gram_counts, "gram", grams_per_language, languages, size)
    return LanguageModel(languages, np.log(size / size.sum()), known, known_grams,
                         word_scores, gram_scores)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred`` and ``score``, its probability.

    ``und`` with score 0 stands for null texts, those without any letter, and
    for every text if the model has seen no labelled one.  Kept columns of these two
    names are left out.
    """
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(shared.value)
        for batch in batches:
            found = [predictor.predict(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*keep, "lang_pred", "score"])

    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = crc_bucket("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

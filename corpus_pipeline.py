"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last returns pieces of sequences.
Every stage is written as Parquet to the shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkv.llm.decontamination import without_contaminated
from textkv.llm.language import UNDETERMINED, fit_language_model, predict_language
from textkv.llm.line_templates import drop_recurring_lines
from textkv.llm.near_duplicates import without_near_duplicates
from textkv.llm.packing import pack
from textkv.llm.tables import written

# A language this unsure is none.
LEAST_LANGUAGE_SCORE = 0.5
# A document that loses more of its text than this was made of boilerplate.
MOST_BOILERPLATE = 0.8


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones teach."""
    # Columns of the documents may have the names of the prediction's, so they travel apart.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = predict_language(rows, fit_language_model(docs), keep=("doc",))
    return found.where((F.col("lang_pred") != UNDETERMINED)
                       & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes boilerplate lines out, and documents that consist of little else."""
    cleaned = drop_recurring_lines(docs.withColumn("_before", F.length("text")))
    left = F.length("text") >= (1 - MOST_BOILERPLATE) * F.col("_before")
    return (cleaned.where((F.col("n_dropped") == 0) | left)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a passage of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("lines", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

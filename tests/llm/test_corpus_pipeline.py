"""Stages of the corpus pipeline on repeated, unnamed and clashing rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    def text(topic, last=""):
        return " ".join(f"{topic}{i}" for i in range(60)) + last

    rows = [(1, text("a"), "s"), (1, text("a"), "s"), (2, text("a", " more"), "s"), (None, text("a"), "s"),
            (None, text("b"), "s"), (None, text("b"), "s"), (None, text("b", " more"), "s"),
            (3, text("c"), "s"), (3, text("c"), "s"),
            (4, text("d"), "s"), (5, text("d", " more"), "s"), (5, text("e"), "s"),
            (6, None, "s"), (7, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.deduplicate_documents(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.text or "", r.doc_id or 0) for r in kept.collect())
    unnamed = [t for t, i in got if not i]
    assert len(unnamed) == 1 and unnamed[0] in (text("b"), text("b", " more"))
    assert [(t, i) for t, i in got if i] == [
        ("", 6), ("", 7), (text("a"), 1), (text("c"), 3), (text("d"), 4), (text("e"), 5)]


def test_documents_in_no_language_go_and_clashing_columns_stay(spark):
    # Made-up sentences in two languages.
    said = {"en": "the people of the town and their houses", "de": "die Leute der Stadt und ihre kleinen Häuser"}
    rows = [(i, said[lang], lang, i / 2) for i in range(20) for lang in said]
    rows += [(90, "1234 5678", "en", 0.5), (91, None, None, None), (92, "", "de", 0.1), (93, said["de"], None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[0] not in (90, 91, 92)), key=str)

"""Aligned tokens against a plain version that encodes whole texts and compares bytes."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter

import pytest

from textkv.llm.token_alignment import align_corpus, byte_values, token_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts with what tokenizers treat specially.
ODD = ["", None, " ", "  ", "a ", " a", "a  b   c", "a\n b", "a\n\n  b\t c \n", "<|endoftext|> <s></s><unk> <0x41>",
       "it's we'll DON'T", "héé \U0001f600\U0001f468‍\U0001f469 中文字符 ไทย",
       "x ▁ y", "▁", "a  b　 c  d\x85 e\x1c f", "\x00 \x01", "é ﻿a​ b", "1234 5678,90  --  ===",
       "한국어 أهلا", "End. End, end?! C# F* x². m²! a$$$ 5% b%% (c) d). e.\n", "don't. dogs'. a.b. ...", "spaces" + " " * 40 + "end" + " " * 17, "word" * 3000, "\U0001f9ff" * 50]


def by_brute_force(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    value, docs = byte_values(), []
    for i, text in rows:
        got = a.encode(" " + (text or ""), add_special_tokens=False)
        ids = b.encode(text or "")
        spelt = [[(x, bytes(value[c] for c in t)) for x, t in zip(got.ids, got.tokens)],
                 [(x, bytes([int(b.id_to_piece(x)[1:-1], 16)]) if b.is_byte(x)
                   else b.id_to_piece(x).replace("▁", " ").encode()) for x in ids]]
        whole = (" " + (text or "")).encode()
        groups = []
        if text and all(b"".join(s for _, s in side) == whole for side in spelt):
            ends = []
            for side in spelt:
                at, found = 0, []
                for x, s in side:
                    at += len(s)
                    found.append((at, x))
                ends.append(found)
            cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
            groups = [([], []) for _ in cuts]
            for side, found in enumerate(ends):
                for e, x in found:
                    groups[bisect_left(cuts, e)][side].append(x)
        docs.append((i, groups))
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in docs]
    counts = Counter(pair for found in links for pair in found)
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    return sorted((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
                   hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups).encode())
                   .hexdigest() if groups else "",
                   sum(n for p, n in found.items() if counts[p] == most[p[0]]),
                   sum(n * counts[p] for p, n in found.items())) for (i, groups), found in zip(docs, links))


@pytest.mark.parametrize("common", [1e-6, 0.01])
def test_odd_texts_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr("textkv.llm.tables.COMMON_SHARE", common)
    rows = list(enumerate(ODD)) + [(4, "a "), (90, "a b the end"), (91, "the end of the end")]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, links int").repartition(3)
    assert sorted(map(tuple, align_corpus(df, *FILES).collect())) == by_brute_force(rows)
    assert align_corpus(df.limit(0), *FILES).count() == 0


def test_all_documents_equal_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, token_alignment(spark, sf0001).collect())) == by_brute_force(rows)

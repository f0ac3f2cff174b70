"""Operators against their plain definitions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import made_up
from vitrina.llm import attention_lm, decontamination, fingerprints, language_id, mixing


def test_word_count_scores_follow_their_formula(spark, monkeypatch):
    monkeypatch.setattr(attention_lm.fit, "__defaults__", (3, 0))
    learnt = {1: "a b a", 2: "", 3: "B\tc", 4: None}
    texts = learnt | {5: "a x", 6: "c"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*(t or "").lower().split(), "<end>"] for i, t in texts.items()}
    counts = Counter(t for i in learnt for t in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for row in attention_lm.score_texts(docs, docs.where("doc_id <= 4")).collect():
        own = tokens[row.doc_id]
        expected = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(expected)


def test_letters_of_all_planes_count():
    letters = language_id._letter_table()
    assert language_id.ngrams("\U00030000", letters) is not None
    assert language_id.ngrams("12 \U0001f600 !", letters) is None


def test_a_repeated_part_of_an_item_counts_once(spark):
    item = made_up(4, 19)
    part = " ".join(item.split()[:8])
    docs = spark.createDataFrame([(1, " ".join([part] * 6)), (2, item)], "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.share) for r in found] == [(2, 1.0)]


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a b c", "x", i, i, i) for i in range(5)], "doc_id long, text string, source string, cut long, blocks long, repeats long")
    drawn = mixing.mix_sources(docs)
    assert drawn.columns == [*docs.columns, "draw", "place"]
    assert drawn.where(F.col("cut") != F.col("doc_id")).count() == 0 and drawn.count() == 5


def test_fingerprints_of_ids_far_apart(spark):
    ids = [-2 ** 63, -5, 0, 7, 2 ** 63 - 1]
    texts = {i: made_up(n, 30) for n, i in enumerate(ids)}
    rows = fingerprints.fingerprint_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for row in rows:
        own, following = texts[row.doc_id], texts[ids[ids.index(row.doc_id) - 1]]
        third = len(own) // 3
        assert row.edited_sha256 == hashlib.sha256((own[: len(own) - third] + following[:third]).encode()).hexdigest()
    assert len(rows) == len(ids)

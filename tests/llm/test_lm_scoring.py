import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from dailypanel.llm import lm_scoring
from texts import ODD, documents, prose


def tokens(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() + [b" "]


def word_scores(rows):
    """Words taken alone: (doc_id, tokens, tokens seen in learning, all tokens there, log10 probability)."""
    counts = Counter(t for doc_id, text, learn in rows if learn for t in tokens(text))
    total = sum(counts.values())
    for doc_id, text, _ in rows:
        found = [counts[t] for t in tokens(text)]
        score = sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in found)
        yield doc_id, len(found), sum(c > 0 for c in found), total, pytest.approx(score, abs=1e-9)


@pytest.mark.parametrize("frequent", [1 << 20, 30, 1])
def test_word_scores_equal_a_plain_count(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    df = documents(spark, [*ODD, *(prose(s, 40) + f" only{s}" for s in range(30))])
    df = df.selectExpr("doc_id", "text", "IF(doc_id = 3, null, doc_id % 3 > 0) AS learn", "'old' AS score")
    got = lm_scoring.score_texts(df, "learn").select("doc_id", "n_tokens", "n_known", "learned_tokens", "word_score").collect()
    key = lambda row: (row[0] is not None, row[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(word_scores([r[:3] for r in df.collect()]), key=key)


def test_likely_order_of_words_scores_higher(spark):
    sentence = "the quiet river runs past the old stone bridge".split()
    shuffled = sentence[:]
    random.Random(3).shuffle(shuffled)
    learned = [(i, " ".join(sentence), True) for i in range(50)]
    rows = [*learned, (100, " ".join(sentence), False), (101, " ".join(shuffled), False), (102, "unseen terms only", False)]
    got = {r["doc_id"]: r for r in lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean"), "learn").collect()}
    assert got[100]["word_score"] == pytest.approx(got[101]["word_score"])
    assert got[100]["score"] > got[101]["score"] + 3 > got[102]["score"]
    assert all(r["score"] <= 0 for r in got.values())


def pair_scores(rows):
    """What the bigram model gives with exact counts of all words and pairs, by doc_id."""
    texts = {doc_id: [b" ", *tokens(text)] for doc_id, text, _ in rows}
    learned = [texts[doc_id] for doc_id, _, learn in rows if learn]
    words = Counter(t for text in learned for t in text[1:])
    pairs = Counter(p for text in learned for p in pairwise(text))
    scale = words.total() + len(words) + 1
    odds = lambda a, b: (min(pairs[a, b], words[a]) + lm_scoring.PRIOR * (words[b] + 1) / scale) / (words[a] + lm_scoring.PRIOR)
    return {doc_id: sum(math.log10(odds(a, b)) for a, b in pairwise(text)) for doc_id, text in texts.items()}


@pytest.mark.parametrize("frequent", [1 << 20, 30])
def test_pairs_too_rare_for_the_filter_keep_their_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "HELD", 1)  # the filter holds nothing
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    monkeypatch.setattr(lm_scoring, "SEGMENT_TOKENS", 10)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 700)
    rows = [(i, prose(i % 25, 40) if i % 9 else None, i % 4 > 0) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean").repartition(3)
    got = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(df, "learn").collect()}
    assert got == pytest.approx(pair_scores(rows), abs=1e-9)


@pytest.mark.parametrize("least", [1.0, 7.3])
def test_filter_tells_counts_within_a_step(least):
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 63, 40_000, np.int64) * 2
    n = np.ceil(least * rng.pareto(0.7, len(grams)) + least).astype(np.int64)
    parts = []
    for k in range(lm_scoring.SEGMENTS):
        own = grams.view(np.uint64) % lm_scoring.SEGMENTS == k
        rows = pa.table({"gram": grams[own], "n": n[own]})
        parts.append(lm_scoring._segment((pa.scalar(k),), rows, least)["bits"][0].as_py() if own.any() else bytes(8))
    held = lm_scoring.CountFilter(parts, least)
    found = held.counts(grams.view(np.uint64))
    assert (found >= n / lm_scoring.BASE).all()  # never lost; some seem a step more frequent
    assert (found <= n * lm_scoring.BASE).mean() > 0.98
    assert (held.counts(rng.integers(0, 1 << 63, 40_000).astype(np.uint64) * np.uint64(2) + np.uint64(1)) > 0).mean() < 0.04


def test_nothing_to_learn_from(spark):
    df = documents(spark, ["a b", "c"]).withColumn("learn", lm_scoring.F.lit(False))
    assert {(r["score"], r["word_score"], r["n_known"]) for r in lm_scoring.score_texts(df, "learn").collect()} == {(0.0, 0.0, 0)}
    assert lm_scoring.score_texts(df.limit(0), "learn").collect() == []

from collections import Counter, defaultdict

import pytest

from dailypanel.llm import mixing
from texts import prose


def test_exponent_meets_the_limits():
    tokens = [1000, 100, 10]
    assert mixing.find_exponent(tokens, 1e9) == 0
    assert mixing.find_exponent(tokens, 1.0) == pytest.approx(1)
    assert mixing.find_exponent(tokens, 10.0) == pytest.approx(0.5)  # (1000 / 10) ** 0.5 = 10
    exponent = mixing.find_exponent(tokens, 1e9, most_entropy=0.8)
    assert mixing.entropy(mixing.tempered([t / 1110 for t in tokens], exponent)) == pytest.approx(0.8)


def test_shares_follow_the_exponent_and_nothing_is_lost(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 20)
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 60 + [""] * 3
    rows = [(i, prose(i, 10) if i % 50 else None, s, "old") for i, s in enumerate(sources)]
    df = spark.createDataFrame([*rows, rows[1]], "doc_id bigint, text string, source string, epoch string")
    df = df.selectExpr("*", "IF(text IS NULL, null, 11) AS n_tokens")
    mixed = mixing.mix_sources(df, most_repeats=5.0, tokens="n_tokens")
    assert mixed.columns == [*df.columns, "place"]
    times = defaultdict(Counter)
    tokens, whole = Counter(), Counter()
    for r in mixed.collect():
        times[r["source"]][r["doc_id"]] += 1
        tokens[r["source"]] += len((r["text"] or "").split()) + 1
    for i, text, source, _ in [*rows, rows[1]]:
        whole[source] += len((text or "").split()) + 1
    assert sum(map(len, times.values())) == len(rows)
    exponent = mixing.find_exponent(list(whole.values()), 5.0)
    for source, held in whole.items():
        wanted = held * mixing.times_read(held, max(whole.values()), exponent)
        assert wanted - 12 <= tokens[source] <= wanted + 1
        if source != "web":
            assert max(times[source].values()) - min(times[source].values()) <= 1
    assert mixing.mix_sources(df.limit(0)).collect() == []


def size(text):
    return len((text or "").encode()) + 1


@pytest.mark.parametrize("budget", [None, 9_000, 90_000])
def test_each_source_is_read_in_permutations_up_to_its_budget(spark, monkeypatch, budget):
    """The selection equals reading each source's documents one after the other, in the order given."""
    monkeypatch.setattr(mixing, "BLOCK", 10**9)  # one block, so that a permutation is ordered by place alone
    texts = [("中文没有空格" * (i % 9) if i % 4 == 0 else prose(i, i % 13), ["web", "web", "news", "web"][i % 4]) for i in range(400)]
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    mixed = [r.asDict() for r in mixing.mix_sources(df, most_repeats=3.0, budget=budget).collect()]
    held = {s: sum(size(t) for t, of in texts if of == s) for s in ("web", "news")}
    exponent = mixing.find_exponent(list(held.values()), 3.0, budget=budget)
    scale = mixing.scale_to(budget, list(held.values()), exponent)
    total = 0
    for source, own in held.items():
        read = sorted((r["epoch"], r["place"], r["doc_id"]) for r in mixed if r["source"] == source)
        wanted = own * mixing.times_read(own, max(held.values()), exponent) * scale
        documents = {i for i, t in enumerate(texts) if t[1] == source}
        for epoch in range(int(wanted // own)):
            assert {d for e, _, d in read if e == epoch} == documents
        length = sum(size(texts[d][0]) for _, _, d in read)
        total += length
        assert wanted - max(size(t) for t, _ in texts) < length <= wanted + 1
        assert len(read) == len(set(read))
    assert budget is None or abs(total - budget) < 400

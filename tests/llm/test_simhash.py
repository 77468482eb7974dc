import numpy as np

from dailypanel.llm import simhash
from texts import ODD, documents, prose


def brute_force(prints, distance):
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= distance:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in prints}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that large groups are dealt to cells
    base = prose(3, 300)
    copies = [base.replace("stone", "rock", n % 5) + f" {n % 7}" for n in range(60)]
    df = documents(spark, [*ODD, *copies, *(prose(s, 40) for s in range(40))])
    rows = simhash.near_duplicate_groups(df).collect()
    assert len(rows) == df.count()
    known = sorted({(r["doc_id"], r["fingerprint"]) for r in rows if r["doc_id"] is not None})
    expected = brute_force(known, 3)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == expected
    assert [r["component_id"] for r in rows if r["doc_id"] is None] == [None]
    assert [r["fingerprint"] for r in rows if r["doc_id"] == 2] == [0]

    kept = simhash.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert set(ids) == {None, *expected.values()}


def test_every_close_pair_shares_a_probe():
    draw = np.random.default_rng(1)
    both = np.full((64, 64), 250.0)
    np.fill_diagonal(both, draw.integers(200, 800, 64))
    for n in (1_000, 10**7, 10**10):
        for distance in (1, 3, 4):
            masks = simhash.probe_masks(simhash.plan_partitions(n, both * (n / 1000), distance))
            for _ in range(300):
                flips = sum(1 << int(b) for b in draw.choice(64, distance, replace=False))
                assert any(not flips & m for m in masks)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, ["a", "b"]).limit(0)).collect() == []

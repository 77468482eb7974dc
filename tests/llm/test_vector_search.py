import numpy as np

from dailypanel.llm import vector_search


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    draw = np.random.default_rng(3)
    made = [(i, draw.normal(size=40).round(2).tolist()) for i in range(300)]
    made += [(300 + i, made[i][1]) for i in range(20)]  # ties
    odd = [(900, None), (950, [1.0] * 39 + [None]), (951, [float("nan")] * 40), (952, [float("inf")] * 40), (None, [1.0] * 40)]
    df = spark.createDataFrame(made + odd, "vec_id bigint, embedding array<float>")
    rows = vector_search.nearest(df, df.where("vec_id % 50 = 0"), k=5).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    ids = np.array([i for i, _ in made])
    values = np.floor(256 * np.array([v for _, v in made], np.float32).astype(float)).astype(int)
    assert set(got) == set(range(0, 320, 50))
    for query in got:
        scores = values @ values[query]
        best = [j for j in np.lexsort((ids, -scores)) if j != query][:5]
        assert got[query] == [(k + 1, ids[j], scores[j]) for k, j in enumerate(best)]


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest(df, df.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 4 * 256 * 256)]
    assert vector_search.nearest(df.limit(0), df.limit(0), 5).collect() == []

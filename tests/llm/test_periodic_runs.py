import random

from dailypanel.llm import periodic_runs
from dailypanel.llm.queries import repeated_phrases
from texts import ODD, documents


def expected(words, repeats=3, least=24):
    """Every run by comparing all words with those one period later."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(least, repeats * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [rng.choice("abc") for _ in range(rng.randrange(40))]
    phrase = [rng.choice("abcd") for _ in range(rng.randrange(1, 14))]
    words += phrase * rng.randrange(1, 9) + phrase[: rng.randrange(len(phrase))]
    return words + [rng.choice("ab"[: rng.randrange(1, 3)]) for _ in range(rng.randrange(30))]


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    for repeats, least in ((3, 24), (2, 3), (4, 9)):
        texts = [made_up(rng) for _ in range(300)]
        got = periodic_runs.runs_of_texts([[w.encode() for w in t] for t in texts], repeats, least)
        assert [[tuple(r) for r in runs.tolist()] for runs in got] == [expected(t, repeats, least) for t in texts]


def test_long_texts_and_groups(monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", 500)
    monkeypatch.setattr(periodic_runs, "SLICE", 50)
    rng = random.Random(6)
    texts = [made_up(rng) for _ in range(60)] + [["x"] * 3000, [str(i % 700) for i in range(2500)]]
    got = periodic_runs.runs_of_texts([[w.encode() for w in t] for t in texts])
    assert [[tuple(r) for r in runs.tolist()] for runs in got] == [expected(t) for t in texts]


def test_every_row_is_returned(spark):
    rows = documents(spark, [*ODD, "so it goes " * 9 + "on", "la " * 30 + "end"]).withColumnRenamed("n_tokens", "runs")
    got = periodic_runs.with_runs(rows).collect()
    assert len(got) == rows.count()
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[len(ODD)]["runs"] == [(0, 27, 3)] and by_id[len(ODD)]["collapsed"] == "so it goes on"
    assert by_id[len(ODD) + 1]["collapsed"] == "la end"
    assert by_id[0]["runs"] == [] and by_id[0]["collapsed"] == ""
    assert by_id[7]["collapsed"] == "tab and other spaces"
    assert periodic_runs.with_runs(rows.limit(0)).collect() == []


def test_the_strongest_run_repeats_most_often(spark):
    text = "a b " * 12 + "x " + "c d e " * 10 + "y " + "f " * 24 + "z " + "g " * 24
    row = repeated_phrases(spark.createDataFrame([(7, text.strip())], "doc_id bigint, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (4, 56, 24, 1, 24000)

from dailypanel.llm import line_dedup
from texts import ODD, documents, prose

SHARED = ["Subscribe to our newsletter", "  subscribe TO our Newsletter\t", "short", "ÄÖÜ are not lowered here", "äöü are not lowered here"]


def expected(rows):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    owner = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                owner[key(line)] = min(owner.get(key(line), doc_id), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or owner.get(key(x), doc_id) == doc_id]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def texts():
    own = [prose(s, 12) for s in range(30)]
    return [*ODD, *("\n".join([t, SHARED[i % 5], own[i % 7], SHARED[0]]) for i, t in enumerate(own)), "\n".join(own)]


def order(rows):
    return sorted(rows, key=repr)


def test_one_batch_and_many_agree_with_a_plain_pass(spark):
    df = documents(spark, texts())
    wanted = order(expected([(r["doc_id"], r["text"]) for r in df.collect()]))
    for batches in (1, 8):
        got = line_dedup.dedup_in_batches(df, batches).select("doc_id", "n_lines", "n_dropped", "text").collect()
        assert order(map(tuple, got)) == wanted


def test_runs_stay_few(spark):
    runs = line_dedup.LineRuns()
    for i in range(5):
        line_dedup.dedup_lines(spark.createDataFrame([(i, f"a line of batch {i}")], "doc_id bigint, text string"), runs)
    assert [len(level) for level in runs.levels] == [2, 1]


def test_runs_are_not_shuffled_again(spark):
    runs = line_dedup.LineRuns()
    hashed = spark.range(1000).selectExpr("xxhash64(id) high", "xxhash64(id, id) low", "id owner")
    run, batch = runs.store(hashed.where("id % 2 = 0")), runs.store(hashed.where("id % 3 = 0"))
    fresh = batch.join(run.hint("merge"), line_dedup.HASHES, "left_anti")
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert fresh.count() == 167 and not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_empty_table(spark):
    assert line_dedup.dedup_in_batches(documents(spark, ["a", "b"]).limit(0)).collect() == []

from collections import Counter

from pyspark.sql import functions as F

from dailypanel.llm import sharding
from texts import ODD, documents, prose


def test_curve_visits_every_cell_by_single_steps(spark):
    for bits, sizes in ((3, "id div 8 a, id % 8 b"), (2, "id div 16 a, id div 4 % 4 b, id % 4 c")):
        grid = spark.range(64).selectExpr(*sizes.split(", "))
        cells = sharding.with_hilbert_index(grid, grid.columns, bits).orderBy("curve").collect()
        assert [c["curve"] for c in cells] == list(range(64))
        for a, b in zip(cells, cells[1:]):
            assert sum(abs(x - y) for x, y in zip(a[:-1], b[:-1])) == 1


def test_shards_are_even_and_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK", 10)
    df = documents(spark, [*ODD, *(prose(s % 50, 1 + s % 90) for s in range(220))]).selectExpr("*", "length(text) AS size", "if(doc_id % 3 = 0, null, 'web') AS kind")
    rows = sharding.assign_shards(df, 16, ["kind", "size"]).collect()
    assert len(rows) == df.count()
    counts = Counter(r["shard"] for r in rows)
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == sorted((s, i) for s, n in counts.items() for i in range(n))
    assert sharding.assign_shards(df.limit(0), 16, ["kind"]).collect() == []


def test_texts_with_a_common_start_are_told_apart(spark):
    source = "concat('https://crawl.example/', CASE WHEN id % 100 = 7 THEN 'b' WHEN id % 2 = 0 THEN 'a' ELSE 'c' END)"
    df = spark.range(1600).selectExpr("id AS doc_id", "string(id) AS text", f"{source} AS source")
    placed = sharding.assign_shards(df, 16, ["source"]).join(df.drop("text"), "doc_id")
    shards = {r["source"][-1]: r["n"] for r in placed.groupBy("source").agg(F.countDistinct("shard").alias("n")).collect()}
    assert shards == {"a": 8, "b": 1, "c": 8}


def test_cells_follow_the_order_of_many_texts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that values are ranked in several runs
    try:
        df = spark.range(640).selectExpr("format_string('https://crawl.example/%04d', id) AS page", "id")
        rows = sharding.quantised(df, ["page"]).orderBy("id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["page"] for r in rows] == [i // 20 for i in range(640)]


def test_written_shards_span_narrow_ranges(spark, tmp_path):
    df = spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text", "id % 64 AS a", "id div 64 AS b")
    sharding.write_shards(df, sharding.assign_shards(df, 16, ["a", "b"]), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 4000
    hit = back.where("a < 8").select("shard").distinct().count() + back.where("b < 8").select("shard").distinct().count()
    assert hit <= 12  # of 32, had the documents been dealt at random


def test_written_shards_hold_each_row_once(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    sharding.write_shards(df, sharding.assign_shards(df, 2, ["text"]), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted([(r["doc_id"], r["text"]) for r in back.collect()], key=repr) == sorted(rows, key=repr)
    assert sorted(r["count"] for r in back.groupBy("shard").count().collect()) == [3, 4]

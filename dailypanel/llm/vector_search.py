"""Exact nearest vectors by inner product, with a columnar branch-and-bound search.

Vectors are packed into blocks that hold one dimension after the other.  A
query adds up its scores dimension block by dimension block.  After each step
the mass that the remaining dimensions can still add or take, the product of
both remaining lengths, bounds every score; candidates that can no longer reach
the best ``k`` are dropped, and the next step reads only those that are left.

Each block of queries meets each block of vectors in a task of its own, which
returns ``k`` candidates for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library, stored

#: Vectors of one block.
BLOCK = 16_384
#: Dimensions added up in one step.
STEP = 16


def usable_vectors(df: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(id, v): vectors without null, NaN or infinite components, as floor(scale * component)."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    wide = df.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    return wide.where("id is not null and v is not null").where(finite).select(
        "id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v")
    )


def _blocks(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """(block, ids, components, dimensions): each partition's vectors as bytes, dimension by dimension.

    Vectors of different length have no inner product, so each length gets blocks of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ids, lists = table["id"].to_numpy(), table["v"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        number = TaskContext.get().partitionId()
        for width in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == width)
            values = lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)
            columns = [[number], [ids[rows].tobytes()], [values.T.tobytes()], [width]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "ids", "components", "dimensions"])

    dealt = vectors.repartition(blocks).mapInArrow(pack, "block bigint, ids binary, components binary, dimensions bigint")
    return stored(dealt, name)


def best_in_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int, own: int | None = None) -> np.ndarray:
    """Places of the vectors that may be among the ``k`` best, found with remaining-mass bounds.

    ``columns`` has a row for each dimension; ``rest`` has, for each step, every
    vector's length over the dimensions from there on.  ``own`` takes no part.
    """
    alive = np.arange(columns.shape[1])
    if own is not None:
        alive = np.delete(alive, own)
    score = np.zeros(len(alive))
    for step, at in enumerate(range(0, len(query), STEP)):
        score = score + query[at : at + STEP] @ columns[at : at + STEP, alive]
        if len(alive) <= k:
            continue
        # A little slack covers the rounding of lengths; scores themselves are whole numbers.
        mass = np.linalg.norm(query[at + STEP :]) * rest[step + 1, alive] * (1 + 1e-9) + 1e-6
        least = np.partition(score - mass, -k)[-k]
        keep = score + mass >= least
        alive, score = alive[keep], score[keep]
    return alive


def nearest(df: DataFrame, queries: DataFrame, k: int, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products with rows of ``df``.

    Components count as floor(scale * x), so scores are whole numbers and exact;
    ties go to the smaller vec_id.  A row isn't its own neighbour: rows with the
    query's id take no part for it.  A query has fewer results if there are
    fewer vectors.  Rows without id and vectors that are null or hold null or
    non-finite components take no part; repeated rows count one by one.
    """
    ship_library(df.sparkSession)
    vectors = stored(usable_vectors(df, vec_id, vector, scale), "vectors")
    asked = stored(usable_vectors(queries, vec_id, vector, scale).dropDuplicates(["id"]), "queries")
    n_blocks = -(-vectors.count() // BLOCK) or 1
    candidates = _blocks(vectors, n_blocks, "vector-blocks")
    asking = _blocks(asked, -(-asked.count() // BLOCK) or 1, "query-blocks").select(
        F.col("ids").alias("query_ids"), F.col("components").alias("query_components"), "dimensions",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))).alias("block"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                width = pair["dimensions"]
                ids, query_ids = (np.frombuffer(pair[n], np.int64) for n in ("ids", "query_ids"))
                columns = np.frombuffer(pair["components"]).reshape(width, -1)
                asked_for = np.frombuffer(pair["query_components"]).reshape(width, -1)
                squares = np.add.accumulate(columns[::-1] ** 2)[::-1] if width else columns
                rest = np.sqrt(np.vstack([squares[::STEP], np.zeros((1, len(ids)))]))
                found = []
                for query_id, query in zip(query_ids.tolist(), asked_for.T):
                    own = np.flatnonzero(ids == query_id)
                    places = best_in_block(query, columns, rest, k, own)
                    scores = query.astype(np.int64) @ columns[:, places].astype(np.int64)
                    best = np.lexsort((ids[places], -scores))[:k]
                    found.append((np.full(len(best), query_id), ids[places][best], scores[best]))
                merged = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged], ["query_id", "vec_id", "score"])

    pairs = candidates.join(asking, ["block", "dimensions"])
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

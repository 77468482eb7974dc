"""Deals documents to shards along a Hilbert curve through their metadata.

Each metadata dimension is quantised by its quantiles.  The curve visits the
cells of that grid so that neighbours on it are alike in all dimensions, and a
shard is a run of the curve: files of a shard span narrow ranges of every
dimension, so readers that filter by any of them skip most files.

Cells are bounded in number; a cell with many documents is split further by
hash, and running totals add up cell by cell, so no task orders more than a
small share of the documents.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypanel.llm.common import stored

#: Bits for each dimension: 2**bits quantiles.
BITS = 5
#: Documents of one cell that one task orders.
BLOCK = 50_000


def text_edges(df: DataFrame, column: str, bits: int = BITS) -> list[str]:
    """Texts that part a text column into 2**bits cells, in order and repeated where cells stay empty.

    A value takes room by its documents and as one of the distinct values, so
    that rare values get cells of their own as long as there are few values.
    Distinct values are ranked in runs of neighbours, one task for each run.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    values = stored(counts.repartitionByRange(column).withColumn("run", F.spark_partition_id()), "text-counts")
    total, distinct = values.agg(F.sum("n"), F.count("*")).first()
    if not distinct:
        return []
    values = values.withColumn("room", F.col("n") / (2 * total) + 1 / (2 * distinct))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)  # one row for each run
    runs = values.groupBy("run").agg(F.sum("room").alias("room"))
    runs = runs.select("run", F.coalesce(F.sum("room").over(earlier), F.lit(0.0)).alias("before"))
    inside = Window.partitionBy("run").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("before") + F.coalesce(F.sum("room").over(inside), F.lit(0.0))
    cell = F.least(F.floor(place * 2**bits + 1e-6), F.lit(2**bits - 1))  # sums may fall just short of a whole number
    first = values.join(F.broadcast(runs), "run").select(column, cell.alias("cell")).groupBy("cell").agg(F.min(column))
    edges: list[str] = []
    for number, text in sorted(first.collect()):
        edges += [text] * (number - len(edges))
    return edges


def quantised(df: DataFrame, columns: Sequence[str], bits: int = BITS) -> DataFrame:
    """``df`` with each column replaced by its quantile, from 0 to 2**bits - 1; nulls are 0.

    Texts are ranked by their whole values.  Only the quantiles' edges, 2**bits - 1
    values for each column, reach the driver.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    kinds = dict(df.dtypes)
    edges = {c: text_edges(df, c, bits) for c in columns if kinds[c] == "string"}
    if numbers := [c for c in columns if c not in edges]:
        edges |= df.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in numbers]).first().asDict()
    above = lambda c: sum(((F.col(c) >= e).cast("int") for e in sorted(edges[c] or [])), F.lit(0))
    return df.withColumns({c: F.coalesce(above(c), F.lit(0)) for c in columns})


def with_hilbert_index(df: DataFrame, columns: Sequence[str], bits: int = BITS, to: str = "curve") -> DataFrame:
    """``df`` with the place of each cell on the Hilbert curve through the grid.

    ``columns`` hold whole numbers below 2**bits.  From the highest bit down, the
    curve's orientation in the current cube is undone: where a coordinate lies in
    the upper half the lower bits of the first are mirrored, else both are
    swapped.  The Gray code of what is left gives the place.
    """
    names = [f"__h{i}" for i in range(len(columns))]
    df = df.withColumns({n: F.col(c).cast("int") for n, c in zip(names, columns)})
    first = names[0]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for name in names:
            upper = F.col(name).bitwiseAND(F.lit(1 << bit)) != 0
            mirrored = F.col(first).bitwiseXOR(F.lit(low))
            differ = F.col(first).bitwiseXOR(F.col(name)).bitwiseAND(F.lit(low))
            new = {first: F.when(upper, mirrored).otherwise(F.col(first).bitwiseXOR(differ))}
            if name != first:
                new[name] = F.when(upper, F.col(name)).otherwise(F.col(name).bitwiseXOR(differ))
            df = df.withColumns(new)
    for before, name in zip(names, names[1:]):
        df = df.withColumn(name, F.col(name).bitwiseXOR(F.col(before)))
    last = F.col(names[-1])
    turned = F.lit(0)
    for bit in range(bits - 1, 0, -1):
        turned = turned.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << bit)) != 0, (1 << bit) - 1).otherwise(0))
    df = df.withColumn("__turned", turned)
    place = F.lit(0).cast("bigint")
    for bit in range(bits - 1, -1, -1):
        for name in names:
            digit = F.shiftright(F.col(name).bitwiseXOR(F.col("__turned")), bit).bitwiseAND(F.lit(1))
            place = place * 2 + digit
    return df.withColumn(to, place).drop("__turned", *names)


def assign_shards(df: DataFrame, shards: int, columns: Sequence[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A shard and slot for every document, as runs of the Hilbert curve through ``columns``.

    Shards hold the same number of documents, or differ by one.  Returns doc_id,
    size (UTF-8 bytes of the text, and 1), text_crc32, shard and slot (from 0,
    along the curve).  Rows with null texts, ids or dimensions and repeated rows
    count like any other; other columns, whatever their names, are not read.
    """
    kinds = dict(df.dtypes)
    narrow = df.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        *[F.col(c).cast("string" if kinds[c] == "string" else "double").alias(f"d{i}") for i, c in enumerate(columns)],
    )
    dimensions = [f"d{i}" for i in range(len(columns))]
    narrow = quantised(stored(narrow, "document-sizes"), dimensions)
    # The curve is computed once for each cell of the grid, not for each document.
    cells = with_hilbert_index(narrow.groupBy(*dimensions).count(), dimensions)
    cells = stored(cells.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"), "cells")
    placed = narrow.join(F.broadcast(cells), dimensions)  # at most 2**(BITS * dimensions) small rows
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("blocks")).cast("int"))
    placed = stored(placed.drop("blocks", *dimensions), "placed")
    # One row for each block of documents: a table small enough to be added up in order by one task.
    before = Window.orderBy("curve", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("curve", "block").count()
    blocks = blocks.select("curve", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("curve", "block").orderBy("text_crc32", "doc_id")
    total = placed.count()
    order = F.col("before") + F.row_number().over(inside) - 1
    ordered = placed.join(stored(blocks, "blocks"), ["curve", "block"]).withColumn("order", order)
    shard = F.expr(f"`order` * {shards} div {max(total, 1)}")
    ordered = ordered.withColumn("shard", shard.cast("int"))
    starts = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ordered.select("doc_id", "size", "text_crc32", "shard", (F.col("order") - starts).cast("bigint").alias("slot"))


def write_shards(df: DataFrame, placed: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the rows of ``df`` as one folder per shard, in the order of ``assign_shards``' result.

    Every row is written once.  Rows without an id count as one id; rows that
    share an id and a text take their places in any order.  An empty table gives
    no shards.
    """
    found = df.withColumns({"__id": F.col(doc_id), "__crc": F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))})
    order = placed.select(F.col("doc_id").alias("__to"), F.col("text_crc32").alias("__to_crc"), "shard", "slot")
    # Copies are numbered on both sides, so that each row meets one place.
    found = found.withColumn("__copy", F.row_number().over(Window.partitionBy("__id", "__crc").orderBy("__crc")))
    order = order.withColumn("__to_copy", F.row_number().over(Window.partitionBy("__to", "__to_crc").orderBy("slot")))
    same = F.col("__id").eqNullSafe(F.col("__to")) & (F.col("__crc") == F.col("__to_crc")) & (F.col("__copy") == F.col("__to_copy"))
    rows = found.drop("shard", "slot").join(order, same)
    rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.select(*[c for c in df.columns if c not in ("shard", "slot")], "shard").write.partitionBy("shard").parquet(path)

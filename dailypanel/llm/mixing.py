"""Mixes sources to tempered weights by repeating the smaller ones.

With a temperature exponent ``a`` a source whose share of all tokens is p gets
weight p**a / sum(p**a): 1 keeps the natural shares, 0 makes all sources equal.
The exponent is found by bisection: the smallest one, so the evenest mix, that
repeats no source more often than allowed and reaches no more than the wanted
entropy.

Without a given budget, it is what the source with the lowest weight per token
needs to appear once, so no document is left out.  Each source is then read as a
sequence of permutations of its documents: whole ones first, and of the last one
only as many documents as its share of the budget allows.  Permutations are cut into blocks by
hash; block totals are added up first, so only the block on the edge is
searched document by document, and no task orders a whole source.

Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypanel.llm.common import stored

#: Documents of a block, on average; one task orders the block on the edge of a source's budget.
BLOCK = 2_000


def tempered(shares: list[float], exponent: float) -> list[float]:
    """Weights of the sources, from their shares of all tokens."""
    raised = [p**exponent for p in shares]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights)


def times_read(tokens: float, most: float, exponent: float) -> float:
    """How often a source is read if the largest one is read once; the same formula runs in Spark."""
    return (most / tokens) ** (1 - exponent)


def scale_to(budget: float | None, tokens: list[int], exponent: float) -> float:
    """By what to multiply all sources' repeats so that they add up to the budget."""
    return budget / sum(t * times_read(t, max(tokens), exponent) for t in tokens) if budget else 1.0


def find_exponent(tokens: list[int], most_repeats: float, most_entropy: float = math.inf, budget: float | None = None) -> float:
    """The smallest exponent from 0 to 1 within both limits; both relax as it grows, and 1 keeps the natural shares."""
    if not tokens:
        return 1.0
    shares = [t / sum(tokens) for t in tokens]

    def fits(exponent: float) -> bool:
        mixed = entropy(tempered(shares, exponent))
        repeats = times_read(min(tokens), max(tokens), exponent) * scale_to(budget, tokens, exponent)
        return repeats <= most_repeats and mixed <= most_entropy

    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(
    df: DataFrame, most_repeats: float = 4.0, most_entropy: float = math.inf, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source", tokens: str | None = None, budget: int | None = None,
) -> DataFrame:
    """The rows of ``df``, those of smaller sources repeated, in tempered shares.

    Adds ``epoch``, the permutation of its source (from 0) that a row belongs
    to, and ``place``: read in the order of epoch and place, a source gives one
    permutation after the other.  Columns of these names are replaced.

    The column ``tokens`` tells each row's length; without it, length is UTF-8
    bytes of the text and one for its end, which is fair to languages without
    spaces.  ``budget`` is the mixture's total length; a small one leaves
    documents out, and one beyond ``most_repeats`` of everything repeats all
    sources alike.  Without it every row appears at least once and at most
    ``most_repeats`` times, rounded up.

    Null is a source of its own.  Null and empty texts count one, and so do rows
    whose ``tokens`` is null or below 1.  Rows that repeat an id are drawn
    together.  An empty table gives no rows.

    One number for each source reaches the driver.
    """
    place = _places(F.lit(seed), F.col("id"))
    length = F.greatest(F.col(tokens).cast("bigint"), F.lit(1)) if tokens else F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1
    docs = stored(df.select(F.col(doc_id).alias("id"), F.col(source).alias("__source"), length.alias("tokens")), "document-tokens")
    totals = stored(docs.groupBy("__source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")), "source-tokens")
    held = [r["tokens"] for r in totals.select("tokens").collect()]
    exponent = find_exponent(held, most_repeats, most_entropy, budget)
    times = F.pow(F.lit(float(max(held, default=1))) / F.col("tokens"), F.lit(1 - exponent))
    times = times * scale_to(budget if held else None, held, exponent)
    plan = totals.withColumn("times", times).select(
        "__source",
        F.floor(F.col("times") + 1e-9).cast("int").alias("__whole"),
        F.round((F.col("times") - F.floor(F.col("times") + 1e-9)) * F.col("tokens")).cast("bigint").alias("__rest"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("__blocks"),
    )
    plan = stored(plan, "mixing-plan")

    # The last permutation ends in the first block that its budget doesn't hold, at some place there.
    drawn = _with_plan(docs, plan, "__source").withColumns(place)
    blocks = drawn.groupBy("__source", "__rest", "__block").agg(F.sum("tokens").alias("held"))
    sofar = Window.partitionBy("__source").orderBy("__block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumn("after", F.sum("held").over(sofar)).where("after > __rest")
    edges = blocks.groupBy("__source").agg(F.min(F.struct("__block", F.expr("__rest - (after - held)").alias("room"))).alias("edge"))
    edges = stored(edges.select("__source", F.col("edge.__block").alias("__edge"), F.col("edge.room").alias("room")), "mixing-edges")
    inside = _with_plan(drawn, edges, "__source").where("__block = __edge")
    upto = Window.partitionBy("__source").orderBy("__order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = inside.withColumn("sum", F.sum("tokens").over(upto)).where("`sum` <= room").groupBy("__source").agg(F.max("__order").alias("__cut"))
    plan = stored(_with_plan(_with_plan(plan, edges.drop("room"), "__source"), cuts, "__source"), "mixing-plan")

    more = F.expr("__block < __edge OR (__block = __edge AND __order <= __cut)")
    rows = _with_plan(df, plan, source)
    rows = rows.withColumns(_places(F.lit(seed), F.col(doc_id)))
    epochs = F.col("__whole") + F.when(more, 1).otherwise(0)
    rows = rows.withColumn("__epochs", epochs).where("__epochs > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__epochs") - 1)))
    rows = rows.withColumn("place", _order(F.lit(seed), F.col("epoch"), F.col(doc_id)))
    return rows.select(*dict.fromkeys([*df.columns, "epoch", "place"]))


def _order(seed: Column, epoch: Column, doc_id: Column) -> Column:
    return F.xxhash64(seed, F.lit("order"), epoch, doc_id)


def _places(seed: Column, doc_id: Column) -> dict[str, Column]:
    """Where a document stands in its source's last permutation: a block, and an order within it."""
    block = F.pmod(F.xxhash64(seed, F.lit("block"), F.col("__whole"), doc_id), F.col("__blocks"))
    return {"__block": block.cast("int"), "__order": _order(seed, F.col("__whole"), doc_id)}


def _with_plan(rows: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """Joins what is planned for each source; null is a source too."""
    plan = plan.withColumnRenamed("__source", "__planned")
    return rows.join(plan, F.col(source).eqNullSafe(F.col("__planned")), "left").drop("__planned")

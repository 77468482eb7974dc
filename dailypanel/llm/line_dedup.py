"""Removes lines that other documents have had before, with levelled runs of line hashes.

The lines seen so far are kept as runs: tables of line hashes with the document
that owns each line.  A new batch keeps the lines that no run knows, found by
anti-joins with every run, and adds them as a run of level 0.  Once a level
holds ``FANOUT`` runs they are merged into one run of the next level, so a batch
meets few runs however many came before.  A merged run takes the place of its
parts in the list of runs; their files are left as they are.

Runs lie in sorted buckets of the hashes, as do the lines of a new batch.  The
joins between them read bucket by bucket, so the runs are never shuffled again:
only the new batch moves, and what is merged, once for each level.

Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import SPACES, stored
from dailypanel.sources.storage import fresh_folder

#: Runs of one level that are merged into the next.
FANOUT = 3
#: Shortest line key, in characters, that counts as repeated.
LEAST_CHARS = 10
#: The 128 bits of a line's hash.
HASHES = ["high", "low"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, least_chars: int) -> Column:
    """(at, high, low) of each line long enough: its place and 128 bits of hash of its key."""
    # lower() gives the same for ASCII texts and is much faster than translating A-Z one by one.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    trimmed = F.transform(lines_of(lowered), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(SPACES)).alias("key")))
    long_ones = F.filter(trimmed, lambda x: F.char_length(x["key"]) >= least_chars)
    return F.transform(
        long_ones,
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["key"]).alias("high"), F.xxhash64(F.lit("low"), x["key"]).alias("low")),
    )


@dataclass
class LineRuns:
    """The lines seen so far: runs of (high, low, owner), by level."""

    levels: list[list[DataFrame]] = field(default_factory=list)
    buckets: int | None = None

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, run: DataFrame, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self.add(self.store(merged.repartition(self.buckets, *HASHES)), level + 1)

    def store(self, lines: DataFrame) -> DataFrame:
        """Lines stored in buckets of their hashes, each in order, under the shared work folder.

        All runs get the number of buckets that shuffles had at the first one.
        Buckets need a table; its name is given up again, the files stay.
        """
        spark = lines.sparkSession
        self.buckets = self.buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid4().hex}"
        writer = lines.write.format("parquet").option("path", fresh_folder(spark, "line-run"))
        writer.bucketBy(self.buckets, *HASHES).sortBy(*HASHES).saveAsTable(name)
        run = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return run


def dedup_lines(
    df: DataFrame, runs: LineRuns | None = None, doc_id: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS
) -> DataFrame:
    """``df`` without the lines that an earlier document has, as one batch.

    A line's key is the line without ASCII white space at its ends and with A-Z
    in lower case; keys under ``least_chars`` characters never count as
    repeated.  A key belongs to the first batch that has it and there to the
    smallest document id, which keeps all its lines with that key.  ``runs``
    holds what earlier batches had and gets this batch's new lines.

    ``text`` gets the lines that stay, joined by newlines, and n_lines and
    n_dropped are added (columns of these names are replaced).  Every row stays:
    a null text becomes an empty one, rows that repeat an id are one document,
    and rows with a null id keep all their lines and own none.
    """
    runs = runs if runs is not None else LineRuns()
    lines = df.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc"), F.explode(_keys(F.col(text), least_chars)).alias("line"))
    lines = stored(lines.select("doc", "line.at", "line.high", "line.low"), "lines")
    first = runs.store(lines.groupBy(*HASHES).agg(F.min("doc").alias("owner"), F.max("doc").alias("last")))
    fresh = first
    for run in runs.runs():
        fresh = fresh.join(run.hint("merge"), HASHES, "left_anti")
    # What this batch doesn't own belongs to an earlier batch: no document of this one keeps it.
    if runs.runs():
        fresh = runs.store(fresh)
        old = first.join(fresh.hint("merge"), HASHES, "left_anti").select("high", "low", F.lit(None).cast(df.schema[doc_id].dataType).alias("owner"))
        shared = fresh.where("owner <> last").select("high", "low", "owner").unionByName(old)
    else:
        shared = first.where("owner <> last").select("high", "low", "owner")
    runs.add(fresh.select(*HASHES, "owner"))
    # Repeated lines are few, and both sides are plain scans, so Spark splits the rows of a very common line.
    shared = stored(shared, "shared-lines")
    repeated = lines.join(shared, HASHES).where(~F.col("doc").eqNullSafe(F.col("owner")))
    drops = repeated.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("at").alias("__drops"))
    joined = df.join(stored(drops, "dropped-lines"), F.col(doc_id) == F.col("__doc"), "left")
    joined = joined.withColumns({
        "__lines": lines_of(F.col(text)),
        "__drops": F.coalesce("__drops", F.array().cast("array<int>")),
    })
    kept = F.filter("__lines", lambda line, i: ~F.array_contains("__drops", i))
    by_place = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__drops"), lambda i: F.get("__lines", i)
    )
    # Looking places up in a short list is quickest; with many drops the remaining places are listed instead.
    left = F.when(F.size("__drops") == 0, F.col("__lines")).when(F.size("__drops") < 8, kept).otherwise(by_place)
    return joined.withColumns({
        text: F.array_join(left, "\n"),
        "n_lines": F.size("__lines").cast("bigint"),
        "n_dropped": F.size("__drops").cast("bigint"),
    }).drop("__doc", "__lines", "__drops")


def dedup_in_batches(df: DataFrame, batches: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without repeated lines, taken as ``batches`` batches of ascending ids.

    The result is that of a single batch: a line stays in the smallest document
    id that has it.  A larger table can so be worked through with less scratch
    space at a time, and later deliveries with higher ids can follow.
    """
    shares = [i / batches for i in range(1, batches)]
    cuts = df.agg(F.percentile_approx(doc_id, shares, 1000)).first()[0] or [] if shares else []
    runs, done = LineRuns(), []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        part = df
        if low is not None:
            part = part.where(F.col(doc_id) > low)
        if high is not None:
            part = part.where((F.col(doc_id) <= high) | F.col(doc_id).isNull() if low is None else F.col(doc_id) <= high)
        elif low is None:
            part = df
        done.append(dedup_lines(part, runs, doc_id, text))
    return reduce(DataFrame.unionByName, done)

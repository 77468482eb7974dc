"""Near-duplicate groups by SimHash fingerprints, with a generalised pigeonhole search.

If two fingerprints differ in at most ``d`` of 64 bits, and the bits are dealt
to ``m`` partitions with thresholds that sum to ``d - m + 1``, then in some
partition they differ in no more bits than its threshold.  Correlated bits
share a partition, so that the other partitions tell fingerprints apart better,
and dynamic programming gives each partition the threshold for which the fewest
candidates are expected (-1: the partition is not probed at all).

Candidates share a partition's bits, or all but the few that may differ.  Within
each such group every pair is verified on all 64 bits, but only the links that
join two parts of the group leave the task, so a group of n copies yields fewer
than n rows.  Large groups are dealt to cells of two blocks each, which cover
all their pairs and run as separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library, stored
from dailypanel.llm.components import connected_components

SEED = 42
BITS = 64
#: Fingerprints of one candidate group that a task compares at once; larger groups are dealt to several tasks.
BLOCK = 8192
#: Cost of sending one probe to its group, in verified pairs.
PROBE_COST = 500
#: Verify pairs once this many probes are at hand.
BATCH_PROBES = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(df: DataFrame, shingle: int, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``df`` with the SimHash of each whole text as a bigint of the same 64 bits.

    Words are lower-cased (A-Z only) and end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; null and wordless texts give 0.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return df.withColumn(to, hashed(F.col(text)))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many have both set.

    Each task sends one 64 x 64 table of counts, and Spark adds them up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for part in np.array_split(values, len(values) // 65_536 + 1):
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total, both = total + len(part), both + bits.T @ bits
        names, counts = np.arange(BITS * BITS + 1), np.append(both.ravel(), total).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(counts)], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n"))
    table = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in cells.collect():
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits to ``parts`` partitions of nearly equal width, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            closest = max(sorted(left), key=lambda b: related[b, group].sum())
            group.append(closest)
            left.remove(closest)
        groups.append(sorted(group))
    return groups


def expected_cost(n: int, differ: np.ndarray, threshold: int) -> float:
    """Probes and verified pairs, in pairs, if bits differ independently with these probabilities."""
    if threshold < 0:
        return 0.0
    cost = 0.0
    masked = comb(len(differ), threshold)
    alike = float(np.prod(1 - differ))
    odds = sorted(1 / (1 - differ), reverse=True)[:threshold]
    cost += n * masked * PROBE_COST + n * n / 2 * masked * alike * float(np.prod(odds))
    return cost


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition to probe, for the lowest expected cost."""
    share = np.diag(both) / max(n, 1)
    differ = np.clip(2 * share * (1 - share), 0, 0.5)
    plans = []
    for parts in range(1, distance + 2):
        groups, budget = group_bits(n, both, parts), distance - parts + 1
        # best[s]: lowest cost of the partitions so far whose thresholds sum to s
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            then: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in best.items():
                for threshold in range(-1, distance + 1):
                    # Even without fingerprints, fewer probes make a shorter plan.
                    new = (cost + expected_cost(max(n, 1), differ[group], threshold), [*chosen, threshold])
                    then[total + threshold] = min(then.get(total + threshold, new), new)
            best = then
        cost, thresholds = best[budget]
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def probe_masks(partitions: list[tuple[list[int], int]]) -> list[int]:
    """The bits that each probe compares: a partition's bits without as many as its threshold lets differ."""
    return [
        sum(1 << b for b in bits if b not in free) for bits, threshold in partitions for free in combinations(bits, threshold)
    ]


def _join_groups(cells: np.ndarray, prints: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within each cell; ``cells`` is sorted."""
    n = len(cells)
    ends = np.searchsorted(cells, cells, side="right")
    root, at = np.arange(n), np.arange(n)
    joined: list[tuple[int, int]] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    step = 1
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        apart = near[root[near] != root[near + step]]
        if len(apart):
            for i in apart.tolist():
                a, b = find(i), find(i + step)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    joined.append((i, i + step))
            while (root != (then := root[root])).any():
                root = then
        step += 1
    links = np.array(joined, np.int64).reshape(-1, 2)
    return nodes[links[:, 0]], nodes[links[:, 1]]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has unique (fingerprint, node).  Links that follow from others
    are left out, so the result's components are exact but not its pairs.
    """
    masks = probe_masks(plan_partitions(*bit_statistics(prints), distance))
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    probes = stored(prints.select("fingerprint", "node", F.explode(keys).alias("key")), "probes")
    sizes = stored(probes.groupBy("key").count().where("count > 1"), "probe-groups")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    # Block i of a group meets block j in cell (i, j); a group of one block has one cell.
    own = F.pmod(F.xxhash64("fingerprint", F.lit("block")), F.col("blocks"))
    cells = (
        probes.join(sizes, "key")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint", "node")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def linked(batch: list[np.ndarray]) -> pa.RecordBatch:
            cell, bits, node = batch
            a, b = _join_groups(cell, bits.view(np.uint64), node, distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        def columns() -> list[np.ndarray]:
            return [np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in held]) for i in range(3)]

        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BATCH_PROBES and batch.num_rows:
                every = columns()
                cut = int(np.searchsorted(every[0], every[0][-1]))  # the last cell may go on
                if cut:
                    yield linked([c[:cut] for c in every])
                rest = [c[cut:] for c in every]
                held = [pa.RecordBatch.from_arrays([pa.array(c) for c in rest], ["cell", "fingerprint", "node"])]
                rows = 0
        if held:
            yield linked(columns())

    dealt = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return dealt.mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: its group of near copies.

    Fingerprints that differ in at most ``distance`` bits are linked; a group is
    everything reachable over links, and its id the smallest document id in it.
    All rows with one id, repeated rows too, are returned; rows without an id
    get no group (null).  Wordless texts share fingerprint 0 and link like any
    other.  Other columns, whatever their names, are not read.
    """
    docs = df.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    docs = stored(with_fingerprints(docs, shingle).select("doc_id", "fingerprint"), "fingerprints")
    prints = docs.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    prints = stored(prints, "distinct-fingerprints")
    # Two fingerprints may share their smallest document if its id repeats; that links them as well.
    groups = connected_components(near_links(prints, distance))
    found = prints.join(groups, "node", "left")
    found = stored(found.select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    joined = docs.join(found, "fingerprint", "left")
    return joined.select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_one_of_each_group(df: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``df`` with only the document of smallest ``doc_id`` from each near-duplicate group.

    All columns stay as they are.  Rows without a ``doc_id`` belong to no group
    and stay; rows that repeat one id stand for one document and stay together.
    """
    groups = near_duplicate_groups(df, shingle=shingle, distance=distance)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return df.join(stored(dropped, "near-copies"), "doc_id", "left_anti").select(df.columns)

"""Scores texts with a bigram model whose counts are held in a log-frequency Bloom filter.

The filter holds each word and pair of words once for every step of a
logarithmic scale that its count reaches.  A count is read back by asking for
one step after the other until one is missing, so a frequent pair costs a few
more probes, and no pair is stored itself.  Pairs are smoothed with the word's own
frequency, as if every context had been seen a number of times more with words
in their general proportions.

All words and pairs of the learning texts are counted.  The filter holds those
whose share of all tokens is at least 1 in ``HELD``: there cannot be more than
twice ``HELD`` of them, which bounds what the workers receive, however large the
collection is.  The rarer ones, about half of all pairs in a large collection,
keep their exact counts.  For that the texts lie in blocks.  Each block sends the
words and pairs that it has to where they are counted, and gets the counts of
the rarer ones back in the same order, so that it receives only what its own
texts need.  The plain word model beside it needs exact counts of every word:
frequent words are looked up in a bounded table, the others' counts are sent back
to the blocks too.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library, stored
from dailypanel.sources.storage import fresh_folder

#: The filter holds words and pairs that make up at least one in this many tokens.
HELD = 1 << 24
#: Words that make up at least one in this many tokens are looked up in the tasks.
FREQUENT = 1 << 20
#: Ratio between two steps of the scale of counts.
BASE = 1.5
#: Bits of the filter for each entry, and bits that an entry sets in one 64-bit word: about 2 % of absent entries seem present.
ENTRY_BITS = 12
HASHES = 5
#: Words and pairs are counted, and the filter is built, in at least this many parts.
SEGMENTS = 64
#: Tokens for each of these parts in a large collection, to bound memory.
SEGMENT_TOKENS = 1 << 20
#: How often every context counts as seen with words in their general proportions.
PRIOR = 200.0
#: Remembered words of a task; dropped beyond this number, to bound memory.
MAX_WORDS = 600_000
#: Bytes of text in a block, whose texts are counted and scored at once.
BLOCK_BYTES = 1 << 23
#: Blocks that a task reads in a large collection, on average.
TASK_BLOCKS = 8
#: Spark stores a table in no more buckets; beyond 6 TB of text, tasks read more blocks.
MOST_BUCKETS = 100_000

SEED = 42


class _Vocabulary(dict):
    """A number for each word seen by this task, and the word's hash under that number."""

    def __init__(self):
        self.hashes = array("Q")
        self[b" "]  # number 0: the end of a text; words hold no space

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word, SEED))
        return number


_vocabulary = _Vocabulary()


def read_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case (A-Z only) as numbers, the hash of each number, and the tokens of each text.

    An end stands before the first text and after each.
    """
    global _vocabulary
    if len(_vocabulary) > MAX_WORDS:
        _vocabulary = _Vocabulary()
    parts, sizes = [np.zeros(1, np.int32)], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = (text.as_py() or "").encode().lower().split()
        part = np.zeros(len(words) + 1, np.int32)
        part[:-1] = np.fromiter(map(_vocabulary.__getitem__, words), np.int32, len(words))
        parts.append(part)
        sizes[k] = len(part)
    return np.concatenate(parts), np.array(_vocabulary.hashes, np.uint64), sizes


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token but the first with the one before it."""
    return _mixed(tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:])


class CountFilter:
    """A Bloom filter in parts that tells about how often a word or pair was counted."""

    def __init__(self, parts: list[bytes], least: float):
        self.words = np.frombuffer(b"".join(parts), np.uint64)
        self.sizes = np.array([len(p) // 8 for p in parts], np.uint64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.least = least

    @staticmethod
    def places(grams: np.ndarray, step: int, size: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """The word of the filter and its bits that stand for reaching this step of the scale."""
        number = _mixed(grams + np.uint64(step * 0xD1B54A32D192ED03 & (1 << 64) - 1))
        bits = np.zeros(len(grams), np.uint64)
        for k in range(HASHES):
            bits |= np.uint64(1) << (number >> np.uint64(6 * k) & np.uint64(63))
        return (number >> np.uint64(32)) * size >> np.uint64(32), bits

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The middle of each count's step; 0 for what the filter doesn't hold."""
        segment = grams % np.uint64(len(self.sizes))
        begins, sizes = self.begins[segment], self.sizes[segment]
        steps, left, step = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
        while len(left):
            step += 1
            place, bits = self.places(grams[left], step, sizes[left])
            left = left[self.words[place + begins[left]] & bits == bits]
            steps[left] = step
        low = np.ceil(self.least * BASE ** (np.arange(step + 1) - 1.0))
        high = np.maximum(low, np.ceil(self.least * BASE ** np.arange(step + 1)) - 1)
        middle = (low + high) / 2
        middle[0] = 0
        return middle[steps]


def _segment(key: tuple, rows: pa.Table, least: float) -> pa.Table:
    """The bits of one part of the filter."""
    grams = rows["gram"].to_numpy().view(np.uint64)
    steps = 1 + np.floor(np.log(np.maximum(rows["n"].to_numpy() / least, 1)) / math.log(BASE) + 1e-9).astype(np.int64)
    held = np.zeros(-(-int(steps.sum()) * ENTRY_BITS // 64), np.uint64)
    for step in range(1, int(steps.max()) + 1):
        place, bits = CountFilter.places(grams[steps >= step], step, np.uint64(len(held)))
        np.bitwise_or.at(held, place, bits)
    return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([held.tobytes()])})


def in_blocks(df: DataFrame, text: str) -> DataFrame:
    """``df`` stored with the tokens of each text and its block, which one task can read without a shuffle.

    Buckets need a table; its name is given up again, the files stay.
    """

    @F.arrow_udf("struct<block:bigint,tokens:bigint>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        before = 0
        for texts in batches:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            ends = before + np.cumsum(sizes)
            before += int(sizes.sum())
            tokens = [len((t.as_py() or "").encode().split()) + 1 for t in texts]
            yield pa.StructArray.from_arrays([pa.array((ends - sizes) // BLOCK_BYTES), pa.array(tokens, pa.int64())], ["block", "tokens"])

    spark, name = df.sparkSession, f"text_blocks_{uuid4().hex}"
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(size // (TASK_BLOCKS * BLOCK_BYTES), MOST_BUCKETS))
    measured = df.withColumn("__size", measure(F.col(text))).withColumns({
        "__block": F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("__size.block"),
        "__tokens": F.col("__size.tokens"),
    })
    writer = measured.drop("__size").write.format("parquet").option("path", fresh_folder(spark, "text-blocks"))
    writer.bucketBy(buckets, "__block").saveAsTable(name)
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return blocks


def _dealt(grams: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes by segment, then value, and the place of each of ``grams`` among them."""
    found, at = np.unique(grams, return_inverse=True)
    order = np.argsort((found % np.uint64(segments)).astype(np.min_scalar_type(segments - 1)), kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return found[order], place[at]


def block_grams(texts: pa.ChunkedArray, segments: int) -> tuple[tuple, tuple, np.ndarray]:
    """Different words and pairs of a block, each with the places of its tokens among them, and the tokens of each text."""
    tokens, hashes, sizes = read_tokens(texts)
    numbers = np.flatnonzero(np.bincount(tokens))
    words, at = _dealt(hashes[numbers], segments)
    place = np.zeros(len(hashes), np.int64)
    place[numbers] = at
    return (words, place[tokens]), _dealt(pair_hashes(hashes[tokens]), segments), sizes


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_grams(blocks: DataFrame, text: str, segments: int) -> DataFrame:
    """For each block and segment the hashes of its words and pairs, with their counts in the texts to learn from."""

    def listed(key: tuple, rows: pa.Table) -> pa.Table:
        (words, word_at), (pairs, pair_at), sizes = block_grams(rows[text], segments)
        learned = np.repeat(rows["__learn"].to_numpy(), sizes)
        columns = {"block": pa.array([key[0].as_py()] * segments, pa.int64()), "segment": pa.array(np.arange(segments, dtype=np.int32))}
        for name, grams, at in (("word", words, word_at[1:]), ("pair", pairs, pair_at)):
            dealt = np.bincount((grams % np.uint64(segments)).astype(np.int64), minlength=segments)
            columns[f"{name}s"] = _lists(grams.view(np.int64), dealt)
            columns[f"{name}_n"] = _lists(np.bincount(at[learned], minlength=len(grams)).astype(np.int32), dealt)
        return pa.table(columns)

    schema = "block bigint, segment int, words array<bigint>, word_n array<int>, pairs array<bigint>, pair_n array<int>"
    return blocks.select("__block", "__learn", text).groupBy("__block").applyInArrow(listed, schema)


def left_out(n: np.ndarray, least: float) -> np.ndarray:
    """One more than each count that the filter leaves out; 0 where the filter is to be asked, always if it holds all that was seen."""
    return np.where(n < least, n + 1, 0) if least > 1 else np.zeros_like(n)


def count_grams(grams: DataFrame, segments: int, learned: int, least: float) -> DataFrame:
    """Counts among all ``learned`` tokens, in the order in which each block listed its words and pairs.

    ``words`` has the counts of words, 0 for frequent ones, and ``pairs`` what
    the filter leaves out.  One more row for each segment, without a block, has
    its part of the filter, its frequent words with their counts, and the number
    of its different words.
    """
    frequent = max(1.0, learned / FREQUENT)

    def totals(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, at = np.unique(grams, return_inverse=True)
        total = np.bincount(at, weights=n, minlength=len(found)).astype(np.int64)
        return found, total, total[at]

    def counted(key: tuple, rows: pa.Table) -> pa.Table:
        words, word_n, of_words = totals(_flat(rows["words"]), _flat(rows["word_n"]))
        pairs, pair_n, of_pairs = totals(_flat(rows["pairs"]), _flat(rows["pair_n"]))
        both = pa.table({"gram": np.append(words, pairs), "n": np.append(word_n, pair_n)})
        held = both.filter(pc.greater_equal(both["n"], least))
        often = word_n >= frequent
        back = pa.table({
            "block": rows["block"],
            "segment": rows["segment"],
            "words": _lists(np.where(of_words < frequent, of_words, 0), pc.list_value_length(rows["words"]).to_numpy()),
            "pairs": _lists(left_out(of_pairs, least).astype(np.int32), pc.list_value_length(rows["pairs"]).to_numpy()),
        })
        own = pa.table({
            "segment": pa.array([key[0].as_py()], pa.int32()),
            "bits": _segment(key, held, least)["bits"] if len(held) else pa.array([bytes(8)]),
            "frequent": _lists(words[often], [often.sum()]),
            "frequent_n": _lists(word_n[often], [often.sum()]),
            "distinct": pa.array([np.count_nonzero(word_n)], pa.int64()),
        })
        return pa.concat_tables([back, own], promote_options="default").select(names)

    schema = "block bigint, segment int, words array<bigint>, pairs array<int>, "
    schema += "bits binary, frequent array<bigint>, frequent_n array<bigint>, distinct bigint"
    names = [column.split()[0] for column in schema.split(", ")]
    return grams.repartition(segments // 4, "segment").groupBy("segment").applyInArrow(counted, schema)


def score_texts(df: DataFrame, learn: str, text: str = "text") -> DataFrame:
    """``df`` with each whole text's log10 probability, learned from the rows whose boolean column ``learn`` is true.

    Adds n_tokens (words in lower case, and an end), n_known (tokens that the
    learning texts have), word_score (words taken alone, with one added to each
    count), score (the bigram model) and learned_tokens (all tokens of the
    learning texts).  They replace columns of the same name.

    A null or empty text is just an end.  Every row is scored, repeated rows
    too, and repeated rows to learn from count each time; null in ``learn`` is
    false.  With nothing to learn from, all tokens are equally likely: both
    scores are 0.  An empty table gives no rows.
    """
    ship_library(df.sparkSession)
    context = df.sparkSession.sparkContext
    blocks = in_blocks(df.withColumn("__learn", F.coalesce(F.col(learn), F.lit(False))), text)
    total, learned = (int(v or 0) for v in blocks.agg(F.sum("__tokens"), F.sum(F.when(F.col("__learn"), F.col("__tokens")))).first())
    segments = max(SEGMENTS, 1 << (total // SEGMENT_TOKENS).bit_length())
    least = max(1.0, learned / HELD)
    counted = stored(count_grams(list_grams(blocks, text, segments), segments, learned, least), "gram-counts")
    parts = counted.where("block IS NULL").select("segment", "bits", "frequent", "frequent_n", "distinct").orderBy("segment").toArrow()
    counts = context.broadcast(CountFilter(parts["bits"].to_pylist() or [bytes(8)], least))
    grams = _flat(parts["frequent"]).view(np.uint64)
    order = np.argsort(grams)
    lookup = context.broadcast((grams[order], _flat(parts["frequent_n"])[order]))
    scale = learned + (pc.sum(parts["distinct"]).as_py() or 0) + 1

    def modelled(grams: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Counts for the bigram model: the filter's, or exact ones where it leaves them out."""
        n = rest - 1.0
        n[rest == 0] = counts.value.counts(grams[rest == 0])
        return n

    def scored(rows: pa.Table, back: pa.Table) -> pa.Table:
        (words, which), (pairs, pair_at), sizes = block_grams(rows[text], segments)
        starts = np.cumsum(sizes) - sizes
        back = back.sort_by("segment")
        exact = _flat(back["words"]).copy()
        grams, n = lookup.value
        at = np.searchsorted(grams, words)
        found = at < len(grams)
        found[found] = grams[at[found]] == words[found]
        exact[found] = n[at[found]]
        held = modelled(words, left_out(exact, least))[which]
        together = np.minimum(modelled(pairs, _flat(back["pairs"]))[pair_at], held[:-1])
        odds = (together + PRIOR * (held[1:] + 1) / scale) / (held[:-1] + PRIOR)
        which = which[1:]
        columns = {
            "n_tokens": pa.array(sizes),
            "n_known": pa.array(np.add.reduceat(exact[which] > 0, starts, dtype=np.int64)),
            "word_score": pa.array(np.add.reduceat(np.log10(exact + 1.0)[which], starts) - sizes * math.log10(scale)),
            "score": pa.array(np.add.reduceat(np.log10(odds), starts)),
            "learned_tokens": pa.array(np.full(len(sizes), learned)),
        }
        return pa.table({name: columns[name] if name in columns else rows[name] for name in schema.names})

    added = {"n_tokens": "bigint", "n_known": "bigint", "word_score": "double", "score": "double", "learned_tokens": "bigint"}
    schema = df.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    back = counted.where("block IS NOT NULL").select("block", "segment", "words", "pairs")
    return blocks.groupBy("__block").cogroup(back.groupBy("block")).applyInArrow(scored, schema)

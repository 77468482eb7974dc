"""Runs of repeated phrases in texts, found on a run-length grammar made by recompression.

A run is a stretch of words that repeats with some period and that no neighbour
extends.  Recompression shortens the word sequence level by level: blocks of one
symbol become one symbol, then pairs of a "left" and a "right" symbol do.  Equal
stretches are shortened alike except at their edges, so two places are compared
by jumping over equal symbols of the highest levels: a longest common extension
takes a few jumps a level, whatever its length.

A run with period q covers a point of a grid whose step grows with q, so all
periods together have about n log n grid points, and only those whose words
repeat q words later are extended.  Texts are processed in groups of similar
length, in numpy arrays; no text meets another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library

#: Words that are compressed together; a longer text is compressed alone.
GROUP_WORDS = 1 << 19
#: Grid points that are extended at once, to bound memory.
SLICE = 1 << 19
#: A grammar level this short holds only symbols of whole texts.
SHORTEST_LEVEL = 8

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


@dataclass
class Level:
    """One sequence of the grammar; symbol k spans the words from starts[k] to starts[k + 1]."""

    symbols: np.ndarray
    starts: np.ndarray
    block_first: np.ndarray  # first symbol of the block of equal symbols around k
    block_end: np.ndarray

    def ahead(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether equal symbols start at both places, and how many words they and their blocks share."""
        a, b = np.searchsorted(self.starts, i), np.searchsorted(self.starts, j)
        same = (self.starts[a] == i) & (self.starts[b] == j) & (self.symbols[a] == self.symbols[b])
        many = np.minimum(self.block_end[a] - a, self.block_end[b] - b)
        return same, self.starts[np.where(same, a + many, a)] - i

    def behind(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for symbols that end at both places; the number of words is negative."""
        a, b = np.searchsorted(self.starts, i), np.searchsorted(self.starts, j)
        same = (self.starts[a] == i) & (self.starts[b] == j) & (self.symbols[a - 1] == self.symbols[b - 1])
        many = np.minimum(a - self.block_first[a - 1], b - self.block_first[b - 1])
        return same, self.starts[np.where(same, a - many, a)] - i

    def borders(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = np.searchsorted(self.starts, i), np.searchsorted(self.starts, j)
        return (self.starts[a] == i) & (self.starts[b] == j)


def recompress(words: np.ndarray) -> list[Level]:
    """The levels of the grammar of a sequence of numbers (0 or more, below 2^31)."""
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    unused = int(symbols.max(initial=0)) + 1
    levels: list[Level] = []
    while True:
        size = len(symbols)
        first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1]))) if size else np.zeros(0, np.int64)
        lengths = np.diff(first, append=size)
        levels.append(Level(
            np.append(symbols, -1), starts,
            np.append(np.repeat(first, lengths), size), np.append(np.repeat(first + lengths, lengths), size),
        ))
        if size <= SHORTEST_LEVEL:
            return levels
        # Blocks: a symbol for each symbol and length.
        symbols, starts = symbols[first], starts[np.append(first, size)]
        long = np.flatnonzero(lengths > 1)
        if len(long):
            names, which = np.unique(symbols[long] << 32 | lengths[long], return_inverse=True)
            symbols[long] = unused + which
            unused += len(names)
        # Pairs: symbols are dealt to two sides; a left one followed by a right one becomes one.
        factor = np.uint64(0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1E * len(levels) & (1 << 64) - 1 | 1)
        right = (symbols.astype(np.uint64) * factor >> np.uint64(41)).astype(np.int64) & 1
        left = np.flatnonzero(right[:-1] < right[1:])
        names, which = np.unique(symbols[left] << 32 | symbols[left + 1], return_inverse=True)
        symbols[left] = unused + which
        unused += len(names)
        keep = np.ones(len(symbols) + 1, bool)
        keep[left + 1] = False
        symbols, starts = symbols[keep[:-1]], starts[keep]


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray, forward: bool) -> np.ndarray:
    """How many words are equal from places i and j on, or before them.

    Climbs the levels while both places are borders there, then goes down again
    and jumps over equal symbols.  A place that differs stops the extension, so
    the sequence must begin and end with a symbol that occurs once.
    """
    i, j = i.copy(), j.copy()
    begin, highest = i.copy(), np.zeros(len(i), np.int64)
    step = Level.ahead if forward else Level.behind
    active = np.arange(len(i))
    for height, level in enumerate(levels[:-1]):
        above, left, risen = levels[height + 1], active, []
        while len(left):
            same, words = step(level, i[left], j[left])
            left, words = left[same], words[same]
            up = above.borders(i[left], j[left])
            risen.append(left[up])
            left, words = left[~up], words[~up]
            i[left] += words
            j[left] += words
        active = np.concatenate(risen) if risen else active[:0]
        highest[active] = height + 1
        if not len(active):
            break
    for height in range(int(highest.max(initial=0)), -1, -1):
        left = np.flatnonzero(highest >= height)
        while len(left):
            same, words = step(levels[height], i[left], j[left])
            left, words = left[same], words[same]
            i[left] += words
            j[left] += words
    return np.abs(i - begin)


def _grid_points(words: np.ndarray, text: np.ndarray, longest: int, repeats: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of grid points with the same word a period later, by octaves of the period."""
    low = 1
    while low * repeats <= longest:
        periods = np.arange(low, 2 * low)
        # In a run with period q, this many words in a row are repeated q words later.
        step = int(np.maximum(least - periods, (repeats - 1) * periods).min())
        padded = np.concatenate((words, np.full(2 * low + 1, -1)))
        rows = np.lib.stride_tricks.sliding_window_view(padded, low)
        every = np.arange(0, len(words), step)
        for places in np.array_split(every, len(every) * low // (8 * SLICE) + 1):
            row, column = np.nonzero(rows[places + low] == words[places, None])
            at, period = places[row], periods[column]
            inside = text[at] == text[at + period]
            at, period = at[inside], period[inside]
            near = (words[at + 1] == padded[at + 1 + period]) | (words[at - 1] == words[at - 1 + period])
            at, period = at[near], period[near]
            for part in np.array_split(np.arange(len(at)), len(at) // SLICE + 1):
                yield at[part], period[part]
        low *= 2


def _runs_of_group(texts: list[list[bytes]], repeats: int, least: int) -> list[np.ndarray]:
    """For each list of words its runs: rows of start, length and period, by start, then period."""
    codes: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + 1) - sizes  # a border stands before each text and at the end
    words = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    for begin, text in zip(begins.tolist(), texts):
        words[begin : begin + len(text)] = np.fromiter(map(codes.__getitem__, text), np.int64, len(text))
    words[np.append(begins - 1, len(words) - 1)] = len(codes) + np.arange(len(texts) + 1)
    number = np.append(np.repeat(np.arange(len(texts)), sizes + 1), len(texts))
    levels, found = None, []
    for at, period in _grid_points(words, number, int(sizes.max()), repeats, least):
        if not len(at):
            continue
        levels = levels or recompress(words)
        start = at - common_extension(levels, at, at + period, forward=False)
        length = at + period + common_extension(levels, at, at + period, forward=True) - start
        right = length >= np.maximum(least, repeats * period)
        found.append(np.unique(np.stack([start, length, period], 1)[right], axis=0))
    if not found:
        return [np.zeros((0, 3), np.int64)] * len(texts)
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also repeats with every multiple of its smallest period.
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = number[runs[:, 0]]
    runs[:, 0] -= begins[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def runs_of_texts(texts: list[list[bytes]], repeats: int = 3, least: int = 24) -> list[np.ndarray]:
    """The runs of each list of words, texts of similar length together."""
    result: list[np.ndarray] = [np.zeros((0, 3), np.int64)] * len(texts)
    group: list[int] = []
    words = 0
    by_size = sorted((k for k, t in enumerate(texts) if len(t) >= least), key=lambda k: len(texts[k]))
    for place, k in enumerate(by_size):
        group.append(k)
        words += len(texts[k])
        if place + 1 == len(by_size) or words + len(texts[by_size[place + 1]]) > GROUP_WORDS:
            for at, runs in zip(group, _runs_of_group([texts[g] for g in group], repeats, least)):
                result[at] = runs
            group, words = [], 0
    return result


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without the repetitions: of each run only the first period stays."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def with_runs(df: DataFrame, text: str = "text", repeats: int = 3, least: int = 24) -> DataFrame:
    """``df`` with the columns runs and collapsed for each whole text.

    runs lists (start, length, period) of every stretch of words that repeats at
    least ``repeats`` times (2 or more) and has at least ``least`` words (3 or
    more), by start, then period, each with its smallest period.  collapsed is
    the text's words, joined by one space, without the repetitions.

    Words end at ASCII white space and are compared exactly.  A null or empty
    text has no runs and collapses to an empty text.  Every row is returned,
    repeated rows too; an empty table gives no rows.  Other columns stay;
    columns named runs or collapsed are replaced.
    """
    if repeats < 2 or least < 3:
        raise ValueError("a run has at least two repeats and three words")
    ship_library(df.sparkSession)
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf(f"struct<runs:{RUNS_TYPE},collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        words = [(t.as_py() or "").encode().split() for t in texts]
        runs = runs_of_texts(words, repeats, least)
        table = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        ends = np.cumsum([0, *map(len, runs)])
        fields = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields).cast(run)
        collapsed = pa.array([b" ".join(collapse(w, r)).decode() for w, r in zip(words, runs)], pa.string())
        return pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"])

    held = df.withColumn("__found", find(F.col(text)))
    return held.withColumns({n: F.col(f"__found.{n}") for n in ("runs", "collapsed")}).drop("__found")

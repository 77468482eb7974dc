"""Exact token counts of a byte-level BPE tokenizer, from a compiled transducer.

The tokenizer's merge rules are compiled into a deterministic transducer over
bytes whose transitions carry the number of tokens by which the encoding grows.
States are compiled when they are first reached: a state holds the longest text
suffix that may still grow into a longer token, with the last token at each of
its positions, which is all that later bytes can depend on.

The split into words restarts wherever white space follows another character.
A long text is therefore cut into chunks at any position.  Each chunk becomes a
map from the state at its entry to the tokens it emits and the state at its
exit, and an associative composition joins the maps pair by pair.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library

#: Characters of a text that one state map covers.
CHUNK_CHARS = 1 << 16
#: Compiled states and remembered words are dropped beyond these counts, to bound memory.
MAX_STATES = 400_000
MAX_WORDS = 400_000

#: Unicode's White_Space characters.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(rf"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: The tokenizer family's published pre-tokenisation pattern.
_PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {b for b in range(256) if 33 <= b <= 126 or (161 <= b <= 255 and b != 173)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class State(NamedTuple):
    """What later tokens can depend on, for each position of an open suffix."""

    suffix: bytes
    last: tuple[bytes | None, ...]  # last token of the encoding up to each position; None: the word starts here
    count: tuple[int, ...]  # tokens up to each position, less those up to the end


START = State(b"", (None,), (0,))


class TokenTransducer:
    """Counts tokens as the tokenizer described by a ``tokenizer.json`` text would emit them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if (
            model.get("type") != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("ignore_merges")
        ):
            raise ValueError("only byte-level BPE tokenizers without normaliser are supported")
        symbols = byte_symbols()
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        spell = lambda token: bytes(symbols[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(spell(a), spell(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.rank}
        self.open = {t[:n] for t in self.tokens for n in range(len(t))}
        self.made = {a + b: (a, b) for a, b in self.rank}
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[tuple[bytes | None, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.states, self.numbers = [START], {START: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]
        self.words: dict[str, int] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The pieces that hold a token's first (0) or last (1) byte as it is built, each with the rank that absorbs it."""
        if (known := self.edges[side].get(token)) is None:
            pair = self.made.get(token)
            known = [*self._edge(pair[side], side)[:-1], (pair[side], self.rank[pair])] if pair else []
            known = self.edges[side][token] = [*known, (token, math.inf)]
        return known

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether the merge rules leave these two tokens side by side.

        Merges run in rank order, and a token's parts always rank before it.  So
        the tokens stay apart unless the pieces that touch at some time may
        merge before either is absorbed by its own token; of equal pairs the
        left one merges first.
        """
        if before is None:
            return True
        if (known := self.fits.get((before, token))) is None:
            left, right, i, j = self._edge(before, 1), self._edge(token, 0), 0, 0
            while True:
                (a, until_a), (b, until_b) = left[i], right[j]
                joins = self.rank.get((a, b), math.inf)
                if joins < until_a and joins <= until_b or until_a == until_b == math.inf:
                    known = self.fits[before, token] = joins == math.inf
                    break
                i, j = (i + 1, j) if until_a <= until_b else (i, j + 1)
        return known

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """Adds a transition: the next state and how many tokens the encoding grows by."""
        state = self.states[number]
        text = state.suffix + bytes([byte])
        for at, before in enumerate(state.last):
            if (token := text[at:]) in self.tokens and self._follows(before, token):
                break
        else:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        emitted = state.count[at] + 1
        start = next(n for n in range(len(text) + 1) if text[n:] in self.open)
        then = State(
            text[start:], (*state.last, token)[start:], tuple(n - emitted for n in (*state.count, emitted)[start:])
        )
        if then not in self.numbers:
            self.numbers[then] = len(self.states)
            self.states.append(then)
            self.moves.append({})
        move = self.moves[number][byte] = (self.numbers[then], emitted)
        return move

    def _run(self, piece: str) -> int:
        state, total, moves = 0, 0, self.moves
        for byte in piece.encode():
            state, emitted = moves[state].get(byte) or self._compile(state, byte)
            total += emitted
        return total

    def settled(self, text: str) -> int:
        """Tokens of a text that starts in the start state and ends with its last word."""
        if len(self.states) > MAX_STATES:
            self._restart()
        elif len(self.words) > MAX_WORDS:
            self.words = {}
        words, total = self.words, 0
        for word in _WORD.findall(text):
            if (count := words.get(word)) is None:
                count = sum(map(self._run, _PIECE.findall(word)))
                if len(word) < 64:
                    words[word] = count
            total += count
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; strings of special tokens in it are one token each."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self._count_part(p) for p in parts if p)

    def _count_part(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self.settled(text)
        maps = [chunk_map(text[i : i + CHUNK_CHARS], self.settled) for i in range(0, len(text), CHUNK_CHARS)]
        whole = compose_all(maps, self.settled)
        return self.settled(whole.head) + (whole.emitted or 0) + self.settled(whole.tail)


class ChunkMap(NamedTuple):
    """What a chunk does to any entry state.

    Text up to the first restart completes the word that is open at entry; text
    after the last one is the word left open at exit.  Without a restart the
    whole chunk is ``head`` and ``emitted`` is None.
    """

    head: str
    emitted: int | None
    tail: str


_RESTART = re.compile(rf"(?<=[^{_WHITE}])(?=[{_WHITE}])")


def chunk_map(text: str, count: Callable[[str], int]) -> ChunkMap:
    first = _RESTART.search(text)
    if first is None:
        return ChunkMap(text, None, "")
    last = len(text)
    while not (found := _RESTART.search(text, max(first.start(), last - 256))):
        last -= 256
    *_, found = _RESTART.finditer(text, found.start())
    return ChunkMap(text[: first.start()], count(text[first.start() : found.start()]), text[found.start() :])


def compose(a: ChunkMap, b: ChunkMap, count: Callable[[str], int]) -> ChunkMap:
    """The map of two neighbouring chunks; associative."""
    seam = chunk_map((a.tail if a.emitted is not None else a.head) + b.head, count)
    if a.emitted is None and b.emitted is None:
        return seam
    if a.emitted is None:
        if seam.emitted is None:
            return ChunkMap(seam.head, b.emitted, b.tail)
        return ChunkMap(seam.head, seam.emitted + count(seam.tail) + b.emitted, b.tail)
    if b.emitted is None:
        if seam.emitted is None:
            return ChunkMap(a.head, a.emitted, seam.head)
        return ChunkMap(a.head, a.emitted + count(seam.head) + seam.emitted, seam.tail)
    return ChunkMap(a.head, a.emitted + count((a.tail + b.head)) + b.emitted, b.tail)


def compose_all(maps: list[ChunkMap], count: Callable[[str], int]) -> ChunkMap:
    """Composes neighbours pair by pair until one map is left."""
    while len(maps) > 1:
        maps = [compose(*maps[i : i + 2], count) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return maps[0]


@lru_cache(maxsize=2)
def _transducer(definition: str) -> TokenTransducer:
    return TokenTransducer(definition)


def count_tokens(df: DataFrame, tokenizer_path: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each whole text in column ``to`` (bigint).

    Every row stays, repeated rows too; a null or empty text has 0 tokens, and
    a column already named ``to`` is replaced.  The tokenizer file is read once,
    where the job is planned, and sent to the tasks with it (a few megabytes).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    ship_library(df.sparkSession)

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        count = _transducer(definition).count
        return pa.array([count(t.as_py()) for t in texts], pa.int64())

    return df.withColumn(to, tokens(F.col(text)))

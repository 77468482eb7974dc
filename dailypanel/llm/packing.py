"""Packs tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are placed by the sum-of-squares rule: with N(g) open sequences that have g
tokens free, a piece goes where the sum of N(g)^2 becomes smallest.  That keeps
open sequences of every gap at hand, so later pieces fill them exactly.

Only piece lengths are packed, never texts.  Pieces are dealt to tasks at
random; each task packs its share and hands the pieces of sequences that are
still open to a later level with fewer tasks, until one level is small enough
for a single task or packing again no longer fills sequences.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library, stored
from dailypanel.llm.token_counts import byte_symbols

#: Pieces that one task packs.
SHARE = 250_000
#: Remembered words of a task's tokenizer; dropped beyond this number, to bound memory.
MAX_WORDS = 600_000

#: A sequence with more than this share free is packed again at the next level.
OPEN_SHARE = 0.01
#: A level that leaves more than this share of its pieces in open sequences is the last: they have no partners.
STUCK_SHARE = 0.8


_SYMBOLS = {byte: symbol for symbol, byte in byte_symbols().items()}
#: ASCII characters that are neither letters, digits nor white space.
_PUNCTUATION = string.punctuation


def _ends_in_letter(text: str) -> bool:
    """Whether the last character is still one letter when composed and lower-cased, as the tokenizer reads it."""
    last = unicodedata.normalize("NFC", text[-1:]).lower()
    return len(last) == 1 and last.isalpha()


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The tokenizer ignores case and white space and splits there, so each
    distinct word between ASCII white space is encoded once and then remembered.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self._ids("One tWo, three") != self._ids("one") + self._ids("two") + self._ids(",") + self._ids("three"):
            raise ValueError("the tokenizer must ignore case and white space and split there")
        self.words: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        if text.isalpha() and max(text) < "\u0250" and text == text.lower():
            # A lower-case Latin word is one word to the tokenizer too, spelled in its symbols for bytes.
            found = [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(_SYMBOLS))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def _learn(self, split: list[bytes]) -> None:
        if len(self.words) > MAX_WORDS:
            self.words = {}
        words = self.words
        for word in split:
            if word not in words:
                text = word.decode()
                stem = text.rstrip(_PUNCTUATION)
                if stem != text and _ends_in_letter(stem):  # what follows the last letter is a word of its own
                    parts = stem, text[len(stem) :]
                    keys = [p.encode() for p in parts]
                    for key, part in zip(keys, parts):
                        if key not in words:
                            words[key] = self._ids(part)
                    words[word] = words[keys[0]] + words[keys[1]]
                else:
                    words[word] = self._ids(text)

    def encode(self, text: str | None) -> bytes:
        raw = (text or "").encode()
        lower = raw.lower()
        if any(s in lower for s in self.special):
            return struct.pack(f"<{len(ids := self.tokenizer.encode(text, add_special_tokens=False).ids)}I", *ids)
        split = lower.split()
        try:
            return b"".join(map(self.words.__getitem__, split))
        except KeyError:
            self._learn(split)
        return b"".join(map(self.words.__getitem__, split))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenised_pieces(df: DataFrame, tokenizer_path: str, length: int, end_id: int, text: str, keep_ids: bool) -> DataFrame:
    """``df`` with its texts replaced by a row for each piece of a tokenised document.

    Adds piece (from 0), start (ids before it), length, ids_crc32 and, on
    request, ids (little-endian unsigned 32-bit numbers).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    ship_library(df.sparkSession)
    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.binary()} if keep_ids else {}
    spark_kinds = {pa.int32(): "int", pa.int64(): "bigint", pa.binary(): "binary"}

    @F.arrow_udf(f"array<struct<{','.join(f'{n}:{spark_kinds[k]}' for n, k in kinds.items())}>>")
    def cut(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in kinds]
        ends, encode = [0], _tokenizer(definition).encode
        for text in texts:
            ids = encode(text.as_py()) + struct.pack("<I", end_id)
            for k, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at : at + 4 * length]
                for column, value in zip(columns, (k, at // 4, len(part) // 4, zlib.crc32(part), part)):
                    column.append(value)
            ends.append(len(columns[0]))
        pieces = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    cuts = df.select(*[c for c in df.columns if c != text], F.explode(cut(F.col(text))).alias("__cut"))
    return cuts.withColumns({n: F.col(f"__cut.{n}") for n in kinds}).drop("__cut")


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece: placed where the squared counts of open sequences per gap become smallest.

    Long pieces go first, so short ones are left to fill gaps; a new sequence is
    opened only if the rule prefers it or none has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones count as none
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 (N(g - size) - N(g)) + 2.
        gaps = size + np.flatnonzero(count[size:])
        if len(gaps):
            left = count[gaps - size]
            left[0] = 0 if gaps[0] == size else left[0]
            change = left - count[gaps] + 1 - (gaps == size) * 0.5
            gap = int(gaps[np.argmin(change)])
            number = open_[gap].pop()
            count[gap] -= 1
        else:
            gap, number = capacity, made
            made += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_[gap - size].append(number)
    return sequence, offset


def _pack(pieces: DataFrame, capacity: int, level: int, tasks: int) -> DataFrame:
    """One level: each task packs its share and marks the pieces of sequences that are still open."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        share = pa.Table.from_batches(held)
        lengths = share["length"].to_numpy()
        sequence, offset = sum_of_squares_packing(lengths, capacity)
        free = capacity - np.bincount(sequence, lengths)
        left = (free > OPEN_SHARE * capacity)[sequence]
        number = (level << 52) + (TaskContext.get().partitionId() << 32) + sequence
        for name, values in {"sequence_id": number, "offset": offset, "open": left}.items():
            share = share.append_column(name, pa.array(values))
        yield from share.to_batches(65_536)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(pack, f"{fields}, sequence_id bigint, offset bigint, open boolean")


def pack_documents(
    df: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
    doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of at most ``length`` tokens.

    A document is its text's ids followed by ``end_id``, so a null or empty text
    is one token.  Returns doc_id, piece, start, length, ids_crc32, sequence_id
    and offset, and ids if ``keep_ids``.  Every row is packed, repeated rows and
    rows with a null id too; an empty table gives no rows.  Other columns,
    whatever their names, are not read.
    """
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pieces = tokenised_pieces(docs, tokenizer_path, length, end_id, "text", keep_ids)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    rest, placed, level = pieces.drop("ids"), [], 0
    count = rest.count()
    while True:
        tasks = -(-count // SHARE) or 1
        packed = _pack(rest, length, level, tasks)
        if tasks == 1:
            placed.append(packed)
            break
        packed = stored(packed, "packed")
        left = packed.where("open").count()
        if left > STUCK_SHARE * count:
            placed.append(packed)
            break
        placed.append(packed.where("not open"))
        rest, count, level = packed.where("open").drop("sequence_id", "offset", "open"), left, level + 1
    whole = reduce(DataFrame.unionByName, placed).drop("open")
    if keep_ids:
        whole = whole.join(pieces.select("row", "ids"), "row")
    return whole.drop("row")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from the result of ``pack_documents(keep_ids=True)``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))

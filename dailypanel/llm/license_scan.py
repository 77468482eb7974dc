"""Finds licence statements in texts with a positional index of rare words.

Postings lead from a word to the phrases of which it is the rarest word, and its
position there; the frequencies are counted over all texts.  A text's licence
words are looked up in them, so common ones alone lead to no phrase.  Where a
phrase's rarest word stands, the positions of its other words, shifted by their
place in it, are intersected: what is left are exactly the places where the
phrase stands.  A template is found where all its key
phrases stand; its score is the share of its words that stand at the same
relative positions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library, with_fields

#: Label and phrase that are always reported, wherever the phrase stands.
BASE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


@dataclass(frozen=True)
class Template:
    """A licence's usual wording, and the phrases without which it isn't that licence."""

    label: str
    wording: str
    keys: tuple[str, ...]


#: Customary notices of public licences.
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc0", "released under cc0 1 0 universal", ("cc0 1 0",)),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    Template("mit", "released under the mit license", ("the mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("permission is hereby granted free of charge", "copy of this software")),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
)

#: ASCII letters in lower case and digits stay, bytes of other characters too; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


Phrase = tuple[bytes, ...]


def _phrase(text: str) -> Phrase:
    return tuple(text.encode().split())


class LicenceIndex:
    """Postings from each phrase's rarest word to the phrase, and from a template's first key phrase to the template."""

    def __init__(self, frequency: dict[bytes, int], texts: int):
        self.rarity = lambda word: math.log((1 + texts) / (1 + frequency.get(word, 0)))
        self.phrases = {label: _phrase(phrase) for label, phrase in BASE_PHRASES.items()}
        self.templates: dict[Phrase, list[tuple[str, Phrase, list[Phrase]]]] = {}
        for t in TEMPLATES:
            keys = [_phrase(k) for k in t.keys]
            self.templates.setdefault(keys[0], []).append((t.label, _phrase(t.wording), keys))
        self.postings: dict[bytes, list[tuple[Phrase, int]]] = {}
        for phrase in dict.fromkeys([*self.phrases.values(), *(_phrase(k) for t in TEMPLATES for k in t.keys)]):
            rarest = max(range(len(phrase)), key=lambda i: self.rarity(phrase[i]))
            self.postings.setdefault(phrase[rarest], []).append((phrase, rarest))
        self.words = vocabulary()

    def candidates(self, words: Iterable[bytes]) -> list[tuple[Phrase, int]]:
        """The phrases whose rarest word is among the words, and its position in them."""
        return [posting for word in words for posting in self.postings.get(word, ())]

    def places(self, at: dict[bytes, set[int]]) -> dict[Phrase, list[int]]:
        """Where each phrase that stands in a text starts, from the positions of the text's licence words."""
        found = {}
        for phrase, rarest in self.candidates(at):
            starts = {i - rarest for i in at[phrase[rarest]]}
            for k in sorted(range(len(phrase)), key=lambda k: -self.rarity(phrase[k])):
                if not starts:
                    break
                here = at.get(phrase[k], set())
                starts = {s for s in starts if s + k in here}
            if starts:
                found[phrase] = sorted(starts)
        return found

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        found = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None,
                 "base_labels": "", "labels": "", "score": 0.0}
        if self.words.isdisjoint(words):
            return found
        at: dict[bytes, set[int]] = {}
        for i, word in enumerate(words):
            if word in self.words:
                at.setdefault(word, set()).add(i)
        places = self.places(at)
        base = {label: places[phrase] for label, phrase in self.phrases.items() if phrase in places}
        if base:
            starts = [i for here in base.values() for i in here]
            found |= {"n_base": len(starts), "first_word": min(starts), "last_word": max(starts), "score": 1.0}
        labels = set(base)
        for first, starts in places.items():
            for label, wording, keys in self.templates.get(first, ()):
                if all(key in places for key in keys):
                    labels.add(label)
                    offset = _offset(wording, first)
                    share = max(sum(s - offset + k in at.get(w, ()) for k, w in enumerate(wording)) for s in starts)
                    found["score"] = max(found["score"], share / len(wording))
        return found | {"base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels))}


def _offset(wording: Phrase, phrase: Phrase) -> int:
    return next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)


def vocabulary() -> frozenset[bytes]:
    """Every word of a phrase or template."""
    return frozenset(" ".join([*BASE_PHRASES.values(), *(t.wording for t in TEMPLATES)]).encode().split())


def word_frequency(df: DataFrame, text: str = "text") -> tuple[dict[bytes, int], int]:
    """In how many texts each licence word stands, over all texts, and how many texts there are.

    The result has one number for each word of the templates, however large the table.
    """

    @F.arrow_udf("array<string>")
    def licence_words(texts: pa.Array) -> pa.Array:
        known = vocabulary()
        return pa.array([["", *(w.decode() for w in known.intersection(words_of(t.as_py())))] for t in texts], pa.list_(pa.string()))

    counts = df.select(F.explode(licence_words(F.col(text))).alias("word")).groupBy("word").count().collect()
    found = {r["word"].encode(): r["count"] for r in counts}
    return found, found.pop(b"", 0)


SCAN_TYPE = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
)


def scan_licences(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with what licence statements each whole text holds.

    Adds n_words, n_base (places of the base phrases), first_word and last_word
    (their smallest and largest start, in words from 0; null without one),
    base_labels, labels (those of the templates too; both distinct, sorted and
    comma-joined) and score (0 to 1: how much of the best template's wording
    stands in place; 1 for a base phrase).  Null and wordless texts have no
    statement.  Rows stay as they are, repeated ones too; columns of these
    names are replaced.
    """
    ship_library(df.sparkSession)
    frequency, texts = word_frequency(df, text)

    @F.arrow_udf(SCAN_TYPE)
    def scan(column: pa.Array) -> pa.Array:
        index = LicenceIndex(frequency, texts)
        kinds = [(n, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[k])
                 for n, k in (f.split() for f in SCAN_TYPE.split(", "))]
        return pa.array([index.scan(t.as_py()) for t in column], pa.struct(kinds))

    return with_fields(df, scan(F.col(text)))

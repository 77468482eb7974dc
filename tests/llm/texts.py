"""Small documents for the text operators' tests, odd ones among them; all content is made up."""

from __future__ import annotations

import os

import pytest

WORDS = "river stone quiet lamp garden winter paper signal harbour copper meadow thread orbit candle velvet".split()


def prose(seed: int, n: int) -> str:
    out = []
    for i in range(n):
        seed = (seed * 1103515245 + 12345) % 2**31
        out.append(WORDS[seed // 65536 % len(WORDS)] + ("." if i % 9 == 8 else ""))
    return " ".join(out)


def documents(spark, texts, **more):
    """doc_id from 0 and text, one repeated row, one without id, and a column named like a result."""
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    rows += [rows[1], (None, "a text without an id", "old")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


ODD = [None, "", " ", "\n\n", "one", "é ß 中文  🙂", "x" * 3000, "tab\tand\x0bother\x0cspaces\r\n", "it's 'll <|endoftext|> 42"]

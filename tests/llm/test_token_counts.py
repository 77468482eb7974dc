import random

from tokenizers import Tokenizer

from dailypanel.llm import token_counts
from texts import ODD, documents, prose, tokenizer


def test_counts_equal_the_library(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    df = token_counts.count_tokens(documents(spark, [*ODD, prose(1, 500)]), path)
    assert df.columns == ["doc_id", "text", "n_tokens"]
    rows = df.collect()
    assert len(rows) == len(ODD) + 3
    assert [r["n_tokens"] for r in rows] == [count(r["text"]) for r in rows]


def test_chunks_compose_to_the_whole(monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenTransducer(file.read())
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    parts = ["'s", "'re", " ", "  ", "\n", "the", "ing", "é", "中", "12", "!", "--", "\x85", " ", "x" * 20, "<|"]
    draw = random.Random(5)
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_empty_table(spark):
    path = tokenizer("byte_bpe_50k.json")
    assert token_counts.count_tokens(documents(spark, ["a", "b"]).limit(0), path).collect() == []

import numpy as np
from tokenizers import Tokenizer

from dailypanel.llm import packing
from texts import ODD, documents, prose, tokenizer


def test_sequences_hold_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARE", 40)  # so that several levels run
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    df = documents(spark, [*ODD, *(prose(s, 5 + 17 * s % 300) for s in range(90)), "É,È; a'll... x<|endoftext|>y"])
    packed = packing.pack_documents(df, path, length=128, keep_ids=True).cache()
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 128
    rows = packed.collect()
    assert sum(map(len, whole.values())) == sum(r["length"] for r in rows)  # no gaps
    texts = {r["doc_id"]: r["text"] for r in df.collect()}
    for doc_id, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [r for r in rows if r["doc_id"] == doc_id]
        if doc_id != 1:  # row 1 is there twice
            assert sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            part = whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
            assert part.tolist() == ids[r["start"] : r["start"] + r["length"]]
    tokens = sum(r["length"] for r in rows)
    assert len(whole) <= 1.05 * tokens / 128 + 1


def test_pieces_without_partners_end_the_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARE", 20)
    pack = packing._pack

    def counted(pieces, capacity, level, tasks):
        assert level < 5, "the same pieces are packed again and again"
        return pack(pieces, capacity, level, tasks)

    monkeypatch.setattr(packing, "_pack", counted)
    df = documents(spark, ["one two three " * 25] * 90 + ["one"] * 30)  # 76 tokens each, and short ones
    rows = packing.pack_documents(df, tokenizer("word_bpe_49k.json"), length=128).collect()
    assert len(rows) == df.count()
    filled = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == filled.get(r["sequence_id"], 0)  # no gaps and no overlaps
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert 64 < max(filled.values()) <= 128
    assert 90 <= len(filled) <= 95


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["a", "b"]).limit(0), tokenizer("word_bpe_49k.json")).collect() == []


def test_letters_before_punctuation_keep_their_ids():
    path = tokenizer("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own = packing.WordTokenizer(file.read())
    library = Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0x4E00 <= c <= 0x9FFF and not 0x20000 <= c]
    texts = [f"{c}, x{c}!" for c in [*letters, "पहाड़", "İ"]]
    for text, encoded in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == encoded.ids, text

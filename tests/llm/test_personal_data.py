import random
import re

import pytest

from dailypanel.llm import personal_data
from texts import ODD, documents, prose

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    yield from (("email", *m.span()) for m in EMAIL.finditer(text))
    yield from (("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split(".")))
    yield from (("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m)))
    yield from (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15)


def test_plain_spans_equal_the_patterns():
    # All identifiers here are made up for the test.
    parts = ["a", "b_", "@", ".", "-", "1", "23", "+", " ", "(", ")", "255", "4111111111111111", "x.y", "@z.q", "é", "256", ".1.2.3"]
    draw = random.Random(7)
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 16)))
        assert [tuple(s) for s in personal_data.plain_spans(text)] == list(plain(text)), repr(text)


# Made-up identifiers in disguise.
@pytest.mark.parametrize("kind, disguised", [
    ("email", "ann (at) example (dot) org"),
    ("email", "ann.lee at mail dot example dot org"),
    ("email", "ann (at) example dot org"),
    ("email", "ann@example dot org"),
    ("email", "ann [at] mail.example dot org"),
    ("email", "ann at example (dot) org"),
    ("ip", "192 dot 168 dot 0 dot 1"),
    ("email", "аnn@exаmple.org"),
    ("email", "ann dot lee (at) example dot org"),
    ("email", "ann dot b dot lee at example dot org"),
    ("email", "ann dot lee@example.org"),
    ("ip", "one nine two dot one six eight dot zero dot one"),
    ("ip", "192 [dot] one six 8.0 dot one"),
    ("phone", "plus four four two zero seven nine four six oh nine five eight"),
    ("ip", "１９２.１６８.０.１"),
])
def test_disguised_identifiers_map_back_to_the_source(kind, disguised):
    text = f"{prose(1, 9)} ✉ {disguised}, {prose(2, 9)}"
    assert plain_free(text)
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.all_spans(text)[1]]
    assert (kind, disguised) in found


# Made-up identifiers again; nothing else in these texts is disguised.
@pytest.mark.parametrize("kind, disguised", [
    ("email", "ann@example[.]org"),
    ("ip", "192[.]168[.]0[.]1"),
    ("phone", "plus 4 4 2 0 7 9 4 6 0 9 5 8"),
    ("phone", "+ four 4 two 0 seven 9 four 6 oh 9 five 8"),
    ("card", "four 1 one 1 one 1 one 1 one 1 one 1 one 1 one 1"),
])
def test_a_disguise_is_found_whatever_else_the_text_holds(kind, disguised):
    start = len("write ")
    for text in (f"write {disguised}, please", f"write {disguised}, please (at) noon", f"write {disguised}, plеase"):
        assert personal_data.Span(kind, start, start + len(disguised)) in personal_data.all_spans(text)[1], text


def plain_free(text):
    return not [s for s in plain(text) if text[s[1] : s[2]] in text and s[0] != "email"]


def test_prose_has_none():
    for text in ["we met at noon, and dot com was young", "one two three go", "the dot on line 3 dot 4", "we met at example dot com", "one dot two dot three", prose(5, 400), "at (at) at"]:
        assert personal_data.all_spans(text)[1] == []


def test_rows_stay(spark):
    df = documents(spark, [*ODD, "write to ann@example.org"])
    found = personal_data.find_personal_data(df)
    assert found.count() == df.count()
    row = found.where("n_email = 1").first()
    assert row["spans"] == "email:9:24"
    assert personal_data.redact(df).where("text like '%<email>%'").first()["text"] == "write to <email>"
    assert personal_data.find_personal_data(df.limit(0)).collect() == []

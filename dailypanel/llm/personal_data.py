"""Finds personal data in texts, in plain and in disguised spelling.

Plain identifiers are found in the text itself.  For disguised ones a small
transducer rewrites look-alike letters, spelled digits and "at"/"dot" words and
records which source characters each output character comes from.  The same
detectors then run over the rewritten text, and what they find is mapped back
to source positions.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import ship_library, with_fields

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always takes a whole run of digits, so no other match can begin inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of local part, @ and host, found from each @ outwards so that long words cost no retries."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at)):
            found.append((start, host.end()))
            free = host.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


class Span(NamedTuple):
    kind: str
    start: int
    end: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they are written, leftmost and non-overlapping for each kind, by kind and start."""
    found = [Span("email", *s) for s in _emails(text)] if "@" in text else []
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [Span("card", *m.span()) for m in _CARD.finditer(text) if 13 <= m.end() - m.start() and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: Cyrillic and Greek letters that look like Latin ones, each above its Latin letter.
_LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВНαορνικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhkmtbhAEOPCYXIJSKMTBHaopviktABEZHIKMNOPTYX")
#: Full-width forms repeat ASCII at a fixed distance.
_LOOKALIKES |= {code + 0xFEE0: code for code in range(0x21, 0x7F)}

_NUMBERS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_NUMBER = "|".join(_NUMBERS)
#: White space from where it begins, so that long runs of it cost no retries.
_GAP = r"(?:(?<!\s)\s++)?"
_AT = rf"{_GAP}[(\[{{<]\s*(?:at|@)\s*[)\]}}>]\s*"
_DOT = rf"{_GAP}[(\[{{<]\s*(?:dot|\.)\s*[)\]}}>]\s*"
_HOST_DOT = re.compile(rf"{_DOT}|\s++dot\s++", re.IGNORECASE)
_LABELS = r"[a-z0-9-]++(?:\.[a-z0-9-]++)*+"
#: The rest of a name with up to five more disguised dots, and the "at" that makes it one.
_NAME_REST = (
    rf"[a-z0-9._%+-]++(?:(?:{_HOST_DOT.pattern})[a-z0-9._%+-]++){{0,5}}+"
    rf"(?:@|{_AT}|\s++at\s++{_LABELS}(?:{_HOST_DOT.pattern})[a-z0-9])"
)
#: One number of an address: up to three digits, each of which may be spelled.
_PART = rf"(?:[0-9]{{1,3}}+|(?:{_NUMBER}|[0-9])(?:[\s-]+(?:{_NUMBER}|[0-9])){{0,2}})\b"
#: Words before a bare "at" that tell where something is and are no mailbox.
_PLACING = frozenset("met meet see look found find us me it is are was were be online live available hosted more here".split())
#: What the transducer rewrites: seven or more digits of which some are spelled, numeric addresses, and at/dot words.
#: A bare "dot" counts in a host, in a name before an "at" and between numbers, a bare "at" before a host with a
#: disguised dot.  None of them begins inside a word, where most tries are saved.
_DISGUISE = re.compile(
    rf"""(?!\B\w)(?:
    (?P<host>(?P<to>{_AT}|@|(?<=[a-z0-9_])\s++at\s++){_LABELS}(?:(?:{_HOST_DOT.pattern}){_LABELS})+)
    | (?P<at>{_AT})
    | (?P<dot>{_DOT}|(?<=[0-9])\s++dot\s++(?=[0-9])|(?<=[a-z0-9_])\s++dot\s++(?={_NAME_REST}))
    | (?P<ip>\b{_PART}(?:(?:\.|{_HOST_DOT.pattern}){_PART}){{3}})
    | (?P<digits>(?:\bplus\s+|\+\s*)?\b(?:{_NUMBER}|[0-9])(?:[\s-]+(?:{_NUMBER}|[0-9])\b){{6,}}))""",
    re.IGNORECASE | re.VERBOSE,
)
_SPELLED = re.compile(rf"\bplus\b|\+|dot|\.|{_NUMBER}|[0-9]", re.IGNORECASE)
_LAST_WORD = re.compile(r"[a-z]+\Z", re.IGNORECASE)


class Rewritten(NamedTuple):
    """A text after the transducer, as pieces: where each begins in it and in the source, and whether it was copied."""

    text: str
    begins: list[int]
    sources: list[tuple[int, int, bool]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that the output characters from start to end come from."""
        first, last = (bisect_right(self.begins, i) - 1 for i in (start, end - 1))
        low, _, copied = self.sources[first]
        _, high, copied_last = self.sources[last]
        if copied:
            low += start - self.begins[first]
        if copied_last:
            high = self.sources[last][0] + end - self.begins[last]
        return low, high


def rewrite(text: str) -> Rewritten:
    """Undoes disguises and remembers where every output character comes from."""
    out: list[str] = []
    begins: list[int] = []
    sources: list[tuple[int, int, bool]] = []
    length = 0

    def emit(piece: str, start: int, end: int, copied: bool) -> None:
        nonlocal length
        if piece:
            out.append(piece)
            begins.append(length)
            sources.append((start, end, copied))
            length += len(piece)

    done = 0
    text = text.translate(_LOOKALIKES)  # one character each, so positions stay
    for m in _DISGUISE.finditer(text):
        if m["host"] and m["to"].strip().lower() == "at":
            word = _LAST_WORD.search(text, max(m.start() - 12, 0), m.start())
            if word and word[0].lower() in _PLACING:
                continue
        emit(text[done : m.start()], done, m.start(), True)
        if m["host"]:
            emit("@", *m.span("to"), False)
            at = m.end("to")
            for dot in _HOST_DOT.finditer(text, at, m.end()):
                emit(text[at : dot.start()], at, dot.start(), True)
                emit(".", *dot.span(), False)
                at = dot.end()
            emit(text[at : m.end()], at, m.end(), True)
        elif m["at"]:
            emit("@", *m.span(), False)
        elif m["dot"]:
            emit(".", *m.span(), False)
        else:
            for word in _SPELLED.finditer(m[0]):
                digit = {"plus": "+", "dot": "."}.get(word[0].lower()) or _NUMBERS.get(word[0].lower(), word[0])
                emit(digit, m.start() + word.start(), m.start() + word.end(), False)
        done = m.end()
    emit(text[done:], done, len(text), True)
    return Rewritten("".join(out), begins, sources)


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(plain spans, all spans); a disguised identifier counts where no plain one of its kind covers it."""
    plain = plain_spans(text)
    undone = rewrite(text)
    if undone.text == text:
        return plain, plain
    ends = {(s.kind, s.start): s.end for s in plain}
    starts = sorted(ends)
    more = []
    for span in plain_spans(undone.text):
        start, end = undone.source(span.start, span.end)
        before = bisect_right(starts, (span.kind, start)) - 1
        if before < 0 or starts[before][0] != span.kind or end > ends[starts[before]]:
            more.append(Span(span.kind, start, end))
    return plain, sorted([*plain, *more], key=lambda s: (KINDS.index(s.kind), s.start))


SPANS_TYPE = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the personal data of each whole text.

    Adds n_email, n_ip, n_card and n_phone (plain identifiers), base_sha256
    (hash of the plain spans) and spans (disguised ones too), each span as
    kind:start:end in characters, end exclusive, by kind and start and
    comma-joined.  Null and empty texts hold none.  Rows stay as they are,
    repeated ones too; columns of these names are replaced.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf(SPANS_TYPE)
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            plain, spans = all_spans(value.as_py() or "")
            row: dict = {f"n_{k}": sum(s.kind == k for s in plain) for k in KINDS}
            row["base_sha256"] = hashlib.sha256(",".join(map(str, plain)).encode()).hexdigest()
            rows.append(row | {"spans": ",".join(map(str, spans))})
        fields = [(f"n_{k}", pa.int64()) for k in KINDS] + [("base_sha256", pa.string()), ("spans", pa.string())]
        return pa.array(rows, pa.struct(fields))

    return with_fields(df, find(F.col(text)))


def redact(df: DataFrame, text: str = "text", mask: str = "<{kind}>") -> DataFrame:
    """``df`` with every identifier, plain or disguised, replaced by its kind; null texts stay null."""
    ship_library(df.sparkSession)

    def masked(value: str) -> str:
        out, done = [], 0
        for span in sorted(all_spans(value)[1], key=lambda s: (s.start, -s.end)):
            if span.end > done:
                if span.start >= done:
                    out += [value[done : span.start], mask.format(kind=span.kind)]
                done = span.end
        return "".join([*out, value[done:]])

    @F.arrow_udf("string")
    def replaced(column: pa.Array) -> pa.Array:
        return pa.array([None if (t := v.as_py()) is None else masked(t) for v in column], pa.string())

    return df.withColumn(text, replaced(F.col(text)))

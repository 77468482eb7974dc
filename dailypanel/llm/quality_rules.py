"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

Rules for low quality are learned from labelled documents by sequential
covering.  A rule grows condition by condition, each time by the threshold that
tells the classes apart best, is pruned on documents held out from growing, and
then the documents it covers are set aside for the next rule.  The result is a
plain list of conditions that a reader can check, and one Spark expression.

Everything runs in Spark's own functions.  A step of the search reads counts by
statistic and threshold, a few hundred rows at most, however many documents are
labelled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import SPACES, SPACES_PATTERN, stored

#: Statistics that rules may test, as ratios so that long and short texts compare.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}
#: Thresholds tried for each statistic: quantiles over the labelled documents.
THRESHOLDS = 32
#: Digits that quantiles tell apart, so that a task holds few different values however many documents are labelled.
DIGITS = 3


def with_text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with counts over each whole text; all are 0 for a null text.

    Words end at ASCII white space.  n_repeat_words counts the words that lie in
    a window of three words found twice or more in the text.  Added columns
    replace columns of the same name.
    """
    count = lambda pattern: F.char_length("__t") - F.char_length(F.regexp_replace("__t", pattern, ""))
    df = df.withColumn("__t", F.coalesce(F.col(text), F.lit("")))
    df = df.withColumns({
        "__words": F.array_remove(F.split("__t", SPACES_PATTERN), ""),
        "__lines": F.filter(F.split("__t", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0),
        "n_symbols": count("[#*$%&|<>]+"),
        "n_exclamations": count("!+"),
        "n_upper": count(r"\p{Lu}+"),
    })
    size = F.size("__words")
    df = df.withColumns({
        "n_words": size.cast("bigint"),
        "word_chars": F.char_length(F.array_join("__words", "")).cast("bigint"),
        "n_lines": F.size("__lines").cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "n_symbols": F.col("n_symbols").cast("bigint"),
        "n_exclamations": F.col("n_exclamations").cast("bigint"),
        "n_upper": F.col("n_upper").cast("bigint"),
        "__windows": F.transform(
            F.slice("__words", 1, F.greatest(size - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("__words", i + 1), F.get("__words", i + 2)),
        ),
    })
    # Most texts repeat no window, which a set of the hashes tells quickly.  Of the others, the
    # hashes are sorted with their places, so that equal windows are neighbours.
    unique = F.size(F.array_distinct("__windows")) == F.size("__windows")
    placed = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    df = df.withColumn("__placed", F.when(~unique, placed))
    pairs = F.zip_with(
        "__placed", F.slice("__placed", 2, F.size("__placed")),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    # A window adds the words from its start that the window before it doesn't hold.
    covered = F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(pairs))),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda sofar, at: F.struct(at.alias("last"), (sofar["n"] + F.least(at - sofar["last"], F.lit(3))).alias("n")),
        lambda sofar: sofar["n"],
    )
    repeated = F.when(F.col("__placed").isNull(), F.lit(0).cast("bigint")).otherwise(covered)
    return df.withColumn("n_repeat_words", repeated).drop("__t", "__words", "__lines", "__windows", "__placed")


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"({RATIOS[self.statistic]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return F.expr(" AND ".join(c.sql() for c in rule) or "true")


def rejects(rules: Sequence[Rule]) -> Column:
    """True for documents that a rule covers; the first rule that does decides."""
    verdict = None
    for rule in rules:
        verdict = F.when(matches(rule), True) if verdict is None else verdict.when(matches(rule), True)
    return F.lit(False) if verdict is None else verdict.otherwise(False)


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """Information gained on covered bad documents by narrowing a rule to these counts."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: value > cut))


def _best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[Condition | None, int, int]:
    """The most telling condition on these documents, and how many bad and good ones there are."""
    facts = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), _cuts_below(F.col(name), cuts).alias("bin"))
        for name, cuts in edges.items()
    ]))
    counts = rows.select("bad", facts.alias("fact")).groupBy("fact.name", "fact.bin").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect()
    best, chosen, total = 0.0, None, (0, 0)
    for name, cuts in edges.items():
        bins = {r["bin"]: (r[2], r[3]) for r in counts if r["name"] == name}
        all_bad, all_good = (sum(b[k] for b in bins.values()) for k in (0, 1))
        total = (all_bad, all_good)
        for i, cut in enumerate(cuts):
            bad, good = (sum(b[k] for at, b in bins.items() if at > i) for k in (0, 1))
            for above, x, y in ((True, bad, good), (False, all_bad - bad, all_good - good)):
                if (gain := _gain(x, y, all_bad, all_good)) > best + 1e-9:
                    best, chosen = gain, Condition(name, above, cut)
    return chosen, *total


def _rounded(value: Column) -> Column:
    """A value of 0 or more, rounded to its leading digits."""
    unit = F.pow(F.lit(10.0), F.floor(F.log10(value)) - (DIGITS - 1))
    return F.when(value > 0, F.round(value / unit) * unit).otherwise(0.0)


def learn_rules(labelled: DataFrame, precision: float = 0.9, most_rules: int = 8, most_conditions: int = 3) -> list[Rule]:
    """Rules that cover low-quality documents.

    ``labelled`` has the statistics of ``with_text_statistics`` and ``quality``
    (1 good, 0 bad; others are ignored), and a ``doc_id`` by which a third of
    the documents is held out.  A rule is kept if at least ``precision`` of what
    it covers there is bad.  Without bad documents there is no rule.
    """
    rows = labelled.where("quality in (0, 1)").select(
        *[F.expr(f"cast({e} as double)").alias(n) for n, e in RATIOS.items()],
        *dict.fromkeys(["n_words", "n_symbols", "n_repeat_words", "n_dup_lines", "n_lines", "word_chars", "n_upper", "n_exclamations"]),
        (1 - F.col("quality")).alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
    )
    rows = stored(rows, "labelled-statistics")
    shares = [(i + 1) / (THRESHOLDS + 1) for i in range(THRESHOLDS)]
    quantiles = rows.groupBy("bad").agg(*[F.percentile(_rounded(F.col(n)), shares).alias(n) for n in RATIOS]).collect()
    edges = {n: sorted({v for r in quantiles for v in r[n] or []}) for n in RATIOS}
    rules: list[Rule] = []
    left = rows
    while len(rules) < most_rules:
        grown: list[Condition] = []
        while len(grown) < most_conditions:
            condition, bad, good = _best_condition(left.where(~F.col("held")).where(matches(tuple(grown))), edges)
            if condition is None or not good:
                break
            grown.append(condition)
        if not grown:
            break
        # Prune from the end: the shortest rule whose precision on held-out documents is no worse.
        counts = left.where("held").agg(*[
            F.count_if(matches(tuple(grown[:n])) & (F.col("bad") == b)) for n in range(1, len(grown) + 1) for b in (1, 0)
        ]).first()
        worth = [(counts[2 * i] / max(1, counts[2 * i] + counts[2 * i + 1]), -i) for i in range(len(grown))]
        held_precision, cut = max(worth)
        rule = tuple(grown[: 1 - cut])
        if held_precision < precision:
            break
        rules.append(rule)
        left = left.where(~matches(rule))
    return rules


def with_verdict(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``base_failed`` and ``kept`` for rows that have their text statistics.

    Texts under 50 words and texts of which over half the words are repeated
    fail; of the others, ``rules`` reject some.
    """
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejects(rules))


def judge_quality(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, statistics, base_failed, kept) of every row, by rules learned from ``labels``.

    ``labels`` has (doc_id, quality); only documents that both tables have are
    learned from, and without any the fixed checks alone decide.  A null text
    has no words and fails.  Repeated rows and rows without an id are judged
    like any other; other columns, whatever their names, are not read.
    """
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    statistics = stored(with_text_statistics(docs).drop("text"), "text-statistics")
    rules = learn_rules(statistics.join(labels.select("doc_id", "quality"), "doc_id"))
    return with_verdict(statistics, rules)


def keep_good_documents(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the documents that fail; all columns stay as they are.

    Rows are written once beside their statistics, so no text is counted twice
    or sent through a join with its verdict.  The written table also keeps the
    counting apart from the rules: as one plan, Spark would repeat the whole
    count in every condition that tests it.
    """
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(with_text_statistics(rows).drop("text"), "judged-documents")
    rules = learn_rules(rows.drop("row").join(labels.select("doc_id", "quality"), "doc_id"))
    return with_verdict(rows, rules).where("kept").select("row.*")

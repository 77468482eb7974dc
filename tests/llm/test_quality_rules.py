import re
from collections import Counter

from dailypanel.llm import quality_rules
from texts import ODD, documents, prose

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = SPACED.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_equal_plain_counts(spark):
    texts = [*ODD, "a b c a b c a b", "a b c x a b c", "same\nsame\n \nsame ", "a a a a a", "#x |y| z\n" * 3, prose(4, 300)]
    for r in quality_rules.with_text_statistics(documents(spark, texts)).collect():
        assert tuple(r[n] for n in NAMES) == statistics(r["text"]), r["text"]


def test_rules_hold_on_documents_they_have_not_seen(spark):
    good = [prose(s, 80) for s in range(240)]
    bad = [prose(s, 80).replace(" ", "## ") for s in range(60)] + [prose(s, 80).upper() for s in range(60)]
    df = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 240)) for i in range(360) if i % 4], "doc_id bigint, quality int")
    judged = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(df, labels).collect()}
    unseen = [i for i in range(0, 360, 4)]
    assert sum(judged[i] == (i < 240) for i in unseen) >= 0.95 * len(unseen)
    assert judged[None] is False  # too short
    kept = quality_rules.keep_good_documents(df, labels)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, k in judged.items() if k}


def test_without_labels_only_the_fixed_checks_decide(spark):
    df = documents(spark, [prose(1, 80), prose(2, 20), "again and again " * 30])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    judged = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_rules.judge_quality(df, none).collect()}
    assert judged == {0: (False, True), 1: (True, False), 2: (True, False), None: (True, False)}
    assert quality_rules.judge_quality(df.limit(0), none).collect() == []


def test_rules_do_not_depend_on_partitions(spark):
    texts = [prose(s, 60 + s % 50).replace("e", "e!" if s % 3 else "e", s % 7).replace(" ", "# ", s % 11) for s in range(400)]
    rows = quality_rules.with_text_statistics(spark.createDataFrame([(i, t, int(i % 11 < 6)) for i, t in enumerate(texts)], "doc_id bigint, text string, quality int"))
    learned = [quality_rules.learn_rules(rows.repartition(n), precision=0.5) for n in (1, 5, 16)]
    assert learned[0] and learned[0] == learned[1] == learned[2]

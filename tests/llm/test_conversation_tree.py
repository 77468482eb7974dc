import hashlib
import random
from collections import defaultdict

from dailypanel.llm import conversation_tree
from dailypanel.llm.queries import conversation_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected(rows, more=()):
    """All beginnings of all conversations, and sums over everything that starts with each."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in [*turns, *more]}
    members = defaultdict(list)
    for c, told in whole.items():
        for depth in range(len(told) + 1):
            members[told[:depth]].append(c)
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if whole[c] == node)
        yield (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )


def made_up_turns(seed):
    """Short chats over few texts, so that many begin alike; all of it is invented."""
    rng = random.Random(seed)
    rows = []
    for c in range(60):
        for turn in range(rng.choice([1, 2, 3, 5])):
            rows.append((c * 7 % 100, turn, "user" if turn % 2 else "assistant", "so it is"[: rng.choice([2, 5, 8])], "x"))
    rows += [rows[5], rows[6], (None, 0, "user", "nobody", "x"), (200, None, None, None, "x"), (200, 4, None, "", "x"), (201, 0, "", "", "x")]
    return rows


def order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_nodes_equal_those_of_a_plain_tree(spark, monkeypatch):
    ids = spark.createDataFrame([(3,), (500,), (501,), (None,)], "conv_id bigint")
    for size in (2, 25, 1000):
        monkeypatch.setattr(conversation_tree.conversation_tree, "__defaults__", (size,))
        for seed in (1, 2):
            rows = made_up_turns(seed)
            got = conversation_nodes(spark.createDataFrame(rows, SCHEMA), ids).collect()
            assert order(got) == order(expected(rows, more=(3, 500, 501)))


def test_one_very_common_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree.conversation_tree, "__defaults__", (10,))
    rows = [(c, t, "user", ("hello there", "go on")[t], "x") for c in range(300) for t in range(2)]
    rows += [(c, t, "user", f"hello {c * t}", "x") for c in range(300, 340) for t in range(3)]
    assert order(conversation_nodes(spark.createDataFrame(rows, SCHEMA)).collect()) == order(expected(rows))


def test_empty_table(spark):
    assert conversation_nodes(spark.createDataFrame([], SCHEMA)).collect() == []

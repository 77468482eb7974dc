"""Prefix tree of conversations, for prompts and answers that many conversations begin with.

Equal conversations are counted once, and the different ones are sorted turn by
turn, so that those with a common beginning are neighbours.  Each task holds a
stretch of that order.  It takes the numbers of turns that neighbours share,
longest first, and joins the neighbours in a union-find structure: every join is
a branching node of the tree, and its parts are finished subtrees.

Only nodes on the way to a stretch's first or last conversation can go on in
other stretches.  These two paths are all that leaves the tasks unfinished; their
parts are merged by the turns they stand for, and sums over subtrees run up the
merged paths.  The paths grow with the number of tasks, not of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypanel.llm.common import SPACES_PATTERN, ship_library, stored

#: Different conversations that one task joins.
TASK_CONVERSATIONS = 200_000

_PART_FIELDS = {
    "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "end_conv": pa.int64(),
    # Of unfinished nodes, and of finished ones below them:
    "node": pa.binary(), "parent": pa.binary(), "path": pa.int64(), "n_words": pa.int64(),
}
_PART_TYPE = ",".join(f"{n} {'binary' if t == pa.binary() else 'bigint'}" for n, t in _PART_FIELDS.items())


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, marks, n_words): each conversation's turns in order, a mark of two numbers for each.

    Equal marks mean the same role and text (128 bits of hashes).  Turns are
    ordered by turn, null first, then by role and text; a null role or text
    counts as empty.  Ids that only ``conversations`` has become conversations
    without turns.  Rows without a conv_id belong to no conversation and are
    left out.  Texts stay in the tasks that read them.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.size(F.array_remove(F.split(text, SPACES_PATTERN), ""))
    one = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), words.cast("bigint").alias("n_words")
    )
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), one.alias("one"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    held = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))  # nulls are not collected
    return held.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("marks"),
        F.col("turns.n_words").alias("n_words"),
    )


class _Forest:
    """The tree over one sorted stretch of different conversations."""

    def __init__(self, marks: list[np.ndarray], words: list[np.ndarray], conv_ids: list[int], copies: list[int], task: int):
        self.marks, self.words, self.task, self.last = marks, words, task, len(marks) - 1
        self.outer = sorted({0, self.last})
        self.rows: list[dict] = []
        # One component for each conversation at first; the fields describe its topmost node so far.
        self.root = list(range(len(marks)))
        self.low, self.high = list(self.root), list(self.root)
        self.depth = [len(w) for w in words]
        self.conv, self.members = list(conv_ids), list(copies)
        self.end: list[int | None] = list(conv_ids)
        self.children, self.leaves, self.saved = ([0] * len(marks) for _ in range(3))
        self.waiting: list[list[dict]] = [[] for _ in marks]  # finished children, which lack their parent's id
        self._names: dict[int, list[bytes]] = {}

    def find(self, k: int) -> int:
        while self.root[k] != k:
            self.root[k] = self.root[self.root[k]]
            k = self.root[k]
        return k

    def names(self, k: int) -> list[bytes]:
        """A digest for each beginning of conversation k, the empty one first."""
        if k not in self._names:
            digest, found = hashlib.md5(usedforsecurity=False), []
            found.append(digest.digest())
            for turn in self.marks[k].reshape(-1, 2):
                digest.update(turn.tobytes())
                found.append(digest.digest())
            self._names[k] = found
        return self._names[k]

    def climb(self, k: int, depth: int) -> None:
        """Moves component k's top up to ``depth``; the nodes it leaves behind are complete in this task."""
        while self.depth[k] > depth:
            at, members = self.depth[k], self.members[k]
            n_words = int(self.words[self.low[k]][at - 1])
            open_ends = [e for e in self.outer if self.low[k] <= e <= self.high[k]]
            row = {"depth": at, "conv_id": self.conv[k], "n_convs": members, "n_children": self.children[k], "end_conv": self.end[k]}
            if open_ends:
                self._leave_open(k, row, open_ends, n_words)
                self.children[k] = self.leaves[k] = self.saved[k] = 0
            else:
                self.leaves[k] += not self.children[k]
                self.saved[k] += (members - 1) * n_words
                for child in self.waiting[k]:
                    child["parent_conv_id"] = self.conv[k]
                self.rows.append(row | {"n_leaves": self.leaves[k], "saved_tokens": self.saved[k]})
                self.waiting[k] = [self.rows[-1]]
                self.children[k] = 1
            self.end[k], self.depth[k] = None, at - 1

    def _leave_open(self, k: int, row: dict, open_ends: list[int], n_words: int) -> None:
        """Writes a node that other tasks may share, on the path of each end of the stretch that it lies on."""
        at = self.depth[k]
        for place, e in enumerate(open_ends):
            names = self.names(e)
            own = row | {"n_leaves": self.leaves[k], "saved_tokens": self.saved[k]}
            if place:  # the second path repeats the node without its counts
                own = {"depth": at, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
            path = 2 * self.task + (e != 0)
            self.rows.append(own | {"node": names[at], "parent": names[at - 1] if at else None, "path": path, "n_words": n_words})
        for child in self.waiting[k]:
            child["parent"] = self.names(open_ends[0])[at]
        self.waiting[k] = []

    def join(self, k: int, depth: int) -> None:
        """Joins the components of neighbours k and k + 1, which share ``depth`` turns."""
        a, b = self.find(k), self.find(k + 1)
        self.climb(a, depth)
        self.climb(b, depth)
        if self.high[a] - self.low[a] < self.high[b] - self.low[b]:
            a, b = b, a
        self.root[b] = a
        self.low[a], self.high[a] = min(self.low[a], self.low[b]), max(self.high[a], self.high[b])
        self.conv[a] = min(self.conv[a], self.conv[b])
        self.end[a] = self.end[b] if self.end[a] is None else self.end[a]
        for counts in (self.members, self.children, self.leaves, self.saved):
            counts[a] += counts[b]
        self.waiting[a] += self.waiting[b]
        self.waiting[b] = []

    def finish(self) -> list[dict]:
        shared = np.zeros(self.last, np.int64)
        for k in range(self.last):
            a, b = self.marks[k], self.marks[k + 1]
            size = min(len(a), len(b))
            differ = np.flatnonzero(a[:size] != b[:size])
            shared[k] = (differ[0] if len(differ) else size) // 2
        for k in np.argsort(-shared, kind="stable").tolist():
            self.join(k, int(shared[k]))
        top = self.find(0)
        self.climb(top, 0)
        row = {"depth": 0, "conv_id": self.conv[top], "n_convs": self.members[top], "n_children": self.children[top], "end_conv": self.end[top]}
        self._leave_open(top, row, self.outer, 0)
        return self.rows


def _parts(sequences: DataFrame, conversations_per_task: int) -> DataFrame:
    """Finished nodes, and the unfinished ones of each task's two outer paths."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        marks, words = ([v.values.to_numpy(zero_copy_only=False) for v in table[c]] for c in ("marks", "n_words"))
        forest = _Forest(marks, words, table["conv_id"].to_pylist(), table["copies"].to_pylist(), TaskContext.get().partitionId())
        rows = forest.finish()
        for start in range(0, len(rows), 65_536):
            part = rows[start : start + 65_536]
            yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in part], t) for n, t in _PART_FIELDS.items()], list(_PART_FIELDS))

    ship_library(sequences.sparkSession)
    different = sequences.groupBy("marks").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("n_words").alias("n_words")
    )
    different = stored(different, "different-conversations")
    tasks = -(-different.count() // conversations_per_task) or 1
    ordered = different.repartitionByRange(tasks, "marks").sortWithinPartitions("marks")
    return stored(ordered.select("marks", "n_words", "conv_id", "copies").mapInArrow(build, _PART_TYPE), "tree-parts")


def conversation_tree(sequences: DataFrame, conversations_per_task: int = TASK_CONVERSATIONS) -> DataFrame:
    """A row for each different beginning of the conversations of ``turn_sequences``, from the empty one on.

    conv_id and n_convs are the smallest and the number of the conversations
    that begin so, depth is the number of turns, parent_conv_id the conv_id of
    the node one turn shorter (null at the root), n_children counts the nodes one
    turn longer and n_leaves the childless nodes at or below.  saved_tokens sums,
    at and below the node, the words of the last turn that all but one
    conversation could reuse.  end_conv is the smallest conversation that ends
    here, or null.  (depth, conv_id) names a node.  Without conversations there
    are no rows.
    """
    parts = _parts(sequences, conversations_per_task)
    open_ = parts.where("path is not null")
    merged = stored(open_.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("closed_children"), F.sum("n_leaves").alias("closed_leaves"),
        F.sum("saved_tokens").alias("closed_saved"), F.min("end_conv").alias("end_conv"), F.max("n_words").alias("n_words"),
        F.min("path").alias("path"),
    ), "merged-nodes")
    above = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("open_children"))
    merged = merged.join(above, "node", "left").withColumn("n_children", F.expr("closed_children + coalesce(open_children, 0)"))
    merged = stored(merged.withColumns({
        "leaves": F.expr("closed_leaves + IF(n_children = 0, 1, 0)"),
        "saved": F.expr("closed_saved + (n_convs - 1) * n_words"),
    }), "whole-nodes")
    # Each node counts on one path, and sums run up every path; all nodes above it lie on that path too.
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    on_path = open_.select("node", "path", "depth").join(merged.select("node", "path", "leaves", "saved"), ["node", "path"], "left")
    sums = on_path.withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(upward) for c in ("leaves", "saved")})
    sums = sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv"))
    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_conv"]
    whole = merged.join(sums, "node").join(names, "parent", "left").withColumn("parent_conv_id", F.col("parent_conv"))
    closed = parts.where("path is null")
    inner = closed.where("parent is null")
    outer = closed.where("parent is not null").drop("parent_conv_id").join(names, "parent").withColumnRenamed("parent_conv", "parent_conv_id")
    return whole.select(shown).unionByName(inner.select(shown)).unionByName(outer.select(shown))


def end_digests(sequences: DataFrame) -> DataFrame:
    """(end_conv, ends_sha256): SHA-256 of the ids of equal conversations, ascending and joined by commas.

    end_conv is the smallest of these ids.  The ids of one group pass through a
    task in order, in batches, so a group of any size takes little memory.
    """
    ship_library(sequences.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, state = None, None
        for batch in batches:
            done = []
            for group, conv_id in zip(batch["end_conv"].to_pylist(), batch["conv_id"].to_pylist()):
                if group != end:
                    if state:
                        done.append((end, state.hexdigest()))
                    end, state = group, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["end_conv", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([end]), pa.array([state.hexdigest()])], ["end_conv", "ends_sha256"])

    ends = sequences.groupBy("marks").agg(F.min("conv_id").alias("end_conv"), F.count("*").alias("copies"))
    ends = stored(ends, "ends")
    single = ends.where("copies = 1").select("end_conv", F.sha2(F.col("end_conv").cast("string"), 256).alias("ends_sha256"))
    shared = sequences.join(ends.where("copies > 1"), "marks").select("end_conv", "conv_id")
    shared = shared.repartition("end_conv").sortWithinPartitions("end_conv", "conv_id")
    return single.unionByName(shared.mapInArrow(digest, "end_conv bigint, ends_sha256 string"))

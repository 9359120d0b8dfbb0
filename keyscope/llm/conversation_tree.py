"""The tree of beginnings that conversations share.

A node is a sequence of first turns. It tells how many conversations begin with
it and how much text is saved if what they share is kept, or computed, once.

A conversation is a sequence of turn digests. Sorted by that sequence, the
conversations with a common beginning are neighbours. They are cut into ranges
of bounded size, and each range builds a ternary search tree over the turns'
numbers in a dictionary of its own, the middle sequence first to keep it
balanced. A walk from the last node to the first sums up members, leaves and
savings.

Only nodes on a range's first and last sequence can lie in other ranges, too.
They leave their range as parts, which are few, and are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.session import checkpoint_dir, maybe_broadcast

# Conversations, and turns, that one search tree holds at most. A single
# conversation may have more turns.
RANGE_CONVERSATIONS = 50_000
RANGE_TURNS = 1_000_000

# Bytes of one step of a sequence: the digest of a turn, and its text's length.
_DIGEST, _STEP = 16, 20

# Ids that travel together where a beginning's own conversations span ranges.
_IDS_TOGETHER = 500

_PARTS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
    ("first", pa.int64()), ("parent_first", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()),
    ("own", pa.int64()), ("ends", pa.string()), ("piece", pa.int64())])
_PARTS_DDL = ("node binary, parent binary, depth long, first long, parent_first long, "
              "n_convs long, n_children long, n_leaves long, saved long, own long, "
              "ends string, piece long")
_NODES_DDL = ("node binary, depth long, first long, parent_first long, n_convs long, "
              "n_children long, n_leaves long, saved long")


def _name(path: bytes) -> bytes:
    """The name of the node that a sequence ends at, the same in every range."""
    return hashlib.md5(path).digest()


class _SearchTree:
    """A ternary search tree of turn numbers; node 0 is the empty beginning.

    ``less`` and ``more`` lead to siblings and ``below`` to the turns that
    follow. A node's number is higher than its parent's.
    """

    def __init__(self, sequences: list[tuple[bytes, list[int]]]):
        turns = [[path[i:i + _STEP] for i in range(0, len(path), _STEP)] for path, _ in sequences]
        self.steps = sorted({step for path in turns for step in path})
        number = {step: n for n, step in enumerate(self.steps)}
        self.turn, self.less, self.more, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.ids = [-1], [0], [[]]
        waiting = [(0, len(sequences))]
        while waiting:
            start, end = waiting.pop()
            if start < end:
                middle = (start + end) // 2
                nodes = self.insert([number[step] for step in turns[middle]])
                self.ids[nodes[-1]] = sequences[middle][1]
                waiting += (start, middle), (middle + 1, end)
        self.edge = {node for path in (turns[0], turns[-1])
                     for node in self.insert([number[step] for step in path])}

    def _add(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.below, 0),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.ids, [])):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, path: list[int]) -> list[int]:
        """Add a sequence where it is missing; returns its nodes from the root on."""
        nodes = [0]
        for turn in path:
            up = nodes[-1]
            links, at = self.below, up
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.less if turn < self.turn[at] else self.more
            else:
                links[at] = at = self._add(turn, up)
            nodes.append(at)
        return nodes

    def parts(self, piece: int) -> Iterator[dict]:
        """Finished nodes, and the parts of those on the range's edges."""
        n = len(self.turn)
        convs, children, leaves, saved = [len(i) for i in self.ids], [0] * n, [0] * n, [0] * n
        first = [ids[0] if ids else None for ids in self.ids]
        own = [0] + [int.from_bytes(self.steps[t][_DIGEST:], "big") for t in self.turn[1:]]
        for node in range(n - 1, 0, -1):
            up = self.parent[node]
            convs[up] += convs[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            if node not in self.edge:
                leaves[node] = leaves[node] or 1
                saved[node] += (convs[node] - 1) * own[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        names = {0: b""}
        for node in sorted(self.edge - {0}):
            names[node] = _name(names[self.parent[node]] + self.steps[self.turn[node]])
        for node in range(n):
            up, ids = self.parent[node], self.ids[node]
            row = {"depth": self.depth[node], "first": first[node], "n_convs": convs[node],
                   "n_children": children[node], "n_leaves": leaves[node], "saved": saved[node],
                   "parent": names.get(up)}
            if node not in self.edge:
                ends = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
                yield row | {"parent_first": first[up], "ends": ends}
                continue
            yield row | {"node": names[node], "own": own[node]}
            for at in range(0, len(ids), _IDS_TOGETHER):
                yield {"node": names[node], "piece": piece + at,
                       "ends": ",".join(map(str, ids[at:at + _IDS_TOGETHER]))}


def _build_trees(range_conversations: int):
    """A function for ``mapInArrow`` from sorted sequences to parts of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pieces are numbered in the order of the ranges, over all tasks.
        piece = TaskContext.get().partitionId() << 40
        held: list[tuple[bytes, list[int]]] = []
        convs = size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            found = list(_SearchTree(held).parts(piece))
            for at in range(0, len(found), 10_000):
                yield pa.RecordBatch.from_pylist(found[at:at + 10_000], schema=_PARTS)

        for batch in batches:
            for conv, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and (convs >= range_conversations or size >= RANGE_TURNS * _STEP):
                    yield from rows()
                    piece, held, convs, size = piece + convs, [], 0, 0
                if not held or held[-1][0] != path:
                    held.append((path, []))
                    size += len(path)
                held[-1][1].append(conv)
                convs += 1
        if held:
            yield from rows()

    return run


def _merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finish the nodes that lie on edges; one task gets them all.

    There are at most two sequences of them per range.
    """
    nodes = [row for batch in batches for row in batch.to_dict("records")]
    rows = {row["node"]: row for row in sorted(nodes, key=lambda row: -row["depth"])}
    for row in rows.values():
        row["n_leaves"] = row["n_leaves"] or int(not row["n_children"])
        row["saved"] += (row["n_convs"] - 1) * row["own"]
        if row["depth"]:
            up = rows[row["parent"]]
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved"] += row["saved"]
            row["parent_first"] = up["first"]
    found = pd.DataFrame(list(rows.values()), columns=[c.split()[0] for c in _NODES_DDL.split(", ")])
    # Ids don't pass through floats, which would round long ones.
    parents = [row.get("parent_first") for row in rows.values()]
    yield found.assign(parent_first=pd.array(parents, "Int64"))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its pieces, which come in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()),
                                          "ends": pa.array([d[1] for d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()),
                                          "ends": pa.array([digest.hexdigest()], pa.string())})


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv, path)``: each conversation's turns as one binary of equal steps."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), 2 * (_STEP - _DIGEST), "0"))
    listed = F.sort_array(F.collect_list(F.struct("turn", step.alias("step"))))
    return (turns.groupBy("conv").agg(listed.alias("steps"))
            .select("conv", F.unhex(F.array_join("steps.step", "")).alias("path")))


def beginnings(turns: DataFrame, turnless: DataFrame | None = None, conv_col: str = "conv_id",
               turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
               range_conversations: int = RANGE_CONVERSATIONS) -> DataFrame:
    """One row per different beginning of the conversations in ``turns``.

    Columns: ``first``, the smallest id that begins so, and ``depth``, the number
    of turns, which together name the node; ``parent_first``, the same of the
    beginning one turn shorter; ``n_convs``; ``n_children`` and ``n_leaves``, the
    beginnings one turn longer and those that nothing continues, itself
    included; ``saved``, the text bytes in the node and all below it that are
    repeated; ``ends_sha256`` of the ids that end here, in order, joined by
    commas.

    Turns are equal if role and text are; a null is an empty string. They are
    taken by number, null first, and turns of one number in an order that their
    content decides. ``turnless`` may name, in its column ``conv_col``, further
    conversations that have no turns. Ids are whole numbers; rows without one are
    left out. Without conversations there are no rows. Other columns are ignored.

    A conversation's sequence, 20 bytes a turn, is held in memory.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    conv = F.col(conv_col).cast("long").alias("conv")
    paths = turn_sequences(
        turns.select(conv, F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                     F.col(text_col).alias("text")).where("conv is not null"))
    if turnless is not None:
        paths = paths.union(turnless.select(conv, F.lit(b"").alias("path"))
                            .where("conv is not null"))
    parts = (paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
             .mapInArrow(_build_trees(range_conversations), _PARTS_DDL).checkpoint())
    edges = (parts.where("depth is not null and node is not null")
             .groupBy("node", "parent", "depth", "own")
             .agg(F.min("first").alias("first"),
                  *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
             .repartition(1).mapInPandas(_merge_edges, _NODES_DDL)).checkpoint()
    ends = (parts.where("piece is not null").select("node", "ends", "piece")
            .repartition("node").sortWithinPartitions("node", "piece").select("node", "ends")
            .mapInArrow(_hash_pieces, "node binary, ends string"))
    counts = ["first", "depth", "parent_first", "n_convs", "n_children", "n_leaves", "saved"]
    nothing = F.sha2(F.lit(b""), 256)
    on_edges = (edges.join(maybe_broadcast(ends), "node", "left")
                .select(*counts, F.coalesce("ends", nothing).alias("ends_sha256")))
    names = edges.select(F.col("node").alias("parent"), F.col("first").alias("named"))
    inner = (parts.where("node is null").join(maybe_broadcast(names), "parent", "left")
             .withColumn("parent_first", F.coalesce("named", "parent_first"))
             .select(*counts, F.col("ends").alias("ends_sha256")))
    return on_edges.union(inner)

"""The prefix trie of conversations: which of them begin alike, and what sharing those turns saves.

Conversations are sorted by their sequence of turns and dealt out in ranges, so
the members of a node stand next to each other. A node whose members lie in
several ranges is a prefix of the conversations at their borders, the
splitters. These nodes form the skeleton of the trie. Every range, or shard,
finishes all other nodes alone and has partial figures for the skeleton, which
are then added up.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.components import stored

# Turns in a shard.
SHARD_TURNS = 500_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
SHARD_NODE = f"{NODE}, key long, parent_key long, chars long, shard int, end_ids binary"
NO_ENDS = hashlib.sha256().hexdigest()


def _extend(key: int, turn: int) -> int:
    """The key of a skeleton node from its parent's key and its last turn."""
    data = key.to_bytes(8, "little", signed=True) + turn.to_bytes(8, "little", signed=True)
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


class _Shard:
    """The nodes of one range of conversations, which come in the order of their paths."""

    def __init__(self):
        self.parent, self.depth, self.chars, self.first = (array("q") for _ in range(4))
        self.members, self.children, self.leaves, self.saved = (array("q") for _ in range(4))
        self.open: list[int] = []  # the nodes of the last path, from the root
        self.path: list[int] = []
        self.skeleton: dict[int, int] = {}  # keys of the nodes on the first and last path
        self.ends: dict[int, str | bytes] = {}
        self.ending: list[str] = []

    def add(self, conv_id: int, path: list[int], chars: list[int]) -> None:
        shared = 0
        if self.open:
            shared = len(path) if path == self.path else next((i for i, (a, b) in enumerate(zip(path, self.path)) if a != b), min(len(path), len(self.path)))
            if path != self.path:
                self._end()
            self._close(shared + 1)
        for depth in range(len(self.open), len(path) + 1):
            self.parent.append(self.open[-1] if self.open else -1)
            self.depth.append(depth)
            self.chars.append(chars[depth - 1] if depth else 0)
            self.first.append(conv_id)
            for figure in (self.members, self.children, self.leaves, self.saved):
                figure.append(0)
            self.open.append(len(self.depth) - 1)
        self.path = path
        if not self.skeleton:
            self._mark()
        last = self.open[-1]
        self.members[last] += 1
        self.first[last] = min(self.first[last], conv_id)
        self.ending.append(str(conv_id))

    def _mark(self) -> None:
        key = 0
        for node, turn in zip(self.open, [0, *self.path]):
            key = self.skeleton[node] = _extend(key, turn)

    def _end(self) -> None:
        """Note which conversations end at the last node of the path."""
        self.ends[self.open[-1]] = ",".join(self.ending).encode()
        self.ending = []

    def _close(self, length: int) -> None:
        """Add the figures of the open nodes behind the first ``length`` to their parents."""
        while len(self.open) > length:
            node = self.open.pop()
            parent = self.parent[node]
            if node not in self.skeleton:
                self.leaves[node] = self.leaves[node] or 1
                self.saved[node] += (self.members[node] - 1) * self.chars[node]
                if node in self.ends:
                    self.ends[node] = hashlib.sha256(self.ends[node]).hexdigest()
            if parent < 0:
                continue
            self.members[parent] += self.members[node]
            self.first[parent] = min(self.first[parent], self.first[node])
            if node not in self.skeleton:
                self.children[parent] += 1
                self.leaves[parent] += self.leaves[node]
                self.saved[parent] += self.saved[node]

    def table(self, shard: int) -> pa.RecordBatch:
        """All nodes as rows of SHARD_NODE; those with a key are parts of the skeleton."""
        self._mark()
        self._end()
        self._close(0)
        n = len(self.depth)
        parent, first = np.array(self.parent), np.array(self.first)
        whole = np.ones(n, bool)
        whole[list(self.skeleton)] = False
        keys = np.zeros(n, np.int64)
        keys[list(self.skeleton)] = list(self.skeleton.values())
        under_whole = (parent >= 0) & whole[parent]
        ends = [self.ends.get(i) for i in range(n)]
        return pa.RecordBatch.from_pydict({
            "conv_id": first, "depth": np.array(self.depth),
            "parent_conv_id": pa.array(first[parent], mask=~under_whole),
            "n_convs": np.array(self.members), "n_children": np.array(self.children),
            "n_leaves": np.array(self.leaves), "saved_tokens": np.array(self.saved),
            "ends_sha256": pa.array([e if isinstance(e, str) else NO_ENDS for e in ends], pa.string()),
            "key": pa.array(keys, mask=whole),
            "parent_key": pa.array(keys[parent], mask=under_whole | (parent < 0)),
            "chars": np.array(self.chars), "shard": pa.array(np.full(n, shard, np.int32)),
            "end_ids": pa.array([e if isinstance(e, bytes) else None for e in ends], pa.binary()),
        })


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "chars"))):
            shard.add(*row)
    if shard.open:
        yield shard.table(TaskContext.get().partitionId())


def _sum_up(table: pa.Table) -> pa.Table:
    """Add the figures of the skeleton's nodes to those above them, from the deepest up."""
    rows = sorted(table.to_pylist(), key=lambda r: -r["depth"])
    nodes = {r["key"]: r for r in rows}
    for node in rows:
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if above := nodes.get(node["parent_key"]):
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = above["conv_id"]
    return pa.Table.from_pylist(rows, table.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same key, over their ids."""
    key, seen = None, hashlib.sha256()
    for batch in batches:
        done = []
        for now, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "end_ids"))):
            if now != key:
                done.append((key, seen.hexdigest()))
                key, seen = now, hashlib.sha256(ids)
            else:
                seen.update(b"," + ids)
        done = [d for d in done if d[0] is not None]
        yield pa.RecordBatch.from_pydict({"key": pa.array([d[0] for d in done], pa.int64()), "digest": pa.array([d[1] for d in done], pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "digest": [seen.hexdigest()]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row of NODE for each different sequence of first turns.

    ``turns`` has conv_id, turn, role and text; the turns of a conversation
    stand in the order of turn (null first), then of role and a hash of the text.
    ``conversations`` may name further conv_ids, which belong to the root even
    without turns. Turns are alike if role and text are (by a 64-bit hash).

    A node has the smallest conv_id of the conversations that begin with it
    (``n_convs`` of them), its number of turns, its parent's conv_id (null at
    the root), its children, and the childless nodes from it down.
    ``saved_tokens`` sums, from it down, the characters of each node's last turn
    for all its conversations but one. ``ends_sha256`` is the digest of the
    conv_ids that have no further turn, ascending and joined by commas.

    A null role or text counts as empty, repeated rows are turns of their own,
    rows with a null conv_id are left out, an empty table gives no rows, and
    other columns are not read. A task holds the nodes of one shard and a hash
    for each turn of the conversation it reads, but no texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("hash"), F.length(text).cast("long").alias("chars")).alias("t")
    )
    if conversations is not None:
        hashed = hashed.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    paths = hashed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select("conv_id", F.col("t.hash").alias("path"), F.col("t.chars").alias("chars"))
    shards = -(-turns.count() // shard_turns) or 1
    # Ordered by conv_id as well, so that many equal conversations spread over several shards.
    ranges = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(ranges.mapInArrow(_shard_nodes, SHARD_NODE), "trie")

    parts = nodes.where("key IS NOT NULL")
    added = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    skeleton = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *added.values(),
    )
    # At most two paths for each shard, so the skeleton is small however many conversations there are.
    summed = stored(skeleton.groupBy().applyInArrow(_sum_up, skeleton.schema), "trie-skeleton")
    digests = parts.where("end_ids IS NOT NULL").select("key", "shard", "end_ids").repartition("key").sortWithinPartitions("key", "shard")
    digests = digests.mapInArrow(_digests, "key long, digest string")

    names = [part.split()[0] for part in NODE.split(", ")]
    whole = nodes.where("key IS NULL")
    above = summed.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = whole.where("parent_key IS NOT NULL").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    top = summed.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS)))
    return whole.where("parent_key IS NULL").select(*names).unionAll(below.select(*names)).unionAll(top.select(*names))

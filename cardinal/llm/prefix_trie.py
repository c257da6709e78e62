"""What conversations share from their first turn on, as the nodes of a trie.

A model that serves or trains on conversations can process a shared beginning once; the trie tells how
much that saves. Every turn gets an id of fixed width, so a conversation is one key of bytes and keys go
into an adaptive radix tree: its nodes grow from sorted bytes to an index to a full table, and bytes
without a branch are kept as one path. Only byte depths that end a turn are nodes of the result.

Each task builds trees of bounded size from the conversations that it holds. A node that several trees
have is one row in each, so even the root, or an opening that a third of all conversations share, costs
one row for each tree. Sums over subtrees add up across trees because every node of the trie counts in
one tree only, the one that holds its smallest member.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardinal.session import materialize

ID_BYTES = 20  # of a turn: a digest of its role and text, and the text's size
TREE_BYTES = 4 << 20  # of keys in one tree, or a single longer key
LIST_IDS = 4_096  # conversation ids that are joined at once


class RadixNode:
    """Children by their next byte. Up to 16 are kept in order, up to 48 behind an index of all byte values,
    more in a table with a place for each value."""

    __slots__ = ("path", "marks", "nodes", "members")

    def __init__(self, path: bytes, members: list[int]):
        self.path, self.members = path, members
        self.marks: bytearray | None = bytearray()
        self.nodes: list[RadixNode | None] = []

    def child(self, mark: int) -> RadixNode | None:
        if self.marks is None:
            return self.nodes[mark]
        if len(self.marks) == 256:
            return self.nodes[self.marks[mark] - 1] if self.marks[mark] else None
        at = self.marks.find(mark)
        return None if at < 0 else self.nodes[at]

    def put(self, mark: int, node: RadixNode) -> None:
        """Add a child, or put another in its place."""
        if self.marks is None:
            self.nodes[mark] = node
        elif len(self.marks) == 256:
            if self.marks[mark]:
                self.nodes[self.marks[mark] - 1] = node
            elif len(self.nodes) < 48:
                self.nodes.append(node)
                self.marks[mark] = len(self.nodes)
            else:
                self.nodes = [self.nodes[at - 1] if at else None for at in self.marks]
                self.marks = None
                self.nodes[mark] = node
        else:
            at = bisect_left(self.marks, mark)
            if at < len(self.marks) and self.marks[at] == mark:
                self.nodes[at] = node
            elif len(self.nodes) < 16:
                self.marks.insert(at, mark)
                self.nodes.insert(at, node)
            else:
                index = bytearray(256)
                for place, known in enumerate(self.marks, 1):
                    index[known] = place
                self.marks = index
                self.put(mark, node)

    def children(self) -> Iterator[tuple[int, RadixNode]]:
        """In ascending order of their bytes."""
        if self.marks is None:
            yield from ((mark, node) for mark, node in enumerate(self.nodes) if node)
        elif len(self.marks) == 256:
            yield from ((mark, self.nodes[at - 1]) for mark, at in enumerate(self.marks) if at)
        else:
            yield from zip(self.marks, self.nodes)


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes both begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class RadixTree:
    def __init__(self):
        self.root = RadixNode(b"", [])

    def insert(self, key: bytes, member: int) -> None:
        above, node, at = None, self.root, 0
        while True:
            if not key.startswith(node.path, at):
                same = _shared(node.path, key[at:at + len(node.path)])
                fork = RadixNode(node.path[:same], [])
                fork.put(node.path[same], node)
                above.put(key[at - 1], fork)
                node.path = node.path[same + 1:]
                node = fork
            at += len(node.path)
            if at == len(key):
                node.members.append(member)
                return
            below = node.child(key[at])
            if below is None:
                node.put(key[at], RadixNode(key[at + 1:], [member]))
                return
            above, node, at = node, below, at + 1

    def turns(self) -> dict[str, list]:
        """One entry for each byte depth that ends a turn, a node before those below it.

        ``above`` is the place of the node it hangs on, ``last`` the place after its subtree.
        """
        names, above, depths, sizes, counts, least = [hashlib.md5(b"").digest()], [-1], [0], [0], [0], [None]
        stack = [(self.root, b"", hashlib.md5(), 0)]
        while stack:
            node, rest, digest, place = stack.pop()
            rest += node.path
            for at in range(0, len(rest) - ID_BYTES + 1, ID_BYTES):
                turn = rest[at:at + ID_BYTES]
                digest.update(turn)
                names.append(digest.digest())
                above.append(place)
                depths.append(depths[place] + 1)
                sizes.append(int.from_bytes(turn[16:], "big"))
                counts.append(0)
                least.append(None)
                place = len(names) - 1
            rest = rest[len(rest) // ID_BYTES * ID_BYTES:]
            if node.members:
                counts[place], least[place] = len(node.members), min(node.members)
            stack.extend((below, rest + bytes((mark,)), digest.copy(), place) for mark, below in node.children())
        last = list(range(1, len(names) + 1))
        for place in range(len(names) - 1, 0, -1):
            up = above[place]
            counts[up] += counts[place]
            least[up] = least[place] if least[up] is None else min(least[up], least[place])
            last[up] = max(last[up], last[place])
        return {"node": names, "above": above, "last": last, "depth": depths, "size": sizes, "members": counts,
                "least": least}


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turn nodes of trees of about ``TREE_BYTES`` each."""
    partition = TaskContext.get().partitionId()
    tree, held, built = RadixTree(), 0, 0

    def rows() -> pa.RecordBatch:
        nodes = tree.turns()
        count = len(nodes["node"])
        return pa.RecordBatch.from_pydict({"tree": np.full(count, partition << 32 | built), "place": np.arange(count), **nodes})

    for batch in batches:
        for member, key in zip(batch.column("conv_id").to_pylist(), batch.column("key").to_pylist()):
            if held and held + len(key) > TREE_BYTES:
                yield rows()
                tree, held, built = RadixTree(), 0, built + 1
            tree.insert(key, member)
            held += len(key) + ID_BYTES
    if held:
        yield rows()


def _subtrees(table: pa.Table) -> pa.Table:
    """Each node's share in the sums over its subtree, and who its parent is, from one tree."""
    table = table.sort_by("place")
    above, last, size, least, total, first, inner = (
        table.column(c).to_numpy() for c in ("above", "last", "size", "least", "n_convs", "conv_id", "inner"))
    own = least == first  # this tree holds the node's smallest member

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[last] - sums[:-1]

    hangs = own & (above >= 0)
    return pa.table({
        "node": table.column("node"), "n_convs": total, "conv_id": first, "depth": table.column("depth"),
        "parent_conv_id": pa.array(first[above], mask=above < 0),
        "n_children": np.bincount(above[hangs], minlength=len(own)),
        "n_leaves": below(own & ~inner), "saved_tokens": below(own * (total - 1) * size)})


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, whose parts arrive in order."""
    node = digest = None
    for batch in batches:
        names, sums = [], []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    names.append(node)
                    sums.append(digest.hexdigest())
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array(names, pa.binary()), "ends_sha256": pa.array(sums, pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conv_id`` names a node by its smallest member, with ``depth`` turns; the root has depth 0 and every
    conversation as member. ``parent_conv_id`` names the node one turn shorter (null for the root), ``n_convs``
    counts members, ``n_children`` the nodes one turn longer. Over the node's subtree, itself included,
    ``n_leaves`` counts nodes without children and ``saved_tokens`` sums the UTF-8 bytes of each node's last
    text for every member but one. ``ends_sha256`` is the digest of the ids of the conversations that end here,
    ascending and joined by commas.

    Turns are ordered by ``turn``, null first, then by role and by a digest of role and text; a repeated row is a
    turn of its own. A null role or text counts as empty. Rows without ``conv_id`` are ignored, as are other
    columns. ``conversations(conv_id)`` may name more conversations, which have no turns. Without any
    conversation there is no row. The turn ids of one conversation, 20 bytes each, are held by one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    identity = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull(), "turn", role, identity.alias("id")).alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    key = F.unhex(F.array_join(F.transform(ordered, lambda turn: turn.id), ""))
    keys = materialize(keyed.groupBy("conv_id").agg(key.alias("key")), "prefix_trie")

    local = materialize(keys.mapInArrow(
        _trees, "tree long, place long, node binary, above long, last long, depth long, size long, members long, least long"),
        "prefix_trie")
    node = Window.partitionBy("node")
    shares = local.select("*", F.sum("members").over(node).alias("n_convs"), F.min("least").over(node).alias("conv_id"),
                          F.max(F.col("last") > F.col("place") + 1).over(node).alias("inner")) \
        .groupBy("tree").applyInArrow(_subtrees, "node binary, n_convs long, conv_id long, depth long, "
                                      "parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    same = ("conv_id", "depth", "parent_conv_id", "n_convs")
    nodes = shares.groupBy("node").agg(*(F.max(c).alias(c) for c in same), *(
        F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))

    part = F.floor(F.col("conv_id") / LIST_IDS)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ends = keys.groupBy(F.unhex(F.md5("key")).alias("node"), part.alias("part")).agg(ids.alias("ids")) \
        .repartition("node").sortWithinPartitions("node", "part") \
        .mapInArrow(_list_digests, "node binary, ends_sha256 string")
    return nodes.join(ends, "node", "left").select(
        *same, "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

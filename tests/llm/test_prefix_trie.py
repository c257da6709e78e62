"""The conversation trie against one built from all prefixes."""

import collections
import hashlib
import random

import pytest

from cardinal.llm import prefix_trie as P

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def by_all_prefixes(conversations):
    members, children = collections.defaultdict(list), collections.Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items()}


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: branching ones, a third that are all alike, and one with 300 turns."""
    pick = random.Random(4)
    texts = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "héllo wörld"), ("use", "rhello"), ("user", "a\x00b")]
    made = {i: tuple(pick.choice(texts) for _ in range(pick.randrange(6))) for i in range(-20, 400)}
    made |= {i: (texts[0], texts[3], texts[1]) for i in range(1000, 1200)}
    made |= {2000 + i: (texts[0], ("user", f"question {i}")) for i in range(300)}
    made[5000] = tuple(("user", str(i % 7)) for i in range(300))
    made[5001] = made[5000][:299]
    return made


def rows_of(conversations):
    rows = [(c, place, role or None, text or None, 1, "x") for c, turns in conversations.items()
            for place, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return rows


@pytest.mark.parametrize("tree_bytes", [300, 4 << 20])
def test_equals_the_trie_of_all_prefixes(spark, conversations, monkeypatch, tree_bytes):
    monkeypatch.setattr(P, "LIST_IDS", 50)
    monkeypatch.setattr(P, "_trees", _with_tree_bytes(tree_bytes))
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = [tuple(r) for r in P.prefix_nodes(turns, ids).collect()]
    assert set(got) == by_all_prefixes(conversations) and len(set(got)) == len(got)


def _with_tree_bytes(size):
    trees = P._trees

    def limited(batches):
        P.TREE_BYTES = size
        return trees(batches)
    return limited


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", 0, ""), (1, 0, "user", "then", 0, ""), (1, 0, "user", "then", 0, ""),
            (None, 0, "user", "nobody's", 0, ""), (2, 5, "user", "first", 0, "")]
    got = P.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()
    first, then = ("user", "first"), ("user", "then")
    assert {tuple(r) for r in got} == by_all_prefixes({1: (first, then, then), 2: (first,)})
    assert P.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_nodes_of_every_size_keep_their_children():
    for count in (1, 16, 17, 48, 49, 256):
        marks = random.Random(count).sample(range(256), count)
        node = P.RadixNode(b"", [])
        for turn in range(2):  # the second turn puts new nodes in the place of the first ones
            new = {mark: P.RadixNode(bytes((mark, turn)), []) for mark in marks}
            for mark, below in new.items():
                node.put(mark, below)
        assert list(node.children()) == sorted(new.items())
        assert all(node.child(mark) is new.get(mark) for mark in range(256))

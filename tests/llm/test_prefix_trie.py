"""The trie of conversations against one built from all beginnings. The turns are made up."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from hirewright.llm.prefix_trie import BLOCK, ID_BITS, prefix_trie, trie_digests

SCHEMA = "conv_id long, turn int, role string, text string, block int, a int, level int"


def plain_trie(conversations):
    members, children = defaultdict(list), Counter()
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[conversations[conv][:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    rows = set()
    for node, inside in members.items():
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((inside[0], len(node), parent, len(inside), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations):
    return [(c, i, role, text, 1, 1, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_trie_matches_one_built_from_all_beginnings(spark):
    draw = random.Random(3)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "yes", "no, thanks"]))
    common = tuple(turn() for _ in range(3 * BLOCK))
    conversations = {c * 7: common[: draw.randrange(len(common) + 1)] + tuple(turn() for _ in range(draw.randrange(4))) for c in range(150)}
    # Copies of one conversation, with ids far enough apart for several pieces of the digest.
    conversations |= {(c << ID_BITS) + c % 3: common[:BLOCK] for c in range(50, 90)}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(4)
    assert {tuple(r) for r in trie_digests(prefix_trie(turns, ids)).collect()} == plain_trie(conversations)


def test_nulls_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, None, "hi", 0, 0, 0), (1, 0, "user", None, 0, 0, 0), (1, 0, "user", None, 0, 0, 0), (2, 5, "", "hi", 0, 0, 0), (None, 0, "user", "lost", 0, 0, 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    want = plain_trie({1: (("", "hi"), ("user", ""), ("user", "")), 2: (("", "hi"),)})
    assert {tuple(r) for r in trie_digests(prefix_trie(turns)).collect()} == want
    assert trie_digests(prefix_trie(turns.limit(0))).collect() == []

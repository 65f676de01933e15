"""The prefix trie against one built in memory. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from regimekit.llm.tries import numbered, prefix_trie, trie_report

TURN = "conv_id long, turn long, role string, text string, depth long, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plain_trie(conversations):
    """Every node with its totals, by walking all prefixes of all conversations."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(ids) if conversations[c] == node).encode()).hexdigest())
        for node, ids in members.items()
    }


def test_trie_of_branching_conversations(spark):
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for conv_id in range(60):
        length = 150 if conv_id == 7 else int(rng.integers(0, 9))  # one much longer than all others
        turns = [("user" if i % 2 else None, [None, "Hé", "yes"][rng.integers(0, 3)]) for i in range(length)]
        numbers = [None, *range(length - 1)] if conv_id % 5 == 0 else range(length)  # a null number comes first
        rows += [(conv_id, n, role, text, 0, "clash") for n, (role, text) in zip(numbers, turns)]
        want[conv_id] = tuple((role or "", text or "") for role, text in turns)
    rows.append((None, 0, "user", "belongs to nobody", 0, ""))
    turns = spark.createDataFrame(rows, TURN).repartition(5)
    ids = spark.createDataFrame([(c,) for c in want] + [(None,)], "conv_id long")
    got = [tuple(r[c] for c in COLUMNS) for r in trie_report(prefix_trie(turns, ids)).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_trie(want)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "b", 0, ""), (1, 0, "user", "a", 0, ""), (1, 0, "user", "a", 0, ""), (1, 0, None, "z", 0, "")]
    turns = spark.createDataFrame(rows, TURN)
    assert [(r.at, r.role, r.text) for r in numbered(turns).orderBy("at").collect()] == [
        (0, "", "z"), (1, "user", "a"), (2, "user", "a"), (3, "user", "b")
    ]
    assert trie_report(prefix_trie(turns)).count() == 5
    assert trie_report(prefix_trie(turns.limit(0))).count() == 0
    only_root = trie_report(prefix_trie(turns.limit(0), turns.select("conv_id"))).collect()
    assert [tuple(r[c] for c in COLUMNS) for r in only_root] == [
        (1, 0, None, 1, 0, 1, 0, hashlib.sha256(b"1").hexdigest())
    ]

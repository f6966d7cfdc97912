"""The prefix trie against a plain one, whole and cut into small blocks."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm import prefix_trie as T


def plain_trie(conversations):
    """``conversations``: id to list of (role, text).  Rows as a set of tuples."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return {(min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, inside in members.items()}


def turns_table(spark, conversations):
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")


@pytest.mark.parametrize("block", [1, 7, 200_000])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, block):
    # Conversations made up for the test: few different turns, so that openings are shared at every depth.
    monkeypatch.setattr(T, "BLOCK_STEPS", block)
    rng = random.Random(block)
    words = ["", "yes", "no 😀", "é" * 9]
    conversations = {c: [(rng.choice("ab"), rng.choice(words)) for _ in range(rng.randint(1, 6))] for c in range(400)}
    conversations |= {c: [("a", "hot")] * 3 for c in range(3000, 4500)}
    conversations[9000] = [("a", "hot")] * 400
    got = [tuple(r) for r in T.prefix_trie(T.conversation_steps(turns_table(spark, conversations))).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_odd_turns(spark):
    # Turns made up for the test.
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "first"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {tuple(r) for r in T.prefix_trie(T.conversation_steps(turns)).collect()}
    assert got == plain_trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert T.prefix_trie(T.conversation_steps(turns.limit(0))).collect() == []


def test_conversations_without_turns_end_at_the_root(spark):
    none = spark.createDataFrame([(4, []), (10, [])], "conv_id long, steps array<string>")
    assert {tuple(r) for r in T.prefix_trie(none).collect()} == plain_trie({4: [], 10: []})

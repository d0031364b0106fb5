"""The prefix trie against one built from plain prefixes; the conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from orderpulse.llm.jobs import conversation_tree
from orderpulse.llm.prefix_trie import conversation_paths, grow_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, path string, depth int"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node], digest(node)) for node, m in members.items())


def found_nodes(nodes) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes.collect())


def test_trie_of_conversations_with_many_shared_turns(spark):
    rng = random.Random(4)
    conversations = {c: [(rng.choice("ua"), "w " * rng.randrange(3)) for _ in range(rng.choice([0, 1, 2, 5, 9]))] for c in range(600)}
    conversations[600] = conversations[601] = [("u", "long")] * 700
    rows = [(c, i, r, t, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), everyone)
    assert found_nodes(nodes) == expected_nodes(conversations)


def test_forests_of_many_small_partitions_merge_to_the_same_trie(spark):
    rng = random.Random(6)
    rows = [(c, i, None, rng.choice("ab"), None, None) for c in range(400) for i in range(rng.randrange(1, 12))]
    paths = conversation_paths(spark.createDataFrame(rows, SCHEMA)).cache()
    whole, cut = (sorted(map(str, grow_trie(paths, size).drop("node_id").collect())) for size in (1 << 30, 150))
    assert whole == cut and len(whole) > 400


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None, None, None), (1, 3, "u", "a b", None, None), (1, 3, "u", "a b", None, None), (2, 0, "", "", None, None), (None, 0, "u", "x", None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    nodes = conversation_tree(turns, turns.select("conv_id"))
    assert found_nodes(nodes) == expected_nodes({1: [("", ""), ("u", "a b"), ("u", "a b")], 2: [("", "")]})
    assert conversation_tree(turns.limit(0), turns.select("conv_id").limit(0)).collect() == []

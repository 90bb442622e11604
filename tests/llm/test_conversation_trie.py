"""The conversation trie against prefixes counted in plain Python; all chat turns are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from logtally.llm.conversation_trie import conversation_trie, turn_ids
from logtally.llm.radix import insert

SCHEMA = "conv_id long, turn int, role string, text string, ids string"


def made_up(seed: int, conversations: int, words: int) -> list[tuple]:
    """Conversations over few different turns, so that many begin alike; a third are copies of one."""
    draw = random.Random(seed)
    rows = []
    for conv in range(conversations):
        texts = ["a", "b", "c"] if draw.random() < 0.3 else [
            draw.choice([None, "", "é", *map(str, range(words))]) for _ in range(draw.randint(1, 6))
        ]
        rows += [(conv * 7 - 50, turn if turn else None, draw.choice(["user", None]) if turn > 4 else "user", text, "x")
                 for turn, text in enumerate(texts)]
    draw.shuffle(rows)
    return rows


def expected(rows: list[tuple]) -> Counter:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns_of in whole.items():
        ends[turns_of].append(conv)
        for depth in range(len(turns_of) + 1):
            members[turns_of[:depth]].append(conv)
            if depth:
                children[turns_of[:depth - 1]].add(turns_of[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return Counter(
        (min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
         leaves[node], saved[node], sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, found in members.items()
    )


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_equals_counted_prefixes(spark, block_rows):
    for seed, words in ((1, 2), (2, 400)):
        rows = made_up(seed, 150, words)
        conversations = turn_ids(spark.createDataFrame(rows, SCHEMA).repartition(5))
        got = conversation_trie(conversations, block_rows).collect()
        assert Counter(map(tuple, got)) == expected(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    got = conversation_trie(spark.createDataFrame([(5, []), (3, [])], "conv_id long, ids array<string>")).collect()
    assert [tuple(r)[:7] for r in got] == [(3, 0, None, 2, 0, 1, 0)]
    assert got[0].ends_sha256 == sha256(b"3,5").hexdigest()


def test_no_conversations(spark):
    assert conversation_trie(turn_ids(spark.createDataFrame([], SCHEMA))).collect() == []


def test_radix_tree_keeps_every_key():
    """Nodes with few, some and very many children, keys within keys, and the empty key."""
    draw = random.Random(3)
    keys = {bytes(draw.choice([range(3), range(30), range(256)])[draw.randrange(3)] for _ in range(draw.randint(0, 5)))
            for _ in range(200)}
    keys |= {bytes([a, b]) for a in range(256) for b in range(0, 256, 1 + a % 50)} | {b""}
    root = None
    for key in draw.sample(sorted(keys), len(keys)):
        root = insert(root, key, key)
    found, todo = set(), [root]
    while todo:
        node = todo.pop()
        found |= {node.value} - {None}
        todo.extend(node.below())
    assert found == keys
    for key in keys:
        node, at = root, len(root.path)
        while at < len(key):
            node = node.find(key[at])
            at += 1 + len(node.path)
        assert node.value == key

"""Subtree sums and the conversation trie against brute-force versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from queuecast.llm import contraction, lookup, trie
from queuecast.storage import TableStore


@pytest.mark.parametrize("shape", ["random", "chain", "wide", "alone"])
def test_subtree_sums_against_walking_up(spark, shape):
    rng = random.Random(2)
    n = 1 if shape == "alone" else 150
    parent = {i: {"random": rng.randrange(max(i, 1)), "chain": i - 1, "wide": 0, "alone": 0}[shape] if i else None for i in range(n)}
    depth, want = {}, Counter()
    for i in range(n):
        depth[i] = depth[parent[i]] + 1 if i else 0
        at = i
        while at is not None:
            want[at] += i + 1
            at = parent[at]
    children = Counter(parent.values())
    rows = [(i, parent[i], depth[i], children[i], i + 1) for i in range(n)]
    tree = spark.createDataFrame(rows, "node long, parent long, depth long, n_children long, worth long")
    got = contraction.subtree_sums(tree, ["worth"], TableStore(spark)).collect()
    assert len(got) == n and {r.node: r.worth for r in got} == want


def expected(conversations):
    """All nodes by building every prefix; ``conversations`` maps an id to its ordered (role, text) turns."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for path, who in members.items():
        below = [p for p in members if p[: len(path)] == path]
        inner = {p[:-1] for p in below if p}
        ends = sorted(c for c in who if len(conversations[c]) == len(path))
        rows.append((min(who), len(path), min(members[path[:-1]]) if path else None, len(who),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_against_all_prefixes(spark):
    """Made-up turns: few different ones, so that many conversations share them; null texts, ties and one long conversation."""
    rng = random.Random(6)
    said = [("user", "hi"), ("assistant", "hé llo"), ("user", ""), ("user", "bye now")]
    conversations = {c: [rng.choice(said[: 1 + d]) if d < 4 else rng.choice(said) for d in range(rng.randint(0, 7))] for c in range(-3, 60)}
    conversations[70] = [said[k % 3] for k in range(300)]
    conversations[71] = conversations[70][:250]
    rows = [(c, d * 2, role, text or None, "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rows += [(80, None, None, None, "x"), (80, None, None, None, "x"), (80, 1, "b", "later", "x"), (80, 1, "a", "first", "x")]
    conversations[80] = [("", ""), ("", ""), ("a", "first"), ("b", "later")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in trie.shared_turns(turns, ids).collect()]
    assert sorted(got, key=str) == expected(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.shared_turns(none).collect() == []


def test_lookup_of_hot_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_KEYS", 4)
    rows = [(None,)] + [(k,) for k in range(6)] + [(7,)] * 20
    table = [(k, f"v{k}", sum(r[0] == k for r in rows)) for k in (*range(1, 6), 7)]
    got = lookup.look_up(spark.createDataFrame(rows, "k long"), spark.createDataFrame(table, "k long, v string, n long"), "k", "n")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(k, f"v{k}" if k else None) for (k,) in rows], key=str)

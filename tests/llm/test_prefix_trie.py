"""The conversation trie against plain counting.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from incidentkit.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The expected rows, from the members of every prefix."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        words = len(prefix[-1][1].encode().split()) if prefix else 0
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = (len(members[prefix]) - 1) * words + sum(saved[c] for c in children[prefix])
        ends = ",".join(str(c) for c in members[prefix] if len(conversations[c]) == len(prefix))
        rows.add((
            members[prefix][0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(members[prefix]),
            len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_plain_counting(spark):
    rng = random.Random(1)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no no", "", "what is it"]))
    conversations = {i: [say() for _ in range(rng.randint(1, 7))] for i in range(150)}
    long = [say() for _ in range(130)]
    conversations |= {200: long, 201: long[:90] + [("user", "other")], 202: long, 203: [("user", "word " * 20_000)]}
    conversations |= {300 + i: conversations[3] for i in range(200)}
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "of no conversation", "x"), (900, None, None, None, "x"), (900, 0, "user", "b", "x"), (900, 0, "user", "b", "x")]
    conversations |= {900: [("", ""), ("user", "b"), ("user", "b")], 901: []}
    rng.shuffle(rows)
    ids = spark.createDataFrame([(901,), (900,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_totals_of_a_forest(spark):
    rng = random.Random(2)
    parents, depth = {0: None, 500: None}, {0: 0, 500: 0}
    for i in [*range(1, 400), *range(501, 520)]:  # chains with side branches
        parents[i] = i - 1 if rng.random() < 0.9 else rng.randrange(500 if i > 500 else 0, i)
        depth[i] = depth[parents[i]] + 1
    weight = {i: rng.randint(0, 9) for i in parents}
    want = dict(weight)
    for i in sorted(parents, key=depth.get, reverse=True):
        if parents[i] is not None:
            want[parents[i]] += want[i]
    children = [p for p in parents.values() if p is not None]
    rows = [(i, p, depth[i], children.count(i), weight[i]) for i, p in parents.items()]
    nodes = spark.createDataFrame(rows, "node long, parent long, depth long, n_children long, value long")
    assert {r.node: r.value for r in prefix_trie.subtree_totals(nodes, ["value"]).collect()} == want

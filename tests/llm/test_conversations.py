"""The prefix tree of conversations against one built from every prefix.

All turns are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyho.llm.conversations import Subtrees, prefix_tree


def expected(rows, extra=()):
    turns = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in sorted((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c is not None):
        turns[conv].append((role, text))
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) if below else 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            children[node[:-1]].append(node)
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), above, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [40, 1 << 19])
def test_prefix_tree(spark, shard_turns):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hello", "héllo 🎈", "", None])) for c in range(120) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", f"copied {t}") for c in range(200, 260) for t in range(4)]  # copies of one conversation
    rows += [(300, t, "user", "x" * 3000) for t in range(150)]  # long in turns and text
    rows += [(301, None, "user", "first"), (301, 0, "user", "second"), (None, 0, "user", "nobody's"), rows[0]]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, node string")
    silent = spark.createDataFrame([(0,), (400,), (401,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree(turns, silent, shard_turns).collect()]
    want = expected(rows, [0, 400, 401])
    assert len(got) == len(want) and set(got) == want


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()


def test_subtrees_of_long_and_wide_trees():
    rng = random.Random(9)
    depths = [0]
    for _ in range(5000):
        depths.append(rng.randint(max(1, depths[-1] - 3), depths[-1] + 1))
    for tree in (np.array(depths), np.arange(4000), np.minimum(np.arange(4000), 1), np.array([0])):
        ends = [next((j for j in range(i + 1, len(tree)) if tree[j] <= d), len(tree)) for i, d in enumerate(tree.tolist())] if len(tree) != 4000 else None
        found = Subtrees(tree)
        if ends:
            assert found.ends.tolist() == ends
        assert found.sums(np.ones(len(tree), int))[0] == len(tree)
        assert (found.depths[found.parents()[1:]] == tree[1:] - 1).all()

"""Trees against one built by walking every conversation; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from plateflow.llm.conversation_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string, words string, own string"


def walked(turns: list[tuple], ids: list[int]) -> set[tuple]:
    convs = {c: [] for c in ids}
    for c, turn, role, text in turns:
        convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(said)] for c, said in convs.items()}
    members: dict[tuple, list[int]] = {}
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    out = set()
    for node, convs_here in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(x[:-1] == m for x in members if x)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        out.add((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here),
                 len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def tree(spark, turns, ids) -> list[tuple]:
    rows = spark.createDataFrame([(*t, "x", "x", "x") for t in turns], TURNS)
    named = rows.select("conv_id").union(spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return [tuple(r) for r in prefix_tree(rows, named).collect()]


def test_against_walking_the_tree(spark):
    r = random.Random(3)
    turns = []
    for c in range(1, 120):
        turns += [(c, r.choice([i, i, None]) if c % 9 == 0 else i, r.choice(["user", "user", None]),
                   r.choice(["hello", "hello", "how are you", "", None])) for i in range(r.randrange(5))]
    turns += [(200, i, "user", f"turn {i}") for i in range(300)] + [(5, 1, "user", "hello")] * 3
    ids = list(range(1, 125))
    got = tree(spark, turns, ids)
    assert len(got) == len(set(got)) and set(got) == walked(turns, [*ids])


def test_odd_inputs(spark):
    assert tree(spark, [], []) == []
    assert set(tree(spark, [], [7, 8])) == walked([], [7, 8])
    # role and text are kept apart
    turns = [(1, 1, "ab", "c"), (2, 1, "a", "bc"), (3, None, None, None), (3, 1, "ab", "c")]
    assert set(tree(spark, turns, [])) == walked(turns, [])

"""The tree of shared beginnings against one built in plain Python, on made-up conversations."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from clickpath.llm.conversation_trie import shared_beginnings

MESSAGES = "conv_id long, turn int, role string, text string, depth string, stretch string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    content = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    rebuilt = {}
    for conv, own in content.items():
        shared = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(content.get(conv - conv % 5, [])[:shared] + own[shared:])
    members = defaultdict(list)
    for conv, own in sorted(rebuilt.items()):
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        children = [other for other in nodes if len(other) == len(node) + 1 and other[:-1] == node]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in members[node] if rebuilt[c] == node)
        nodes[node] = (len(members[node]), len(children), sum(nodes[c][2] for c in children) or 1, own + sum(nodes[c][3] for c in children), sha256(ends.encode()).hexdigest())
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, *facts) for n, facts in nodes.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_plain_python(spark, seed):
    rng = random.Random(seed)
    rows = []
    for conv in [c for c in range(130) if c % 7 != 5]:
        same = conv % 3 == 0  # a third of all conversations have the same turns
        for turn in range(6 if same else rng.randint(1, 12)):
            rows.append((conv, turn, "user", "same é" if same else rng.choice(["a", "b", None, ""])))
    rows += [(200, t, "user", f"long {t // 2}") for t in range(400)] + [(201, 0, None, None)] * 3 + [(202, None, "user", "late"), (202, 1, "a", "b"), (202, 1, "a", "a")]
    rows = [(*r, "own", "own") for r in rows + [(None, 1, "user", "lost")]]
    rng.shuffle(rows)
    got = shared_beginnings(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain_trie(rows)


def test_no_conversations_have_no_tree(spark):
    assert shared_beginnings(spark.createDataFrame([(None, 1, "user", "lost", "", "")], MESSAGES)).count() == 0

import hashlib
import random

import pytest

from emberline.llm.prefix_trie import conversation_trie, end_digests

SCHEMA = "conv_id long, position long, role string, text string"


def plain_trie(rows):
    """All prefixes in a dictionary, with their subtrees looked through one by one."""
    convs = {}
    for conv_id, position, role, text in rows:
        if conv_id is not None:
            own = convs.setdefault(conv_id, [])
            if position is not None:
                own.append((position, role or "", text or ""))
    convs = {c: tuple(t[1:] for t in sorted(own)) for c, own in convs.items()}
    members = {}
    for c, own in convs.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], set()).add(c)
    out = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(own) if convs[c] == path)
        out.add((min(own), len(path), min(members[path[:-1]]) if path else None, len(own),
                 sum(len(q) == len(path) + 1 for q in below), len(leaves),
                 sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found_trie(df, **limits):
    nodes, ends = conversation_trie(df, **limits)
    digests = {bytes(r.node): r.ends_sha256 for r in end_digests(ends).collect()}
    rows = nodes.collect()
    assert len({bytes(r.node) for r in rows}) == len(rows)
    return {(*list(r)[1:], digests.get(bytes(r.node), hashlib.sha256(b"").hexdigest())) for r in rows}


@pytest.fixture(scope="module")
def rows():
    """Chat turns made up for the test: few different ones, so that conversations often begin alike."""
    pick = random.Random(5)
    out = []
    for c in range(150):
        out.append((c, None, None, None))
        for position in range(pick.choice([0, 1, 2, 2, 3, 4, 7])):
            out.append((c, position * 3 - 1, pick.choice(["user", "user", None]), pick.choice(["hi", "hi", "how are  you", "", None])))
    out += [(200, p, "user", f"turn {p}") for p in range(300)]
    out += [(c, p, "user", "the same words") for c in range(300, 340) for p in range(3)]
    return out + [(None, 1, "user", "no conversation"), (201, 1, "user2", "hi"), (202, 1, "user", "2hi"), (200, 7, "user", "turn 7")]


@pytest.mark.parametrize("limits", [{}, {"most_convs": 7}, {"most_convs": 1}, {"most_turns": 20}])
def test_nodes_equal_all_prefixes(spark, rows, limits):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found_trie(df, **limits) == plain_trie(rows)


def test_conversations_without_turns_are_the_root_and_none_give_nothing(spark):
    alone = [(4, None, None, None), (2, None, None, None)]
    assert found_trie(spark.createDataFrame(alone, SCHEMA)) == plain_trie(alone)
    assert found_trie(spark.createDataFrame([], SCHEMA)) == set()

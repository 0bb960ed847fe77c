"""The conversation trie against one built from all texts in memory."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from lakegmv.llm import conversation_trie, jobs


def plain_trie(conversations):
    """Nodes of a trie over ``{id: [(role, text), ...]}``, by their contract columns."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(key)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def found(spark, rows, **settings):
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, is_turn boolean, depth string, node string, conv int")
    out = jobs.conversation_prefixes(frame.repartition(3), **settings)
    assert out.columns == COLUMNS
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("band", [conversation_trie.BAND, 3])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, band):
    """Made-up chats of up to 40 turns, many with equal beginnings; also with bands so low that there are bands of bands."""
    monkeypatch.setattr(conversation_trie, "BAND", band)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    long = [("user" if i % 2 else "model", f"turn {i} of the long one") for i in range(40)]
    chats = {i: long[:rng.integers(0, 41)] + [("user", "a b" if x else "") for x in rng.integers(0, 2, rng.integers(0, 4))]
             for i in range(60)}
    chats |= {100 + i: [("user", "hello there")] for i in range(50)}
    rows = [(key, at, *turn, True, "x", "y", 1) for key, turns in chats.items() for at, turn in enumerate(turns)]
    rows += [(key, None, None, None, False, "x", "y", 1) for key, turns in chats.items() if not turns or key % 3 == 0]
    assert found(spark, rows, is_turn=conversation_trie.F.col("is_turn")) == plain_trie(chats)


def test_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, repeated rows are turns, and ties don't depend on row order."""
    rows = [(1, 0, "user", "second"), (1, None, None, None), (2, 5, "", ""), (2, 9, "user", "second"), (2, 9, "user", "second"),
            (3, 1, "user", "x"), (3, 1, "model", "y"), (4, 2, "model", "y"), (4, 2, "user", "x"), (5, 1, "user", "word " * 50_000)]
    rows = [(*r, None, None, None, None) for r in rows]
    first, second = ("", ""), ("user", "second")
    tied = [("user", "x"), ("model", "y")]
    chats = {1: [first, second], 2: [first, second, second], 5: [("user", "word " * 50_000)]}
    got = found(spark, rows)
    assert got in [plain_trie(chats | {3: order, 4: order}) for order in (tied, tied[::-1])]
    assert found(spark, []) == set()


def test_turns_without_a_key_are_one_conversation(spark):
    rows = [(None, 0, "user", "a", None, None, None, None), (7, 0, "user", "a", None, None, None, None), (None, 1, "user", "b", None, None, None, None)]
    assert {r[:4] for r in found(spark, rows)} == {(7, 0, None, 2), (7, 1, 7, 2), (None, 2, 7, 1)}

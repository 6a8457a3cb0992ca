"""The prefix trie against plain counting of every beginning."""

import random
from hashlib import sha256

import pytest

from regionlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, shard string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plainly(conversations):
    """The nodes of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = {m for m in below if len(m) == len(node) + 1}
        leaves = sum(not any(len(n) == len(m) + 1 and n[:-1] == m for n in below) for m in below)
        tokens = sum((len(members[m]) - 1) * len((m[-1][1] if m else "").split()) for m in below)
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves,
                    tokens, sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, count, most):
    """Made-up chats that often begin alike; a third of them are one and the same."""
    rng = random.Random(seed)
    same = [("user", "hello there you"), ("assistant", "hi"), ("user", "x")]
    return {7 * i % 1009: list(same) if rng.random() < 0.33 else
            [(rng.choice(["user", ""]), rng.choice(["a b", "c", "", "d e f"])) for _ in range(rng.randrange(most))]
            for i in range(count)}


def rows_of(conversations):
    return [(c, n, role or None, text or None, "x") for c, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]


def result(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("turns_per_shard", [5, 60, 100_000])
def test_equals_plain_counts_in_any_number_of_shards(spark, turns_per_shard):
    chats = made_up(turns_per_shard, 150, 5) | {2000: [("user", str(i % 3)) for i in range(40)]}
    chats |= {2001: chats[2000][:33], 2002: chats[2000] + [("user", "more")], 2003: chats[2000]}
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    table = spark.createDataFrame(rows_of(chats), SCHEMA).repartition(3)
    assert result(prefix_trie(spark, table, ids, turns_per_shard)) == plainly(chats)


def test_odd_rows(spark):
    # Made-up turns: without number, repeated, and without conversation.
    rows = [(1, 0, "user", "b", "x"), (1, None, "user", "a", "x"), (2, 5, "user", "a", "x"), (2, 5, "user", "a", "x"),
            (3, 1, None, None, "x"), (4, 1, "", "", "x"), (None, 1, "user", "a", "x")]
    chats = {1: [("user", "a"), ("user", "b")], 2: [("user", "a")] * 2, 3: [("", "")], 4: [("", "")]}
    assert result(prefix_trie(spark, spark.createDataFrame(rows, SCHEMA))) == plainly(chats)


def test_without_conversations_or_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert result(prefix_trie(spark, none)) == []
    ids = spark.createDataFrame([(3,), (2,)], "conv_id long")
    assert result(prefix_trie(spark, none, ids)) == plainly({2: [], 3: []})
